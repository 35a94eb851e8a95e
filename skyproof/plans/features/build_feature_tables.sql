WITH fitted AS ($phase_threshold),
observations AS (
    SELECT *, 1 AS is_train FROM train_obs UNION ALL BY NAME SELECT *, 0 AS is_train FROM test_obs
),
$parsed_observations,
arranged AS (
    SELECT
        *, [is_train, receiver_id] AS source, 0 AS leading_clock, row_id AS place,
        (SELECT phase_limit FROM fitted) AS phase_limit
    FROM readings
),
$derived_features,
finished AS (
    SELECT $zero_filled
    FROM (SELECT * EXCLUDE (source, received_at), $phase_jump AS phase_jump_flag FROM derived)
)
SELECT
    if(is_train = 1, 'train', 'test') AS data_set,
    row_id, receiver_id, time_step, channel, prn,
    carrier_doppler_hz, pseudorange_m, rx_time, tow_at_current_symbol_s, carrier_phase_cycles,
    ec, lc, pc, pip, pqp, tcd, cn0,
    $feature_names,
    if(is_train = 1, spoofed, NULL) AS spoofed
FROM finished
