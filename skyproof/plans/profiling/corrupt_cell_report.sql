WITH observations AS (
    SELECT *, 'train' AS data_set FROM train_obs
    UNION ALL BY NAME
    SELECT *, 'test' AS data_set FROM test_obs
),
cells AS (
    SELECT
        data_set, receiver_id, row_id, measurement,
        $cell_value AS value,
        regexp_full_match(coalesce(cell, ''), '[ \t\n\v\f\r]*') AS blank
    FROM observations
    UNPIVOT INCLUDE NULLS (
        cell FOR measurement IN (
            carrier_doppler_hz, pseudorange_m, rx_time, tow, carrier_phase,
            ec, lc, pc, pip, pqp, tcd, cn0
        )
    )
)
SELECT
    data_set, receiver_id, measurement,
    count(*) AS n_rows,
    count(*) FILTER (blank) AS n_blank,
    count(*) FILTER (value IS NULL AND NOT blank) AS n_junk,
    count(*) FILTER (isinf(value)) AS n_infinite,
    count(*) FILTER (value IS NULL AND n_parsed = 11) AS n_sole_cause
FROM (SELECT *, count(value) OVER (PARTITION BY data_set, row_id) AS n_parsed FROM cells)
GROUP BY ALL
