WITH fitted AS ($phase_threshold), $training_readings, $features_by_receiver,
tracked AS (
    SELECT
        *,
        (SELECT phase_limit FROM fitted) AS phase_limit,
        if(isfinite(doppler_pseudorange_residual), doppler_pseudorange_residual_abs, 0) AS residual
    FROM derived
    WHERE prn IS NOT NULL
)
SELECT
    prn,
    count(*) AS n_rows,
    count(DISTINCT receiver_id) AS n_receivers,
    sum($phase_jump)::BIGINT AS n_phase_jumps,
    avg(residual) AS mean_abs_residual,
    max(residual) AS max_abs_residual
FROM tracked
GROUP BY prn
