WITH $training_readings,
eligible AS (
    SELECT
        receiver_id, time_step, cn0,
        (ec - lc) / (ec + lc + 1e-9) AS distortion,
        min(time_step) OVER (PARTITION BY receiver_id) AS start_step
    FROM readings
    WHERE prn > 0 AND isfinite(cn0) AND isfinite(distortion)
)
SELECT
    receiver_id, start_step,
    count(*) AS n_rows,
    avg(cn0) AS cn0_mean,
    stddev_samp(cn0) AS cn0_std,
    median(cn0) AS cn0_median,
    avg(distortion) AS distortion_mean,
    stddev_samp(distortion) AS distortion_std
FROM eligible
WHERE time_step < start_step + 3600
GROUP BY receiver_id, start_step
