WITH $training_readings,
gaps AS (
    SELECT
        *,
        rx_time - lag(rx_time) OVER (PARTITION BY receiver_id, prn ORDER BY rx_time, row_id) AS gap
    FROM readings
    WHERE prn > 0 AND isfinite(rx_time)
),
numbered AS (
    SELECT
        *,
        1 + count(*) FILTER (gap > 5) OVER (PARTITION BY receiver_id, prn ORDER BY rx_time)
            AS arc_no
    FROM gaps
)
SELECT
    receiver_id, prn, arc_no,
    min(rx_time) AS first_rx_time,
    max(rx_time) AS last_rx_time,
    count(*) AS n_rows,
    avg(cn0) FILTER (isfinite(cn0)) AS cn0_mean,
    stddev_samp(cn0) FILTER (isfinite(cn0)) AS cn0_std
FROM numbered
GROUP BY receiver_id, prn, arc_no
