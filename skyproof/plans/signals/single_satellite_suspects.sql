WITH $new_readings, $features_by_receiver,
judged AS (
    SELECT
        row_id, receiver_id, rx_time, prn,
        cn0_constellation_zscore AS zscore,
        isfinite(zscore) AND abs(zscore) > 23e-1 AS stands_out
    FROM derived
    WHERE prn > 0 AND isfinite(rx_time)
)
SELECT row_id, receiver_id, rx_time, prn, zscore, n_satellites
FROM judged JOIN (
    SELECT min(row_id) FILTER (stands_out) AS row_id, count(DISTINCT prn) AS n_satellites
    FROM judged
    GROUP BY receiver_id, rx_time
    HAVING n_satellites >= 4 AND count(DISTINCT prn) FILTER (stands_out) = 1
) USING (row_id)
