WITH $training_readings
SELECT
    row_id, receiver_id, prn, rx_time,
    row_number() OVER (ORDER BY receiver_id, prn NULLS LAST, rx_time, row_id) AS row_pos,
    nullif(count(prn) OVER (PARTITION BY receiver_id, prn ORDER BY rx_time, row_id), 0)
        AS track_pos
FROM readings
