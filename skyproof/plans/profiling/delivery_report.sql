WITH deliveries AS (
    SELECT
        receiver_id,
        $copy_number AS copy_no,
        $arrival_second - time_step AS delay,
        time_step < max(time_step) OVER (PARTITION BY receiver_id ORDER BY received_at, row_id)
            AS overtaken
    FROM train_obs
)
SELECT
    receiver_id,
    count(*) AS n_rows,
    count(*) FILTER (copy_no > 1) AS n_resent,
    count(*) FILTER (delay > 600) AS n_late,
    max(delay) AS max_delay_s,
    count(*) FILTER (overtaken) AS n_out_of_order
FROM deliveries
GROUP BY receiver_id
