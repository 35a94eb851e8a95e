WITH $archived_scores,
dated AS (
    SELECT receiver_id, coalesce(time_step, 0) AS time_step, proba, $arrival_day AS day FROM scores
)
SELECT
    receiver_id, time_step,
    count(*) AS n_rows,
    max(proba) AS confidence,
    (confidence > 0.5)::INT AS spoofed,
    count(*) FILTER (came_first) AS first_n_rows,
    max(proba) FILTER (came_first) AS first_confidence,
    (first_confidence > 0.5)::INT AS first_spoofed,
    min(day) AS first_day,
    max(day) AS last_day
FROM (SELECT *, day = min(day) OVER (PARTITION BY receiver_id, time_step) AS came_first FROM dated)
GROUP BY receiver_id, time_step
