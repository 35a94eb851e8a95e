WITH $archived_scores
SELECT
    receiver_id,
    coalesce(time_step, 0) AS time_step,
    (max(proba) > 0.5)::INT AS spoofed,
    max(proba) AS confidence
FROM scores
GROUP BY 1, 2
