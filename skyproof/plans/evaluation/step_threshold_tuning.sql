WITH $archived_scores,
steps AS (
    SELECT max(proba) AS proba, max(spoofed) AS spoofed
    FROM scores
    GROUP BY receiver_id, coalesce(time_step, 0)
),
step_sweep AS (
    SELECT threshold, $outcomes FROM $candidates LEFT JOIN steps ON true GROUP BY threshold
)
SELECT 'rows' AS tuned_on, *
FROM step_sweep
WHERE threshold = (SELECT threshold FROM ($best_threshold))
UNION ALL
(SELECT 'steps', * FROM step_sweep ORDER BY $best_first LIMIT 1)
