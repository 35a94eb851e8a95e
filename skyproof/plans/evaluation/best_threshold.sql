WITH sweep AS (SELECT threshold_pct / 100 AS threshold, weighted_f1 FROM ($threshold_sweep))
SELECT *, (SELECT weighted_f1 FROM sweep WHERE threshold = 0.5) AS default_f1
FROM sweep
ORDER BY $best_first
LIMIT 1
