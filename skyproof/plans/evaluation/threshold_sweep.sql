WITH $archived_scores
SELECT threshold_pct, $outcomes
FROM $candidates LEFT JOIN scores ON true
GROUP BY threshold_pct
