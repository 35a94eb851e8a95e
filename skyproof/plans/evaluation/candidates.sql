-- The 81 candidate thresholds.
(SELECT range::INT AS threshold_pct, range / 100 AS threshold FROM range(10, 91))
