WITH $training_readings, $features_by_receiver
SELECT $zero_filled
FROM (SELECT row_id, cn0_rolling_mean, cn0_rolling_std, cn0_deviation, cn0_zscore FROM derived)
