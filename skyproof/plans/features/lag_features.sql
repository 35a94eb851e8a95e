WITH $training_readings, $features_by_receiver
SELECT $zero_filled
FROM (SELECT row_id, $lag_names FROM derived)
