WITH $training_readings, $features_by_receiver
SELECT $zero_filled
FROM (SELECT row_id, phase_delta, phase_acceleration, phase_delta_abs FROM derived)
