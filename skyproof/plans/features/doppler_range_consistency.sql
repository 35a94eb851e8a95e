WITH $training_readings, $features_by_receiver
SELECT $zero_filled
FROM (
    SELECT
        row_id, pseudorange_rate, doppler_ms,
        doppler_pseudorange_residual, doppler_pseudorange_residual_abs
    FROM derived
)
