WITH $training_readings, $features_by_receiver
SELECT $zero_filled
FROM (
    SELECT
        row_id, quality_ratio, quality_product, quality_sum,
        tcd_rolling_mean, tcd_residual, tcd_residual_abs
    FROM derived
)
