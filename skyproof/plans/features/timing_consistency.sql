WITH $training_readings, $features_by_receiver
SELECT $zero_filled
FROM (
    SELECT
        row_id, timing_offset, timing_offset_rolling_mean,
        timing_offset_deviation, timing_offset_deviation_abs
    FROM derived
)
