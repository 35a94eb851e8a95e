WITH $training_readings, $features_by_receiver
SELECT $zero_filled
FROM (
    SELECT
        row_id, cn0_vs_constellation, cn0_constellation_zscore,
        doppler_vs_constellation, doppler_constellation_zscore, epoch_n_satellites
    FROM derived
)
