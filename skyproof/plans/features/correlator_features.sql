WITH $training_readings, $features_by_receiver
SELECT $zero_filled
FROM (
    SELECT
        row_id, correlator_asymmetry, s_curve_distortion, correlator_ratio_el, correlator_power,
        ec_pc_ratio, lc_pc_ratio
    FROM derived
)
