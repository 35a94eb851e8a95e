-- The 43 features.
correlator_asymmetry, s_curve_distortion, correlator_ratio_el, correlator_power,
ec_pc_ratio, lc_pc_ratio,
pseudorange_rate, doppler_ms, doppler_pseudorange_residual, doppler_pseudorange_residual_abs,
phase_delta, phase_acceleration, phase_delta_abs, phase_jump_flag,
cn0_rolling_mean, cn0_rolling_std, cn0_deviation, cn0_zscore,
timing_offset, timing_offset_rolling_mean, timing_offset_deviation, timing_offset_deviation_abs,
cn0_vs_constellation, cn0_constellation_zscore,
doppler_vs_constellation, doppler_constellation_zscore, epoch_n_satellites,
quality_ratio, quality_product, quality_sum, tcd_rolling_mean, tcd_residual, tcd_residual_abs,
$lag_names
