-- The ten lag features.
lag1_cn0, lag2_cn0, lag1_carrier_doppler_hz, lag2_carrier_doppler_hz,
lag1_s_curve_distortion, lag2_s_curve_distortion,
lag1_correlator_asymmetry, lag2_correlator_asymmetry, lag1_cn0_deviation, lag2_cn0_deviation
