"""Column names for measurements, derived features and model inputs."""

LABEL = "spoofed"
STEP_KEY = ("receiver_id", "time_step")
IDENTIFIERS = ("row_id", *STEP_KEY, "channel", "prn")

# Maps the twelve measurement columns to their headers in receiver CSV files.
MEASUREMENT_HEADERS = {
    "carrier_doppler_hz": "Carrier_Doppler_hz",
    "pseudorange_m": "Pseudorange_m",
    "rx_time": "RX_time",
    "tow_at_current_symbol_s": "TOW_at_current_symbol_s",
    "carrier_phase_cycles": "Carrier_phase_cycles",
    "ec": "EC",
    "lc": "LC",
    "pc": "PC",
    "pip": "PIP",
    "pqp": "PQP",
    "tcd": "TCD",
    "cn0": "CN0",
}
MEASUREMENTS = tuple(MEASUREMENT_HEADERS)

# Maps the short header aliases used by some receivers to measurement columns.
SHORT_HEADERS = {
    "TOW": "tow_at_current_symbol_s",
    "Carrier_phase": "carrier_phase_cycles",
}

# Accepted label column names, in order of preference.
LABEL_NAMES = ("label", "Label", "spoofed", "class", "target", "Spoofed")

# Maps each measurement to its column in the raw observation tables, which use the short names.
RAW_NAMES = {name: name for name in MEASUREMENTS} | {
    name: alias.lower() for alias, name in SHORT_HEADERS.items()
}

CLOCK_COLUMNS = ("rx_time", "tow_at_current_symbol_s")
SIGNALS = tuple(name for name in MEASUREMENTS if name not in CLOCK_COLUMNS)

CORRELATOR_FEATURES = (
    "correlator_asymmetry",
    "s_curve_distortion",
    "correlator_ratio_el",
    "correlator_power",
    "ec_pc_ratio",
    "lc_pc_ratio",
)
DOPPLER_FEATURES = (
    "pseudorange_rate",
    "doppler_ms",
    "doppler_pseudorange_residual",
    "doppler_pseudorange_residual_abs",
)
PHASE_FEATURES = ("phase_delta", "phase_acceleration", "phase_delta_abs")
PHASE_FLAG = "phase_jump_flag"
CN0_FEATURES = ("cn0_rolling_mean", "cn0_rolling_std", "cn0_deviation", "cn0_zscore")
TIMING_FEATURES = (
    "timing_offset",
    "timing_offset_rolling_mean",
    "timing_offset_deviation",
    "timing_offset_deviation_abs",
)
CONSTELLATION_FEATURES = (
    "cn0_vs_constellation",
    "cn0_constellation_zscore",
    "doppler_vs_constellation",
    "doppler_constellation_zscore",
    "epoch_n_satellites",
)
QUALITY_FEATURES = (
    "quality_ratio",
    "quality_product",
    "quality_sum",
    "tcd_rolling_mean",
    "tcd_residual",
    "tcd_residual_abs",
)
LAGS = (1, 2)
LAGGED_SIGNALS = (
    "cn0",
    "carrier_doppler_hz",
    "s_curve_distortion",
    "correlator_asymmetry",
    "cn0_deviation",
)
LAG_FEATURES = tuple(f"lag{lag}_{name}" for name in LAGGED_SIGNALS for lag in LAGS)

FEATURES = (
    *CORRELATOR_FEATURES,
    *DOPPLER_FEATURES,
    *PHASE_FEATURES,
    PHASE_FLAG,
    *CN0_FEATURES,
    *TIMING_FEATURES,
    *CONSTELLATION_FEATURES,
    *QUALITY_FEATURES,
    *LAG_FEATURES,
)
MODEL_INPUTS = (*SIGNALS, *FEATURES)
TEMPORAL_INPUTS = (*LAG_FEATURES, *(name for name in FEATURES if "rolling" in name))


def quote_identifier(name: str) -> str:
    """Quote a column name as an SQL identifier, since file headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
