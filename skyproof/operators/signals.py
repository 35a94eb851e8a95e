"""Rule-based checks on cleaned readings. Each targets one attack type without a trained model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnan,
    isnotnull,
    lead,
    max_by,
    min_by,
    rint,
    stddev_samp,
    struct,
    try_subtract,
    when,
)

from skyproof.columns import PHASE_FLAG, STEP_KEY
from skyproof.functions.clock import HOUR
from skyproof.functions.numeric import (
    all_finite,
    finite_or_null,
    is_finite,
    smoothed_ratio,
)
from skyproof.operators import features
from skyproof.operators.features import (
    BY_RECEIVER,
    L1_WAVELENGTH_M,
    FeatureExpressions,
    TrackWindow,
)
from skyproof.operators.fleet import mapped
from skyproof.operators.joins import broadcast_if_small
from skyproof.operators.quantiles import Quantile, aggregate_with_quantiles
from skyproof.operators.runs import sessionize
from skyproof.sources.storage import checkpoint

SPEED_OF_LIGHT_MS = 299_792_458
DELAY_PER_TEC_UNIT_M = 0.1624
IONOSPHERE_CELL_DEGREES = 5

# Minimum number of satellites required for a position fix.
MIN_SATELLITES = 4
# Maximum gap between a satellite's readings that still counts as continuous reception.
MAX_GAP_S = 5

EPOCH = BY_RECEIVER.epoch
TRACK = BY_RECEIVER.track


def filter_tracked_readings(readings_df: DataFrame, *finite_cols: str) -> DataFrame:
    """Keep readings from channels tracking a satellite, where all ``finite_cols`` are finite."""
    return readings_df.filter((col("prn") > 0) & all_finite(*finite_cols))


def summarise_satellite_integrity(features_df: DataFrame) -> DataFrame:
    """Aggregate phase jumps and residuals between range rate and Doppler for each satellite."""
    residual_col = "doppler_pseudorange_residual_abs"
    return features_df.groupBy("prn").agg(
        count("*").alias("n_rows"),
        count_distinct("receiver_id").alias("n_receivers"),
        F.sum(PHASE_FLAG).alias("n_phase_jumps"),
        avg(residual_col).alias("mean_abs_residual"),
        F.max(residual_col).alias("max_abs_residual"),
    )


def find_single_satellite_outliers(
    observations_df: DataFrame, min_zscore: float = 2.3
) -> DataFrame:
    """Find epochs in which exactly one satellite's signal strength is an outlier."""
    zscore = col("cn0_constellation_zscore")
    outlier_row_id = when(
        is_finite(zscore) & (F.abs(zscore) > min_zscore), col("row_id")
    )
    return (
        filter_tracked_readings(features.derive(observations_df, groups=()), "rx_time")
        .groupBy(*EPOCH, "prn")
        .agg(
            F.min(outlier_row_id).alias("row"),
            min_by(zscore, outlier_row_id).alias("zscore"),
        )
        .groupBy(*EPOCH)
        .agg(
            F.min("row").alias("row_id"),
            min_by("prn", "row").alias("prn"),
            min_by("zscore", "row").alias("zscore"),
            count("*").alias("n_satellites"),
            count("row").alias("n_outstanding"),
        )
        .filter((col("n_satellites") >= MIN_SATELLITES) & (col("n_outstanding") == 1))
        .select("row_id", *EPOCH, "prn", "zscore", "n_satellites")
    )


def detect_meaconing(readings_df: DataFrame, min_delay_s: float = 1e-6) -> DataFrame:
    """Find epochs in which enough satellites for a fix show a delay not explained by motion."""

    def build_delay_features(track: TrackWindow) -> FeatureExpressions:
        offset = features.timing_offset()
        elapsed = col("elapsed")
        expected_change = (
            elapsed * col("carrier_doppler_hz") * L1_WAVELENGTH_M / SPEED_OF_LIGHT_MS
        )
        delay = col("offset_change") - expected_change
        is_delayed = (
            (elapsed > 0)
            & (elapsed <= MAX_GAP_S)
            & (delay > min_delay_s)
            & ~isnan(delay)
        )
        return FeatureExpressions(
            {
                "elapsed": track.change("rx_time"),
                "offset_change": offset - track.previous(offset),
            },
            {"delay": when(is_delayed, delay)},
        )

    valid_df = filter_tracked_readings(
        readings_df, "rx_time", "tow_at_current_symbol_s", "carrier_doppler_hz"
    )
    return (
        features.derive(valid_df, [build_delay_features], constellation=False)
        .groupBy(*EPOCH, "prn")
        .agg(F.max("delay").alias("delay"))
        .groupBy(*EPOCH)
        .agg(
            count("*").alias("n_satellites"),
            count("delay").alias("n_delayed"),
            (F.max("delay") * 1e6).alias("max_delay_us"),
        )
        .filter(col("n_delayed") >= MIN_SATELLITES)
    )


def change_residual(track: TrackWindow, col_name: str, rate: Column) -> Column:
    """Return a column's change minus the change predicted from its mean rate.

    The result is null unless reception is continuous.
    """
    elapsed = track.change("rx_time")
    expected_change = elapsed * (rate + track.previous(rate)) / 2
    return when(
        (elapsed > 0) & (elapsed <= MAX_GAP_S), track.change(col_name) - expected_change
    )


def detect_cycle_slips(readings_df: DataFrame, max_cycles: float = 50.0) -> DataFrame:
    """Find epochs in which a satellite's carrier phase change is inconsistent with its Doppler.

    Multipath causes a slip on one satellite, whereas a spoofer takeover causes slips on most.
    """

    def build_slip_features(track: TrackWindow) -> FeatureExpressions:
        residual_cycles = change_residual(
            track, "carrier_phase_cycles", col("carrier_doppler_hz")
        )
        return FeatureExpressions({"slip": F.abs(residual_cycles)}, {})

    valid_df = filter_tracked_readings(
        readings_df, "rx_time", "carrier_phase_cycles", "carrier_doppler_hz"
    )
    return (
        features.derive(valid_df, [build_slip_features], constellation=False)
        .groupBy(*EPOCH, "prn")
        .agg(F.max("slip").alias("slip"))
        .groupBy(*EPOCH)
        .agg(
            count("slip").alias("n_compared"),
            count_if(col("slip") > max_cycles).alias("n_slipped"),
            F.max("slip").alias("max_slip_cycles"),
        )
        .filter(col("n_slipped") > 0)
    )


def build_track_arcs(readings_df: DataFrame) -> DataFrame:
    """Split tracks into arcs of continuous reception, with the C/N0 mean and standard deviation.

    Readings are grouped into time slices of ``MAX_GAP_S / 2``. A slice is too short to contain a
    reception gap, so the slices are sorted and sessionized instead of the individual readings.
    """
    slice_keys = [*TRACK, "slice"]
    tracked_df = checkpoint(
        filter_tracked_readings(readings_df, "rx_time").select(
            *TRACK,
            rint(col("rx_time") / (MAX_GAP_S / 2)).alias("slice"),
            "rx_time",
            finite_or_null("cn0").alias("cn0"),
        )
    )
    time_bounds = [
        F.min("rx_time").alias("first_rx_time"),
        F.max("rx_time").alias("last_rx_time"),
    ]
    slices_df = checkpoint(tracked_df.groupBy(*slice_keys).agg(*time_bounds))
    sessions_df = sessionize(
        slices_df, TRACK, ["first_rx_time"], MAX_GAP_S, "arc_no", "last_rx_time"
    )
    return (
        tracked_df.join(
            broadcast_if_small(sessions_df.select(*slice_keys, "arc_no")), slice_keys
        )
        .groupBy(*TRACK, "arc_no")
        .agg(*time_bounds, count("*").alias("n_rows"), *_mean_and_std("cn0"))
    )


def fit_receiver_baselines(readings_df: DataFrame, period_s: int = HOUR) -> DataFrame:
    """Fit each receiver's C/N0 and distortion baselines on its first ``period_s`` seconds."""
    valid_df = filter_tracked_readings(
        _with_distortion(readings_df), "cn0", "distortion"
    )
    start_steps_df = valid_df.groupBy("receiver_id").agg(
        F.min("time_step").alias("start_step")
    )
    calibration_df = checkpoint(
        valid_df.join(broadcast_if_small(start_steps_df), "receiver_id")
        .filter(try_subtract("time_step", "start_step") < period_s)
        .select("receiver_id", "start_step", "cn0", "distortion")
    )
    baselines_df = aggregate_with_quantiles(
        calibration_df,
        ["receiver_id", "start_step"],
        {"cn0_median": Quantile("cn0")},
        count("*").alias("n_rows"),
        *_mean_and_std("cn0"),
        *_mean_and_std("distortion"),
    )
    return baselines_df.select(
        "receiver_id",
        "start_step",
        "n_rows",
        "cn0_mean",
        "cn0_std",
        "cn0_median",
        "distortion_mean",
        "distortion_std",
    )


def compute_baseline_deviation(
    readings_df: DataFrame, baselines_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute each reading's z-scores against its receiver's baseline; null where undefined."""

    def compute_zscore(col_name: str) -> Column:
        zscore = smoothed_ratio(
            col(col_name) - col(f"{col_name}_mean"), col(f"{col_name}_std")
        )
        return finite_or_null(zscore).alias(f"{col_name}_baseline_z")

    is_calibrated = isnotnull("start_step").alias("calibrated")
    return (
        filter_tracked_readings(_with_distortion(readings_df))
        .join(broadcast_if_small(baselines_df), "receiver_id", "left")
        .select(
            "row_id",
            "receiver_id",
            is_calibrated,
            compute_zscore("cn0"),
            compute_zscore("distortion"),
            *extra_cols,
        )
    )


def compute_ionosphere_excess(
    readings_df: DataFrame, receivers_df: DataFrame, tec_maps_df: DataFrame
) -> DataFrame:
    """Compare each step's median code delay with the latest TEC map entry for the receiver's cell.

    Entries are converted to validity intervals, so the as-of lookup becomes a join on the grid cell
    in which each step matches at most one entry.
    """
    cell_cols = ["cell_lat", "cell_lon"]
    delays_df = (
        filter_tracked_readings(readings_df, "tcd")
        .filter(isnotnull("time_step"))
        .select(*STEP_KEY, "tcd")
    )
    steps_df = aggregate_with_quantiles(
        checkpoint(delays_df), STEP_KEY, {"observed_delay_m": Quantile("tcd")}
    )
    receiver_cells_df = mapped(receivers_df, IONOSPHERE_CELL_DEGREES).select(
        "receiver_id", struct(*cell_cols).alias("own_cell")
    )
    cell_window = Window.partitionBy("cell").orderBy("map_time")
    intervals_df = (
        tec_maps_df.filter(is_finite("tec"))
        .groupBy(struct(*cell_cols).alias("cell"), "map_time")
        .agg(
            (DELAY_PER_TEC_UNIT_M * max_by("tec", "entry_id")).alias("expected_delay_m")
        )
        .withColumn("until", lead("map_time").over(cell_window))
    )
    step = col("time_step")
    valid_to = col("until")
    in_interval = (col("map_time") <= step) & (valid_to.isNull() | (step < valid_to))
    excess_delay = (col("observed_delay_m") - col("expected_delay_m")).alias(
        "excess_delay_m"
    )
    return (
        steps_df.join(receiver_cells_df, "receiver_id", "left")
        .join(
            broadcast_if_small(intervals_df),
            (col("own_cell") == col("cell")) & in_interval,
            "left",
        )
        .select(
            *STEP_KEY, "observed_delay_m", "map_time", "expected_delay_m", excess_delay
        )
    )


def epoch_statistics(readings_df: DataFrame) -> DataFrame:
    """Compute C/N0 and Doppler statistics and find the strongest satellite per step and epoch.

    The statistics are the median and standard deviation. ``readings_df`` is scanned more than once,
    so materialize it first.
    """
    keys = [*STEP_KEY, "rx_time"]
    signals = features.EPOCH_SIGNALS
    summary_df = aggregate_with_quantiles(
        filter_tracked_readings(readings_df, "rx_time", *signals.values()),
        keys,
        {f"{prefix}_median": Quantile(name) for prefix, name in signals.items()},
        count("*").alias("n_rows"),
        min_by("prn", struct(-col("cn0"), "prn")).alias("strongest_prn"),
        *(stddev_samp(name).alias(f"{prefix}_std") for prefix, name in signals.items()),
    )
    stat_names = [
        f"{prefix}_{stat}" for prefix in signals for stat in ("median", "std")
    ]
    return summary_df.select(*keys, "n_rows", *stat_names, "strongest_prn")


def _with_distortion(readings_df: DataFrame) -> DataFrame:
    return readings_df.withColumn(
        "distortion", features.correlator_shape_features()["s_curve_distortion"]
    )


def _mean_and_std(col_name: str) -> list[Column]:
    return [
        avg(col_name).alias(f"{col_name}_mean"),
        stddev_samp(col_name).alias(f"{col_name}_std"),
    ]
