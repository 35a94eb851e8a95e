"""Physical-consistency features of receiver readings.

A *track* is one receiver's readings of one satellite in time order, and an *epoch* is all of a
receiver's readings at one timestamp. Features are built in two steps. ``derive`` leaves undefined
results as null, NaN or infinite. ``finalize_features`` then flags phase jumps against a fitted
limit and fills undefined values with zero, so that an imputed zero never feeds another feature.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    stddev_samp,
    transform,
    try_divide,
    when,
)

from skyproof.columns import LAGGED_SIGNALS, LAGS, MEASUREMENTS, PHASE_FLAG
from skyproof.functions.numeric import (
    double_array,
    exceeds,
    finite_or_null,
    is_finite,
    smoothed_ratio,
)
from skyproof.operators import cleaning
from skyproof.operators.blocks import BLOCK_COLUMN, KeySample
from skyproof.operators.quantiles import (
    SUMMARY_COLUMN,
    Quantile,
    aggregate_with_quantiles,
    window_summary,
    with_group_summary,
)
from skyproof.sources.storage import checkpoint, stage

L1_WAVELENGTH_M = 0.1903
PHASE_LIMIT_QUANTILE = 0.99

# Rolling window sizes in rows, including the current row.
SIGNAL_WINDOW_ROWS = 5
TIMING_WINDOW_ROWS = 10
# Maximum lookback of any feature within its track, given these window sizes.
LOOKBACK_ROWS = max(TIMING_WINDOW_ROWS - 1, SIGNAL_WINDOW_ROWS - 1 + max(LAGS))

# Measurements compared across an epoch, keyed by feature name prefix.
EPOCH_SIGNALS = {"cn0": "cn0", "doppler": "carrier_doppler_hz"}


@dataclass(frozen=True)
class WindowLayout:
    """Partitioning and ordering columns that define tracks and epochs.

    Neither spans multiple values of ``source``. ``position`` is unique within a source and breaks
    ties between readings with the same ``clock``.
    """

    source: tuple[str, ...] = ("receiver_id",)
    clock: tuple[str, ...] = ("rx_time",)
    position: str = "row_id"

    @property
    def track(self) -> tuple[str, ...]:
        return (*self.source, "prn")

    @property
    def order(self) -> tuple[str, ...]:
        return (*self.clock, self.position)

    @property
    def epoch(self) -> tuple[str, ...]:
        return (*self.source, *self.clock)


BY_RECEIVER = WindowLayout()


class TrackWindow:
    """Builds trailing window expressions over a track; they are null for rows with no satellite.

    ``reach`` is the maximum lookback, in rows, of the expressions built so far.
    """

    def __init__(self, window: WindowSpec):
        self.reach = 0
        self._window = window
        self._tracked = isnotnull("prn")

    def previous(self, value: Column | str, rows: int = 1) -> Column:
        """Return the value lagged by ``rows`` readings."""
        self.reach = max(self.reach, rows)
        return when(self._tracked, F.lag(value, rows).over(self._window))

    def change(self, name: str) -> Column:
        """Return the column's difference from the previous reading."""
        return col(name) - self.previous(name)

    def rolling(
        self, agg_func: Callable[[Column], Column], value: Column | str, rows: int
    ) -> Column:
        """Aggregate the finite values in the last ``rows`` readings."""
        self.reach = max(self.reach, rows - 1)
        frame = self._window.rowsBetween(1 - rows, Window.currentRow)
        return when(self._tracked, agg_func(finite_or_null(value)).over(frame))


class FeatureExpressions(NamedTuple):
    """A group's features: ``direct`` ones read only measurements, ``dependent`` ones build on them.

    All groups share these two layers, so Spark makes only two passes over each sorted track.
    """

    direct: dict[str, Column]
    dependent: dict[str, Column]


FeatureGroup = Callable[[TrackWindow], FeatureExpressions]


def correlator_shape_features() -> dict[str, Column]:
    """Return the symmetry and power of the three correlators, which a second signal distorts."""
    early = col("ec")
    late = col("lc")
    prompt = col("pc")
    return {
        "correlator_asymmetry": smoothed_ratio(early - late, prompt),
        "s_curve_distortion": smoothed_ratio(early - late, early + late),
        "correlator_ratio_el": smoothed_ratio(early, late),
        "correlator_power": early * early + late * late + prompt * prompt,
        "ec_pc_ratio": smoothed_ratio(early, prompt),
        "lc_pc_ratio": smoothed_ratio(late, prompt),
    }


def timing_offset() -> Column:
    """Return receiver time minus transmit time, in seconds."""
    return col("rx_time") - col("tow_at_current_symbol_s")


def doppler_consistency(
    track: TrackWindow, wavelength_m: float = L1_WAVELENGTH_M
) -> FeatureExpressions:
    """Compare the pseudorange rate with the velocity implied by the Doppler shift."""
    velocities = {
        "pseudorange_rate": try_divide(
            track.change("pseudorange_m"), track.change("rx_time")
        ),
        "doppler_ms": col("carrier_doppler_hz") * wavelength_m,
    }
    return FeatureExpressions(
        velocities,
        _difference_columns(
            "doppler_pseudorange_residual", "pseudorange_rate", "doppler_ms"
        ),
    )


def phase_continuity(track: TrackWindow) -> FeatureExpressions:
    """Compute first and second differences of carrier phase, which jumps on signal injection."""
    delta_col = "phase_delta"
    return FeatureExpressions(
        {delta_col: track.change("carrier_phase_cycles")},
        {
            "phase_acceleration": track.change(delta_col),
            "phase_delta_abs": F.abs(delta_col),
        },
    )


def cn0_stability(
    track: TrackWindow, rows: int = SIGNAL_WINDOW_ROWS
) -> FeatureExpressions:
    """Compute rolling signal strength statistics and each reading's deviation and z-score."""
    mean_col = "cn0_rolling_mean"
    std_col = "cn0_rolling_std"
    return FeatureExpressions(
        {
            mean_col: track.rolling(avg, "cn0", rows),
            std_col: track.rolling(stddev_samp, "cn0", rows),
        },
        _z_score_columns("cn0_deviation", "cn0_zscore", "cn0", mean_col, std_col),
    )


def timing_consistency(
    track: TrackWindow, rows: int = TIMING_WINDOW_ROWS
) -> FeatureExpressions:
    """Compare signal travel time with its rolling mean; a replayed signal arrives later."""
    offset = timing_offset()
    mean_col = "timing_offset_rolling_mean"
    return FeatureExpressions(
        {"timing_offset": offset, mean_col: track.rolling(avg, offset, rows)},
        _difference_columns("timing_offset_deviation", "timing_offset", mean_col),
    )


def signal_quality(
    track: TrackWindow, rows: int = SIGNAL_WINDOW_ROWS
) -> FeatureExpressions:
    """Combine the two tracking-quality metrics, and compare code delay with its rolling mean."""
    in_phase, quadrature = col("pip"), col("pqp")
    return FeatureExpressions(
        {
            "quality_ratio": smoothed_ratio(in_phase, quadrature),
            "quality_product": in_phase * quadrature,
            "quality_sum": in_phase + quadrature,
            "tcd_rolling_mean": track.rolling(avg, "tcd", rows),
        },
        _difference_columns("tcd_residual", "tcd", "tcd_rolling_mean"),
    )


def signal_history(
    track: TrackWindow,
    signals: Sequence[str] = LAGGED_SIGNALS,
    lags: Sequence[int] = LAGS,
) -> FeatureExpressions:
    """Build lag features, along with the correlator and stability features they depend on."""
    shape = correlator_shape_features()
    stability = cn0_stability(track)
    lag_features = {
        f"lag{lag}_{name}": track.previous(stability.dependent.get(name, name), lag)
        for name in signals
        for lag in lags
    }
    return FeatureExpressions(
        shape | stability.direct, stability.dependent | lag_features
    )


ALL_FEATURE_GROUPS = (
    doppler_consistency,
    phase_continuity,
    timing_consistency,
    signal_quality,
    signal_history,
)


def derive(
    observations: DataFrame,
    groups: Sequence[FeatureGroup] = ALL_FEATURE_GROUPS,
    *,
    constellation: bool = True,
    layout: WindowLayout = BY_RECEIVER,
) -> DataFrame:
    """Clean raw or typed observations and add the feature groups and epoch comparison features.

    The readings are shuffled at most twice, by epoch and then by track, both times before most
    feature columns are added. Long tracks and skewed epochs are split across many tasks. A large
    table without skewed epochs is shuffled only once, by source and time range.
    """
    observations = cleaning.normalize_columns(observations)
    keys = (*layout.track, *layout.order)
    cleaning.require_columns(
        observations, dict.fromkeys((*keys, *MEASUREMENTS)), "columns"
    )
    # The sample is only used to balance partitions, so it can skip the expensive row validation.
    signals = tuple(EPOCH_SIGNALS.values()) if constellation else ()
    sample_input = cleaning.coerce_numeric(observations, ("rx_time", *signals))
    sample = KeySample.of(sample_input, (*keys, *signals))

    readings = cleaning.clean(observations)
    if not groups:
        return (
            _add_epoch_features(readings, sample, layout) if constellation else readings
        )

    blocks = sample.blocks(layout.track, layout.order)
    track, direct, dependent = TrackWindow(blocks.window), {}, {}
    for group in groups:
        exprs = group(track)
        direct |= exprs.direct
        dependent |= exprs.dependent
    # Dependent features can look back over direct features, so the two lookbacks add up.
    lookback_rows = 2 * track.reach

    if (
        constellation
        and sample.favours_shared_shuffle
        and not sample.blocks(layout.epoch, ()).cuts
    ):
        time_blocks = sample.blocks(layout.source, layout.clock)

        def add_all_features(rows: DataFrame) -> DataFrame:
            # Lookback rows copied from earlier blocks have earlier timestamps, so they do not
            # affect this block's epochs.
            summary = window_summary([*layout.epoch, BLOCK_COLUMN], *epoch_aggregates())
            rows = sample.shuffle(rows, time_blocks).withColumn(SUMMARY_COLUMN, summary)
            with_epoch_features = rows.withColumns(epoch_comparison_features()).drop(
                SUMMARY_COLUMN
            )
            return with_epoch_features.withColumns(direct).withColumns(dependent)

        history = cleaning.clean(time_blocks.around_cuts(observations))
        return blocks.look_back(
            readings, lookback_rows, add_all_features, history, cut_like=time_blocks
        )

    def add_track_features(rows: DataFrame) -> DataFrame:
        # Shuffle first; otherwise Spark computes non-window features early and shuffles them too.
        return sample.gather(rows, blocks).withColumns(direct).withColumns(dependent)

    with_epoch_features = (
        _add_epoch_features(readings, sample, layout) if constellation else readings
    )
    return blocks.look_back(
        with_epoch_features, lookback_rows, add_track_features, history=readings
    )


def phase_jump_flag(limit: Column | float | None) -> Column:
    """Return 1 where the absolute phase change exceeds the limit, including infinite changes."""
    return exceeds(col("phase_delta_abs"), limit)


def finalize_features(
    derived: DataFrame,
    phase_limit: Column | float | None,
    exclude_cols: Sequence[str] = (),
) -> DataFrame:
    """Flag phase jumps, then fill undefined numbers with 0 except in ``exclude_cols``."""
    # The lambda keeps this projection out of whole-stage code generation, which would produce one
    # method too long for the JVM to compile and double the cost of the whole feature table.
    flag = transform(
        array("phase_delta_abs"), lambda delta: exceeds(delta, phase_limit)
    )[0]
    return derived.select(
        *cleaning.zero_fill_exprs(derived, exclude_cols), flag.alias(PHASE_FLAG)
    )


def select_phase_changes(derived: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select the keys and ``phase_delta_abs``, dropping null and NaN but keeping infinities."""
    return derived.select(*keys, "phase_delta_abs").dropna(subset="phase_delta_abs")


def compute_phase_limits(derived: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the count (``n_values``) and exact p99 (``phase_limit``) of phase changes per group.

    The input is scanned more than once, so pass a materialized DataFrame.
    """
    return aggregate_with_quantiles(
        select_phase_changes(derived, keys),
        keys,
        {"phase_limit": Quantile("phase_delta_abs", PHASE_LIMIT_QUANTILE)},
        count("*").alias("n_values"),
    )


def fit_phase_limit(observations: DataFrame) -> float | None:
    """Return the phase-jump limit of a training set, or None if no track has two readings."""
    phase_features = derive(observations, [phase_continuity], constellation=False)
    return (
        compute_phase_limits(checkpoint(select_phase_changes(phase_features)))
        .first()
        .phase_limit
    )


def fit_features(
    observations: DataFrame, store: bool = False
) -> tuple[DataFrame, float | None]:
    """Return a training set's finalized features and the phase limit to apply to other datasets.

    With ``store``, features are derived only once and staged, for callers that read them often.
    """
    derived = derive(observations)
    if store:
        derived = stage(derived, "features")
        phase_limit = compute_phase_limits(derived).first().phase_limit
    else:
        phase_limit = fit_phase_limit(observations)
    return finalize_features(derived, phase_limit), phase_limit


def build_input_vector(
    features: DataFrame, feature_cols: Sequence[str], phase_limit: float | None = None
) -> Column:
    """Assemble the feature columns into one array of finite doubles.

    If ``features`` has not been finalized, phase jumps are flagged against ``phase_limit``.
    """
    computed_cols = (
        {}
        if PHASE_FLAG in features.columns
        else {PHASE_FLAG: phase_jump_flag(phase_limit)}
    )
    required_cols = [name for name in feature_cols if name not in computed_cols]
    cleaning.require_columns(features, required_cols, "model inputs")
    vector = double_array(computed_cols.get(name, name) for name in feature_cols)
    return transform(vector, lambda value: when(is_finite(value), value).otherwise(0.0))


def epoch_aggregates() -> tuple[dict[str, Quantile], dict[str, Column]]:
    """Return the medians and other aggregates that an epoch's readings are compared with."""
    medians = {
        f"{prefix}_median": Quantile(name) for prefix, name in EPOCH_SIGNALS.items()
    }
    stddevs = {
        f"{prefix}_std": stddev_samp(name) for prefix, name in EPOCH_SIGNALS.items()
    }
    return medians, stddevs | {"size": count("prn")}


def epoch_comparison_features() -> dict[str, Column]:
    """Compare signal strength and Doppler with the epoch statistics in ``SUMMARY_COLUMN``."""
    features = {}
    for prefix, name in EPOCH_SIGNALS.items():
        features |= _z_score_columns(
            f"{prefix}_vs_constellation",
            f"{prefix}_constellation_zscore",
            name,
            f"{SUMMARY_COLUMN}.{prefix}_median",
            f"{SUMMARY_COLUMN}.{prefix}_std",
        )
    return features | {"epoch_n_satellites": col(f"{SUMMARY_COLUMN}.size")}


def _add_epoch_features(
    readings: DataFrame, sample: KeySample, layout: WindowLayout
) -> DataFrame:
    readings = with_group_summary(
        readings, layout.epoch, *epoch_aggregates(), layout.position, sample
    )
    return readings.withColumns(epoch_comparison_features()).drop(SUMMARY_COLUMN)


def _difference_columns(
    output_col: str, observed_col: str, expected_col: str
) -> dict[str, Column]:
    difference = col(observed_col) - col(expected_col)
    return {output_col: difference, f"{output_col}_abs": F.abs(difference)}


def _z_score_columns(
    deviation_col: str, z_score_col: str, value_col: str, center_col: str, std_col: str
) -> dict[str, Column]:
    deviation = col(value_col) - col(center_col)
    return {
        deviation_col: deviation,
        z_score_col: smoothed_ratio(deviation, col(std_col)),
    }
