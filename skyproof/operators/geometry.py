"""Checks that an epoch's measurements match the satellite orbits and a single receiver position.

Spoofing only some satellites produces ranges that fit no position. Spoofing all of them to move
the fix contradicts the receiver's surveyed position. A replay that delays all satellites equally
only shifts the clock, and is handled by ``signals.detect_meaconing``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from skyproof.functions import geo
from skyproof.functions.numeric import all_finite
from skyproof.models.positioning import NUM_UNKNOWNS, solve_position_fix
from skyproof.operators.features import L1_WAVELENGTH_M
from skyproof.operators.joins import broadcast_if_small
from skyproof.operators.signals import EPOCH, TRACK, filter_tracked_readings
from skyproof.sources.storage import checkpoint

MAX_ORBIT_AGE_S = 60
# Larger values are clipped: they are equally invalid and could overflow when squared.
_MAX_ABS_MEASUREMENT = 1e12
_ORBIT_STATE_COLUMNS = [
    f"{prefix}{axis}" for prefix in ("", "v", "a") for axis in "xyz"
]


def check_epochs(
    readings: DataFrame,
    ephemerides: DataFrame,
    receivers: DataFrame,
    range_tolerance_m: float = 5.0,
    rate_tolerance_ms: float = 0.5,
) -> DataFrame:
    """Return the clock bias, residuals, offset and ``status`` of each epoch with a satellite.

    - 'untested': too few satellites have an orbit to compute a residual; the metrics are null.
    - 'range_misfit': no position and clock bias fit the ranges.
    - 'displaced': the fix is ``offset_m`` from the surveyed position, further than range errors
      within the tolerance could explain.
    - 'doppler_misfit': the Doppler shifts do not match a stationary receiver at the fix.
    - 'consistent' otherwise, or 'unsurveyed' if there is no surveyed position to compare with.
    """
    range_rate = col("carrier_doppler_hz") * L1_WAVELENGTH_M
    deduplicated = (
        filter_tracked_readings(
            readings, "rx_time", "pseudorange_m", "carrier_doppler_hz"
        )
        .groupBy(*EPOCH, "prn")
        .agg(min_by("pseudorange_m", "row_id"), min_by(range_rate, "row_id"))
        .toDF(*EPOCH, "prn", "range", "rate")
    )
    solver_input = concat("orbit", array("range", "rate"))
    # The collected list has one entry per satellite, so it is bounded by the constellation size.
    epochs = checkpoint(
        with_orbit_state(deduplicated, ephemerides)
        .groupBy(*EPOCH)
        .agg(
            count("*").alias("n_satellites"),
            count("orbit").alias("n_fitted"),
            sort_array(collect_list(transform(solver_input, _clip_measurement))).alias(
                "satellites"
            ),
        )
    )
    is_testable = col("n_fitted") > NUM_UNKNOWNS
    fitted = epochs.filter(is_testable).withColumn(
        "fix", solve_position_fix(col("satellites"))
    )
    valid_receivers = receivers.filter(geo.has_valid_position())
    surveyed_positions = valid_receivers.select(
        "receiver_id", geo.to_ecef().alias("at")
    )

    offset = sqrt(sum((col("fix")[axis] - col("at")[axis]) ** 2 for axis in "xyz"))
    status = (
        when(~is_testable, "untested")
        .when(col("fix.range_residual_m") > range_tolerance_m, "range_misfit")
        .when(offset > col("fix.dilution") * range_tolerance_m, "displaced")
        .when(col("fix.rate_residual_ms") > rate_tolerance_ms, "doppler_misfit")
        .when(offset.isNull(), "unsurveyed")
        .otherwise("consistent")
    )
    metric_cols = ("fix.clock_bias_m", "fix.range_residual_m", "fix.rate_residual_ms")
    return (
        fitted.unionByName(epochs.filter(~is_testable), allowMissingColumns=True)
        .join(broadcast_if_small(surveyed_positions), "receiver_id", "left")
        .withColumns({"offset_m": offset, "status": status})
        .select(*EPOCH, "n_satellites", "n_fitted", *metric_cols, "offset_m", "status")
    )


def with_orbit_state(readings: DataFrame, ephemerides: DataFrame) -> DataFrame:
    """Add ``orbit``: the satellite's position and velocity at ``rx_time``, or null if unknown.

    This is an as-of join to the last revision of the latest complete ephemeris entry that is at
    most a minute old. Entries are converted to validity intervals and bucketed by minute, so each
    reading is compared only with the entries in its own bucket.
    """
    orbit_states = (
        ephemerides.filter(all_finite(*_ORBIT_STATE_COLUMNS))
        .groupBy(*TRACK, "ref_time")
        .agg(*(max_by(name, "state_id").alias(name) for name in _ORBIT_STATE_COLUMNS))
        .withColumn(
            "minute",
            explode(array(_minute_bucket("ref_time"), _minute_bucket("ref_time") + 1)),
        )
        .select(
            struct(*TRACK, "minute").alias("key"), "ref_time", *_ORBIT_STATE_COLUMNS
        )
        .withColumn(
            "until",
            lead("ref_time").over(Window.partitionBy("key").orderBy("ref_time")),
        )
    )
    age = col("rx_time") - col("ref_time")
    valid_until = col("until")
    key_matches = struct(*TRACK, _minute_bucket("rx_time").alias("minute")) == col(
        "key"
    )
    is_valid = age.between(0, MAX_ORBIT_AGE_S) & (
        valid_until.isNull() | (col("rx_time") < valid_until)
    )
    velocity_deltas = {axis: col(f"a{axis}") * age for axis in "xyz"}
    orbit = array(
        *(
            col(axis) + (col(f"v{axis}") + dv / 2) * age
            for axis, dv in velocity_deltas.items()
        ),
        *(col(f"v{axis}") + dv for axis, dv in velocity_deltas.items()),
    )
    joined = readings.join(orbit_states, key_matches & is_valid, "left")
    return joined.select(*readings.columns, when(age.isNotNull(), orbit).alias("orbit"))


def _minute_bucket(time_col: str) -> Column:
    """Bucket times by minute, clipping values far outside the week to avoid overflow."""
    return floor(_clip_measurement(col(time_col)) / MAX_ORBIT_AGE_S)


def _clip_measurement(value: Column) -> Column:
    return greatest(least(value, lit(_MAX_ABS_MEASUREMENT)), lit(-_MAX_ABS_MEASUREMENT))
