"""Tests for position fixes from orbits and pseudoranges, using a synthetic constellation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from skyproof.functions.geo import EARTH_RADIUS_M
from skyproof.operators import cleaning, geometry
from skyproof.operators.features import L1_WAVELENGTH_M
from skyproof.plans.inputs import training_readings
from skyproof.plans.signals.jobs import constellation_geometry_check
from skyproof.sources.tables import read_table, create_inline_table
from tests.awkward_data import write_awkward_tables, write_empty_tables
from tests.support import (
    make_input_df,
    make_observation,
    collect_sorted_rows,
    sample_dir,
)

RECEIVER_POSITION = np.array([EARTH_RADIUS_M, 0, 0])
SATELLITE_DIRECTIONS = np.array(
    [(1, 0, 0), (1, 2, 0), (1, -1, 2), (1, -2, -1), (2, 1, -3), (3, 2, 2)]
)
SATELLITE_POSITIONS = RECEIVER_POSITION + 2.1e7 * SATELLITE_DIRECTIONS / np.linalg.norm(
    SATELLITE_DIRECTIONS, axis=1, keepdims=True
)
VELOCITIES = 900.0 * np.roll(SATELLITE_DIRECTIONS, 1, axis=1)
ACCELERATIONS = -0.1 * SATELLITE_DIRECTIONS
ORBIT_STATE_COLUMNS = [f"{prefix}{axis}" for prefix in ("", "v", "a") for axis in "xyz"]


def epoch(
    rx_time,
    receiver=1,
    at=RECEIVER_POSITION,
    satellites=6,
    range_error=0.0,
    rate_error=0.0,
):
    """Build one epoch of observations with a 300 km clock bias; errors apply to satellite 1 only."""
    line_of_sight = (
        SATELLITE_POSITIONS + VELOCITIES * rx_time + ACCELERATIONS * rx_time**2 / 2 - at
    )
    ranges = np.linalg.norm(line_of_sight, axis=1)
    range_rates = ((VELOCITIES + ACCELERATIONS * rx_time) * line_of_sight).sum(
        axis=1
    ) / ranges
    return [
        make_observation(
            10 * rx_time + n,
            receiver_id=receiver,
            prn=n + 1,
            rx_time=rx_time,
            pseudorange_m=ranges[n] + 3e5 + range_error * (n == 0),
            carrier_doppler_hz=(range_rates[n] + 12 + rate_error * (n == 0))
            / L1_WAVELENGTH_M,
        )
        for n in range(satellites)
    ]


def test_check_epochs_assigns_status_for_each_fault_type(spark):
    states = np.hstack([SATELLITE_POSITIONS, VELOCITIES, ACCELERATIONS]).tolist()
    orbits = [
        {"state_id": n, "receiver_id": receiver, "prn": n, "ref_time": 0}
        | dict(zip(ORBIT_STATE_COLUMNS, state))
        for receiver in (1, 2)
        for n, state in enumerate(states, 1)
    ]
    rows = [
        *epoch(1),
        *epoch(2, range_error=90),
        *epoch(3, at=RECEIVER_POSITION + [0, 300, 400]),
        *epoch(4, rate_error=5),
        *epoch(5, satellites=4),
        *epoch(6, receiver=2),
        *epoch(60),
        *epoch(61),
    ]
    checked_df = geometry.check_epochs(
        cleaning.clean(make_input_df(spark, "test_obs", rows)),
        make_input_df(spark, "ephemerides", orbits),
        make_input_df(spark, "receivers", [{"receiver_id": 1, "lat": 0, "lon": 0}]),
    )
    rounded_df = checked_df.withColumns(
        {name: F.round(name, 2) for name in ("clock_bias_m", "offset_m")}
    )
    statuses = collect_sorted_rows(
        rounded_df, "rx_time", "status", "clock_bias_m", "offset_m"
    )
    assert statuses.pop(1)[:2] == (2, "range_misfit")
    assert statuses == [
        (1, "consistent", 3e5, 0),
        (3, "displaced", 3e5, 500),
        (4, "doppler_misfit", 3e5, 0),
        (5, "untested", None, None),
        (6, "unsurveyed", 3e5, None),
        (60, "consistent", 3e5, 0),
        (61, "untested", None, None),
    ]


def test_orbit_state_uses_last_revision_of_latest_complete_ephemeris(spark):
    entries = [(30, 1.0), (50, 2.0), (50, 3.0), (50, math.nan), (70, None), (200, 4.0)]
    orbits = [
        dict.fromkeys(ORBIT_STATE_COLUMNS, 0.0)
        | {"state_id": n, "receiver_id": 1, "prn": 1}
        | {"ref_time": ref_time, "x": x}
        for n, (ref_time, x) in enumerate(entries)
    ]
    expected = [
        (29.9, None),
        (30, 1),
        (49.9, 1),
        (50, 3),
        (110, 3),
        (110.1, None),
        (1e300, None),
    ]
    rows = [(1, 1, float(rx_time)) for rx_time, _ in expected]
    readings = create_inline_table(
        spark, rows, "receiver_id BIGINT, prn INT, rx_time DOUBLE"
    )
    joined_df = geometry.with_orbit_state(
        readings, make_input_df(spark, "ephemerides", orbits)
    )
    assert (
        collect_sorted_rows(joined_df.select("rx_time", col("orbit")[0].alias("x")))
        == expected
    )


def test_spoofed_epochs_have_much_higher_flag_rate_than_genuine_epochs(spark):
    data_dir = sample_dir("sf0.1")
    readings = training_readings(spark, data_dir)
    tables = (
        read_table(spark, data_dir, name) for name in ("ephemerides", "receivers")
    )
    labels = readings.groupBy("receiver_id", "rx_time").agg(
        F.max("spoofed").alias("spoofed")
    )
    is_flagged = (
        col("status").isin("range_misfit", "displaced", "doppler_misfit").cast("int")
    )
    checked_df = geometry.check_epochs(readings, *tables).join(
        labels, ["receiver_id", "rx_time"]
    )
    flag_rates = dict(checked_df.groupBy("spoofed").agg(avg(is_flagged)).collect())
    assert flag_rates[0] < 0.01 and flag_rates[1] > 10 * flag_rates[0]


@pytest.mark.parametrize("write_tables", [write_awkward_tables, write_empty_tables])
def test_edge_cases_produce_unique_epochs_with_finite_residuals_when_tested(
    spark, tmp_path, write_tables
):
    table = constellation_geometry_check(spark, write_tables(tmp_path)).toPandas()
    assert not table.duplicated(["receiver_id", "rx_time"]).any()
    assert set(table.status) == ({"untested", "range_misfit"} if len(table) else set())
    assert (np.isfinite(table.range_residual_m) == (table.status != "untested")).all()
