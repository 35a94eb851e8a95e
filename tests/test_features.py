"""Tests feature values against hand-computed cases and checks their physical plans."""

import re
from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import lit

from skyproof.columns import FEATURES, MEASUREMENTS, MODEL_INPUTS
from skyproof.operators import blocks, features
from skyproof.plans.features import jobs
from skyproof.sources.tables import read_table
from tests.support import (
    assert_same_table,
    blocks_of,
    make_input_df,
    make_observation,
    get_physical_plan,
    collect_sorted_rows,
    sample_dir,
)


def compute_final_features(spark, rows):
    features_df, phase_limit = features.fit_features(
        make_input_df(spark, "train_obs", rows)
    )
    return features_df.orderBy("row_id").toArrow().to_pydict(), phase_limit


def test_features_for_track_with_duplicate_timestamp_and_phase_jump(spark):
    columns = (
        "prn",
        "rx_time",
        "pseudorange_m",
        "carrier_doppler_hz",
        "carrier_phase",
        "cn0",
    )
    readings = [
        (1, 0, 1000, 100, 0, 40),
        (1, 1, 1020, 100, 10, 42),
        (1, 2, 1040, 100, 20, 44),
        (1, 2, 1050, 100, 30, 46),
        (1, 4, 1090, 100, 130, 48),
        (1, 5, 1110, 100, 140, 50),
        (2, 0, 5000, -100, 0, 44),
    ]
    rows = [
        make_observation(row_id, **dict(zip(columns, values)))
        for row_id, values in enumerate(readings)
    ]
    table, phase_limit = compute_final_features(spark, reversed(rows))
    expected = {
        "pseudorange_rate": [0, 20, 20, 0, 20, 20, 0],
        "doppler_pseudorange_residual": [0, 0.97, 0.97, 0, 0.97, 0.97, 0],
        "phase_delta": [0, 10, 10, 10, 100, 10, 0],
        "phase_acceleration": [0, 0, 0, 0, 90, -90, 0],
        "phase_jump_flag": [0, 0, 0, 0, 1, 0, 0],
        "cn0_rolling_mean": [40, 41, 42, 43, 44, 46, 44],
        "cn0_rolling_std": [0, 1.414214, 2, 2.581989, 3.162278, 3.162278, 0],
        "lag2_cn0_deviation": [0, 0, 0, 1, 2, 3, 0],
        "cn0_constellation_zscore": [-0.707107, 0, -0.707107, 0.707107, 0, 0, 0.707107],
        "epoch_n_satellites": [2, 1, 2, 2, 1, 1, 2],
    }
    assert phase_limit == pytest.approx(96.4)
    for name, values in expected.items():
        assert table[name] == pytest.approx(values, abs=1e-6), name


def test_ratio_is_large_for_zero_divisor_and_zero_when_divisor_cancels_epsilon(spark):
    table, _ = compute_final_features(
        spark, [make_observation(1, ec=2, pc=0), make_observation(2, ec=2, pc=-1e-9)]
    )
    assert table["correlator_asymmetry"] == pytest.approx([1e9, 0])


def test_infinity_counts_toward_window_size_but_is_excluded_from_mean(spark):
    cn0_values = [40, "inf", 44, 44, 44, 44]
    table, _ = compute_final_features(
        spark, [make_observation(i, cn0=cn0) for i, cn0 in enumerate(cn0_values)]
    )
    assert table["cn0_rolling_mean"] == pytest.approx([40, 40, 42, 128 / 3, 43, 44])
    assert table["cn0"][1] == table["lag1_cn0"][2] == 0


def test_null_prn_rows_are_excluded_from_tracks_and_satellite_counts(spark):
    table, phase_limit = compute_final_features(
        spark, [make_observation(i, prn=None, cn0=40 + i) for i in (0, 2)]
    )
    assert phase_limit is None
    assert (
        table["cn0_rolling_mean"]
        == table["lag1_cn0"]
        == table["epoch_n_satellites"]
        == [0, 0]
    )
    assert table["cn0_vs_constellation"] == [-1, 1]


def test_phase_jump_is_flagged_for_infinite_delta_but_not_nan(spark):
    rows = [
        make_observation(i, carrier_phase=phase)
        for i, phase in enumerate([0, "inf", "inf"])
    ]
    features_df = features.finalize_features(
        features.derive(make_input_df(spark, "test_obs", rows)), 5.0
    )
    flags = (
        features_df.orderBy("row_id")
        .select("phase_jump_flag", "phase_delta_abs")
        .collect()
    )
    assert flags == [(0, 0), (1, 0), (0, 0)]


def test_test_set_uses_training_phase_limit_without_history_or_labels(spark):
    train = [make_observation(i, carrier_phase=10 * i, spoofed=1) for i in range(3)]
    test = [make_observation(i, carrier_phase=11 * i, spoofed=1) for i in (3, 4)]
    tables = jobs.feature_tables(
        *(make_input_df(spark, "train_obs", rows) for rows in (train, test))
    )
    assert tables.phase_limit == 10
    assert "spoofed" not in tables.test.columns
    jumps = (
        tables.test.orderBy("row_id").select("phase_delta", "phase_jump_flag").collect()
    )
    assert jumps == [(0, 0), (11, 1)]


def test_feature_tables_are_written_once_with_zstd_compression(spark, tmp_path):
    observations = make_input_df(
        spark, "train_obs", [make_observation(i, carrier_phase=i) for i in range(3)]
    )
    tables = jobs.feature_tables(observations, observations)
    assert not tables.train.inputFiles()
    tables.save(str(tmp_path / "tables"))
    assert {file.suffixes[-2] for file in tmp_path.glob("tables/*/*.parquet")} == {
        ".zstd"
    }


def test_long_windows_include_history_across_block_boundaries(spark):
    rows = [make_observation(i, cn0=i) for i in range(200)]
    feature_groups = [partial(features.cn0_stability, rows=61)]
    with blocks_of(spark, 16):
        derived_df = features.derive(
            make_input_df(spark, "test_obs", rows), feature_groups, constellation=False
        )
    expected = [(i, (max(0, i - 60) + i) / 2) for i in range(200)]
    assert collect_sorted_rows(derived_df, "row_id", "cn0_rolling_mean") == expected


def test_feature_plan_has_two_shuffles_three_windows_and_no_python_udfs(spark):
    observations = read_table(spark, sample_dir("sf0.001"), "test_obs")
    features_df = features.finalize_features(features.derive(observations), 1.0)
    plan = get_physical_plan(features_df)
    assert (len(FEATURES), len(MODEL_INPUTS)) == (43, 53)
    assert set(MODEL_INPUTS) <= set(features_df.columns)
    assert (plan.count("Exchange "), plan.count("Window ")) == (2, 3)
    assert "Python" not in plan


@pytest.mark.parametrize("one_receiver", [False, True])
def test_large_table_is_shuffled_by_track_before_adding_feature_columns(
    spark, monkeypatch, one_receiver
):
    rows = [
        make_observation(i, receiver_id=i % 2, prn=i // 4, rx_time=i, ec=i)
        for i in range(80)
    ]
    observations = make_input_df(spark, "test_obs", rows)
    if one_receiver:
        observations = observations.withColumn("receiver_id", lit(0))
    with blocks_of(spark, 16):
        expected = collect_sorted_rows(features.derive(observations))
        monkeypatch.setattr(blocks, "LARGE_TABLE_BLOCKS", 1)
        derived_df = features.derive(observations)
    _, *shuffle_subplans = get_physical_plan(derived_df).split("Exchange ")
    assert len(shuffle_subplans) == 2 and "correlator_power" not in "".join(
        shuffle_subplans
    )
    assert collect_sorted_rows(derived_df) == expected


def make_skewed_readings(n_rows, n_timestamps):
    """Yield rows skewed toward one receiver, with rare or null PRNs and duplicate or non-finite timestamps."""
    rng = Random(3)
    for row_id in range(n_rows):
        yield make_observation(
            row_id,
            receiver_id=rng.choice([1, 1, 1, 1, 2, row_id // 9]),
            prn=rng.choices([1, 2, 3, None], [20, 10, 1, 2])[0],
            rx_time=rng.choice([*range(n_timestamps), "-0.0", "inf", "-inf", "broken"]),
            **{
                name: rng.uniform(30, 50)
                for name in ("cn0", "ec", "tow", "carrier_phase")
            },
        )


@pytest.mark.parametrize("n_clocks", [2, 300])
def test_shared_shuffle_produces_same_features(spark, monkeypatch, n_clocks):
    observations = make_input_df(spark, "test_obs", make_skewed_readings(900, n_clocks))
    expected = features.derive(observations).toArrow()
    monkeypatch.setattr(blocks, "SHARED_SHUFFLE_ROWS", 100)
    with blocks_of(spark, 32):
        assert_same_table(features.derive(observations).toArrow(), expected)


def test_large_table_uses_one_shuffle_for_epochs_and_tracks(spark):
    key_exprs = ("id AS row_id", "id % 500 AS receiver_id", "id % 7 AS prn")
    observations = spark.range(10**6).selectExpr(
        *key_exprs, *(f"double(id) {name}" for name in MEASUREMENTS)
    )
    _, *shuffle_subplans = get_physical_plan(features.derive(observations)).split(
        "Exchange "
    )
    assert len(shuffle_subplans) == 1 and "correlator_power" not in shuffle_subplans[0]


def test_codegen_methods_stay_below_jit_size_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    derived_df = features.derive(read_table(session, sample_dir("sf0.001"), "test_obs"))
    features.finalize_features(derived_df, 1.0).explain("codegen")
    derived_df.select(features.build_input_vector(derived_df, MODEL_INPUTS)).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_missing_model_input_raises_error_with_column_name(spark):
    derived_df = features.derive(make_input_df(spark, "test_obs", []))
    with pytest.raises(ValueError, match="Missing model inputs: elevation"):
        features.build_input_vector(derived_df, ["cn0", "elevation", "phase_jump_flag"])
