"""Tests that streaming jobs match batch results after a restart or crash recovery.

The edge-case tables include rows at the lateness limit, late rows, and loggers with clocks ahead.
"""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from skyproof.functions.clock import MAX_DELAY_S, is_late
from skyproof.operators import cleaning, features, signals
from skyproof.operators.quality import ARRIVAL_ORDER
from skyproof.sources import store
from skyproof.sources.storage import children
from skyproof.sources.tables import read_table
from skyproof.streaming import alarms, readings
from skyproof.streaming.feed import create_heartbeat, filter_on_time, read_feed
from tests.awkward_data import write_awkward_tables
from tests.support import (
    MIDNIGHT,
    make_arrow_table,
    assert_same_table,
    to_utc_datetime,
    collect_sorted_rows,
)


class FeedWriter:
    """Writes numbered Parquet files to a streaming source directory."""

    def __init__(self, spark, folder: Path, table_name: str):
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self._table = table_name
        self._numbers = count()
        self.feed = read_feed(spark, str(folder), table_name)

    def deliver(self, rows):
        pq.write_table(rows, self._folder / f"{next(self._numbers)}.parquet")

    def beat(self, *heartbeat_args):
        self.deliver(
            create_heartbeat(self._spark, self._table, *heartbeat_args).toArrow()
        )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_awkward_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def punctual(spark, data_dir):
    return cleaning.clean(filter_on_time(read_table(spark, data_dir, "test_obs")))


@pytest.fixture
def run_in_two_halves(spark, data_dir, tmp_path):
    """Run a job on half of the readings, then restart it in the same directory on the rest."""

    def run(make_job, before_restart=lambda writer, folder: None):
        writer = FeedWriter(spark, tmp_path / "feed", "test_obs")
        folder = str(tmp_path / "job")
        rows = pq.read_table(f"{data_dir}/test_obs.parquet").sort_by("received_at")
        writer.deliver(rows[: len(rows) // 2])
        make_job(writer.feed, folder).catch_up()
        writer.deliver(rows[len(rows) // 2 :])
        writer.beat()
        before_restart(writer, folder)
        job = make_job(writer.feed, folder)
        job.catch_up()
        return job

    return run


def score(receiver_id, offset_s, proba, delay=1):
    step = MIDNIGHT + offset_s
    received_at = to_utc_datetime(step + delay)
    return {
        "receiver_id": receiver_id,
        "time_step": step,
        "proba": proba,
        "received_at": received_at,
    }


def test_ingest_deduplicates_by_first_arrival_and_reconciles_counts(
    spark, data_dir, run_in_two_halves
):
    job = run_in_two_halves(readings.IngestJob)
    raw_df = read_table(spark, data_dir, "test_obs")
    dedup_cols = [name for name in raw_df.columns if name not in ARRIVAL_ORDER]
    deduped_df = (
        filter_on_time(raw_df)
        .groupBy(*dedup_cols)
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("first"))
    )
    expected_df = cleaning.clean(deduped_df.select("first.*", *dedup_cols))
    assert_same_table(job.table("readings").toArrow(), expected_df.toArrow())

    totals = job.result().toPandas().filter(like="n_").sum()
    assert totals.sum() == raw_df.count() and totals.min() > 0
    assert (totals.n_late, totals.n_stored) == (
        raw_df.where(is_late()).count(),
        expected_df.count(),
    )
    assert totals.n_late + totals.n_corrupt == job.table("quarantine").count()


def test_epoch_statistics_match_batch_results(punctual, run_in_two_halves):
    job = run_in_two_halves(readings.EpochStatisticsJob)
    assert_same_table(
        job.result().toArrow(), signals.epoch_statistics(punctual).toArrow()
    )


def test_track_features_recover_from_crash_between_writes(punctual, run_in_two_halves):
    def simulate_crash(writer, folder):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(readings, "_last_rows", None)
            readings.TrackFeaturesJob(writer.feed, folder).catch_up()

    job = run_in_two_halves(readings.TrackFeaturesJob, before_restart=simulate_crash)
    features_df = features.derive(
        signals.filter_tracked_readings(punctual), layout=readings.BY_STEP
    )
    expected_df = cleaning.fill_non_finite(
        features_df.select("row_id", *readings.TRACK_FEATURES)
    )
    assert_same_table(job.result().toArrow(), expected_df.toArrow())


def test_alarm_confirmation_waits_for_witnesses_within_max_delay(
    spark, data_dir, tmp_path
):
    writer = FeedWriter(spark, tmp_path / "feed", "score_archive")

    def process_scores(*scores, heartbeat_offset_s):
        writer.deliver(make_arrow_table("score_archive", scores))
        writer.beat(MIDNIGHT + heartbeat_offset_s)
        receivers_df = read_table(spark, data_dir, "receivers")
        job = alarms.ConfirmedAlarmsJob(
            writer.feed, str(tmp_path / "job"), receivers_df
        )
        job.catch_up()
        rows = collect_sorted_rows(
            job.result(), "receiver_id", "time_step", "n_witnesses", "confidence"
        )
        return [
            (receiver_id, step - MIDNIGHT, *rest) for receiver_id, step, *rest in rows
        ]

    # Receivers 1 to 4 share a site, 5 is at another, and receiver 4's clock is skewed far ahead.
    first_batch = [score(1, 0, 0.6), score(1, 0, 0.8), score(1, 1, 0.7)]
    first_batch += [score(3, 0, 0.5), score(5, 0, 0.9)]
    first_batch += [score(3, 5, 0.9), score(4, 9000, 0.9, delay=-8990)]
    assert process_scores(*first_batch, heartbeat_offset_s=2 + MAX_DELAY_S) == []
    second_batch = [
        score(2, 2, 0.9, delay=MAX_DELAY_S + 0.9),
        score(4, 2, 0.9, delay=MAX_DELAY_S + 1),
    ]
    expected = [(1, 0, 1, 0.8), (1, 1, 1, 0.7), (2, 2, 1, 0.9)]
    assert (
        process_scores(*second_batch, heartbeat_offset_s=10 + MAX_DELAY_S) == expected
    )


def test_threat_feed_emits_and_updates_open_windows(spark, data_dir, tmp_path):
    writer = FeedWriter(spark, tmp_path / "feed", "score_archive")

    def process_scores(*scores):
        writer.deliver(make_arrow_table("score_archive", scores))
        receivers_df = read_table(spark, data_dir, "receivers")
        job = alarms.ThreatFeedJob(writer.feed, str(tmp_path / "job"), receivers_df)
        job.catch_up()
        return collect_sorted_rows(
            job.result().withColumn("window_start", col("window_start") - MIDNIGHT)
        )

    # Receivers 2 and 3 are in the same grid cell, and 6 has no valid position.
    assert process_scores(score(2, 0, 0.6), score(2, 299, 0.7), score(6, 299, 0.9)) == [
        (0, -5, -300, 2, 2, 1, 0.7),
        (0, -5, 0, 2, 2, 1, 0.7),
    ]
    assert process_scores(
        score(3, 300, 0.8), score(3, 300, 0.5), score(3, 1, 0.9, delay=700)
    ) == [
        (0, -5, -300, 2, 2, 1, 0.7),
        (0, -5, 0, 4, 3, 2, 0.8),
        (0, -5, 300, 2, 1, 1, 0.8),
    ]


def test_store_maintenance_cost_does_not_grow_with_batch_count(
    spark, data_dir, tmp_path, monkeypatch
):
    writer = FeedWriter(spark, tmp_path / "feed", "score_archive")
    listings = []
    for offset_s in range(8):
        writer.deliver(make_arrow_table("score_archive", [score(2, offset_s, 0.6)]))

    def children_spy(*args):
        listings.append(children(*args))
        return listings[-1]

    monkeypatch.setattr(store, "READABLE_STATES", 2)
    monkeypatch.setattr(store.storage, "children", children_spy)
    feed = read_feed(spark, str(tmp_path / "feed"), "score_archive", files_per_batch=1)
    job = alarms.ThreatFeedJob(
        feed, str(tmp_path / "job"), read_table(spark, data_dir, "receivers")
    )
    job.catch_up()
    assert collect_sorted_rows(job.result(), "n_rows") == [(8,), (8,)]
    # The directory is listed once; each batch then lists only the two day partitions it wrote.
    assert list(map(len, listings)) == [0, *[2] * 8]
    assert len(children(spark, str(tmp_path / "job" / "threats"))) == 2
