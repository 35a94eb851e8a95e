"""Tables that are kept current: replaying, resuming, and touching no more than needed.

The captures and their corrupt lines are made up for the tests.
"""

from datetime import date

import pytest

from skyproof.columns import FEATURES
from skyproof.incremental.features import SLOT_S, FeatureTable
from skyproof.incremental.uploads import CurrentCaptures, UploadArchive
from skyproof.operators import features
from skyproof.plans.alarms.jobs import upsert_verdicts
from skyproof.plans.definitions import definition
from skyproof.plans.features.jobs import incremental_feature_update
from skyproof.plans.uploads.jobs import upsert_log_files
from skyproof.sources import captures
from tests.support import (
    MIDNIGHT,
    assert_same_table,
    make_input_df,
    to_utc_datetime,
    make_observation,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

HEADER = ",".join(["time", *captures.REQUIRED_HEADERS])


def line(step):
    return ",".join([str(step), *"1" * len(captures.REQUIRED_HEADERS)])


def make_upload(file_id, *lines, name="a.csv", header=HEADER):
    return {
        "file_id": file_id,
        "receiver_id": 1,
        "file_name": name,
        "uploaded_at": to_utc_datetime(MIDNIGHT + file_id),
        "csv_text": "\n".join([header, *lines]),
    }


def assert_matches_full_recompute(spark, table, observations):
    at_once = features.finalize_features(
        features.derive(make_input_df(spark, "test_obs", observations)), 1.0
    )
    columns = ["row_id", *FEATURES]
    assert_same_table(
        table.read().select(columns).toArrow(), at_once.select(columns).toArrow()
    )


def read_batch_features(spark, folder, batch):
    return spark.read.parquet(str(folder / f"{batch:09d}" / "features"))


def test_lines_keep_their_numbers_when_a_file_is_cut_into_chunks(spark):
    files = [make_upload(n, *map(line, range(1, n + 1))) for n in (0, 3, 4, 7, 7)]
    chunks = captures.split_uploads(
        make_input_df(spark, "log_files", files), chunk_lines=3
    )
    numbered = collect_sorted_rows(
        captures.readings(chunks), "file_id", "line_no", "time_step"
    )
    assert numbered == [
        (n, number, number) for n in (3, 4, 7) for number in range(1, n + 1)
    ]
    assert collect_sorted_rows(captures.build_file_report(chunks), "n_lines") == [
        (0,),
        (3,),
        (4,),
        (7,),
    ]


def test_ingesting_again_adds_only_new_files_and_explains_what_is_left_out(
    spark, tmp_path
):
    files = [
        make_upload(1, line(5), line(6) + ",1", line(7)[:-1]),
        make_upload(2, line(8), header=HEADER.replace("PRN", "prn")),
        make_upload(3, header=""),
    ]
    for delivered in (files, files, [*files, make_upload(4, line(9))]):
        archive = UploadArchive(spark, str(tmp_path))
        archive.ingest(make_input_df(spark, "log_files", delivered))
    assert collect_sorted_rows(archive.readings(), "file_id", "time_step") == [
        (1, 5),
        (4, 9),
    ]
    assert collect_sorted_rows(
        archive.quarantine(), "file_id", "line_no", "reason"
    ) == [
        (1, 2, "more cells than the header"),
        (1, 3, "corrupt measurement"),
        (2, None, "missing columns PRN"),
        (3, None, "empty file"),
    ]


@pytest.mark.parametrize("batches", [[[1], [2, 3]], [[3], [1, 2, 3]]])
def test_the_latest_upload_replaces_the_others_in_any_order(spark, tmp_path, batches):
    files = {
        1: make_upload(1, line(1), line(2)),
        2: make_upload(2, line(3), name="b"),
        3: make_upload(3, line(4)),
    }
    for day, ids in [*enumerate(batches, 1), (1, batches[0])]:
        table = CurrentCaptures(spark, str(tmp_path))
        table.merge(
            date(2025, 1, day), make_input_df(spark, "log_files", map(files.get, ids))
        )
    assert collect_sorted_rows(table.readings(), "file_id", "time_step") == [
        (2, 3),
        (3, 4),
    ]
    assert collect_sorted_rows(table.summary(), "file_id", "n_uploads") == [
        (2, 1),
        (3, 2),
    ]


def test_a_verdict_run_resumes_with_the_days_it_has_not_seen(spark, tmp_path):
    scores = [
        {
            "receiver_id": 1,
            "time_step": 5,
            "proba": proba,
            "received_at": to_utc_datetime(MIDNIGHT + delay),
        }
        for proba, delay in ((0.2, -1), (0.9, 0))
    ]
    for known in (scores[:1], scores, scores):
        data_dir = write_tables(tmp_path, score_archive=known)
        table = upsert_verdicts(spark, data_dir, str(tmp_path / "verdicts"))
    assert collect_sorted_rows(table) == [
        (1, 5, 2, 0.9, 1, 1, 0.2, 0, date(2025, 3, 6), date(2025, 3, 7))
    ]


def test_a_late_reading_corrects_later_slots_and_leaves_distant_ones_alone(
    spark, tmp_path
):
    def reading(row_id, clock):
        varying = {"tow": clock - row_id**2, "cn0": "inf" if row_id == 13 else row_id}
        return make_observation(row_id, rx_time=clock, **varying)

    # Four readings in each of ten slots, so that nine rows of history span three slots.
    prompt = [reading(row_id, (row_id + 0.5) * SLOT_S / 4) for row_id in range(40)]
    late = [reading(99, 5 * SLOT_S - 1)]
    table = FeatureTable(spark, str(tmp_path), 1.0)
    table.merge(date(2025, 1, 1), make_input_df(spark, "test_obs", prompt))
    table = FeatureTable(spark, str(tmp_path), 1.0)
    for _ in range(2):
        table.merge(date(2025, 1, 2), make_input_df(spark, "test_obs", late))

    assert_matches_full_recompute(spark, table, prompt + late)
    assert collect_sorted_rows(read_batch_features(spark, tmp_path, 1), "row_id") == [
        (n,) for n in (*range(20, 29), 99)
    ]


def test_a_batch_writes_no_more_rows_as_the_weeks_go_by(spark, tmp_path):
    def week(number):
        ids = range(1000 * number, 1000 * number + 100)
        busy = [
            make_observation(n, prn=1 + n % 2, rx_time=1 + n // 2, cn0=n % 7)
            for n in ids[:80]
        ]
        return busy + [
            make_observation(n, prn=0, rx_time=0, cn0=n % 3) for n in ids[80:]
        ]

    table = FeatureTable(spark, str(tmp_path), 1.0)
    weeks = list(map(week, range(3)))
    for number, rows in enumerate(weeks):
        table.merge(
            date(2025, 1, 1 + 7 * number), make_input_df(spark, "test_obs", rows)
        )
    assert [
        read_batch_features(spark, tmp_path, batch).count() for batch in range(3)
    ] == [100] * 3

    late = [make_observation(5000, prn=1, rx_time=3, cn0=50)]
    table.merge(date(2025, 2, 1), make_input_df(spark, "test_obs", late))
    table.compact()
    assert read_batch_features(spark, tmp_path, 4).count() == 301
    later = [make_observation(5001, prn=1, rx_time=2, cn0=60)]
    table.merge(date(2025, 2, 2), make_input_df(spark, "test_obs", later))
    assert_matches_full_recompute(spark, table, sum(weeks, late + later))


@pytest.mark.parametrize(
    "job", [upsert_verdicts, upsert_log_files, incremental_feature_update]
)
def test_half_a_day_and_then_the_whole_day_equal_a_fresh_run(spark, tmp_path, job):
    def data_folder(name, part):
        arrival = {"receiver_id": 1, "received_at": to_utc_datetime(MIDNIGHT)}
        scores = [
            {"score_id": n, "time_step": n // 3, "proba": n / 9} | arrival
            for n in range(9)
        ]
        files = [
            make_upload(n, *map(line, range(n)), name=f"{n // 2}.csv")
            for n in range(1, 8)
        ]
        readings = [
            make_observation(n, prn=1 + n % 3, rx_time=n // 3, cn0=n % 5)
            for n in range(60)
        ]
        (tmp_path / name).mkdir()
        tables = {"score_archive": scores, "log_files": files, "test_obs": readings}
        release = [{"bundle_id": 1, "phase_limit": 1.0}]
        parts = {table: rows[part] for table, rows in tables.items()}
        return write_tables(tmp_path / name, model_bundles=release, **parts)

    half = data_folder("half", slice(None, None, 2))
    whole = data_folder("whole", slice(None))
    for data_dir in (half, whole, whole, half):
        merged = job(spark, data_dir, str(tmp_path / "table"))
    assert_same_table(merged.toArrow(), run_sql(definition(job.__name__), whole))
    assert len(list(tmp_path.glob("table/**/manifest.json"))) == 2
