from collections import Counter

import pytest

import corpus_pipeline
from skyproof.sources.tables import create_inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_mixing import expected_targets
from tests.llm.test_near_duplicates import shingles
from tests.llm.test_packing import check_pieces
from tests.llm.test_quality import LABEL_SCHEMA, generate_low_quality_text
from tests.support import collect_sorted_rows

CLEAN_ROWS = [
    (n, generate_text(n, 100 + 3 * n), f"site{n % 4}" if n % 9 else None)
    for n in range(60)
]
DUPLICATE_ROWS = [
    (
        100 + n,
        replace_random_words(generate_text(n % 3, 100 + 3 * (n % 3)), n, n % 2),
        "site0",
    )
    for n in range(9)
]
LOW_QUALITY_ROWS = [(200 + n, generate_low_quality_text(n), "site1") for n in range(20)]
EDGE_CASE_ROWS = [
    *((300 + n, text, "site2") for n, text in enumerate(EDGE_CASE_TEXTS)),
    CLEAN_ROWS[5],
]


def write_input_tables(spark, data_dir, rows: list, labels: list) -> str:
    with_clashing_columns(documents(spark, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_inline_table(spark, labels, LABEL_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    rows = [
        *CLEAN_ROWS,
        *DUPLICATE_ROWS,
        *LOW_QUALITY_ROWS,
        *EDGE_CASE_ROWS,
        (None, generate_text(99, 80), "site3"),
    ]
    labels = [(row[0], 1) for row in CLEAN_ROWS[::2]] + [
        (row[0], 0) for row in LOW_QUALITY_ROWS[::2]
    ]
    data_dir = write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels
    )
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    return data_dir


def test_each_stage_processes_previous_stage_output(spark, finished):
    *stage_dfs, pieces = (
        spark.read.parquet(f"{finished}/out/{n}") for n, _ in corpus_pipeline.STAGES
    )
    input_dtypes = spark.read.parquet(f"{finished}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    accepted, deduplicated, mixed = (
        collect_sorted_rows(df, "doc_id", "text", "source") for df in stage_dfs
    )

    assert set(accepted) >= {*CLEAN_ROWS, *DUPLICATE_ROWS} and not set(accepted) & set(
        LOW_QUALITY_ROWS
    )

    shingle_sets = {
        doc_id: shingles(text) for doc_id, text, _ in accepted if doc_id is not None
    }
    assert [row[0] for row in deduplicated] == [
        None,
        *sorted(set(brute_force_components(shingle_sets, "0.8").values())),
    ]
    assert not set(deduplicated) & set(DUPLICATE_ROWS)

    word_counts = Counter()
    for _, text, source in mixed:
        word_counts[source] += len(split_words(text))
    assert word_counts == pytest.approx(expected_targets(deduplicated), abs=0.5)
    assert all(
        n_chars == len(text)
        for text, n_chars in collect_sorted_rows(stage_dfs[-1], "text", "n_chars")
    )

    check_pieces(pieces.collect(), [row[:2] for row in mixed], 2048)


def test_rerun_reuses_completed_stages(spark, finished, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, finished, f"{finished}/out").count() > 0


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [])).count()
        == 0
    )
