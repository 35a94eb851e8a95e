import shutil
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard

from skyproof.llm import queries, token_store
from skyproof.llm.tokens import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_token_ids,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, sample_dir

TOKENIZER = "byte_bpe_50k.json"
ROWS = [
    *((7 * n - 50, generate_text(n, 15)) for n in range(600)),
    *((10**15 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(1, "a repeated row")] * 2,
    (None, "a row without an id"),
]


def write(docs, store_dir) -> token_store.TokenStore:
    return token_store.write_token_store(
        docs, str(store_dir), Vocabulary.load(TOKENIZER, 2), 20
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("token store") / "store"
    write(with_clashing_columns(documents(spark, ROWS[::-1])), store_dir)
    return store_dir


def test_scan_returns_all_documents_in_id_order(spark, folder):
    store = token_store.open_token_store(spark, str(folder))
    assert len(store.manifest["shards"]) > 2
    actual_rows = store.scan(spark).orderBy("start").collect()
    start = 0
    expected_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    for row, (doc_id, text) in zip(actual_rows, expected_rows, strict=True):
        ids = reference_token_ids(TOKENIZER, text, 2)
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_fetch_looks_up_documents_by_id(spark, folder):
    store = token_store.open_token_store(spark, str(folder))
    for doc_id, text in ROWS[:-1]:
        assert store.fetch(doc_id).tolist() == reference_token_ids(TOKENIZER, text, 2)
    for missing_id in (-(1 << 63), -51, 2, 10**16):
        with pytest.raises(KeyError):
            store.fetch(missing_id)


def test_large_corpus_uses_more_shards_than_requested(spark, tmp_path):
    docs = documents(spark, ROWS[:600])
    vocabulary = Vocabulary.load(TOKENIZER, 2)
    store_dir = str(tmp_path / "store")
    store = token_store.write_token_store(
        docs, store_dir, vocabulary, shards=1, shard_bytes=10_000
    )
    doc_counts = [shard["documents"] for shard in store.manifest["shards"]]
    assert sum(doc_counts) == 600 and len(doc_counts) >= 8 and max(doc_counts) < 120


def test_dictionary_improves_compression_of_unseen_short_documents(folder):
    dictionary = zstandard.ZstdCompressionDict(
        (folder / "dictionary.zdict").read_bytes()
    )
    sizes = Counter()
    for seed in range(1000, 1100):
        ids = np.array(
            reference_token_ids(TOKENIZER, generate_text(seed, 15), 2), "<u2"
        )
        sizes["alone"] += len(zstandard.ZstdCompressor().compress(ids))
        sizes["shared"] += len(
            zstandard.ZstdCompressor(dict_data=dictionary).compress(ids)
        )
    assert sizes["shared"] < 0.75 * sizes["alone"]


def test_rejects_mismatched_dictionary_or_shard(spark, folder, tmp_path):
    store_copy = shutil.copytree(folder, tmp_path / "copy")
    # Simulate file corruption.
    shard = store_copy / "shard-000000.tokens"
    shard.write_bytes(token_store.MAGIC + bytes(32) + shard.read_bytes()[40:])
    with pytest.raises(ValueError, match="not written with"):
        token_store.open_token_store(spark, str(store_copy)).fetch(-50)
    (store_copy / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="not the one"):
        token_store.open_token_store(spark, str(store_copy))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too little to train on")]])
def test_stores_empty_and_single_row_tables(spark, tmp_path, rows):
    stored_df = write(documents(spark, rows), tmp_path / "store").scan(spark)
    assert collect_sorted_rows(stored_df, "n_tokens") == [
        (len(reference_token_ids(TOKENIZER, t, 2)),) for _, t in rows
    ]


def test_stored_tokens_query_on_sample_data(spark):
    data_dir = sample_dir("sf0.001")
    expected = []
    start = 0
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    for doc_id, text in collect_sorted_rows(docs, "doc_id", "text"):
        ids = np.array(reference_token_ids(TOKENIZER, text, 2), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.stored_tokens(spark, data_dir)) == expected
