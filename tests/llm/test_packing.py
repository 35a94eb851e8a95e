import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyproof.llm import packing, queries
from skyproof.llm.tokens import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_token_ids,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, sample_dir

TOKENIZER = "word_bpe_49k.json"
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(seed, seed % 60) for seed in range(300))]
    ),
    *[(999, generate_text(1, 70))] * 3,
    (None, "a row without an id"),
]


def check_pieces(pieces: list, rows: list[tuple], capacity: int) -> float:
    """Assert that each token is packed exactly once with no gaps, and return the padding ratio."""
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(reference_token_ids(TOKENIZER, text, 1), "<u4")
        for start in range(0, len(ids), capacity):
            expected[
                doc_id, start, len(ids), ids[start : start + capacity].tobytes()
            ] += 1
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces)
        == expected
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, 4 * piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(piece.ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def pack_with_defaults(docs):
    return packing.pack_documents(
        docs, Vocabulary.load(TOKENIZER, 1), 200, pool_pieces=1000
    )


@pytest.fixture(scope="module")
def pieces(spark):
    return pack_with_defaults(with_clashing_columns(documents(spark, ROWS))).cache()


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 70))
def test_min_slack_packing_matches_brute_force(lengths, capacity):
    length_counts = Counter(lengths)
    selected = packing.find_min_slack_packing(
        sorted(length_counts), length_counts, capacity
    )
    subset_sums = {
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    }
    assert selected <= length_counts
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_packing_beats_first_fit_decreasing():
    bin_ids, _ = packing.place(np.array([3, 3, 2, 2, 2, 2] * 50), 7)
    assert bin_ids.max() + 1 == 100


def test_packs_each_token_once_with_low_padding(pieces):
    assert check_pieces(pieces.collect(), ROWS, 200) < 0.01


def test_packing_is_independent_of_partitioning(spark, pieces):
    assert collect_sorted_rows(
        pack_with_defaults(documents(spark, ROWS[::-1]).repartition(3))
    ) == collect_sorted_rows(pieces)


def test_assemble_sequences_concatenates_pieces_and_pads(pieces):
    expected = defaultdict(list)
    for piece in pieces.orderBy("offset").collect():
        expected[piece.sequence_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for sequence_id, ids, lengths in packing.assemble_sequences(
        pieces, 200, 258
    ).collect():
        content = expected.pop(sequence_id)
        padding = 0 if len(content).bit_count() == 1 else 200 - len(content)
        assert np.frombuffer(ids, "<u4").tolist() == content + [258] * padding
        assert sum(lengths) == len(content)
    assert not expected


def test_empty_table_produces_no_pieces(spark):
    assert pack_with_defaults(documents(spark, [])).count() == 0


def test_packed_pieces_query_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    pieces = queries.pack_training_pieces(docs).collect()
    assert (
        check_pieces(pieces, collect_sorted_rows(docs, "doc_id", "text"), 2048) < 0.01
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    assert collect_sorted_rows(queries.packed_pieces(spark, data_dir)) == sorted(
        row[:-1] for row in pieces
    )
