"""Test vectorized text processing against the tokenizers and plain string operations."""

import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from skyproof.llm import batches, tokens
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids, split_words

EDGE_CASE_CHARS = "  \n\n\t\r\x0b\x1c\x85   　aAst'.,=<1é̸́Σİ中🙂\x00\x7f"
TEXTS = st.lists(
    st.none() | st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=10), min_size=1
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def named_encoder(request):
    vocabulary = tokens.Vocabulary.load(request.param, end_id=7)
    assert vocabulary.splits_at_words
    return request.param, tokens.Encoder(vocabulary)


def encode_texts(encoder: tokens.Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=500)
@given(texts=TEXTS)
@example(texts=list(EDGE_CASE_TEXTS))
@example(texts=["ends in blank lines\n\n", "", "next"])
def test_cached_encoding_matches_reference_tokenizer(named_encoder, texts):
    name, encoder = named_encoder
    assert encode_texts(encoder, texts) == [
        reference_token_ids(name, text, 7) for text in texts
    ]


def test_encoding_is_correct_after_full_cache_resets(named_encoder, monkeypatch):
    name, encoder = named_encoder
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 2)
    for text in ("one two three four", "four three five", "one"):
        assert encode_texts(encoder, [text]) == [reference_token_ids(name, text, 7)]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    definition = json.loads(tokens.Vocabulary.load("byte_bpe_50k.json", 0).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    vocabulary = tokens.Vocabulary.load(
        "other.json", end_id=70_000, folder=str(tmp_path)
    )
    assert (vocabulary.splits_at_words, vocabulary.id_type) == (False, "<u4")
    texts = ["one,\ntwo", None]
    expected = [
        reference_token_ids(str(tmp_path / "other.json"), text, 70_000)
        for text in texts
    ]
    assert encode_texts(tokens.Encoder(vocabulary), texts) == expected


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = batches.split_words(*batches.to_utf8_buffer(pa.array(texts, pa.string())))
    actual = [words.hashes[start:end].tolist() for start, end in pairwise(words.bounds)]
    assert actual == [
        [xxh3_64_intdigest(w.encode().lower()) for w in split_words(t)] for t in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_slices_cover_each_text_once(texts):
    slices = batches.iter_slices(pa.array(texts, pa.string()), limit=16)
    assert [text for batch_slice in slices for text in texts[batch_slice]] == texts
