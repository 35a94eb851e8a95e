"""An interpretable document quality classifier based on an additive model of lookup tables."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from skyproof.llm import additive
from skyproof.llm.additive import AdditiveModel, BoostingSettings
from skyproof.llm.batches import (
    distinct,
    ngram_hashes,
    iter_slices,
    split_words,
    to_utf8_buffer,
)
from skyproof.sources.storage import checkpoint

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "space": b" \t",
    "line_break": b"\n",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+<=>@^_`~\\/",
    "bar_or_bracket": b"|[]{}",
}
_BYTE_CLASS_MATRIX = np.array(
    [[b in class_bytes for class_bytes in _BYTE_CLASSES.values()] for b in range(256)],
    int,
)

FEATURES = (
    *(f"{class_name}_share" for class_name in _BYTE_CLASSES),
    "byte_entropy",
    "log_words",
    "log_mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts from 0 to 1 using ``FEATURES`` and accepts those at or above ``threshold``."""

    model: AdditiveModel
    threshold: float = 0.3

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``score`` and ``predicted`` (1 if accepted) columns.

        Reads only ``text``, untruncated, in a single pass with no shuffle. Null is scored as an
        empty string, and identical texts get the same score.
        """
        scored = docs.withColumn("score", self._scorer()("text"))
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to the documents the classifier accepts, preserving the input schema."""
        return docs.filter(self._scorer()("text") >= self.threshold)

    def explain(self, text: str | None) -> dict[tuple[str, ...], float]:
        """Return the log-odds contribution of each feature or feature pair for ``text``."""
        features = extract_text_features(pa.array([text], pa.string()))
        return {
            tuple(FEATURES[i] for i in term.features): term.table.item(
                *term.cells(features)
            )
            for term in self.model.terms
        }

    def _scorer(self):
        @arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.probabilities(extract_text_features(texts)))

        return score_quality


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    max_examples: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> QualityClassifier:
    """Train a classifier on ``labels`` (``doc_id``, ``quality``) using only document ``text``.

    At most ``max_examples`` labelled documents are sampled by id hash. Features are computed on the
    executors and collected to the driver; the text itself is never collected or shuffled.

    Labels other than 0 and 1, or with no matching document, are ignored. Labels are averaged per
    id, and documents that share an id count once. With no training examples, every text scores 0.5.
    """
    valid_labels = checkpoint(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    # Pre-filter by hash with a safety margin, so only slightly more than the sample is sorted.
    id_hash = xxhash64("doc_id")
    oversample_size = 1.1 * max_examples + 500
    candidates = valid_labels.filter(
        (id_hash / 2.0**64 + 0.5) * valid_labels.count() <= oversample_size
    )
    sampled_labels = candidates.orderBy(id_hash).limit(max_examples)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return QualityClassifier(
        additive.fit(features, examples["label"].to_numpy(), settings), threshold
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of language-independent ``FEATURES`` per text; all zeros for empty text."""
    features = np.zeros((len(texts), len(FEATURES)))
    for row_slice in iter_slices(texts):
        data, offsets = to_utf8_buffer(texts[row_slice])
        words = split_words(data, offsets)
        text_bytes = [data[start:end] for start, end in pairwise(offsets)]
        spans = [slice(start, end) for start, end in pairwise(words.bounds)]
        features[row_slice] = np.column_stack(
            [
                _byte_features(
                    np.array([np.bincount(text, minlength=256) for text in text_bytes])
                ),
                [
                    _word_features(words.hashes[span], words.lengths[span])
                    for span in spans
                ],
                [_repeated_line_share(text.tobytes()) for text in text_bytes],
            ]
        )
    return features


def _byte_features(counts: np.ndarray) -> np.ndarray:
    total_bytes = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    entropy = (counts / total_bytes * np.log2(total_bytes / np.maximum(counts, 1))).sum(
        axis=1
    )
    return np.column_stack([counts @ _BYTE_CLASS_MATRIX / total_bytes, entropy])


def _word_features(word_hashes: np.ndarray, lengths: np.ndarray) -> list[float]:
    total_words = max(len(word_hashes), 1)
    counts = np.unique(word_hashes, return_counts=True)[1]
    trigrams = ngram_hashes(word_hashes, 3)
    return [
        np.log1p(len(word_hashes)),
        np.log1p(lengths.sum() / total_words),
        np.count_nonzero(lengths <= 3) / total_words,
        len(counts) / total_words,
        counts.max(initial=0) / total_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / total_words,
        (len(trigrams) - len(distinct(trigrams))) / total_words,
    ]


def _repeated_line_share(text: bytes) -> float:
    lines = text.splitlines()
    return (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1)
