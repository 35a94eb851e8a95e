"""Small test corpora and brute-force reference implementations of the operators."""

import os
import random
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from fractions import Fraction
from functools import cache
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from skyproof.operators.joins import LOOKUP_BROADCAST_ROWS_KEY
from skyproof.sources.tables import create_inline_table
from tests.support import get_physical_plan

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Synthetic texts that cover edge cases in splitting, encoding and size calculation.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  It's  naïve, isn't it?\n\n\nΣΊΣΥΦΟΣ é 中文 🙂 \x00 12,345.6 ",
    "before <|endoftext|> after",
    "x" * 20_000,
    " ".join(f"word{i % 977}" for i in range(40_000)),
)

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id a b row key size bytes digest group bucket salt salts slot lane pool items first count "
    "start length offset ids label features score predicted shard payload fingerprint weight"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with function words and punctuation."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "a", "is", "of", "and", "to"])
        stem = "".join(
            rng.choices(["ka", "ro", "min", "te", "lu", "sha", "ven", "ot"], k=4)
        )
        return stem + rng.choices(["", ",", "."], [10, 1, 1])[0]

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (
            doc_id,
            text,
            "en",
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return create_inline_table(spark, records, DOCUMENT_SCHEMA).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys([*extra_columns, "odd.name"], lit("theirs")))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(sets: Mapping[int, set], threshold: str) -> dict[int, int]:
    """Map each id to the smallest id in its component, using all-pairs Jaccard similarity."""
    components = {set_id: {set_id} for set_id in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {set_id: min(component) for set_id, component in components.items()}


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    """Encode the full text directly with the tokenizer and append ``end_id``."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def run_sql(statement: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(connection.sql(statement))


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable lookup broadcasts so that small lookups use the same salted joins as large ones."""
    spark.conf.set(LOOKUP_BROADCAST_ROWS_KEY, "-1")
    try:
        yield
    finally:
        spark.conf.unset(LOOKUP_BROADCAST_ROWS_KEY)
