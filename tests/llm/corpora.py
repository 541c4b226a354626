"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ren sta tu vor zel qui bé ñu ßa pel dro fi gan".split()
# Column names that the operators use internally, added to inputs to test for collisions.
CONFLICTING_COLUMNS = (
    "row id key size count digest node root place score predicted term terms label labels copies "
    "rank bin salt host shard spans token_ids fingerprint quality toxic text_key version a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, a few of them frequent and most of them rare."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        return word + rng.choices(("", ",", "."), (20, 1, 2))[0]

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with words unique to the seed and position."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add the conflicting columns."""
    rows = [(*row, "web")[:3] for row in rows]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    return with_conflicting_columns(df.coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return null, empty, blank, very long and duplicate texts, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\n ",
        "x" * 300_000,
        generate_text(901, 60_000),
        "😀 \x00 İ",
        "twice over",
        None,
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[6], (None, generate_text(902, 30))]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    return {row[key]: row for row in df.collect()}
