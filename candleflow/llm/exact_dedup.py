"""Exact deduplication in two passes.

The first pass builds a Bloom filter of the text hashes that may occur more than once. The second
shuffles only the rows that match the filter and compares them by SHA-256; all other rows are
guaranteed unique and skip the shuffle. An undersized filter increases shuffle volume but never
changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from candleflow.llm.rows import pack_rows, null_safe_key, unpack_rows, text_or_empty
from candleflow.operators.skew import join_lookup
from candleflow.runtime import scratch_table

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the binary SHA-256 of the text after collapsing each whitespace run to one space."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
        )
    )


def find_duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are equal after whitespace normalisation; null and empty texts
    form one group. Exactly one row per group is kept: the one with the smallest id, with nulls
    ordered last and ties broken arbitrarily.
    """
    digests = scratch_table(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row_no"),
            text_digest().alias("digest"),
        ),
        "digests",
    )
    unique, candidates = _split_duplicate_candidates(digests, max_filter_bytes)

    sort_key = F.struct(null_safe_key("doc_id").alias("id"), "row_no")
    groups = candidates.groupBy("digest").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    grouped = join_lookup(candidates, groups, ["digest"], spread_by=["row_no"])
    singletons = unique.withColumns(
        {"keeper": sort_key, "group_size": F.lit(1).cast("bigint")}
    )
    return singletons.unionByName(grouped).select(
        "doc_id",
        F.col("keeper.id.value").alias("keep_id"),
        "group_size",
        (F.col("keeper.row_no") == F.col("row_no")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` keeps, with all their columns.

    ``docs`` is scanned three times: to build the Bloom filter, for the unique rows and for the
    duplicate candidates. In exchange, rows known to be unique are never shuffled or written.
    """
    packed = pack_rows(docs, digest=text_digest(), place=null_safe_key("doc_id"))
    unique, candidates = _split_duplicate_candidates(packed, max_filter_bytes)
    deduplicated = candidates.groupBy("digest").agg(
        F.min_by("row", "place").alias("row")
    )
    return unpack_rows(unique.select("row").unionByName(deduplicated.select("row")))


def _split_duplicate_candidates(
    df: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by ``digest`` into guaranteed unique rows and duplicate candidates."""
    key = F.xxhash64("digest")
    bloom_filter = build_duplicate_filter(df.select(key), max_filter_bytes)
    return df.filter(~bloom_filter.might_contain(key)), df.filter(
        bloom_filter.might_contain(key)
    )
