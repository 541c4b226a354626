"""Shingle sets of a corpus, sorted in a global order and partitioned into fragments."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.batches import build_list_array, map_text_batches
from candleflow.llm.rows import text_or_empty
from candleflow.llm.words import (
    WHITESPACE_LOWERCASE_TABLE,
    TokenizedTexts,
    distinct_per_group,
)
from candleflow.operators.skew import join_lookup
from candleflow.runtime import checkpoint, scratch_table

# A shingle's global sort key (its "place") is its frequency tier followed by this many hash bits.
_HASH_BITS = 59
_LAST_TIER = 15
# Shingles in at most this many sets form the first tier, which has 2 ** _RARE_BITS fragments.
_MAX_RARE_SET_COUNT = 8
_RARE_BITS = 3
# The prefilter can use shorter shingle and text hashes: a collision only causes a false positive.
_SCREEN_BITS = 48
_KEY_BITS = 40
_SCREEN_MARGIN = 1.5
BITMAP_WORDS = 16


@dataclass(frozen=True)
class ShingledCorpus:
    """A corpus split into similarity join candidates and the rest. A *node* is a distinct shingle set.

    ``loners``: ``doc_id`` and ``size`` of the rows that can only match exact duplicates, and the
    text's ``digest``, which is null if it has no words.
    ``members``: ``doc_id``, ``size`` and ``node`` of all other rows.
    ``segments``: one row per ``node`` and ``fragment`` of the global order, with the set's ``size``,
    its sorted ``shingles`` in that fragment, and the number of shingles ``before`` them. Frequent
    shingles that occur in exactly the same sets, such as those of a shared sentence, are adjacent in
    the order and have the same value in ``kinds``, which is null for rare shingles.
    ``bitmaps``: for each ``node``, the parity of its shingle count in each of 1,024 hash buckets.
    """

    loners: DataFrame
    members: DataFrame
    segments: DataFrame
    bitmaps: DataFrame


def shingle_corpus(docs: DataFrame, n: int, threshold_pct: int) -> ShingledCorpus:
    """Prepare ``docs`` for a similarity join on ``n``-word shingles at ``threshold_pct`` percent."""
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    key = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - _KEY_BITS)
    docs = docs.select("doc_id", "text", key.alias("key"))
    text_hashes = scratch_table(docs.select("doc_id", "key", digest), "texts")
    prefiltered = scratch_table(
        _prefilter_documents(docs, text_hashes, n, threshold_pct), "screened"
    )
    is_candidate = F.col("size").isNull()
    pruned_docs = join_lookup(
        text_hashes, prefiltered.filter(~is_candidate), ["key"], spread_by=["doc_id"]
    )
    candidate_keys = prefiltered.filter(is_candidate).select("key")
    candidate_docs = join_lookup(
        docs, candidate_keys, ["key"], "left_semi", spread_by=["doc_id"]
    )
    doc_sets = scratch_table(
        _build_full_shingle_sets(candidate_docs, n).withColumn(
            "row_no", F.monotonically_increasing_id()
        ),
        "sets",
    )

    non_empty = doc_sets.filter(F.col("size") > 0)
    nodes = checkpoint(non_empty.groupBy("digest").agg(F.min("row_no").alias("node")))
    members = join_lookup(
        non_empty.select("doc_id", "size", "digest", "row_no"),
        nodes,
        ["digest"],
        spread_by=["row_no"],
    )
    node_sets = non_empty.withColumnRenamed("row_no", "node")
    node_sets = join_lookup(
        node_sets, nodes.select("node"), ["node"], "left_semi", spread_by=["node"]
    )
    empty_docs = doc_sets.filter(F.col("size") == 0).select("doc_id", "size")
    return ShingledCorpus(
        loners=pruned_docs.drop("key").unionByName(
            empty_docs, allowMissingColumns=True
        ),
        members=members.select("doc_id", "size", "node"),
        segments=scratch_table(_split_into_segments(node_sets), "segments"),
        bitmaps=node_sets.select("node", "bitmap"),
    )


def is_rare_shingle(place: Column) -> Column:
    """Return whether the shingle with sort key ``place`` is in the lowest frequency tier."""
    return F.shiftright(place, _HASH_BITS) == 0


def _compute_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    rows, hashes = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE).shingles(n)
    return distinct_per_group(
        rows, (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    )


def _prefilter_documents(
    docs: DataFrame, text_hashes: DataFrame, n: int, threshold_pct: int
) -> DataFrame:
    """Return each text's ``key``, with ``size`` set only if it has too many unique shingles to match.

    A match must contain ``threshold_pct`` percent of a document's shingles. A prefix of the hash
    range is enough to rule that out for most documents, so their other shingles are never shuffled.
    """
    hash_limit = int(
        min(1, _SCREEN_MARGIN * (100 - threshold_pct) / 100) * 2**_SCREEN_BITS
    )

    def extract_prefix_shingles(batch: pa.RecordBatch) -> dict:
        rows, shingles = _compute_shingle_sets(batch["text"], n)
        shingles >>= _HASH_BITS - _SCREEN_BITS
        in_prefix = shingles < hash_limit
        return {
            "key": batch["key"],
            "size": np.bincount(rows, minlength=len(batch)),
            "shingles": build_list_array(
                rows[in_prefix], shingles[in_prefix], len(batch)
            ),
        }

    schema = "key BIGINT, size BIGINT, shingles ARRAY<BIGINT>"
    # Carry each text's size in one extra row, keyed by a negative sentinel shingle unique to it.
    with_sentinel = F.array_append("shingles", F.bitwise_not("key"))
    pruned_keys = (
        map_text_batches(docs.select("key", "text"), extract_prefix_shingles, schema)
        .select("key", "size", F.explode(with_sentinel).alias("shingle"))
        .withColumn("size", F.when(F.col("shingle") < 0, F.col("size")).otherwise(0))
        .groupBy("shingle")
        .agg(
            F.min("key").alias("key"),
            F.max("key").alias("last_key"),
            F.max("size").alias("size"),
        )
        .filter(F.col("key") == F.col("last_key"))
        .groupBy("key")
        .agg(F.max("size").alias("size"), (F.count("*") - 1).alias("unshared"))
        .filter(100 * F.col("unshared") > (100 - threshold_pct) * F.col("size"))
    )
    # A key collision merges the counts of different texts, so those texts cannot be pruned.
    return (
        text_hashes.groupBy("key")
        .agg((F.min("digest") == F.max("digest")).alias("is_one_text"))
        .join(pruned_keys, "key", "left")
        .select("key", F.when(F.col("is_one_text"), F.col("size")).alias("size"))
    )


def _build_full_shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        rows, shingles = _compute_shingle_sets(batch["text"], n)
        sizes = np.bincount(rows, minlength=len(batch))
        bitmaps = np.zeros((len(batch), BITMAP_WORDS), np.int64)
        np.bitwise_xor.at(
            bitmaps, (rows, (shingles >> 6) % BITMAP_WORDS), 1 << (shingles & 63)
        )
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        return {
            "doc_id": batch["doc_id"].cast(pa.int64()),
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_digest(values.tobytes()) for values in shingle_sets
            ],
            "bitmap": list(bitmaps),
            "shingles": build_list_array(rows, shingles, len(batch)),
        }

    schema = """doc_id BIGINT, size BIGINT, digest BINARY,
        bitmap ARRAY<BIGINT>, shingles ARRAY<BIGINT>"""
    return map_text_batches(docs, shingle_batch, schema)


def _split_into_segments(node_sets: DataFrame) -> DataFrame:
    """Sort shingles from rare to frequent and split each set at the fragment boundaries."""
    postings = node_sets.select("node", F.explode("shingles").alias("shingle"))
    members_hash = F.shiftrightunsigned(F.bit_xor(F.xxhash64("node")), 64 - _HASH_BITS)
    tier = F.shiftleft(F.least(F.floor(F.log2("count")), F.lit(_LAST_TIER)), _HASH_BITS)
    frequent_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("count"), members_hash.alias("members"))
        .filter(F.col("count") > _MAX_RARE_SET_COUNT)
        .select("shingle", tier.bitwiseOR(F.col("members")).alias("kind"))
    )
    kind, shingle = F.col("kind"), F.col("shingle")
    place = F.shiftleft(F.shiftright(kind, _HASH_BITS), _HASH_BITS).bitwiseOR(shingle)
    frequent_entry = F.when(kind.isNotNull(), F.struct(kind, place.alias("place")))
    fragment_kinds = F.filter(
        "frequent.kind", lambda x: _fragment_id(x) == F.col("fragment")
    )
    return (
        join_lookup(
            postings, frequent_shingles, ["shingle"], "left", spread_by=["node"]
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.when(kind.isNull(), shingle))).alias("rare"),
            F.sort_array(F.collect_list(frequent_entry)).alias("frequent"),
        )
        .withColumn("ordered", F.concat("rare", "frequent.place"))
        .withColumn(
            "fragment",
            F.explode(F.array_distinct(F.transform("ordered", _fragment_id))),
        )
        .withColumn(
            "shingles",
            F.filter("ordered", lambda x: _fragment_id(x) == F.col("fragment")),
        )
        .select(
            "node",
            F.size("ordered").cast("bigint").alias("size"),
            "fragment",
            (F.array_position("ordered", F.col("shingles")[0]) - 1).alias("before"),
            "shingles",
            F.when(~is_rare_shingle(F.col("shingles")[0]), fragment_kinds).alias(
                "kinds"
            ),
        )
    )


def _fragment_id(place: Column) -> Column:
    """Map a sort key to its fragment: equal ranges of the rare tier, then one per remaining tier."""
    rare_fragment = F.shiftright(place, _HASH_BITS - _RARE_BITS)
    return F.least(rare_fragment, F.shiftright(place, _HASH_BITS) + 2**_RARE_BITS)
