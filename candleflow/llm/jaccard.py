"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are sorted into one global order that is partitioned into fragments, and each set is split
into the corresponding segments. The overlap of two sets is computed per fragment, and the partial
counts are summed per pair.

Candidates are generated by prefix filtering: two similar sets must share one of their rarest
shingles, so pairs come from the posting lists of those prefixes. All further pruning uses filters
with no false negatives.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.llm.components import connected_components, merge_components
from candleflow.llm.rows import pack_rows, null_safe_key, unpack_rows, text_or_empty
from candleflow.llm.shingles import (
    BITMAP_WORDS,
    ShingledCorpus,
    is_rare_shingle,
    shingle_corpus,
)
from candleflow.operators.skew import join_lookup
from candleflow.runtime import checkpoint, scratch_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Number of sets along each side of a tile when a long posting list is self-joined.
TILE_SETS = 1_024
# Shorter lists are still split into up to this many tile rows, so few pairs are generated twice.
_NUM_BANDS = 8
_SETS_PER_BAND = 32
# The first pass for additional edges covers this many tiles per posting list, and each later pass
# multiplies the number by the same factor.
_TILE_GROWTH_FACTOR = 8


def find_similarity_groups(
    docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Text is split on whitespace and A-Z is lowercased. Its shingle set holds the distinct word
    ``n``-grams, or a single shingle of all its words if it has fewer than ``n``. Two rows share an
    edge if their Jaccard similarity is at least ``percent`` percent, so duplicate rows are
    connected. Null and empty texts have no edges. ``component_id`` is the smallest id in the
    connected component, and is null only if all of its ids are null.

    Components only need a spanning subset of the edges. Each set is first compared with the centre
    of each of its posting lists, which connects a large near-duplicate cluster at linear cost. Sets
    still in different components are then compared with a growing fraction of their lists, and are
    skipped once merged. The final pass covers entire lists, so no connection is missed.
    """
    corpus = shingle_corpus(docs, n, percent)
    postings = _build_prefix_postings(corpus, percent)

    centre_pairs = postings.filter("fits_centre").select(
        "node", F.col("centre").alias("partner")
    )
    roots = connected_components(
        _verify_candidate_pairs(corpus, centre_pairs, percent).select("node", "partner")
    )
    postings = postings.filter(F.col("node") != F.col("centre"))
    for tiles in (_TILE_GROWTH_FACTOR**step for step in itertools.count(1)):
        active_postings = _find_multi_component_postings(
            corpus, _with_roots(postings, roots)
        )
        edges = _verify_candidate_pairs(
            corpus,
            _find_cross_component_pairs(active_postings, percent, tiles),
            percent,
        )
        roots = merge_components(roots, edges.select("larger_root", "smaller_root"))
        if not active_postings.filter(F.col("tile_columns") > tiles).count():
            break

    components = _assign_component_ids(
        _with_roots(corpus.members, roots), corpus.loners
    )
    return components.toDF("doc_id", "n_shingles", "component_id", "component_size")


def find_similar_pairs(
    docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Similarity is defined as in :func:`find_similarity_groups`. Each set is identified by the
    smallest id among its documents. The first DataFrame has ``left_id``, ``right_id`` (the larger),
    ``overlap`` and ``similarity``; the second has ``doc_id`` and ``set_id`` for each row. A cluster
    of k distinct near-duplicates yields up to k * (k - 1) / 2 pairs, so prefer
    :func:`find_similarity_groups`.
    """
    corpus = shingle_corpus(docs, n, percent)
    postings = _build_prefix_postings(corpus, percent).withColumn("root", F.col("node"))
    set_ids = checkpoint(
        corpus.members.groupBy("node").agg(F.min("doc_id").alias("set_id"))
    )
    pairs = (
        _verify_candidate_pairs(
            corpus,
            _find_cross_component_pairs(
                _find_multi_component_postings(corpus, postings), percent
            ),
            percent,
        )
        .join(set_ids, "node")
        .join(set_ids.toDF("partner", "partner_id"), "partner")
        .select(
            F.least("set_id", "partner_id").alias("left_id"),
            F.greatest("set_id", "partner_id").alias("right_id"),
            "overlap",
            (F.col("overlap") / F.col("united")).alias("similarity"),
        )
    )
    members = _assign_component_ids(
        corpus.members.withColumnRenamed("node", "root"), corpus.loners
    )
    return pairs, members.select("doc_id", F.col("group_id").alias("set_id"))


def drop_near_duplicates(
    docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_similarity_groups` group, unchanged.

    All null and empty texts are kept. If several rows share an id that belongs to a group, they are
    treated as one document, and at most the row with the smallest text is kept.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    clustered_ids = (
        find_similarity_groups(docs, n, percent)
        .groupBy(null_safe_key("doc_id").alias("id"))
        .agg(
            F.bool_or(is_representative).alias("leads"),
            F.max("component_size").alias("largest"),
        )
        .filter(F.col("largest") > 1)
        .drop("largest")
    )
    rows = pack_rows(docs, id=null_safe_key("doc_id"), text=text_or_empty())
    rows = join_lookup(rows, clustered_ids, ["id"], "left", spread_by=["text"])
    representatives = (
        rows.filter("leads").groupBy("id").agg(F.min_by("row", "text").alias("row"))
    )
    return unpack_rows(
        rows.filter(F.col("leads").isNull())
        .select("row")
        .union(representatives.select("row"))
    )


def _assign_component_ids(members: DataFrame, loners: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``size``, with its group's smallest id and row count.

    ``members`` are grouped by ``root``, and ``loners`` by text digest (exact duplicates only).
    """
    rows = members.select("doc_id", "size", "root").unionByName(
        loners, allowMissingColumns=True
    )
    group_key = F.when(F.col("size") > 0, F.struct("root", "digest")).alias("group")
    rows = scratch_table(rows.select("doc_id", "size", group_key), "members")
    groups = (
        rows.groupBy("group")
        .agg(F.min("doc_id").alias("group_id"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    return join_lookup(rows, groups, ["group"], "left", spread_by=["doc_id"]).select(
        "doc_id",
        "size",
        F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("rows", F.lit(1)).alias("rows"),
    )


def _verify_candidate_pairs(
    corpus: ShingledCorpus, pairs: DataFrame, percent: int
) -> DataFrame:
    """Return the (``node``, ``partner``) pairs that meet the similarity threshold.

    Adds the intersection size as ``overlap`` and the union size as ``united``. Segments are joined
    on partner and fragment. Both sides of that join are plain shuffles, so adaptive query execution
    can split the skewed partition of a partner with very many pairs.
    """
    pairs = checkpoint(pairs.distinct())
    segments = corpus.segments.select("node", "fragment", "size", "shingles")
    node_segments, partner_segments = (
        segments.toDF(side, "fragment", f"{side}_size", f"{side}_shingles")
        for side in ("node", "partner")
    )
    partners = pairs.select("partner").distinct()
    partner_segments = join_lookup(
        partner_segments, partners, ["partner"], "left_semi", spread_by=["fragment"]
    )
    partial_overlap = F.size(F.array_intersect("node_shingles", "partner_shingles"))
    return (
        join_lookup(node_segments, pairs, ["node"], spread_by=["fragment"])
        .join(partner_segments, ["partner", "fragment"])
        .groupBy(*pairs.columns, "node_size", "partner_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .withColumn(
            "united", F.col("node_size") + F.col("partner_size") - F.col("overlap")
        )
        .filter(100 * F.col("overlap") >= percent * F.col("united"))
    )


def _build_prefix_postings(corpus: ShingledCorpus, percent: int) -> DataFrame:
    """Build a posting for each ``shingle`` that could be the first ``node`` shares with a partner.

    The shingles remaining from that position bound the overlap, which gives the maximum partner
    size, ``reach`` (positional filtering). A posting list's ``centre`` is the set with the smallest
    fraction of its shingles before this one. Among shingles that occur in exactly the same sets,
    only the first can be the first shared one, so the rest are skipped.
    """
    size = F.col("size")
    prefix_length = size - F.ceil(size * percent / 100) + 1 - F.col("before")
    max_overlap = size - F.col("before") - F.col("pos")
    prefix_shingles = F.transform(
        F.slice("shingles", 1, prefix_length.cast("int")),
        lambda x, i: F.when(F.get("kinds", i) == F.get("kinds", i - 1), None).otherwise(
            x
        ),
    )
    postings = (
        corpus.segments.filter(prefix_length > 0)
        .select("node", "size", "before", F.posexplode(prefix_shingles))
        .filter(F.col("col").isNotNull())
        .select(
            F.col("col").alias("shingle"),
            "node",
            "size",
            (F.floor(max_overlap * (100 + percent) / percent) - size).alias("reach"),
        )
    )
    aggregations = {
        "sets": F.count("*"),
        "smallest": F.min("size"),
        "farthest": F.max("reach"),
        "centre": F.max(
            F.struct(F.col("reach") / size, -F.col("node"), "node", "size", "reach")
        ),
    }
    # Rare shingles have few postings, so aggregate them over a window. Other lists are unbounded.
    rare, frequent = (
        postings.filter(is_rare_shingle(F.col("shingle")) == is_rare)
        for is_rare in (True, False)
    )
    rare = rare.withColumns(
        {
            name: expr.over(Window.partitionBy("shingle"))
            for name, expr in aggregations.items()
        }
    )
    shingle_stats = frequent.groupBy("shingle").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    is_centre_candidate = (F.col("node") != F.col("centre.node")) & _passes_size_filter(
        "centre.size", "centre.reach"
    )
    return scratch_table(
        rare.unionByName(
            join_lookup(frequent, shingle_stats, ["shingle"], spread_by=["node"])
        )
        .filter((F.col("sets") > 1) & _passes_size_filter("smallest", "farthest"))
        .select(
            *postings.columns,
            F.col("centre.node").alias("centre"),
            is_centre_candidate.alias("fits_centre"),
        ),
        "postings",
    )


def _passes_size_filter(other_size_col: str, other_reach_col: str) -> Column:
    return (F.col(other_size_col) <= F.col("reach")) & (
        F.col("size") <= F.col(other_reach_col)
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(rows, roots, ["node"], "left", spread_by=rows.columns)
    return joined.withColumn("root", F.coalesce("root", "node"))


def _find_multi_component_postings(
    corpus: ShingledCorpus, postings: DataFrame
) -> DataFrame:
    """Return the postings of lists that span more than one ``root``, joined with their bitmaps."""
    minority_count = F.sum("count") - F.max("count")
    num_bands = F.least(F.floor(minority_count / _SETS_PER_BAND), F.lit(_NUM_BANDS))
    tile_grids = (
        postings.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main_root"),
            F.greatest(F.ceil(minority_count / TILE_SETS), num_bands).alias(
                "tile_rows"
            ),
            F.ceil(F.sum("count") / TILE_SETS).alias("tile_columns"),
        )
        .filter(F.col("tile_rows") > 0)
    )
    active_postings = join_lookup(postings, tile_grids, ["shingle"], spread_by=["node"])
    return scratch_table(active_postings.join(corpus.bitmaps, "node"), "mixed-lists")


def _generate_candidates(postings: DataFrame, tiles: int | None = None) -> DataFrame:
    """Pair each set with the ``other`` sets in its posting lists' first ``tiles`` (default: all).

    Sets outside a list's largest component are joined with the list tile by tile, so pairs within
    that component are never generated. Pairs of sets that are both outside it cover only the lower
    triangle of the tile grid.
    """
    join_keys = ["shingle", "tile_row", "tile_column"]
    node_hash = F.xxhash64("node")
    num_columns = F.least("tile_columns", F.lit(tiles))
    assigned_row = F.when(
        F.col("root") != F.col("main_root"), F.pmod(node_hash, "tile_rows")
    )
    minority_postings = (
        postings.withColumn("tile_row", assigned_row)
        .dropna(subset="tile_row")
        .withColumn("tile_column", F.explode(F.sequence(F.lit(0), num_columns - 1)))
    )
    partner_struct = F.struct(
        "node", "root", "size", "reach", "bitmap", assigned_row.alias("row")
    )
    row_indices = F.sequence(F.zeroifnull(assigned_row), F.col("tile_rows") - 1)
    partners = (
        postings.withColumn(
            "tile_column", F.pmod(F.xxhash64(node_hash), "tile_columns")
        )
        .filter(F.col("tile_column") < num_columns)
        .withColumn("tile_row", F.explode(row_indices))
        .select(*join_keys, partner_struct.alias("other"))
    )
    return minority_postings.join(partners, join_keys)


def _find_cross_component_pairs(
    postings: DataFrame, percent: int, tiles: int | None = None
) -> DataFrame:
    """Filter :func:`_generate_candidates` to possibly similar pairs whose ``root`` differs.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference, which prunes most dissimilar pairs inside the join.
    """
    root = F.col("root")
    is_same_row = F.col("other.row") == F.col("tile_row")
    should_compare = F.when(is_same_row, F.col("other.root") < root).otherwise(
        F.col("other.root") != root
    )
    hamming_distance = sum(
        F.bit_count(F.col("bitmap")[word].bitwiseXOR(F.col("other.bitmap")[word]))
        for word in range(BITMAP_WORDS)
    )
    return (
        _generate_candidates(postings, tiles)
        .filter(should_compare)
        .filter(_passes_size_filter("other.size", "other.reach"))
        .filter(
            hamming_distance * (100 + percent)
            <= (F.col("size") + F.col("other.size")) * (100 - percent)
        )
        .select(
            F.greatest("node", "other.node").alias("node"),
            F.least("node", "other.node").alias("partner"),
            F.greatest("root", "other.root").alias("larger_root"),
            F.least("root", "other.root").alias("smaller_root"),
        )
    )
