"""Approximate nearest neighbour search by Euclidean distance, with a small-world graph per shard.

Rows are hash-partitioned into shards, so dense regions and heavily duplicated vectors are evenly
distributed. The index is a regular table with one row of flat arrays per shard. Each query block
searches every shard's graph, and the per-shard results are merged. Only shard counts are broadcast.

Graphs are never shuffled. A search writes each graph to a file on shared storage. Each task then
runs its query block against a *lane* (a subset of the shards), loading one graph at a time and
keeping only the running top-k results.

Input rows have ``vec_id`` and ``embedding`` columns. A row is ignored if its id is null, or if its
vector is null, empty, all zeros or has a null or non-finite component. Duplicate rows count once.
Vectors are compared only with vectors of the same dimension. Other columns are not read.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import FloatType

from candleflow.llm.batches import counts_to_offsets
from candleflow.llm.shards import load_shard, save_shard
from candleflow.llm.small_world import NO_NODE, Graph
from candleflow.operators.skew import join_lookup, top_n_per_group
from candleflow.runtime import (
    checkpoint,
    save_with_metrics,
    scratch_table,
    task_count,
    new_work_folder,
)

# Shards and query blocks get fewer rows if their vectors would otherwise exceed this size.
GROUP_BYTES = 64 << 20
# Number of queries per block, and per search batch within a block.
BLOCK_ROWS = 16_384
_STEP_ROWS = 1_024
# Maximum shards per lane, which bounds the work lost when a task fails.
LANE_SHARDS = 256

_SHARD_ARRAY_COLUMNS = ("vectors", "neighbours", "ids", "id_offsets")
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SearchFunction = Callable[[Graph, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


class _Hits(NamedTuple):
    """Search results as parallel arrays. ``query`` is the query's index within its block."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def take(self, selection: np.ndarray) -> "_Hits":
        return _Hits(*(column[selection] for column in self))

    def best(self, count: int) -> "_Hits":
        order = np.lexsort((self.vec_id, self.score, self.query))
        return self.take(order[_positions_within_groups(self.query[order]) < count])


@dataclass(frozen=True)
class IndexConfig:
    """Index build parameters.

    Each shard holds about ``shard_rows`` rows. Each node is linked to ``links`` neighbours, chosen
    from the ``beam`` nearest candidates found for it.
    """

    shard_rows: int = 16_384
    links: int = 16
    beam: int = 48

    def __post_init__(self) -> None:
        if self.links < 2:
            raise ValueError("A node needs at least two links")


def build_index(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> DataFrame:
    """Index all valid vectors, one row per shard. Persist the result for repeated searches.

    Identical vectors in a shard share one node, and ``id_offsets`` gives each node's start in
    ``ids``. A graph depends only on its shard's rows and not on their order, so task retries are
    deterministic.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        ids, embeddings = _deduplicate_rows(rows)
        unique_vectors, node_ids = np.unique(embeddings, axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[order]
        node_ids = np.argsort(order)[node_ids]
        graph = Graph.build(unique_vectors, config.links, config.beam)
        arrays = {
            "vectors": unique_vectors.ravel(),
            "neighbours": graph.flat(),
            "ids": ids[np.lexsort((ids, node_ids))],
            "id_offsets": counts_to_offsets(np.bincount(node_ids)),
        }
        shard = rows.select(["dims", "shard", "shards"])[:1]
        for name, values in arrays.items():
            shard = shard.append_column(
                name, pa.ListArray.from_arrays([0, len(values)], values)
            )
        return shard

    sharded = _assign_groups(_filter_valid_vectors(vectors), "shard", config.shard_rows)
    schema = f"""dims INT, shard BIGINT, shards BIGINT, vectors {dict(sharded.dtypes)["embedding"]},
        neighbours ARRAY<INT>, ids ARRAY<BIGINT>, id_offsets ARRAY<BIGINT>"""
    index = sharded.groupBy("dims", "shard").applyInArrow(build_shard, schema)
    return index.withColumn("links", F.lit(config.links))


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, count: int = 10, beam: int = 256
) -> DataFrame:
    """Return each query's ``count`` approximate nearest neighbours.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact
    distance in double precision, and ties are broken by the smaller id. Rows with the query's own
    id are excluded; if fewer than ``count`` others exist, all are returned. Queries with the same
    id share one ranking. A wider ``beam`` improves recall but is slower.
    """
    return _search_and_merge_shards(
        index, queries, count, max(beam, count + 1), Graph.search
    )


def find_exact_neighbours(
    index: DataFrame, queries: DataFrame, count: int = 10
) -> DataFrame:
    """Find the exact nearest neighbours by brute force.

    Use on a sample to evaluate :func:`find_nearest_neighbours` with :func:`compute_recall`.
    """
    return _search_and_merge_shards(index, queries, count, 2 * count + 1, Graph.scan)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours retrieved, counting equally close ones as hits."""
    ground_truth = exact.groupBy("query_id").agg(
        F.max("score").alias("reach"), F.count("*").alias("due")
    )
    is_hit = F.col("score") <= F.col("reach")
    per_query = ground_truth.join(approximate, "query_id", "left").groupBy(
        "query_id", "due"
    )
    hits = per_query.agg(F.count_if(is_hit).alias("hits"))
    return hits.agg(F.coalesce(F.sum("hits") / F.sum("due"), F.lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    is_float32 = vectors.schema["embedding"].dataType.elementType == FloatType()
    embedding = F.col("embedding").cast(
        "ARRAY<FLOAT>" if is_float32 else "ARRAY<DOUBLE>"
    )
    return (
        vectors.select(
            F.col("vec_id").cast("bigint"), embedding, F.size(embedding).alias("dims")
        )
        .filter(F.col("vec_id").isNotNull())
        .filter(
            F.forall("embedding", is_finite)
            & F.exists("embedding", lambda value: value != 0)
        )
    )


def _assign_groups(vectors: DataFrame, name: str, rows_per_group: int) -> DataFrame:
    """Add each row's hash bucket as ``name``, and its dimension's bucket count as ``{name}s``."""
    group_size = F.least(F.lit(rows_per_group), GROUP_BYTES / (8 * F.col("dims")))
    group_counts = vectors.groupBy("dims").agg(
        F.ceil(F.count("*") / group_size).alias(f"{name}s")
    )
    with_counts = join_lookup(vectors, group_counts, ["dims"], spread_by=["vec_id"])
    return with_counts.withColumn(
        name, F.pmod(F.xxhash64("vec_id", "embedding"), F.col(f"{name}s"))
    )


def _search_and_merge_shards(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    num_candidates: int,
    search_fn: _SearchFunction,
) -> DataFrame:
    def search_lane(lane: pa.Table, block: pa.Table) -> pa.Table:
        if not len(lane) or not len(block):
            return _HITS_SCHEMA.empty_table()
        (query_ids, query_vectors), top_hits = _deduplicate_rows(block), []
        for shard in lane.to_pylist():
            top_hits += _search_shard(
                shard, query_ids, query_vectors, count, num_candidates, search_fn
            )
            top_hits = [_Hits(*map(np.concatenate, zip(*top_hits))).best(count)]
        [hits] = top_hits
        return pa.table(
            [query_ids[hits.query], hits.vec_id, hits.score], schema=_HITS_SCHEMA
        )

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    shards = _spill_shards_to_files(index)
    blocks = _assign_groups(_filter_valid_vectors(queries), "block", BLOCK_ROWS)
    plan, num_partitions = _plan_search_partitions(shards, blocks)
    lanes = join_lookup(shards, plan, ["dims"], spread_by=["shard"])
    lanes = lanes.withColumn("lane", F.col("shard") % F.col("lanes"))
    blocks = join_lookup(blocks, plan.drop("blocks"), ["dims"], spread_by=["vec_id"])
    # Repartition explicitly: Spark would coalesce the (lane, block) tiles by size in bytes, which
    # does not reflect the amount of work in a lane.
    tile_keys = ["dims", "lane", "block"]
    lanes = (
        lanes.withColumn("block", explode_range("blocks"))
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
    )
    blocks = (
        blocks.withColumn("lane", explode_range("lanes"))
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
    )
    candidates = lanes.cogroup(blocks).applyInArrow(
        search_lane, from_arrow_schema(_HITS_SCHEMA)
    )
    nearest = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], count)
    return nearest.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _spill_shards_to_files(index: DataFrame) -> DataFrame:
    """Write each shard's arrays to a file and replace them in the index with the file's ``path``."""

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[name] for name in _SHARD_ARRAY_COLUMNS))
            arrays = (
                {name: scalar.values for name, scalar in zip(_SHARD_ARRAY_COLUMNS, row)}
                for row in rows
            )
            paths = pa.array(
                [save_shard(work_dir, shard) for shard in arrays], pa.string()
            )
            yield batch.drop_columns(list(_SHARD_ARRAY_COLUMNS)).append_column(
                "path", paths
            )

    work_dir = new_work_folder(index.sparkSession, "graphs")
    schema = "dims INT, shard BIGINT, shards BIGINT, links INT, path STRING"
    shards = index.select("dims", "shard", "shards", "links", *_SHARD_ARRAY_COLUMNS)
    return scratch_table(shards.mapInArrow(write_shards, schema), "graph-paths")


def _plan_search_partitions(
    shards: DataFrame, blocks: DataFrame
) -> tuple[DataFrame, int]:
    """Return the ``blocks`` and ``lanes`` counts per dimension, and the number of partitions.

    The partition count is chosen so that few (lane, block) tiles hash to the same partition. Each
    lane needs a copy of the queries, so only enough lanes are used to saturate the cluster and
    respect ``LANE_SHARDS``.
    """
    counts = shards.select("dims", "shards").unionByName(
        blocks.select("dims", "blocks"), allowMissingColumns=True
    )
    lanes_to_saturate = F.least(
        "shards", F.ceil(task_count(shards.sparkSession) / F.col("blocks"))
    )
    num_lanes = F.greatest(lanes_to_saturate, F.ceil(F.col("shards") / LANE_SHARDS))
    plan = (
        counts.groupBy("dims")
        .agg(F.max("shards").alias("shards"), F.max("blocks").alias("blocks"))
        .dropna()
        .select("dims", "blocks", num_lanes.alias("lanes"))
    )
    num_tiles = F.zeroifnull(F.sum(F.col("blocks") * F.col("lanes")))
    plan, metrics = save_with_metrics(plan, checkpoint, tiles=num_tiles)
    return plan, 2 * metrics["tiles"] + 1


def _search_shard(
    shard: dict,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    count: int,
    num_candidates: int,
    search_fn: _SearchFunction,
) -> Iterator[_Hits]:
    """Yield each query's top ``count`` hits among the candidate nodes returned by ``search_fn``."""
    arrays = load_shard(shard["path"])
    vectors, neighbours, ids, id_offsets = (
        arrays[name].to_numpy() for name in _SHARD_ARRAY_COLUMNS
    )
    graph = Graph.from_flat(
        vectors.reshape(-1, shard["dims"]), neighbours, shard["links"]
    )

    for start in range(0, len(query_vectors), _STEP_ROWS):
        nodes, squared_distances = search_fn(
            graph, query_vectors[start : start + _STEP_ROWS], num_candidates
        )
        # A node's ids are sorted, so only the first count + 1 matter (one may be the query's id).
        ids_per_node = np.where(
            nodes == NO_NODE, 0, np.minimum(np.diff(id_offsets)[nodes], count + 1)
        )
        hit_indices = np.repeat(np.arange(nodes.size), ids_per_node.ravel())
        vec_ids = ids[
            id_offsets[nodes.ravel()[hit_indices]]
            + _positions_within_groups(hit_indices)
        ]
        hits = _Hits(
            start + hit_indices // nodes.shape[1],
            vec_ids,
            np.sqrt(squared_distances.ravel()[hit_indices]),
        )
        yield hits.take(hits.vec_id != query_ids[hits.query]).best(count)


def _deduplicate_rows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = rows["vec_id"].to_numpy()
    embeddings = _values(rows, "embedding").reshape(len(rows), -1)
    embedding_codes = np.unique(embeddings, axis=0, return_inverse=True)[1]
    first_indices = np.unique(
        np.column_stack([ids, embedding_codes]), axis=0, return_index=True
    )[1]
    return ids[first_indices], embeddings[first_indices]


def _values(rows: pa.Table, name: str) -> np.ndarray:
    return rows[name].combine_chunks().flatten().to_numpy()


def _positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
