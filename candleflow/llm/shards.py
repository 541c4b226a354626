"""Shards of work that stay in files on shared storage, and exact sums of counts over all of them.

A table names each ``shard`` by its path, so joining something to it never moves its content. A
shard holds too many keys to give each a row, so they travel as one array per range of keys. Only
the totals that other shards have added to come back.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.words import get_utf8_buffer
from candleflow.runtime import scratch_table, task_count
from candleflow.sources.files import read_bytes, write_bytes

# Target number of keys aggregated in memory at once.
_KEYS_PER_RANGE = 1 << 19
# The range encodes a key's high bits, and has few enough keys for the low six bytes to identify them.
_KEY_BYTES = 6
_SHARDS_PER_TASK = 4

# Maps a shard path to its distinct keys (unsigned hashes, sorted ascending) and their counts.
ShardCountFunction = Callable[[str], tuple[np.ndarray, np.ndarray]]


def serialise_columns(columns: dict, level: int = 1) -> bytes:
    """Serialise equal-length columns to a zstd-compressed Arrow IPC stream."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", level), use_threads=False
    )
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialise_columns(payload: bytes) -> pa.RecordBatch:
    """Deserialise the output of :func:`serialise_columns`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload, options=options).read_next_batch()


def save_shard(output_dir: str, arrays: dict[str, pa.Array]) -> str:
    """Write named arrays to a new file and return its path. A retried task writes a separate file."""
    path = f"{output_dir}/{uuid.uuid4().hex}.arrow"
    columns = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in arrays.items()
    }
    write_bytes(path, serialise_columns(columns, level=3))
    return path


def load_shard(path: str) -> dict[str, pa.Array]:
    """Load the arrays written by :func:`save_shard`."""
    batch = deserialise_columns(read_bytes(path))
    return {name: batch[name].values for name in batch.schema.names}


class Shards:
    """A collection of ``count`` shards whose paths are in a DataFrame's ``shard`` column."""

    def __init__(self, df: DataFrame, count: int):
        self._paths = df.select("shard")
        self._tasks = max(2 * task_count(df.sparkSession), count // _SHARDS_PER_TASK)
        self._tasks = min(self._tasks, 2 * count + 1)

    def map(
        self,
        func: Callable[[str, pa.Array], dict],
        schema: str,
        messages: tuple[DataFrame, Column] | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each shard's path and messages. It must return a dict of columns.

        ``messages`` pairs a DataFrame that has a ``shard`` column with each row's payload expression.
        """

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, shard_messages in zip(batch["shard"], batch["inbox"]):
                    yield pa.record_batch(func(path.as_py(), shard_messages.values))

        if messages is None:
            empty_array = F.array().cast("ARRAY<INT>")
            partitioned = self._paths.repartition(self._tasks).withColumn(
                "inbox", empty_array
            )
        else:
            message_rows = messages[0].select("shard", messages[1].alias("message"))
            partitioned = (
                message_rows.unionByName(self._paths, allowMissingColumns=True)
                .repartition(self._tasks, "shard")
                .groupBy("shard")
                .agg(F.collect_list("message").alias("inbox"))
            )
        return partitioned.mapInArrow(map_partition, schema)

    def totals(
        self, count_func: ShardCountFunction, num_keys: int, num_passes: int = 1
    ) -> tuple[DataFrame, Column]:
        """Sum each key's count across all shards, returning messages for :func:`apply_global_counts`.

        ``num_keys`` is the approximate total number of keys in the shards. Each pass shuffles a
        subset of the key ranges and releases its shuffle files before the next pass starts.
        """
        ranges_per_pass = max(
            self._tasks // 2, num_keys // (num_passes * _KEYS_PER_RANGE) + 1
        )
        pass_ranges = (
            range(i * ranges_per_pass, (i + 1) * ranges_per_pass)
            for i in range(num_passes)
        )
        pass_totals = (
            self._sum(count_func, ids, num_passes * ranges_per_pass)
            for ids in pass_ranges
        )
        materialised = [scratch_table(df, "totals") for df in pass_totals]
        return reduce(DataFrame.union, materialised), F.struct("places", "totals")

    def _sum(
        self, count_func: ShardCountFunction, pass_range_ids: range, num_ranges: int
    ) -> DataFrame:
        def split_by_range(path: str, _messages: pa.Array) -> dict:
            keys, counts = count_func(path)
            range_ids = ((keys >> 32) * num_ranges >> 32).astype(np.int64)
            start, end = np.searchsorted(
                range_ids, [pass_range_ids.start, pass_range_ids.stop]
            )
            range_starts = start + np.flatnonzero(
                np.diff(range_ids[start:end], prepend=-1)
            )
            low_bytes = (
                keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].copy()
            )
            return {
                "shard": pa.repeat(path, len(range_starts)),
                "key_range": range_ids[range_starts],
                "first_place": range_starts,
                "keys": _split_into_byte_chunks(
                    low_bytes, _KEY_BYTES * np.append(range_starts, end)
                ),
                "counts": _split_into_byte_chunks(
                    counts.astype("<i4"), 4 * np.append(range_starts, end)
                ),
            }

        schema = "shard STRING, key_range BIGINT, first_place BIGINT, keys BINARY, counts BINARY"
        by_range = self.map(split_by_range, schema).groupBy("key_range")
        return by_range.applyInArrow(
            _sum_key_range, "shard STRING, places BINARY, totals BINARY"
        )


def apply_global_counts(counts: np.ndarray, messages: pa.Array) -> np.ndarray:
    """Return a shard's local ``counts`` updated with the global counts from :meth:`Shards.totals`."""
    totals = counts.astype(np.int64)
    for message in messages.to_pylist():
        indices = np.frombuffer(message["places"], "<i4").cumsum()
        totals[indices] = np.frombuffer(message["totals"], "<i8")
    return totals


def _sum_key_range(pieces: pa.Table) -> pa.Table:
    """Return each shard's totals that exceed its local counts, with their delta-encoded indices."""
    data, offsets = get_utf8_buffer(pieces["keys"].combine_chunks())
    keys = np.zeros((len(data) // _KEY_BYTES, 8), np.uint8)
    keys[:, :_KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _KEY_BYTES)
    counts = np.frombuffer(get_utf8_buffer(pieces["counts"].combine_chunks())[0], "<i4")
    key_ids = pa.array(keys.view("<u8").ravel()).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_ids, counts).astype("<i8")[key_ids]

    updated_indices = np.flatnonzero(totals > counts)
    starts = offsets // _KEY_BYTES
    bounds = np.searchsorted(updated_indices, starts)
    has_updates = np.diff(bounds) > 0
    deltas = np.diff(updated_indices, prepend=0)
    first_updates = bounds[:-1][has_updates]
    index_shifts = starts[:-1] - pieces["first_place"].to_numpy()
    deltas[first_updates] = updated_indices[first_updates] - index_shifts[has_updates]
    columns = {
        "shard": pieces["shard"],
        "places": _split_into_byte_chunks(deltas.astype("<i4"), 4 * bounds),
        "totals": _split_into_byte_chunks(totals[updated_indices], 8 * bounds),
    }
    return pa.table(columns).filter(has_updates)


def _split_into_byte_chunks(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split the raw bytes of ``values`` at the given byte offsets into an Arrow binary array."""
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), values.ravel()))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])
