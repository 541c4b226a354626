"""Helpers for running vectorized text processing on executors in slices of a few megabytes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.rows import text_or_empty

# Target bytes of text per slice. Intermediate arrays use about twenty times as much memory.
SLICE_BYTES = 2 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if start < end
    )


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow batch slices of ``df``.

    ``func`` must return the columns of ``schema``, keyed by name. The ``text`` column it receives
    is never null and always valid UTF-8.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield pa.record_batch(func(batch[row_slice]))

    return df.withColumn("text", F.make_valid_utf8(text_or_empty())).mapInArrow(
        apply, schema
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Like :func:`map_text_batches`, but return a column with one value per ``text``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply, return_type)(F.make_valid_utf8(text_or_empty()))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def build_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The values must be sorted by ``row_indices``."""
    offsets = counts_to_offsets(np.bincount(row_indices, minlength=num_rows))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
