"""Distributed construction of size-bounded Bloom filters over 64-bit hashes.

These are blocked Bloom filters: a key's low bits select a 64-bit word, and its high bits select one
bit in each byte of that word. Such a filter can be folded to any smaller power of two, so it is
built sparse and as wide as the data requires, and only the folded form is collected and broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.runtime import checkpoint, get_shuffle_partitions

# A filter of this size has a false positive rate of 0.5% at 67 million keys.
MAX_FILTER_BYTES = 128 << 20
_KEYS_PER_WORD = 4
_WORDS_PER_SEGMENT = 1 << 20
_LANES = np.arange(8, dtype=np.int64)


def _compute_bit_masks(keys: np.ndarray) -> np.ndarray:
    masks = np.zeros(len(keys), np.int64)
    for lane in _LANES:
        masks |= 1 << (8 * lane + ((keys >> (40 + 3 * lane)) & 7))
    return masks


def _next_power_of_two(min_value: int) -> int:
    return 1 << max(min_value - 1, 0).bit_length()


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that can return false positives but never false negatives."""

    words: Broadcast

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that might be in the set."""
        words = self.words.value
        masks = _compute_bit_masks(keys)
        return words[keys & (len(words) - 1)] & masks == masks

    def might_contain(self, key: Column) -> Column:
        """Apply :meth:`holds` to a column using an Arrow UDF."""

        def probe(keys: pa.Array) -> pa.Array:
            return pa.array(self.holds(keys.to_numpy()))

        return F.arrow_udf(probe, "boolean")(key)


def build_bloom_filter(
    keys_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of all values in a single-column DataFrame of hashes."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"word": batch[0], "bits": _compute_bit_masks(batch[0].to_numpy())}
            )

    return _fold_and_broadcast(
        keys_df.mapInArrow(set_bits, "word BIGINT, bits BIGINT"), max_bytes
    )


def build_duplicate_filter(
    keys_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of the values that occur more than once in a DataFrame of hashes.

    Each batch sets its keys' bits in a "seen" filter, and in a "duplicate" filter if they were
    already set. The partial filters are merged by segment, so no task holds an entire filter.
    This also avoids skew: a hot key that makes up a third of the rows adds just one word per batch.
    """
    num_words = _next_power_of_two(keys_df.count())
    num_segments = max(
        get_shuffle_partitions(keys_df.sparkSession), num_words // _WORDS_PER_SEGMENT
    )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[0].to_numpy()
            words = _merge_filter_words(
                np.stack(
                    [keys & (num_words - 1), _compute_bit_masks(keys), 0 * keys], axis=1
                )
            )
            words = words[np.argsort(words[:, 0] % num_segments)]
            segment_ids, start_offsets = np.unique(
                words[:, 0] % num_segments, return_index=True
            )
            serialized_segments = [
                segment.tobytes() for segment in np.split(words, start_offsets[1:])
            ]
            yield pa.record_batch(
                {"segment": segment_ids, "words": serialized_segments}
            )

    def merge_partial_filters(partial_filters: pa.Table) -> pa.Table:
        words = np.frombuffer(
            b"".join(partial_filters["words"].to_pylist()), np.int64
        ).reshape(-1, 3)
        word_indices, _, duplicate_bits = _merge_filter_words(words).T.copy()
        # Drop words that contain a zero byte, since they cannot match any key.
        can_match = duplicate_bits.view(np.uint8).reshape(-1, len(_LANES)).all(axis=1)
        return pa.table(
            {"word": word_indices[can_match], "bits": duplicate_bits[can_match]}
        )

    words_df = (
        keys_df.mapInArrow(build_partial_filters, "segment BIGINT, words BINARY")
        .groupBy("segment")
        .applyInArrow(merge_partial_filters, "word BIGINT, bits BIGINT")
    )
    return _fold_and_broadcast(words_df, max_bytes)


def _merge_filter_words(words: np.ndarray) -> np.ndarray:
    """Merge (index, seen, duplicate) rows by word index. A bit seen in two rows is a duplicate."""
    word_indices, seen_bits, duplicate_bits = words[np.argsort(words[:, 0])].T.copy()
    stride = 1
    while (same_word := word_indices[stride:] == word_indices[:-stride]).any():
        prev_seen_bits = np.where(same_word, seen_bits[:-stride], 0)
        duplicate_bits[stride:] |= np.where(same_word, duplicate_bits[:-stride], 0) | (
            seen_bits[stride:] & prev_seen_bits
        )
        seen_bits[stride:] |= prev_seen_bits
        stride *= 2
    return np.stack([word_indices, seen_bits, duplicate_bits], axis=1)[
        np.diff(word_indices, append=-1) != 0
    ]


def _fold_and_broadcast(words_df: DataFrame, max_bytes: int) -> BloomFilter:
    words_df = checkpoint(words_df)
    num_words = min(
        _next_power_of_two(words_df.count() // _KEYS_PER_WORD),
        _next_power_of_two(max_bytes // 16 + 1),
    )
    folded_table = (
        words_df.groupBy(F.col("word").bitwiseAND(num_words - 1).alias("word"))
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    dense_words = np.zeros(num_words, np.int64)
    dense_words[folded_table["word"].to_numpy()] = folded_table["bits"].to_numpy()
    return BloomFilter(words_df.sparkSession.sparkContext.broadcast(dense_words))
