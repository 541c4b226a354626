"""Tokenize a batch of texts into flat arrays of words and word n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from candleflow.llm.batches import counts_to_offsets

_SPACE = 0x20
_BYTES = [bytes([value]) for value in range(256)]
# Translation tables that map every separator to a space. All but the first also lowercase A-Z.
WHITESPACE_CASED_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
WHITESPACE_LOWERCASE_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
PUNCTUATION_LOWERCASE_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower() for byte in _BYTES
)

# The fractional part of the golden ratio, an odd multiplier with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def get_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes.view(np.int64)[encoded.indices.to_numpy()]


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine arrays of unsigned hashes element-wise into order-dependent unsigned hashes."""
    combined = first * _HASH_MULTIPLIER
    for other in others:
        combined += other
        combined *= _HASH_MULTIPLIER
    return combined


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value in place. The mapping is bijective, so it adds no collisions."""
    for _ in range(2):
        values ^= values >> 32
        values *= _HASH_MULTIPLIER
    return values


def distinct_per_group(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the values within each group. ``group_ids`` must be sorted."""
    values = values.copy()
    is_first = np.diff(group_ids, prepend=-1) != 0
    boundaries = [*np.flatnonzero(is_first).tolist(), len(group_ids)]
    for start, end in zip(boundaries, boundaries[1:]):
        values[start:end].sort()
    is_first[1:] |= values[1:] != values[:-1]
    return group_ids[is_first], values[is_first]


class TokenizedTexts:
    """The words of a batch of texts, in order. The words of text ``i`` start at ``offsets[i]``."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.data, self.text_offsets = get_utf8_buffer(texts)
        self._letters = np.frombuffer(self.data.translate(translation_table), np.uint8)
        self._inside = self._letters != _SPACE
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def values(self) -> pa.Array:
        """The words as an Arrow binary array."""
        buffers = (
            counts_to_offsets(self.ends - self.starts),
            self._letters[self._inside],
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, as computed by :func:`hash_words`."""
        return hash_words(self.values)

    def quick_hashes(self) -> np.ndarray:
        """Return fast unsigned word hashes, whose values differ from :attr:`hashes`.

        Most words are hashed by reading their bytes directly as one or two 64-bit integers.
        """
        # Words never contain a space, so mapping space to zero makes zero padding collision-free.
        padded = np.append(self._letters ^ _SPACE, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self._letters) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = _mix_bits(
            uint64_view[self.starts] & _PREFIX_MASKS.take(lengths, mode="clip")
        )
        long_idx = np.flatnonzero(lengths > 7)
        suffix_and_length = uint64_view[self.ends[long_idx] - 8], lengths[
            long_idx
        ].astype(np.uint64)
        hashes[long_idx] = _mix_bits(
            combine_hashes(hashes[long_idx], *suffix_and_length)
        )
        for i in long_idx[lengths[long_idx] > 16].tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(padded[self.starts[i] : self.ends[i]])
        return hashes

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and end offset of each word within its text, in code points."""
        char_offsets = counts_to_offsets(self._letters >> 6 != 0b10)
        text_starts = char_offsets[self.text_offsets[self.owner]]
        return (
            char_offsets[self.starts] - text_starts,
            char_offsets[self.ends] - text_starts,
        )

    def families(self) -> np.ndarray:
        """Return a MinHash key per text, shared by exact duplicates and most near-duplicates."""
        text_ids, trigrams = self.shingles(3)
        min_hashes = np.full(len(self.counts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, text_ids, trigrams.view(np.int64))
        return min_hashes

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each text's distinct words."""
        return distinct_per_group(self.owner, self.hashes)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and unsigned hash of every word n-gram.

        A text with at least one but fewer than ``n`` words yields one shingle of all its words.
        """
        padding = n - 1
        padded = np.zeros(
            len(self.starts) + padding * (len(self.counts) + 1), np.uint64
        )
        padded[np.arange(len(self.starts)) + padding * self.owner] = self.hashes.view(
            np.uint64
        )
        ngram_hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(n):
            ngram_hashes += padded[shift : shift + len(ngram_hashes)]
            ngram_hashes *= _HASH_MULTIPLIER

        counts = np.where(
            self.counts > padding, self.counts - padding, np.minimum(self.counts, 1)
        )
        text_range = np.arange(len(counts))
        num_skipped = (
            self.offsets[:-1] + padding * text_range - counts_to_offsets(counts)[:-1]
        )
        text_ids = np.repeat(text_range, counts)
        return text_ids, ngram_hashes[np.arange(len(text_ids)) + num_skipped[text_ids]]
