"""Count and locate units (characters or tokens) in UTF-8 text, eight bytes at a time.

The bytes are viewed as little-endian 64-bit words. SWAR (SIMD within a register) arithmetic tests
all bytes of a word at once and stores each result in the byte's high bit, giving a bitmask. The
text is never decoded or split.
"""

import numpy as np

from candleflow.llm.batches import counts_to_offsets

_LOW_BITS = np.uint64(0x0101_0101_0101_0101)
_HIGH_BITS = _LOW_BITS * np.uint64(0x80)


def to_uint64_words(data: bytes) -> np.ndarray:
    """Convert bytes to 64-bit words, padded with at least one zero byte."""
    return np.frombuffer(data + bytes(8 - len(data) % 8), "<u8")


def character_ends(words: np.ndarray) -> np.ndarray:
    """Flag the last byte of each code point: one not followed by a 10xxxxxx continuation byte."""
    return ~_shift_next_byte(words & ~(words << 1)) & _HIGH_BITS


def token_ends(words: np.ndarray) -> np.ndarray:
    """Flag the last byte of each run of ASCII letters, and of each code point outside such runs."""
    # Masking each byte to seven bits prevents additions from carrying into the next byte.
    lowercase = (words | _repeat_byte(0x20)) & _repeat_byte(0x7F)
    at_least_a = lowercase + _repeat_byte(0x80 - ord("a"))
    above_z = lowercase + _repeat_byte(0x7F - ord("z"))
    letter_mask = at_least_a & ~above_z & ~words
    return character_ends(words) & ~(letter_mask & _shift_next_byte(letter_mask))


def _repeat_byte(byte: int) -> np.uint64:
    return _LOW_BITS * np.uint64(byte)


def _shift_next_byte(words: np.ndarray) -> np.ndarray:
    shifted = words >> 8
    shifted[:-1] |= words[1:] << 56
    return shifted


def _byte_low_bit(positions: np.ndarray) -> np.ndarray:
    """Return a mask for the lowest bit of the byte at each position, within its word."""
    return np.uint64(1) << (positions % 8 * 8).astype(np.uint64)


class UnitIndex:
    """Rank/select index over concatenated texts, where ``end_mask`` flags each unit's last byte.

    Text ``i`` spans bytes ``offsets[i]`` to ``offsets[i + 1]``, and the end of a text also ends a
    unit. The methods take and return one value per text.
    """

    def __init__(self, end_mask: np.ndarray, offsets: np.ndarray):
        last_bytes = offsets[offsets > 0] - 1
        self._marks = end_mask.copy()
        self._starts = offsets[:-1]
        np.bitwise_or.at(self._marks, last_bytes // 8, _byte_low_bit(last_bytes) << 7)
        self._before_word = counts_to_offsets(np.bitwise_count(self._marks))
        self._before_text = self._rank(self._starts)

    def units_before(self, positions: np.ndarray) -> np.ndarray:
        """Count each text's complete units before the given byte position."""
        return self._rank(positions) - self._before_text

    def position_after(self, unit_counts: np.ndarray) -> np.ndarray:
        """Return the byte position just after the first ``unit_counts`` units of each text."""
        target_rank = self._before_text + unit_counts
        word_idx = np.searchsorted(self._before_word[1:], target_rank)
        rank_in_word = (target_rank - self._before_word[word_idx]).astype(np.uint64)
        # Each byte of the product holds the number of flags up to and including that byte.
        prefix_sums = (self._marks[word_idx] >> 7) * _LOW_BITS
        reached_mask = (
            (prefix_sums | _HIGH_BITS) - rank_in_word * _LOW_BITS
        ) & _HIGH_BITS
        byte_idx = 8 - np.bitwise_count(reached_mask).astype(np.int64)
        return np.where(unit_counts > 0, 8 * word_idx + byte_idx + 1, self._starts)

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions // 8
        preceding_flags = self._marks[word_idx] & (
            _byte_low_bit(positions) - np.uint64(1)
        )
        return self._before_word[word_idx] + np.bitwise_count(preceding_flags)
