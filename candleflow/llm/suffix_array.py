"""Suffix array search for long substrings shared by multiple documents in a token stream."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix start positions sorted by their first ``depth`` tokens, using prefix doubling.

    Also returns each sorted suffix's interval ID. An interval is a run of adjacent suffixes whose
    longest common prefix is at least ``depth``. Sorting deeper is unnecessary, because any longer
    repeat is a chain of repeats of that length. Tokens must be small non-negative integers.
    """
    ranks, sorted_depth = tokens.astype(np.int64), 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        next_ranks = np.concatenate(
            [ranks[step:] + 1, np.zeros(min(step, len(ranks)), np.int64)]
        )
        keys = ranks * (ranks.max(initial=0) + 2) + next_ranks
        starts, keys = _sort_with_indices(keys)
        interval_ids = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
        sorted_depth += step
        if sorted_depth == depth:
            return starts, interval_ids
        ranks[starts] = interval_ids


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys.

    When key and index fit in one int64, sorting them packed is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        indices = np.argsort(keys)
        return indices, keys[indices]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (2**index_bits - 1), packed >> index_bits


def count_substring_documents(
    tokens: np.ndarray, doc_indices: np.ndarray, length: int
) -> np.ndarray:
    """Count the documents that contain the ``length``-token substring starting at each position.

    ``doc_indices`` gives each token's document. Every document must start with a unique sentinel
    token, so that no repeat crosses a document boundary.
    """
    starts, interval_ids = build_suffix_array(tokens, length)
    num_docs = doc_indices.max(initial=0) + 1
    pairs = np.sort(interval_ids * num_docs + doc_indices[starts])
    docs_per_interval = np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] // num_docs)

    counts_by_start = np.empty(len(tokens), np.int32)
    counts_by_start[starts] = docs_per_interval[interval_ids]
    return counts_by_start


def max_covering_count(counts_by_start: np.ndarray, length: int) -> np.ndarray:
    """Return each token's maximum count over the ``length``-token substrings that cover it."""
    max_counts = counts_by_start.copy()
    for shift in range(1, length):
        np.maximum(max_counts[shift:], counts_by_start[:-shift], out=max_counts[shift:])
    return max_counts


def count_sharing_documents(
    tokens: np.ndarray, doc_indices: np.ndarray, length: int
) -> np.ndarray:
    """Return each token's maximum document count over the ``length``-token substrings that cover it.

    Assumes that all documents fit in a single token stream.
    """
    return max_covering_count(
        count_substring_documents(tokens, doc_indices, length), length
    )
