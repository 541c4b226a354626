"""Byte-pair encoding (BPE) with a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if no merge would cross the boundary
between two adjacent tokens. A nondeterministic transducer can therefore encode by guessing where
each token ends and continuing only if that token may follow the previous one. Exactly one path
accepts.

A deterministic state represents the set of active paths. Their common token prefix is emitted
immediately, so the state depends only on the pending (not yet emitted) bytes, whose number is
bounded by the merges. States and arcs are built on first use.
"""

import math
from collections.abc import Mapping

Tokens = tuple[int, ...]

# The cache of states and arcs is cleared when it reaches this many arcs (about 100 MB).
MAX_ARCS = 400_000


class Transducer:
    """Encodes pieces of text with a ranked BPE vocabulary, where a token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._parts = {
            rank: _find_last_merge(token, ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        self._merges = {parts: rank for rank, parts in self._parts.items()}
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._max_arcs = max_arcs
        self._forget()

    def _forget(self) -> None:
        # State ids are multiples of 256, so state + byte is a unique arc key.
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._states: dict[bytes, int] = {b"": 0}
        self._pending: list[bytes] = [b""]
        self._accepted: dict[bytes, Tokens] = {b"": ()}

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece into token ids in a single pass over its bytes."""
        arcs, state, token_ids = self._arcs, 0, []
        for byte in piece:
            try:
                state, emitted = arcs[state + byte]
            except KeyError:
                state, emitted = self._add_arc(state, byte)
                arcs = self._arcs
            token_ids += emitted
        token_ids += self._accepted[self._pending[state >> 8]]
        return token_ids

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(map(len, self._pending))

    def _add_arc(self, state: int, byte: int) -> tuple[int, Tokens]:
        pending = self._pending[state >> 8]
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._state_of(pending)

        data = pending + bytes([byte])
        common_prefix = self._accepting_path(data)
        for start in range(len(data)):
            if common_prefix and data[start:] in self._unfinished:
                path = self._accepted[data[:start]]
                while common_prefix != path[: len(common_prefix)]:
                    common_prefix = common_prefix[:-1]

        consumed = next(
            (n for n in range(len(data)) if self._accepted[data[:n]] == common_prefix),
            len(data),
        )
        arc = self._arcs[state + byte] = (
            self._state_of(data[consumed:]),
            common_prefix,
        )
        return arc

    def _state_of(self, pending: bytes) -> int:
        if pending not in self._states:
            for end in range(1, len(pending) + 1):
                if pending[:end] not in self._accepted:
                    self._accepted[pending[:end]] = self._accepting_path(pending[:end])
            self._states[pending] = len(self._pending) << 8
            self._pending.append(pending)
        return self._states[pending]

    def _accepting_path(self, data: bytes) -> Tokens:
        """Return the unique accepting path for ``data``. All shorter prefixes must be cached."""
        for start in range(len(data)):
            token = self._ranks.get(data[start:])
            if token is not None:
                path = self._accepted[data[:start]]
                if not path or self._may_follow(path[-1], token):
                    return (*path, token)
        raise AssertionError(f"No path accepts {data!r}")

    def _may_follow(self, left: int, right: int) -> bool:
        """Check that no merge crosses the tokens' boundary, by undoing their merges in reverse.

        Merges of equal rank apply left to right, so a merge across the boundary takes precedence
        over an equal one inside the right token.
        """
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            left_parts = self._parts.get(left)
            right_parts = self._parts.get(right)
            if left_parts and (left > right or not right_parts):
                rank_limit, left = left, left_parts[1]
            elif right_parts:
                rank_limit, right = right + 1, right_parts[0]
            else:
                return True
        return False


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Find the two tokens that merge into ``token`` by replaying the earlier merges."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(zip(parts, parts[1:]))
        )
        if rank > ranks[token]:
            raise ValueError(
                f"Token {token!r} is not a merge of two tokens that rank before it"
            )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]
