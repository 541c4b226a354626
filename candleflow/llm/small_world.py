"""A hierarchical navigable small-world (HNSW) graph over the vectors of one shard.

Follows Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018). Queries traverse the graph in batches, so each
search step is vectorised across the whole batch.

Nodes are numbered in random order, and each layer holds a prefix of the nodes in the layer below. A
layer is therefore just an array with a row of neighbours per node, and node 0 is the entry point.

Traversal only needs approximate distances, so it compares vectors in their stored precision.
The distances that a search returns are recomputed in double precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Padding for unused slots in a row of node IDs.
NO_NODE = -1
# Queries per search batch. Each query needs a visited flag for every node.
_SEARCH_BATCH_SIZE = 256
# Nodes expanded per query in each search step.
_STRIDE = 4
# Bytes of vector data compared at once, small enough to fit in the CPU cache.
_DISTANCE_CHUNK_BYTES = 1 << 18
# Fraction of a row left filled after pruning, so that the next link does not overflow it again.
_PRUNED_FILL_RATIO = 0.875
# Squared distances are safe in float32 while each vector's largest component is in this range.
_FLOAT32_SAFE_RANGE = (1e-9, 1e12)


@dataclass(frozen=True)
class Graph:
    """An HNSW index of ``vectors``, with one adjacency array per layer in ``layers``, top first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> "Graph":
        """Build the graph, linking each vector to ``links`` of its ``beam`` nearest candidates."""
        graph = cls(_upcast_if_needed(vectors), [])
        for num_nodes, width in _compute_layer_shapes(len(vectors), links):
            layer = np.full((num_nodes, width), NO_NODE, np.int32)
            for start in range(0, num_nodes, _SEARCH_BATCH_SIZE):
                new_nodes = np.arange(start, min(start + _SEARCH_BATCH_SIZE, num_nodes))
                graph._insert(layer[:, :-1], new_nodes, links, beam)
            # Pruning may remove a node's last inbound link, so add a ring to keep all nodes reachable.
            successors = (np.arange(num_nodes) + 1) % num_nodes
            layer[:, -1] = np.where(
                (layer == successors[:, None]).any(1), NO_NODE, successors
            )
            graph.layers.append(layer)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, links: int
    ) -> "Graph":
        """Restore a graph from the ``neighbours`` array returned by :meth:`flat`."""
        shapes = _compute_layer_shapes(len(vectors), links)
        flat_layers = np.split(
            neighbours, np.cumsum([num_nodes * width for num_nodes, width in shapes])
        )
        layers = [
            flat_layer.reshape(shape) for flat_layer, shape in zip(flat_layers, shapes)
        ]
        return cls(_upcast_if_needed(vectors), layers)

    def flat(self) -> np.ndarray:
        """Flatten the adjacency arrays of all layers into one array."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest nodes and squared distances, nearest first."""
        queries = _upcast_if_needed(queries)
        vectors = self.vectors.astype(np.result_type(self.vectors, queries), copy=False)
        upper_graph = Graph(vectors, self.layers[:-1])
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE].astype(vectors.dtype)
            nodes = upper_graph._walk(
                self.layers[-1], batch, upper_graph._descend(batch), beam
            )
            distances = self._distances(batch.astype(np.float64), nodes)
            order = np.argsort(distances)
            results.append(
                (_take_along_rows(nodes, order), _take_along_rows(distances, order))
            )
        nodes, distances = map(np.concatenate, zip(*results))
        return nodes, distances

    def scan(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Find the exact ``k`` nearest nodes by brute force, in the same format as :meth:`search`."""
        all_nodes = np.arange(len(self.vectors))[None]
        results = []
        for query in queries.astype(np.float64):
            distances = self._distances(query[None], all_nodes)
            nearest = np.argsort(distances, kind="stable")[:, :k]
            results.append((nearest.copy(), _take_along_rows(distances, nearest)))
        nodes, distances = map(np.concatenate, zip(*results))
        return nodes, distances

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Run a greedy search down through all layers and return each query's final node."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers:
            entry_points = self._walk(layer, queries, entry_points, 1)[:, 0]
        return entry_points

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Beam search one layer until each query's ``beam`` nearest candidates are all expanded.

        Each candidate is packed into one integer: the high bits of its distance, its node ID plus 1,
        and a bit that marks it as unexpanded. A plain sort can then merge in new candidates.
        """
        low_mask = (2 << len(layer).bit_length()) - 1

        def pack_candidates(batch: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            distances = self._distances(batch, nodes).view(np.int64)
            return distances & ~low_mask | (2 * nodes + 2 + (nodes != NO_NODE))

        def unpack_node_ids(packed: np.ndarray) -> np.ndarray:
            return ((packed & low_mask) // 2 - 1).astype(np.int32)

        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        active = np.arange(len(queries))
        candidates = pack_candidates(queries, nodes)
        num_flags = len(layer) + 1
        # Each query has a visited flag for NO_NODE, followed by one for every node.
        is_visited = np.zeros(len(queries) * num_flags, bool)
        flag_offsets = active[:, None] * num_flags + 1
        is_visited[flag_offsets + NO_NODE] = is_visited[
            flag_offsets + entry_points[:, None]
        ] = True

        while len(active):
            is_unexpanded = (candidates & 1).astype(bool)
            rows = np.arange(len(active))[:, None]
            cols = np.argsort(~is_unexpanded, kind="stable")
            to_expand = candidates[rows, cols[:, :_STRIDE]]
            candidates[rows, cols[:, :_STRIDE]] = to_expand & ~1
            frontier = np.where(
                to_expand[..., None] & 1, layer[unpack_node_ids(to_expand)], NO_NODE
            )
            # Process the expanded nodes sequentially, because two of them may share a neighbour.
            for neighbours in frontier.swapaxes(0, 1):
                flag_indices = flag_offsets[active] + neighbours
                neighbours[is_visited[flag_indices]], is_visited[flag_indices] = (
                    NO_NODE,
                    True,
                )

            candidates = np.hstack(
                [
                    candidates,
                    pack_candidates(queries[active], frontier.reshape(len(active), -1)),
                ]
            )
            candidates = np.sort(candidates)[:, :beam]
            is_active = (candidates & 1).any(1)
            nodes[active[~is_active]] = unpack_node_ids(candidates[~is_active])
            active = active[is_active]
            candidates = candidates[is_active]
        return nodes

    def _insert(
        self, layer: np.ndarray, new_nodes: np.ndarray, links: int, beam: int
    ) -> None:
        """Link ``new_nodes`` to each other and to previously inserted nodes."""
        points = self.vectors[new_nodes]
        batch_distances = _pairwise_squared_distances(
            points - np.median(points, axis=0)
        )
        np.fill_diagonal(batch_distances, -np.inf)
        candidates = new_nodes[np.argsort(batch_distances)[:, 1 : links + 1]]
        if new_nodes[0]:
            entry_points = self._descend(points)
            nearest = self._walk(
                layer,
                points,
                np.where(entry_points < new_nodes[0], entry_points, 0),
                beam,
            )
            candidates = np.hstack([nearest, candidates])
        selected = self._diverse(new_nodes, candidates, links)
        layer[new_nodes, : selected.shape[1]] = selected

        rows, cols = np.nonzero(selected != NO_NODE)
        sources = new_nodes[rows]
        targets = selected[rows, cols]
        is_one_way = (layer[targets] != sources[:, None]).all(1)
        self._add_links(layer, targets[is_one_way], sources[is_one_way])

    def _add_links(
        self, layer: np.ndarray, sources: np.ndarray, others: np.ndarray
    ) -> None:
        """Link each node in ``sources`` to its counterpart in ``others``, pruning rows that overflow."""
        order = np.argsort(sources, kind="stable")
        width = layer.shape[1]
        sources, others = sources[order], others[order]
        batch_ids, cols = np.divmod(
            np.arange(len(sources)) - np.searchsorted(sources, sources), width
        )
        for batch_id in np.unique(batch_ids):
            in_batch = batch_ids == batch_id
            nodes, rows = np.unique(sources[in_batch], return_inverse=True)
            new_links = np.full((len(nodes), width), NO_NODE, np.int32)
            new_links[rows, cols[in_batch]] = others[in_batch]
            merged = np.sort(np.hstack([layer[nodes], new_links]))[:, ::-1]
            layer[nodes] = merged[:, :width]
            if (has_overflow := merged[:, width] != NO_NODE).any():
                candidates = merged[has_overflow, : width + cols[in_batch].max() + 1]
                selected = self._diverse(
                    nodes[has_overflow], candidates, round(_PRUNED_FILL_RATIO * width)
                )
                layer[nodes[has_overflow]] = NO_NODE
                layer[nodes[has_overflow], : selected.shape[1]] = selected

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` candidates per node with the HNSW neighbour selection heuristic.

        Candidates closer to the node than to any previously selected neighbour come first. Such
        links point in different directions, which keeps clusters connected.
        """
        distances = self._distances(self.vectors[nodes], candidates)
        order = np.argsort(distances)
        candidates = _take_along_rows(candidates, order)
        distances = _take_along_rows(distances, order)
        half_distances = (distances / 2).astype(self.vectors.dtype)
        occludes = np.empty((*candidates.shape, candidates.shape[1]), bool)
        for chunk in self._steps(len(nodes), candidates.shape[1]):
            centred = self.vectors.take(candidates[chunk], 0)
            centred -= self.vectors[nodes[chunk], None]
            # With the node as origin, b is closer to a than to the node if a . b > (a . a) / 2.
            occludes[chunk] = (
                centred @ centred.swapaxes(1, 2).copy() > half_distances[chunk, :, None]
            )
        is_selected = candidates != NO_NODE
        for col in range(candidates.shape[1]):
            is_selected[:, col + 1 :] &= ~(
                occludes[:, col, col + 1 :] & is_selected[:, [col]]
            )
        return _take_along_rows(
            candidates, np.argsort(~is_selected, kind="stable")[:, :k]
        )

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances from each query to its row of nodes; infinite for ``NO_NODE``."""
        valid_indices = np.flatnonzero(nodes != NO_NODE)
        rows = valid_indices // max(nodes.shape[1], 1)
        others = nodes.ravel()[valid_indices]
        distances = np.full(nodes.size, np.inf)
        for chunk in self._steps(len(valid_indices), 1):
            diffs = self.vectors.take(others[chunk], 0).astype(
                queries.dtype, copy=False
            )
            diffs -= queries.take(rows[chunk], 0)
            distances[valid_indices[chunk]] = np.einsum("ij,ij->i", diffs, diffs)
        return distances.reshape(nodes.shape)

    def _steps(self, num_items: int, vectors_per_item: int) -> Iterator[slice]:
        chunk_size = max(
            _DISTANCE_CHUNK_BYTES // max(vectors_per_item * self.vectors[0].nbytes, 1),
            1,
        )
        return (
            slice(start, start + chunk_size)
            for start in range(0, num_items, chunk_size)
        )


def _upcast_if_needed(vectors: np.ndarray) -> np.ndarray:
    """Cast the vectors to float64 if their squares could overflow or underflow float32."""
    max_abs = np.abs(vectors).max(1)
    is_safe = (
        _FLOAT32_SAFE_RANGE[0] <= max_abs.min()
        and max_abs.max() <= _FLOAT32_SAFE_RANGE[1]
    )
    return vectors if is_safe else vectors.astype(np.float64)


def _compute_layer_shapes(num_nodes: int, links: int) -> list[tuple[int, int]]:
    """Return each layer's (nodes, slots per node), top first. The last slot holds the ring link."""
    shapes = [(num_nodes, 2 * links + 1)]
    while (num_nodes := num_nodes // links) > 1:
        shapes.insert(0, (num_nodes, links + 1))
    return shapes


def _pairwise_squared_distances(points: np.ndarray) -> np.ndarray:
    """Return squared distances between the rows of a matrix, or of each matrix in a stack."""
    squared_norms = np.einsum("...i,...i->...", points, points)
    distances = points @ (-2 * points).swapaxes(-1, -2)
    distances += squared_norms[..., None]
    distances += squared_norms[..., None, :]
    return distances


def _take_along_rows(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, indices, axis=1)
