"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A tree is stored as a list of distinct fingerprints, root first, and a parallel list of parent
indices. No two children of a node are at the same Hamming distance from it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from chargeatlas.llm.batches import to_list_array, places, chunk_by_size
from chargeatlas.operators.union_find import merge_groups

_DISTANCES = 65
_NODE_BATCH_SIZE = _MOST_VISITS_AT_ONCE = 1 << 16


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened fingerprints as unsigned integers, and the length of each list."""
    return lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy()


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).astype(np.int64)


def grow_trees(fingerprints: pa.Array) -> pa.Array:
    """Build a BK-tree from each list, as if inserting in order, and return the parent indices."""
    values, sizes = _flatten(fingerprints)
    roots = np.repeat(sizes.cumsum() - sizes, sizes)
    parents = roots.copy()
    pending = np.flatnonzero(places(sizes))
    while len(pending):
        nodes = parents[pending]
        edges = nodes * _DISTANCES + _hamming_distance(values[pending], values[nodes])
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices][edge_indices]
        is_occupied = children != pending
        pending = pending[is_occupied]
        parents[pending] = children[is_occupied]
    return to_list_array((parents - roots).astype(np.int32), sizes)


class BKForest:
    """A batch of BK-trees, with each node's children keyed by their distance from it."""

    def __init__(self, fingerprints: pa.ListArray, parents: pa.ListArray):
        self.values, sizes = _flatten(fingerprints)
        self._roots = sizes.cumsum() - sizes
        children = np.flatnonzero(places(sizes))
        parent_nodes = (parents.flatten().to_numpy() + np.repeat(self._roots, sizes))[
            children
        ]
        edges = parent_nodes * _DISTANCES + _hamming_distance(
            self.values[children], self.values[parent_nodes]
        )
        order = edges.argsort()
        self._edges = edges[order]
        self._children = children[order]

    def within(
        self, queries: pa.ListArray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of flat (query, node) indices for each tree's matches within ``radius``.

        By the triangle inequality, a query at distance d from a node can only match below the
        edges keyed d - radius to d + radius, so all other subtrees are pruned.
        """
        query_values, counts = _flatten(queries)
        stack = [
            np.stack([np.arange(len(query_values)), np.repeat(self._roots, counts)])
        ]
        while stack:
            frontier = stack.pop()
            if frontier.shape[1] > _MOST_VISITS_AT_ONCE:
                stack.extend(np.array_split(frontier, 2, axis=1))
                continue
            query_indices, nodes = frontier
            distance = _hamming_distance(
                query_values[query_indices], self.values[nodes]
            )
            yield query_indices[distance <= radius], nodes[distance <= radius]
            keys = nodes * _DISTANCES + (distance + [[-radius], [radius + 1]]).clip(
                0, _DISTANCES
            )
            starts, stops = np.searchsorted(self._edges, keys)
            if (child_counts := stops - starts).any():
                children = self._children[
                    np.repeat(starts, child_counts) + places(child_counts)
                ]
                stack.append(
                    np.stack([np.repeat(query_indices, child_counts), children])
                )


def _find_spanning_edges(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Return edges (a, b) that connect each row's ``queries`` to all their matches in its tree.

    Each fingerprint is linked only to the smallest one in its connected component, so the edge
    count is linear rather than quadratic in the component size.
    """
    forest = BKForest(batch["fingerprints"], batch["parents"])
    query_values, _ = _flatten(batch["queries"])
    vertices, vertex_ids = np.unique(
        np.concatenate([query_values, forest.values]), return_inverse=True
    )
    roots = np.arange(len(vertices))
    for query_indices, nodes in forest.within(batch["queries"], radius):
        merge_groups(
            roots, vertex_ids[query_indices], vertex_ids[len(query_values) + nodes]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
    signed = vertices.view(np.int64)
    return pa.record_batch({"a": signed[non_roots], "b": signed[roots[non_roots]]})


def find_links(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for rows holding a tree and its queries, processing trees in chunks."""
    for batch in batches:
        for chunk in chunk_by_size(batch["parents"].value_lengths(), _NODE_BATCH_SIZE):
            yield _find_spanning_edges(batch[chunk], radius)
