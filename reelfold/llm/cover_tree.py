"""Cover tree construction for one bounded cell of vectors, and dual-tree traversal.

Based on Beygelzimer, Kakade and Langford (ICML 2006). Distances are chord distances between
L2-normalized vectors, so a minimum cosine similarity corresponds to a maximum distance.
"""

from collections.abc import Iterator

import numpy as np

from reelfold.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# A distance computed from a rounded cosine may be off by the square root of the rounding error.
TOLERANCE = 1e-6
_NODE_BATCH_SIZE = 256


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Return the Euclidean distance between two unit vectors with the given cosine similarity."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return a vector ordering that makes every subtree contiguous, and the nodes, root first.

    The covering radius halves at each level, and every centre remains a centre in deeper levels.
    A node covers `count` points starting at `first`, all within `radius` of the point `centre`,
    and has `children` child nodes starting at `first_child`. The last level has one node per point.
    """
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    distances = chord_distance(unit_vectors @ unit_vectors.T)
    np.fill_diagonal(distances, 0)
    points = np.arange(len(unit_vectors))
    levels = [np.full(len(unit_vectors), distances.max(axis=1).argmin())]
    radius = distances[levels[0][0]].max()
    while (radius := radius / 2) > TOLERANCE and (levels[-1] != points).any():
        parents, centres = levels[-1], levels[-1].copy()
        uncovered = distances[points, parents] > radius
        for point in np.flatnonzero(uncovered):
            if uncovered[point]:
                covered = (
                    uncovered
                    & (parents == parents[point])
                    & (distances[point] <= radius)
                )
                centres[covered], uncovered[covered] = point, False
        levels.append(centres)
    levels.append(points)

    order = np.lexsort(levels[::-1])
    offsets_by_level = [run_offsets(centres[order]) for centres in levels]
    level_starts = lengths_to_offsets(
        np.array([len(offsets) - 1 for offsets in offsets_by_level])
    )
    nodes = []
    for depth, (centres, offsets) in enumerate(zip(levels, offsets_by_level)):
        child_depth = min(depth + 1, len(levels) - 1)
        child_offsets = level_starts[child_depth] + np.searchsorted(
            offsets_by_level[child_depth], offsets
        )
        nodes.append(
            {
                "centre": np.argsort(order)[centres[order][offsets[:-1]]],
                "radius": np.maximum.reduceat(
                    distances[order, centres[order]], offsets[:-1]
                ),
                "first": offsets[:-1],
                "count": np.diff(offsets),
                "first_child": child_offsets[:-1],
                "children": np.diff(child_offsets),
            }
        )
    return order, {
        name: np.concatenate([level[name] for level in nodes]) for name in nodes[0]
    }


class CoverTree:
    """A built cover tree, with its `vectors` in tree order and their `weights`."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.nodes = arrays
        self.vectors = arrays["vectors"].reshape(len(arrays["weights"]), -1)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        prefix_sums = lengths_to_offsets(arrays["weights"])
        self.node_weights = (
            prefix_sums[arrays["first"] + arrays["count"]]
            - prefix_sums[arrays["first"]]
        )

    def children_of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of `nodes` and the index of each child's parent within `nodes`."""
        counts = self.nodes["children"][nodes]
        parent_indices = np.repeat(np.arange(len(nodes)), counts)
        return concat_ranges(self.nodes["first_child"][nodes], counts), parent_indices

    def points_of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points under `nodes` and the node that each point belongs to."""
        counts = self.nodes["count"][nodes]
        return concat_ranges(self.nodes["first"][nodes], counts), np.repeat(
            nodes, counts
        )


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs whose point pairs are all linked, i.e. have a cosine of at least `min_cosine`.

    Each linked point pair is covered exactly once. A node pair is pruned if its bounding balls are
    too far apart, accepted if they are entirely within range, and otherwise expanded into its
    child pairs. Two single points are compared directly by cosine similarity.
    """
    max_distance = chord_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        left_nodes, right_nodes, is_candidate = stack.pop()
        left_centres = left.nodes["centre"][left_nodes]
        right_centres = right.nodes["centre"][right_nodes]
        cosines = left.vectors[left_centres] @ right.vectors[right_centres].T
        cosines /= np.outer(left.norms[left_centres], right.norms[right_centres])
        if left is right:
            cosines[left_centres[:, None] == right_centres] = 1
        margin = chord_distance(cosines) - max_distance
        radius_sum = (
            left.nodes["radius"][left_nodes, None]
            + right.nodes["radius"][right_nodes]
            + TOLERANCE
        )
        is_point_pair = np.outer(
            left.nodes["count"][left_nodes] == 1, right.nodes["count"][right_nodes] == 1
        )
        all_linked = np.where(
            is_point_pair, cosines >= min_cosine, margin < -radius_sum
        )
        left_indices, right_indices = np.nonzero(is_candidate & all_linked)
        yield left_nodes[left_indices], right_nodes[right_indices]

        is_candidate &= ~is_point_pair & (np.abs(margin) <= radius_sum)
        undecided_rows = np.flatnonzero(is_candidate.any(axis=1))
        # Bucket rows by candidate count so high-fanout nodes don't widen the other rows' matrices.
        fanout_buckets = np.frexp(is_candidate[undecided_rows].sum(axis=1))[1]
        for bucket in np.unique(fanout_buckets):
            bucket_rows = undecided_rows[fanout_buckets == bucket]
            for batch_rows in np.array_split(
                bucket_rows, -(-len(bucket_rows) // _NODE_BATCH_SIZE)
            ):
                candidate_cols = np.flatnonzero(is_candidate[batch_rows].any(axis=0))
                left_children, left_parents = left.children_of(left_nodes[batch_rows])
                right_children, right_parents = right.children_of(
                    right_nodes[candidate_cols]
                )
                child_mask = is_candidate[
                    np.ix_(batch_rows[left_parents], candidate_cols[right_parents])
                ]
                stack.append((left_children, right_children, child_mask))
