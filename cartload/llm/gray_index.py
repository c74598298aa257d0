"""A hierarchical Hamming index over 64-bit fingerprints in Gray code order.

Adjacent fingerprints in Gray code order differ in few bits, so a contiguous range shares many. Each
node stores the bits common to all fingerprints in its subtree, excluding those its parent already
covers. A search accumulates Hamming distance as it descends and prunes a subtree as soon as the
distance exceeds the threshold. This is the HA-Index of Tang et al. (2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cartload.llm.batches import offsets_to_row_indices, concat_ranges

FAN_OUT = 4
STEP_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


@dataclass(frozen=True)
class Level:
    """One tree level: each node's `bits`, `mask`, last fingerprint index and child offsets.

    The children of node i are at `children[i]:children[i + 1]` in the next level. Leaves have none.
    """

    bits: np.ndarray
    mask: np.ndarray
    last: np.ndarray
    children: np.ndarray | None


class GrayIndex:
    """An index with one tree per fingerprint group, all built and searched together."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        self.order = np.lexsort((gray_rank(fingerprints), groups))
        self.fingerprints = fingerprints[self.order]
        self.roots = np.unique(groups, return_inverse=True)[1][self.order]
        self.levels = _build_levels(self.fingerprints, self.roots)
        self.visits = 0

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of same-group fingerprints within `max_distance`, in bounded batches."""
        count = len(self.fingerprints)
        stack = [(0, np.arange(count), self.roots, np.zeros(count, np.uint8))]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > STEP_SIZE:
                stack.append((depth, *(column[STEP_SIZE:] for column in frontier)))
            query, node, distance = (column[:STEP_SIZE] for column in frontier)
            self.visits += len(query)
            level = self.levels[depth]
            diff_bits = (self.fingerprints[query] ^ level.bits[node]) & level.mask[node]
            distance = distance + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distance <= max_distance) & (level.last[node] > query)
            )
            query = query[candidates]
            node = node[candidates]
            distance = distance[candidates]
            if level.children is None:
                yield self.order[query], self.order[node]
            elif len(candidates):
                starts = level.children[node]
                counts = level.children[node + 1] - starts
                children = concat_ranges(starts, counts)
                stack.append(
                    (depth + 1, query.repeat(counts), children, distance.repeat(counts))
                )

    def components(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component, using union-find."""
        parents = np.arange(len(self.fingerprints))
        for left, right in self.links(max_distance):
            while len(left):
                left = _find_roots(parents, left)
                right = _find_roots(parents, right)
                left, right = np.sort([left, right], axis=0)[:, left != right]
                np.minimum.at(parents, right, left)
        return _find_roots(parents, np.arange(len(parents)))


def _build_levels(bits: np.ndarray, groups: np.ndarray) -> list[Level]:
    """Merge adjacent nodes bottom-up until each group has one root. Return the levels root first."""
    mask = ~np.zeros_like(bits)
    last = np.arange(len(bits))
    children = None
    levels = []
    while (groups[1:] == groups[:-1]).any():
        index_in_group = np.arange(len(groups)) - np.searchsorted(groups, groups)
        offsets = np.append(np.flatnonzero(index_in_group % FAN_OUT == 0), len(groups))
        starts = offsets[:-1]
        parents = offsets_to_row_indices(offsets)
        parent_mask = np.bitwise_and.reduceat(
            mask & ~(bits ^ bits[starts][parents]), starts
        )
        levels.append(Level(bits, mask & ~parent_mask[parents], last, children))
        bits = bits[starts]
        groups = groups[starts]
        last = last[offsets[1:] - 1]
        mask, children = parent_mask, offsets
    return [Level(bits, mask, last, children), *reversed(levels)]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((parent_nodes := parents[nodes]) != nodes).any():
        parents[nodes] = parents[parent_nodes]
        nodes = parents[nodes]
    return nodes
