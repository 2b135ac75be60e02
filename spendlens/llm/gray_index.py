"""A hierarchical index for Hamming distance search over the fingerprints of one task.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", EDBT
2015. Fingerprints that are adjacent in Gray code order share most leading bits. Each node stores the bits common to
all its fingerprints that no ancestor already stores, so a search compares each bit once as it descends, and prunes a
subtree as soon as the accumulated distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
# Traverse depth-first in batches of this size, so memory usage does not depend on the number of matching pairs.
_VISITS_PER_STEP = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class _IndexLevel(NamedTuple):
    """One tree level. Each node spans `width` consecutive fingerprints and stores a bit mask and the masked values."""

    width: int
    masks: np.ndarray
    patterns: np.ndarray


class GrayIndex:
    """An index over unsigned fingerprints for finding similar pairs within the same cell."""

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray):
        self._order = np.lexsort([gray_rank(fingerprints), cells])
        self._fingerprints, cells = fingerprints[self._order], cells[self._order]
        self._cell_ends = cells.searchsorted(cells, "right")

        self._levels: list[_IndexLevel] = []
        and_bits = or_bits = self._fingerprints
        shared_mask, width = ~np.zeros_like(and_bits), 1
        while len(shared_mask) > 1:
            starts = np.arange(0, len(shared_mask), _FAN_OUT)
            parent_and = np.bitwise_and.reduceat(and_bits, starts)
            parent_or = np.bitwise_or.reduceat(or_bits, starts)
            parent_shared_mask = ~(parent_and ^ parent_or)
            node_masks = (
                shared_mask
                & ~parent_shared_mask[np.arange(len(shared_mask)) // _FAN_OUT]
            )
            self._levels.append(_IndexLevel(width, node_masks, and_bits & node_masks))
            and_bits = parent_and
            or_bits = parent_or
            shared_mask = parent_shared_mask
            width = width * _FAN_OUT
        self._levels.append(_IndexLevel(width, shared_mask, and_bits & shared_mask))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of input index pairs within Hamming distance `max_distance`. Each pair appears once."""
        size = len(self._fingerprints)
        root_height = len(self._levels) - 1
        stack = [
            (
                root_height,
                np.arange(size),
                np.zeros(size, np.int64),
                np.zeros(size, np.uint8),
            )
        ]
        while stack:
            height, *visits = stack.pop()
            if len(visits[0]) > _VISITS_PER_STEP:
                stack.append(
                    (height, *(column[_VISITS_PER_STEP:] for column in visits))
                )
            queries, nodes, distances = (column[:_VISITS_PER_STEP] for column in visits)
            level = self._levels[height]
            diff_bits = (
                self._fingerprints[queries] & level.masks[nodes] ^ level.patterns[nodes]
            )
            distances = distances + np.bitwise_count(diff_bits)
            in_range = distances <= max_distance
            queries = queries[in_range]
            nodes = nodes[in_range]
            distances = distances[in_range]
            if not height:
                yield self._order[queries[queries != nodes]], self._order[
                    nodes[queries != nodes]
                ]
            elif len(queries):
                # Only visit children that contain fingerprints after the query and in the same cell.
                width = self._levels[height - 1].width
                children = nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
                starts = np.maximum(children * width, queries[:, None] + 1)
                rows, columns = np.nonzero(
                    starts
                    < np.minimum((children + 1) * width, self._cell_ends[queries, None])
                )
                stack.append(
                    (
                        height - 1,
                        queries[rows],
                        children[rows, columns],
                        distances[rows],
                    )
                )
