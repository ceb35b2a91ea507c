"""A packed R-tree for similarity self-joins over count vectors.

The overlap of two sets is at most the sum of the element-wise minima of their count vectors. The
same sum over the upper corners of two bounding boxes bounds every pair of points inside them, so
the join can prune pairs of boxes that cannot contain a match.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from skyrisk.llm.jaccard.shingles import SimilarityConfig

FANOUT = 8

_PAIRS_PER_STEP = 4096
_TILE, _SIZE, _COUNTS = 0, 1, slice(2, None)


class _Boxes(NamedTuple):
    """Lower and upper corners of the bounding boxes at one tree level."""

    low: np.ndarray
    high: np.ndarray

    def parents(self) -> "_Boxes":
        def reduce_corners(corners: np.ndarray, reducer: np.ufunc) -> np.ndarray:
            padded = np.pad(corners, ((0, -len(corners) % FANOUT), (0, 0)), "edge")
            return reducer.reduce(padded.reshape(-1, FANOUT, corners.shape[1]), axis=1)

        return _Boxes(
            reduce_corners(self.low, np.minimum), reduce_corners(self.high, np.maximum)
        )


class CountRTree:
    """An R-tree of sets, bulk-loaded so that adjacent points have similar sizes and counts.

    `tiles` holds small integer ids, and only points in the same tile are compared. `counts` may
    omit shingles that are known to occur in no other set.
    """

    def __init__(
        self, tiles: np.ndarray, sizes: np.ndarray, counts: np.ndarray
    ) -> None:
        first_half_sum = counts[:, : counts.shape[1] // 2].sum(axis=1)
        self._order = np.lexsort((first_half_sum, sizes, tiles))
        points = np.column_stack([tiles, sizes, counts]).astype(np.int32)[self._order]
        self._levels = [_Boxes(points, points)]
        while len(self._levels[-1].low) > 1:
            self._levels.append(self._levels[-1].parents())

    def connect(
        self,
        similarity: SimilarityConfig,
        labels: np.ndarray,
        verify: Callable[[int, int], bool] | None = None,
    ) -> None:
        """Merge the `labels` of matching points in place, keeping the lower label.

        A pair matches if it passes the overlap bound and the optional `verify` check. Pairs that
        are already connected are skipped, so a cluster of near-duplicates takes linear time.
        """
        for left_rows, right_rows in self._surviving_pairs(similarity, labels):
            for left, right in zip(left_rows.tolist(), right_rows.tolist()):
                if labels[left] != labels[right] and (
                    not verify or verify(left, right)
                ):
                    min_label, max_label = sorted((labels[left], labels[right]))
                    labels[labels == max_label] = min_label

    def _surviving_pairs(
        self, similarity: SimilarityConfig, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs by traversing node pairs depth-first in bounded batches."""
        root = np.zeros(1, np.intp)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            level, left, right = stack.pop()
            needs_check = self._share_a_tile(level, left, right)
            needs_check &= ~self._connected(level, left, right, labels)
            left = left[needs_check]
            right = right[needs_check]
            passes_bound = self._may_link(level, left, right, similarity)
            left = left[passes_bound]
            right = right[passes_bound]
            if level == 0:
                yield self._order[left], self._order[right]
                continue
            left, right = self._child_pairs(level, left, right)
            for start in reversed(range(0, len(left), _PAIRS_PER_STEP)):
                batch = slice(start, start + _PAIRS_PER_STEP)
                stack.append((level - 1, left[batch], right[batch]))

    def _share_a_tile(
        self, level: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        low, high = self._levels[level]
        return high[left, _TILE] >= low[right, _TILE]

    def _connected(
        self, level: int, left: np.ndarray, right: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return whether all points under both nodes have the same label."""
        leaf_labels = labels[self._order]
        offsets = np.arange(0, len(labels), FANOUT**level)
        min_labels = np.minimum.reduceat(leaf_labels, offsets)
        max_labels = np.maximum.reduceat(leaf_labels, offsets)
        return (min_labels[left] == max_labels[right]) & (
            max_labels[left] == min_labels[right]
        )

    def _may_link(
        self,
        level: int,
        left: np.ndarray,
        right: np.ndarray,
        similarity: SimilarityConfig,
    ) -> np.ndarray:
        low, high = self._levels[level]
        minima = np.minimum(high[left], high[right])
        max_overlap = np.minimum(minima[:, _COUNTS].sum(axis=1), minima[:, _SIZE])
        return similarity.reached(
            max_overlap, low[left, _SIZE] + low[right, _SIZE].astype(np.int64)
        )

    def _child_pairs(
        self, level: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        left = (FANOUT * left[:, None] + left_child).ravel()
        right = (FANOUT * right[:, None] + right_child).ravel()
        is_valid = (left <= right) & (right < len(self._levels[level - 1].low))
        return left[is_valid], right[is_valid]
