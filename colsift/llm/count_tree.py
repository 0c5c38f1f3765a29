"""An R-tree over the count vectors of sets, for set similarity search.

Tokens are hashed into groups, and each set is represented by its vector of per-group counts. The
intersection size of two sets is at most the sum of the element-wise minima of their vectors, and
the upper corner of a bounding box gives that bound for all points inside it (Zhang et al., 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

FANOUT = 8
# With more tokens per group, the count vectors of unrelated sets become too similar to prune.
_TOKENS_PER_GROUP = 2
_MIN_GROUPS, _MAX_GROUPS = 8, 4096


def meets_jaccard_threshold(
    overlap: np.ndarray | int, total_size: np.ndarray | int, threshold: Fraction
):
    """Return whether two sets meet ``threshold``, given their overlap and the sum of their sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


class CountTree:
    """A bulk-loaded R-tree over non-empty ``sets`` of hashed tokens."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        n_groups = min(
            max(int(self.sizes.mean()) // _TOKENS_PER_GROUP, _MIN_GROUPS), _MAX_GROUPS
        )
        points = np.stack(
            [np.bincount(tokens % n_groups, minlength=n_groups) for tokens in sets]
        )
        self.points = points.astype(np.min_scalar_type(points.max()))
        self._order = self._tiled(np.arange(len(sets)))
        # Levels are ordered top-down and hold each box's upper corner and minimum set size.
        self._levels = [(self.points[self._order], self.sizes[self._order])]
        while len(self._levels[0][1]) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FANOUT)
            boxes = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, boxes)

    def candidates(self, probe: int, threshold: Fraction) -> np.ndarray:
        """Return the indices of sets whose Jaccard similarity to ``probe`` may meet ``threshold``."""
        boxes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            boxes = (FANOUT * boxes[:, None] + np.arange(FANOUT)).ravel()
            boxes = boxes[boxes < len(min_sizes)]
            max_overlap = np.minimum(corners[boxes], self.points[probe]).sum(
                axis=1, dtype=np.int64
            )
            boxes = boxes[
                meets_jaccard_threshold(
                    max_overlap, min_sizes[boxes] + self.sizes[probe], threshold
                )
            ]
        return self._order[boxes]

    def _tiled(self, indices: np.ndarray) -> np.ndarray:
        """Sort ``indices`` into leaf order by splitting each box into slabs along its widest axis."""
        if len(indices) <= FANOUT:
            return indices
        points = self.points[indices]
        indices = indices[
            np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
        ]
        slab_size = FANOUT
        while slab_size * FANOUT < len(indices):
            slab_size *= FANOUT
        slabs = (
            indices[start : start + slab_size]
            for start in range(0, len(indices), slab_size)
        )
        return np.concatenate([self._tiled(slab) for slab in slabs])
