"""Signature trees for set similarity joins within a single task.

Each leaf is a set, stored as a bitmap with one bit per token. An internal node holds the OR of its leaves' bitmaps and
their min and max set size, which bound the overlap, and hence the similarity, of any two sets under a pair of nodes.
Two trees are traversed together, pruning node pairs whose bound is below the threshold. The bound is exact for leaves.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FAN_OUT = 4
# Batch size for bitmap comparisons, in 64-bit words.
WORDS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of the tree. The children of node i start at index ``FAN_OUT * i`` one level down."""

    bitmaps: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> TreeLevel:
        """Build the parent level."""
        child_offsets = np.arange(0, len(self), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.least_size, child_offsets),
            np.maximum.reduceat(self.greatest_size, child_offsets),
        )


def build_leaves(
    set_ids: np.ndarray, bits: np.ndarray, sizes: np.ndarray, n_bits: int
) -> TreeLevel:
    """Build leaves where set ``set_ids[i]`` has bit ``bits[i]``. Tokens that cannot match count only in ``sizes``."""
    bitmaps = np.zeros((len(sizes), n_bits // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_ids, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )
    return TreeLevel(bitmaps, sizes, sizes)


def find_similar_pairs(
    left: TreeLevel, right: TreeLevel | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return leaf index pairs with Jaccard similarity >= ``threshold``. Self-join ``left`` if ``right`` is None."""
    is_self_join = right is None
    levels = [(left, left if is_self_join else right)]
    while max(map(len, levels[-1])) > 1:
        left_parents = levels[-1][0].parents()
        levels.append(
            (left_parents, left_parents if is_self_join else levels[-1][1].parents())
        )

    a = b = np.zeros(1, np.int32)
    child_a, child_b = np.divmod(np.arange(FAN_OUT**2, dtype=np.int32), FAN_OUT)
    for left_level, right_level in reversed(levels):
        a = (a[:, None] * FAN_OUT + child_a).ravel()
        b = (b[:, None] * FAN_OUT + child_b).ravel()
        is_valid = (a < len(left_level)) & (b < len(right_level))
        if is_self_join:
            is_valid &= a < b if left_level is left else a <= b
        a, b = a[is_valid], b[is_valid]
        is_candidate = _may_be_similar(left_level, a, right_level, b, threshold)
        a, b = a[is_candidate], b[is_candidate]
    return a, b


def _may_be_similar(
    ours: TreeLevel,
    a: np.ndarray,
    theirs: TreeLevel,
    b: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    is_candidate = np.empty(len(a), bool)
    batch_size = max(1, WORDS_PER_STEP // ours.bitmaps.shape[1])
    for start in range(0, len(a), batch_size):
        i = a[start : start + batch_size]
        j = b[start : start + batch_size]
        shared_bits = np.bitwise_count(ours.bitmaps[i] & theirs.bitmaps[j]).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(
            shared_bits, np.minimum(ours.greatest_size[i], theirs.greatest_size[j])
        )
        union = (
            np.maximum(ours.least_size[i], overlap)
            + np.maximum(theirs.least_size[j], overlap)
            - overlap
        )
        is_candidate[start : start + batch_size] = (
            overlap * threshold.denominator >= union * threshold.numerator
        )
    return is_candidate
