"""Exact Jaccard similarity join of two batches of sets, using dual traversal of their signature trees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from daybook.llm.ragged import Ragged

_FAN_OUT = 4
_BITMAP_WORDS_PER_BATCH = 2**19


class TreeLevel(NamedTuple):
    """One tree level. Each node stores the bitwise OR of its descendant sets' token bitmaps and their size range."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        group_starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


class SignatureTree:
    """A bitmap tree. ``levels`` runs from the leaves to the root's children; ``members`` maps leaves to set indices.

    Leaves are sorted by minimum token and then by set size, which keeps ancestor bitmaps sparse
    and size ranges narrow.
    """

    def __init__(
        self,
        members: np.ndarray,
        tokens: Ragged,
        sizes: np.ndarray,
        words: int,
        height: int,
    ) -> None:
        self.members = members[
            np.lexsort([sizes[members], tokens.reduce(np.minimum)[members]])
        ]
        leaf_tokens = tokens.take(self.members)
        bitmaps = np.zeros((len(members), words), np.uint64)
        bits = np.uint64(1) << (leaf_tokens.values & 63).astype(np.uint64)
        np.add.at(
            bitmaps.reshape(-1),
            leaf_tokens.rows * words + (leaf_tokens.values >> 6),
            bits,
        )
        self.levels = [TreeLevel(bitmaps, sizes[self.members], sizes[self.members])]
        while len(self.levels) < height:
            self.levels.append(self.levels[-1].parents())


def find_similar_pairs(
    sets: Ragged, is_left: np.ndarray | None, threshold_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of set pairs with a Jaccard similarity of at least ``threshold_pct`` percent, each pair once.

    Pairs take one set from each side of the ``is_left`` mask; without a mask this is a self-join. No set may be empty.
    """
    tokens, words = _index_shared_tokens(sets, is_left)
    is_candidate = 100 * tokens.lengths >= threshold_pct * sets.lengths
    sides = (
        [is_candidate]
        if is_left is None
        else [is_candidate & is_left, is_candidate & ~is_left]
    )
    if not all(side.any() for side in sides):
        return
    height = 1
    while _FAN_OUT**height < max(side.sum() for side in sides):
        height += 1
    trees = [
        SignatureTree(np.flatnonzero(side), tokens, sets.lengths, words, height)
        for side in sides
    ]
    roots = np.zeros(1, np.int64)
    yield from _descend(trees[0], trees[-1], height - 1, roots, roots, threshold_pct)


def _index_shared_tokens(
    sets: Ragged, is_left: np.ndarray | None
) -> tuple[Ragged, int]:
    """Return each set's tokens shared across the join as 0-based bit indices, and the bitmap size in 64-bit words.

    Each shared token gets its own bit, so the overlap bound is exact at the leaves.
    """
    _, token_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    if is_left is not None:
        left_counts = np.bincount(token_ids[is_left[sets.rows]], minlength=len(counts))
        is_shared = (left_counts > 0) & (left_counts < counts)
    bit_indices = np.cumsum(is_shared) - 1
    return (
        sets.holding(bit_indices[token_ids]).where(is_shared[token_ids]),
        int(is_shared.sum()) // 64 + 1,
    )


def _descend(
    left_tree: SignatureTree,
    right_tree: SignatureTree,
    level: int,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recurse into the children of the given node pairs, pruning pairs that cannot reach the similarity threshold."""
    left_level = left_tree.levels[level]
    right_level = right_tree.levels[level]
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    batch_size = max(
        _BITMAP_WORDS_PER_BATCH // (left_level.bitmaps.shape[1] * _FAN_OUT**2), 1
    )
    for start in range(0, len(left_nodes), batch_size):
        left = (
            left_nodes[start : start + batch_size, None] * _FAN_OUT + left_child
        ).ravel()
        right = (
            right_nodes[start : start + batch_size, None] * _FAN_OUT + right_child
        ).ravel()
        is_valid = (left < len(left_level.bitmaps)) & (right < len(right_level.bitmaps))
        if left_tree is right_tree:
            is_valid &= left <= right if level else left < right
        left, right = left[is_valid], right[is_valid]

        shared_bits = np.bitwise_count(
            left_level.bitmaps[left] & right_level.bitmaps[right]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            shared_bits,
            np.minimum(left_level.largest[left], right_level.largest[right]),
        )
        min_sizes = left_level.smallest[left], right_level.smallest[right]
        min_union = np.maximum(np.add(*min_sizes) - max_overlap, np.maximum(*min_sizes))
        can_match = 100 * max_overlap >= threshold_pct * min_union
        if level:
            yield from _descend(
                left_tree,
                right_tree,
                level - 1,
                left[can_match],
                right[can_match],
                threshold_pct,
            )
        else:
            yield left_tree.members[left[can_match]], right_tree.members[
                right[can_match]
            ]
