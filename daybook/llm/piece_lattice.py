"""Segment words into SentencePiece pieces by finding a path through a lattice.

Each occurrence of a piece is an edge from its start to its end position. Edges are sorted by position and
relaxed. For a unigram model, this selects the path with the highest total score.

BPE scores are merge ranks and are not additive. The BPE segmentation is the unique path in which every pair
of adjacent pieces encodes to the same two pieces in isolation. Relaxing an edge therefore means checking
whether its piece can follow the piece that ends at its start position.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from daybook.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)
from daybook.llm.suffix_arrays import Patterns

# Terminates each word in the indexed text. This byte never occurs in UTF-8, so no piece can span it.
_SEPARATOR = 0xFF
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_UNREACHED = -1
_SMALL_EDGE_COUNT = 64
_MAX_CACHED_PAIRS = 500_000

_EdgeRanges = Iterable[tuple[int, int]]


class PieceAdjacencyCache(dict):
    """Lazy cache of whether one piece can follow another, keyed by ``first * len(pieces) + second``."""

    def __init__(self, scores: dict[str, float]) -> None:
        super().__init__()
        self._scores, self._pieces = scores, list(scores)
        self._histories: dict[int, list[tuple[str, str, float]]] = {}

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        first, second = divmod(pair, len(self._pieces))
        merges_fully = self._history(second)[-1][0] == self._pieces[second]
        self[pair] = allowed = merges_fully and (
            first == _UNREACHED or self._stay_apart(first, second)
        )
        return allowed

    def _stay_apart(self, first: int, second: int) -> bool:
        """Check that BPE never merges across the boundary between two pieces.

        Both merge histories are replayed, highest score first, with ties going to the leftmost merge.
        """
        left_steps = iter(self._history(first))
        right_steps = iter(self._history(second))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging a piece's characters."""
        if piece not in self._histories:
            symbols, steps = list(self._pieces[piece]), []
            while True:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                index = scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[piece] = steps
        return self._histories[piece]


class PieceLattice:
    """Lattice-based word segmenter for unigram and BPE models.

    ``scores`` and ``ids`` list the normal pieces in the same order, and ``byte_ids`` holds each byte's
    fallback token id. Scores are log-probabilities if ``unigram`` is true, and merge ranks otherwise.
    """

    def __init__(
        self,
        scores: dict[str, float],
        ids: list[int],
        byte_ids: list[int],
        unigram: bool = False,
    ) -> None:
        self._log_probabilities = np.array(list(scores.values())) if unigram else None
        self._patterns = Patterns([piece.encode() for piece in scores])
        self._neighbours = PieceAdjacencyCache(scores)
        self._ids = np.array(ids, np.int32)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._parts = np.ones((256, 256), bool)
        self._parts[:, _CONTINUATION_BYTES] = False
        piece_bytes = np.frombuffer(
            bytes([_SEPARATOR]).join(piece.encode() for piece in scores), np.uint8
        )
        self._parts[piece_bytes[:-1], piece_bytes[1:]] = False

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: character starts that never follow the preceding byte within a piece."""
        return self._parts.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, using byte fallback for out-of-vocabulary characters."""
        raw = Ragged.of_bytes(words)
        text = Ragged(
            np.insert(raw.values, raw.offsets[1:], _SEPARATOR),
            lengths_to_offsets(raw.lengths + 1),
        )
        starts, pieces = self._patterns.occurrences(text.values.tobytes())
        backpointers = self._relax(starts, pieces, concat_ranges(0, text.lengths))

        ids = self._byte_ids[text.values]
        emit_mask = text.values != _SEPARATOR
        path_ends = backpointers != _UNREACHED
        path_ends[starts] = False
        ends = np.flatnonzero(self._walk_back(path_ends, backpointers))
        sizes = self._patterns.sizes[backpointers[ends]]
        ids[ends - 1] = self._ids[backpointers[ends]]
        emit_mask[concat_ranges(ends - sizes, sizes - 1)] = False
        return text.holding(ids).where(emit_mask).to_lists()

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, offset_in_word: np.ndarray
    ) -> np.ndarray:
        """Return each position's backpointer: the last piece in the segmentation of its word up to that position."""
        ends = starts + self._patterns.sizes[pieces]
        order = stable_argsort(offset_in_word[ends])
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        # Vectorise across words, processing one byte offset at a time.
        edge_ranges = pairwise(
            lengths_to_offsets(np.bincount(offset_in_word[ends])).tolist()
        )
        relax = (
            self._by_merges if self._log_probabilities is None else self._by_best_sum
        )
        return relax(
            starts, ends, pieces, edge_ranges, np.full(len(offset_in_word), _UNREACHED)
        )

    def _by_best_sum(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        edge_ranges: _EdgeRanges,
        backpointers: np.ndarray,
    ) -> np.ndarray:
        """Relax edges with the Viterbi algorithm, breaking score ties in favour of the longest final piece."""
        best_scores = np.zeros(len(backpointers))
        for low, high in edge_ranges:
            if low < high:
                path_scores = (
                    best_scores[starts[low:high]]
                    + self._log_probabilities[pieces[low:high]]
                )
                order = np.lexsort([starts[low:high], -path_scores, ends[low:high]])
                best = order[run_start_mask(ends[low + order])]
                best_scores[ends[low + best]], backpointers[ends[low + best]] = (
                    path_scores[best],
                    pieces[low + best],
                )
        return backpointers

    def _by_merges(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        edge_ranges: _EdgeRanges,
        backpointers: np.ndarray,
    ) -> np.ndarray:
        n_pieces = len(self._ids)
        adjacency = self._neighbours
        for low, high in edge_ranges:
            # At high offsets in long words, too few edges remain for vectorisation to pay off.
            if high - low < _SMALL_EDGE_COUNT:
                for edge in range(low, high):
                    if adjacency[
                        backpointers.item(starts.item(edge)) * n_pieces
                        + pieces.item(edge)
                    ]:
                        backpointers[ends.item(edge)] = pieces.item(edge)
            else:
                pairs = pa.array(
                    backpointers[starts[low:high]] * n_pieces + pieces[low:high]
                ).dictionary_encode()
                is_allowed = np.fromiter(
                    map(adjacency.__getitem__, pairs.dictionary.to_numpy().tolist()),
                    bool,
                )
                valid_edges = low + np.flatnonzero(is_allowed[pairs.indices.to_numpy()])
                backpointers[ends[valid_edges]] = pieces[valid_edges]
        return backpointers

    def _walk_back(self, path_ends: np.ndarray, backpointers: np.ndarray) -> np.ndarray:
        """Backtrack from ``path_ends`` and return a mask of the piece end positions along those paths."""
        on_path = path_ends.copy()
        positions = np.flatnonzero(path_ends)
        while len(positions):
            positions = positions - self._patterns.sizes[backpointers[positions]]
            positions = positions[backpointers[positions] != _UNREACHED]
            on_path[positions] = True
        return on_path
