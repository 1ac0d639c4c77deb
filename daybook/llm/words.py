"""Vectorised 64-bit hashing of the words and word n-grams in a batch of texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
NOT_LINE_BREAK = byte_class(rb"[^\r\n]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words_with_sizes(
    texts: pa.Array, word_bytes: bytes
) -> tuple[Ragged, np.ndarray]:
    """Return the hashes and byte sizes of each text's words, after ASCII lowercasing.

    A word is a maximal run of ``word_bytes``, which must not include the line feed.
    """
    lines = Ragged.of_bytes(
        pc.binary_join_element_wise("", pc.ascii_lower(texts), "\n")
    )
    data = lines.values.tobytes() + b"\n" * 8
    in_word = np.frombuffer(data.translate(word_bytes), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(blocks + remaining.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_blocks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    num_tail_blocks = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, num_tail_blocks)
    block_offsets = 8 * concat_ranges(1, num_tail_blocks)
    tail_hashes = hash_blocks(
        starts[word_indices] + block_offsets, sizes[word_indices] - block_offsets
    )
    hashes[long_words] = mix64(
        hashes[long_words]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(num_tail_blocks)[:-1])
    )
    return Ragged(hashes, np.searchsorted(starts, lines.offsets)), sizes


def hash_words(texts: pa.Array, word_bytes: bytes) -> Ragged:
    return hash_words_with_sizes(texts, word_bytes)[0]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` words starting at each position, ignoring text boundaries."""
    window_hashes = hashes.copy()
    for offset in range(1, width):
        window_hashes *= _GOLDEN_RATIO
        window_hashes[:-offset] += hashes[offset:]
    return window_hashes


def hash_ngrams(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` words within each text, preserving order."""
    counts = np.maximum(words.lengths - width + 1, 0)
    return Ragged(
        hash_windows(words.values, width)[concat_ranges(words.offsets[:-1], counts)],
        lengths_to_offsets(counts),
    )


class HashIndex:
    """Lookup index for a small set of hashes. A prefilter on the high bits rejects most non-matches in one step."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        prefix_bits = min(len(hashes).bit_length() + 6, 24)
        self._shift = 64 - prefix_bits
        self._present = np.zeros(2**prefix_bits, bool)
        self._present[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's position in ``hashes``, in ascending order, and its position among the indexed hashes."""
        candidates = np.flatnonzero(
            self._present[(hashes >> self._shift).view(np.int64)]
        )
        range_starts = np.searchsorted(self._sorted, hashes[candidates])
        counts = (
            np.searchsorted(self._sorted, hashes[candidates], side="right")
            - range_starts
        )
        return (
            np.repeat(candidates, counts),
            self._order[concat_ranges(range_starts, counts)],
        )
