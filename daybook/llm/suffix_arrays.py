"""Multi-pattern search for short byte strings using a suffix array."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from daybook.llm.ragged import concat_ranges, run_start_mask


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix offsets of ``data``, sorted by at least their first ``depth`` bytes, zero-padded at the end.

    Uses prefix doubling: the n-byte ranks at two positions n apart give the order by 2n bytes.
    """
    keys = np.ndarray(len(data), ">u8", data + bytes(8), strides=1).astype(np.uint64)
    order, prefix_length = np.argsort(keys), 8
    while prefix_length < depth:
        sorted_keys = keys[order]
        ranks = np.zeros(len(data) + prefix_length, np.uint64)
        ranks[order] = np.cumsum(run_start_mask(sorted_keys) & (sorted_keys > 0))
        keys = ranks[:-prefix_length] << 32 | ranks[prefix_length:]
        # Few suffixes are still tied, and a stable sort is fast on nearly sorted input.
        order = order[np.argsort(keys[order], kind="stable")]
        prefix_length = 2 * prefix_length
    return order


class Patterns:
    """Byte strings to search for. Patterns must be non-empty."""

    def __init__(self, patterns: Sequence[bytes]) -> None:
        self.sizes = np.array([len(pattern) for pattern in patterns])
        self._depth = int(self.sizes.max())
        lower_bounds, upper_bounds = (
            np.array(
                [pattern.ljust(self._depth, pad_byte) for pattern in patterns],
                f"S{self._depth}",
            )
            for pad_byte in (b"\x00", b"\xff")
        )
        self._order = np.argsort(lower_bounds)
        self._least, self._greatest = (
            lower_bounds[self._order],
            upper_bounds[self._order],
        )

    def occurrences(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start offset and pattern index. Two binary searches find each pattern's suffix range."""
        suffixes = build_suffix_array(data, self._depth)
        prefixes = np.ndarray(
            len(data), f"S{self._depth}", data + bytes(self._depth), strides=1
        )[suffixes]
        range_starts = np.searchsorted(prefixes, self._least)
        counts = np.searchsorted(prefixes, self._greatest, side="right") - range_starts
        starts = suffixes[concat_ranges(range_starts, counts)]
        pattern_ids = np.repeat(self._order, counts)
        in_bounds = starts + self.sizes[pattern_ids] <= len(data)
        return starts[in_bounds], pattern_ids[in_bounds]
