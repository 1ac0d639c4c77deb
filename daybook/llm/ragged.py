"""Ragged arrays: variable-length rows stored in one flat NumPy array for vectorised batch processing."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all i."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position and those where any column differs from its previous value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit integers. Packing key and index into one int64 is several times faster."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> Ragged:
        """Build ``num_rows`` rows from values and their row indices, which must be in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(num_rows + 1)))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Ragged:
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls(
            values, lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Ragged:
        """Return a zero-copy view of the strings' UTF-8 bytes. The strings must not be null."""
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
        ).astype(np.int64)
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with ``ufunc``. Empty rows yield 0."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result

    def where(self, mask: np.ndarray) -> Ragged:
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> Ragged:
        lengths = self.lengths[row_indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[row_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def tally(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_start = run_start_mask(values)
        is_start[self.offsets[:-1][self.lengths > 0]] = True
        return self.holding(values).where(is_start), run_lengths(is_start)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)
