"""Detect benchmark contamination in documents using word-level approximate matching.

An item that allows k word edits is split into k + 1 segments. By the pigeonhole principle, every match
contains at least one segment unchanged. Exact segment hits therefore identify all candidate spans, which
are then verified with Myers' bit-parallel edit distance algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from daybook.llm.batches import (
    map_text_batches,
    iter_slices,
    repartition_corpus,
    sanitize_text_column,
)
from daybook.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_start_mask
from daybook.llm.words import ALPHANUMERIC, HashIndex, hash_words, hash_windows
from daybook.scratch import stage

MAX_EDIT_PERCENT = 20
MIN_WORDS = 6
BLOCK_BYTES = 32 * 1024**2

_MATCHES_SCHEMA = "array<struct<item_id: long, distance: int, end_word: long>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "end_word": pa.int64()})
)


def extract_normalized_words(texts: pa.Array) -> Ragged:
    """Split texts into lowercase alphanumeric words and hash them. In unspaced scripts, each character is a word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    spaced = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    return hash_words(spaced, ALPHANUMERIC)


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span.

    Myers (1999): two bit vectors encode the positive and negative vertical deltas in a column of the distance matrix.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | (full_mask & ~(diag_zero | v_pos))
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        v_pos = full_mask & (h_neg << 1 | ~(diag_zero | h_pos << 1))
        v_neg = full_mask & diag_zero & h_pos << 1
        if distance < best[0]:
            best = (distance, end)
            if not distance:
                break
    return best


class BenchmarkSegmentIndex:
    """A hash index of the segments of a block of benchmark items, grouped by segment length in words."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int) -> None:
        self._ids = items["item_id"].to_pylist()
        texts = items["text"].combine_chunks().cast(pa.string())
        batches = [
            extract_normalized_words(text_slice)
            for text_slice in (texts[:0], *iter_slices(texts))
        ]
        lengths = np.concatenate([batch.lengths for batch in batches])
        self._items = Ragged(
            np.concatenate([batch.values for batch in batches]),
            lengths_to_offsets(lengths),
        )
        self._lengths = lengths
        self._budgets = lengths * error_percent // 100

        segment_counts = np.where(lengths >= max(min_words, 1), self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(lengths)), segment_counts)
        segment_idx = concat_ranges(0, segment_counts)
        start, end = (
            i * lengths[item_idx] // segment_counts[item_idx]
            for i in (segment_idx, segment_idx + 1)
        )
        self._pieces = {}
        for width in np.unique(end - start).tolist():
            mask = end - start == width
            hashes = hash_windows(self._items.values, width)[
                self._items.offsets[item_idx[mask]] + start[mask]
            ]
            self._pieces[width] = (HashIndex(hashes), item_idx[mask], start[mask])

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, the closest match of every item found within its maximum edit distance."""
        words = extract_normalized_words(texts)
        matches = [{} for _ in range(len(texts))]
        for row, item, start, end in self._stretches(words):
            pattern = self._items[item].tolist()
            span = words[row][start:end].tolist()
            # Each item word missing from the span costs an edit. This lower bound prunes most false positives.
            if len(set(pattern).difference(span)) > self._budgets[item]:
                continue
            distance, match_end = find_closest_match(pattern, span)
            if distance <= self._budgets[item] and (
                item not in matches[row] or distance < matches[row][item][1]
            ):
                matches[row][item] = (self._ids[item], distance, start + match_end)
        return pa.array(
            [list(leaks.values()) for leaks in matches], _MATCHES_ARROW_TYPE
        )

    def _stretches(self, words: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield a candidate word span (row, item, start, end) around each segment hit, merging overlapping spans."""
        hits = [np.empty((3, 0), np.int64)]
        for width, (index, items, starts) in self._pieces.items():
            positions, segments = index.find(hash_windows(words.values, width))
            rows = words.row_at(positions)
            hits.append(
                np.stack(
                    [
                        rows,
                        items[segments],
                        positions - words.offsets[rows] - starts[segments],
                    ]
                )
            )
        hits = np.hstack(hits)
        rows, items, aligned_starts = hits[:, np.lexsort(hits[::-1])]
        starts = np.maximum(aligned_starts - self._budgets[items], 0)
        ends = aligned_starts + self._lengths[items] + self._budgets[items]
        is_new_span = run_start_mask(rows, items) | (starts > np.roll(ends, 1))
        for first, stop in pairwise([*np.flatnonzero(is_new_span).tolist(), len(rows)]):
            yield rows.item(first), items.item(first), starts.item(first), ends.item(
                stop - 1
            )


def _iter_leak_columns(
    benchmark: DataFrame, error_percent: int, min_words: int, block_bytes: int
) -> Iterator[Column]:
    """Yield a column of leaks for each benchmark block of about ``block_bytes``, loading one block at a time."""
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100")
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text_column().alias("text")
    )
    num_blocks = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    for block_idx in range(num_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        ).distinct()
        yield map_text_batches(
            BenchmarkSegmentIndex(block.toArrow(), error_percent, min_words).search,
            _MATCHES_SCHEMA,
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = MAX_EDIT_PERCENT,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) found in each text.

    An item matches if inserting, deleting or substituting at most ``error_percent`` of its words yields a
    span of the text, ignoring case, whitespace and punctuation. Each leak has the ``item_id``, the minimum
    edit ``distance``, and the ``end_word`` (zero-based, exclusive) of the first span at that distance.

    Items that are null or have fewer than ``min_words`` words are not evidence of contamination and never match.
    Duplicate items count once, duplicate documents each get their own list, and null or empty text gets an empty one.
    Long texts are searched in full. An empty corpus produces no rows, and an empty benchmark produces no leaks.

    The corpus is never shuffled. It is scanned once per ``block_bytes`` of the benchmark and staged
    between blocks. No process holds more than one block at a time.
    """
    df = repartition_corpus(docs).withColumn("leaks", array().cast(_MATCHES_SCHEMA))
    for block_idx, leaks in enumerate(
        _iter_leak_columns(benchmark, error_percent, min_words, block_bytes)
    ):
        df = (stage(df).rows if block_idx else df).withColumn(
            "leaks", sort_array(concat("leaks", leaks))
        )
    return df


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = MAX_EDIT_PERCENT,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` finds a match, and return the rest unchanged."""
    df = repartition_corpus(docs)
    for block_idx, leaks in enumerate(
        _iter_leak_columns(benchmark, error_percent, min_words, block_bytes)
    ):
        df = (stage(df).rows if block_idx else df).where(size(leaks) == 0)
    return df
