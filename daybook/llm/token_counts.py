"""Byte-level BPE token counting, with merges vectorised across all pre-tokens in a batch."""

from __future__ import annotations

import json
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from daybook.llm.batches import ChunkCache, to_struct_array, with_fields
from daybook.llm.ragged import Ragged, lengths_to_offsets
from daybook.llm.words import byte_class

_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 2 * 1024**2
_BYTE_CLASSES = (
    byte_class(rb"[!-~]"),
    byte_class(rb"[A-Za-z]"),
    byte_class(rb"[.,;:!?]"),
)
_PROBE_TEXT = "It's  here.\n\nOr é (x),\n   12 34\t !\nEnd "


class MergeTable:
    """Lookup table from each mergeable symbol pair to its rank and merged symbol."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def surviving(self, sequences: Ragged) -> np.ndarray:
        """Return the number of symbols in each sequence after applying all merges. Sequences must be non-empty.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair. Finished sequences
        are dropped from the arrays, and only pairs adjacent to a new symbol are looked up again.
        """
        symbols = sequences.values.copy()
        offsets = sequences.offsets
        counts = sequences.lengths
        active = np.arange(len(sequences))
        stale = np.arange(len(symbols))
        ranks = np.empty(len(symbols), np.int32)
        while len(active):
            ranks[stale] = self._rank(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            lengths = np.diff(offsets)
            can_merge = min_ranks != _NO_MERGE
            keep = np.repeat(can_merge, lengths)
            pair_starts = _drop_overlapping_merges(
                np.flatnonzero(keep & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            ranks[pair_starts], keep[pair_starts + 1] = -1, False
            counts[active] = lengths - np.diff(np.searchsorted(pair_starts, offsets))
            active = active[can_merge]
            symbols = symbols[keep]
            ranks = ranks[keep]
            offsets = lengths_to_offsets(counts[active])
            merged_positions = np.flatnonzero(ranks < 0)
            stale = np.concatenate(
                [merged_positions, merged_positions[merged_positions > 0] - 1]
            )
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)


def _drop_overlapping_merges(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in runs such as "aaaaa" where adjacent pairs overlap."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_start) % 2 == 0]


def _find_pretoken_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed to follow a pre-token boundary.

    These are spaces and line feeds after a visible ASCII character, spaces before one, and punctuation
    after an ASCII letter.
    """
    text = b"\0" + data.tobytes() + b"\0"
    visible, letter, punctuation = (
        np.frombuffer(text.translate(table), bool) for table in _BYTE_CLASSES
    )
    space = data == 0x20
    return (
        (space | (data == 0x0A)) & visible[:-2]
        | space & visible[2:]
        | punctuation[1:-1] & letter[:-2]
    )


def _chunks(text: str) -> list[str]:
    data = text.encode()
    boundaries = [
        0,
        *np.flatnonzero(_find_pretoken_boundaries(np.frombuffer(data, np.uint8))),
        len(data),
    ]
    return [data[start:end].decode() for start, end in pairwise(boundaries)]


class BytePairCounter:
    """BPE token counter loaded from a ``tokenizers`` JSON file. Executors do not need access to the file.

    Uses the file's own normaliser and pre-tokenizer, since their Unicode tables are part of the
    tokenizer. Raises ``ValueError`` if the model is not byte-level BPE or its pre-tokens span words.
    """

    def __init__(self, path: str | Path) -> None:
        tokenizer = Tokenizer.from_file(str(path))
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(
                model[option]
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
            or any(
                token["normalized"] and self._normalizer is not None
                for token in added_tokens
            )
            or any(len(_chunks(f"a{special}a")) > 1 for special in special_tokens)
            or not self._splits_between_words()
        ):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer that splits between words"
            )
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = ByteLevel.alphabet()
        self._merges = MergeTable(vocabulary, model["merges"])
        self._inner, self._final = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for char in alphabet:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )

    def count(self, chunks: pa.Array) -> pa.Array:
        """Return the number of tokens in each string. Each special token counts as one."""
        pre_tokens = []
        chunk_offsets = [0]
        special_counts = []
        for chunk in chunks.to_pylist():
            parts = self._specials.split(chunk)
            for part in parts:
                pre_tokens += self._pre_tokens(part)
            chunk_offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        symbols = self._inner[code_points]
        symbols[offsets[1:] - 1] = self._final[code_points[offsets[1:] - 1]]
        counts = Ragged(
            self._merges.surviving(Ragged(symbols, offsets)), np.array(chunk_offsets)
        )
        return pa.array(counts.reduce(np.add) + special_counts, pa.int64())

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [token for token, _ in self._splitter.pre_tokenize_str(normalized)]

    def _splits_between_words(self) -> bool:
        return [
            token for chunk in _chunks(_PROBE_TEXT) for token in self._pre_tokens(chunk)
        ] == self._pre_tokens(_PROBE_TEXT)


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, replacing any existing columns with those names.

    Counts match the ``tokenizers`` library without BOS/EOS tokens, truncation or padding. Null or empty
    text gives 0 for both, duplicate rows are each counted, and empty input gives empty output.
    No shuffle is needed, and each task tokenizes each distinct word once.
    """
    cache = ChunkCache(BytePairCounter(tokenizer_path).count, pa.int64())

    def count_batch(texts: pa.Array) -> pa.StructArray:
        data = Ragged.of_bytes(texts)
        counts, offsets = cache.values(data, _find_pretoken_boundaries(data.values))
        return to_struct_array(
            n_bytes=data.lengths,
            n_tokens=Ragged(counts.to_numpy(), offsets).reduce(np.add),
        )

    return with_fields(docs, count_batch, "n_bytes long, n_tokens long", _SLICE_BYTES)
