"""License detection using exact phrase matching and a set-similarity join of text blocks with license templates.

The join uses word bigrams as tokens. A block matches a template if it contains a given fraction of the
template's distinct tokens. Tokens are sorted by ascending corpus frequency, so that the prefix, length and
positional filters of Xiao et al. (2008) leave few candidates to verify. The filters produce no false
negatives, and token order only affects performance.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.batches import (
    to_struct_array,
    iter_slices,
    repartition_corpus,
    sanitize_text_column,
    with_fields,
)
from daybook.llm.license_templates import PHRASES, TEMPLATES
from daybook.llm.ragged import Ragged, concat_ranges, run_start_mask
from daybook.llm.words import (
    ALPHANUMERIC,
    HashIndex,
    hash_words,
    hash_ngrams,
    hash_windows,
)

_FIELDS = """
    n_words long,
    phrases array<struct<label: string, word: long>>,
    blocks array<struct<label: string, word: long, containment: double>>
"""


def _find_ngram_matches(words: Ragged, width: int, index: HashIndex) -> np.ndarray:
    """Look up ``width``-word n-grams in ``index``. Return three rows: text index, word offset and index entry."""
    positions, entries = index.find(hash_windows(words.values, width))
    rows = words.row_at(positions)
    return np.stack([rows, positions - words.offsets[rows], entries])[
        :, positions + width <= words.offsets[rows + 1]
    ]


class PhraseFinder:
    def __init__(self, phrases: Mapping[str, str]) -> None:
        words = hash_words(pa.array(list(phrases), pa.string()), ALPHANUMERIC)
        self._labels = pa.array(list(phrases.values()), pa.string())
        self._by_width = {}
        for width in set(words.lengths.tolist()) - {0}:
            phrase_ids = np.flatnonzero(words.lengths == width)
            self._by_width[width] = (
                HashIndex(hash_ngrams(words.take(phrase_ids), width).values),
                phrase_ids,
            )

    def find(self, words: Ragged) -> pa.ListArray:
        matches = [np.empty((3, 0), np.int64)]
        for width, (index, phrase_ids) in self._by_width.items():
            rows, positions, entries = _find_ngram_matches(words, width, index)
            matches.append(np.stack([rows, positions, phrase_ids[entries]]))
        rows, positions, phrases = np.unique(np.hstack(matches), axis=1)
        return Ragged.of_rows(
            to_struct_array(label=self._labels.take(phrases), word=positions),
            rows,
            len(words),
        ).to_lists()


class TemplateSets:
    """The label and distinct tokens of each template, with tokens encoded as zero-based ids."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        self.labels = pa.array(
            [label for label, texts in templates.items() for _ in texts], pa.string()
        )
        words = hash_words(
            pa.array(
                [text for texts in templates.values() for text in texts], pa.string()
            ),
            ALPHANUMERIC,
        )
        if (words.lengths < 2).any():
            raise ValueError("a template needs at least two words")
        bigrams, _ = hash_ngrams(words, 2).tally()
        hashes, token_ids = np.unique(bigrams.values, return_inverse=True)
        self.tokens = bigrams.holding(token_ids)
        self.token_count = len(hashes)
        self.index = HashIndex(hashes)
        self.longest = int(words.lengths.max(initial=1))


class ContainmentJoin:
    """Match text blocks to templates by token containment.

    Blocks are twice the length of the longest template and overlap by half, so every notice fits entirely
    within a block. Tokens that appear in no template cannot affect containment and are omitted from blocks.
    """

    def __init__(
        self, templates: TemplateSets, frequencies: np.ndarray, percent: int
    ) -> None:
        self._templates = templates
        self._rank = np.argsort(np.argsort(frequencies, kind="stable"))
        self._sets, _ = templates.tokens.holding(
            self._rank[templates.tokens.values]
        ).tally()
        self._needed = -(-self._sets.lengths * percent // 100)
        # Prefix filter: a matching block must contain one of the template's first (size - needed + 1) tokens.
        template_ids = self._sets.rows
        positions = concat_ranges(0, self._sets.lengths)
        prefix = np.flatnonzero(
            positions <= (self._sets.lengths - self._needed)[template_ids]
        )
        prefix = prefix[np.argsort(self._sets.values[prefix])]
        self._starting_with = Ragged.of_rows(
            template_ids[prefix], self._sets.values[prefix], templates.token_count
        )

    def matches(self, words: Ragged) -> pa.ListArray:
        """Return all matching (block, template) pairs for each text."""
        blocks, rows, starts = self._blocks(words)
        block_ids, template_ids = self._candidates(blocks)
        tokens = self._sets.take(template_ids)
        stride = self._templates.token_count
        in_block = np.isin(
            block_ids[tokens.rows] * stride + tokens.values,
            blocks.rows * stride + blocks.values,
        )
        overlap = tokens.holding(in_block).reduce(np.add)
        is_match = overlap >= self._needed[template_ids]
        labels = self._templates.labels.take(template_ids[is_match])
        containment = overlap[is_match] / tokens.lengths[is_match]
        results = to_struct_array(
            label=labels, word=starts[block_ids[is_match]], containment=containment
        )
        return Ragged.of_rows(results, rows[block_ids[is_match]], len(words)).to_lists()

    def _blocks(self, words: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return the sorted token set, text index and word offset of each block containing a template token."""
        step = self._templates.longest
        rows, positions, tokens = np.tile(
            _find_ngram_matches(words, 2, self._templates.index), 2
        )
        starts = (positions // step - np.repeat([0, 1], len(positions) // 2)) * step
        entries = np.stack([rows, starts, self._rank[tokens]])[
            :, (starts >= 0) & (positions + 2 <= starts + 2 * step)
        ]
        entries = entries[:, np.lexsort(entries[::-1])]
        rows, starts, ranks = entries[:, run_start_mask(*entries)]
        block_offsets = np.flatnonzero(run_start_mask(rows, starts))
        return (
            Ragged(ranks, np.append(block_offsets, len(ranks))),
            rows[block_offsets],
            starts[block_offsets],
        )

    def _candidates(self, blocks: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (block, template) pairs that pass the prefix, length and positional filters."""
        prefix_matches = self._starting_with.take(blocks.values)
        entries = prefix_matches.rows
        template_ids = prefix_matches.values
        block_ids = blocks.row_at(entries)
        length_mask = blocks.lengths[block_ids] >= self._needed[template_ids]
        entries = entries[length_mask]
        template_ids = template_ids[length_mask]
        block_ids = block_ids[length_mask]
        # Positional filter: enough tokens must remain in the block, counting from the first shared token.
        position_mask = (
            blocks.offsets[block_ids + 1] - entries >= self._needed[template_ids]
        )
        n_templates = max(len(self._sets), 1)
        return np.divmod(
            np.unique((block_ids * n_templates + template_ids)[position_mask]),
            n_templates,
        )


def _count_token_frequencies(docs: DataFrame, templates: TemplateSets) -> np.ndarray:
    """Count occurrences of each template token in the corpus. Each task emits one partial count per token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(templates.token_count, np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            tokens = _find_ngram_matches(
                hash_words(texts, ALPHANUMERIC), 2, templates.index
            )[2]
            counts += np.bincount(tokens, minlength=len(counts))
        yield pa.record_batch({"token": np.arange(len(counts)), "count": counts})

    partial_counts = (
        repartition_corpus(docs.select("text"))
        .select(sanitize_text_column().alias("text"))
        .mapInArrow(count_partition, "token long, count long")
    )
    totals = dict(partial_counts.groupBy("token").sum("count").collect())
    return np.array([totals.get(token, 0) for token in range(templates.token_count)])


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 80,
) -> DataFrame:
    """Scan each full text for license notices, adding or replacing ``n_words``, ``phrases`` and ``blocks``.

    A word is an ASCII-lowercased run of ASCII letters, digits and non-ASCII characters. ``phrases`` lists
    the ``label`` and zero-based ``word`` offset of every phrase match. ``blocks`` lists the same fields plus
    ``containment`` for every block and template whose containment is at least ``percent``. Both lists are
    ordered by position. Null or empty texts have zero words and empty lists. Duplicate rows are preserved,
    and empty input produces empty output.

    The corpus is read twice, once to rank the tokens and once to join, and is never shuffled.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    template_sets = TemplateSets(templates)
    finder = PhraseFinder(phrases)
    join = ContainmentJoin(
        template_sets, _count_token_frequencies(docs, template_sets), percent
    )

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        words = hash_words(texts, ALPHANUMERIC)
        return to_struct_array(
            n_words=words.lengths,
            phrases=finder.find(words),
            blocks=join.matches(words),
        )

    return with_fields(docs, scan_batch, _FIELDS)
