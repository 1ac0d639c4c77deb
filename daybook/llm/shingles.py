"""Word shingle sets and prefix filtering for set similarity joins.

Under a global shingle ordering, two sets with enough overlap share a shingle in their prefixes
(Chaudhuri et al. 2006). Any ordering works, but putting the rarest shingles first means a typical text's
prefix contains only unique shingles, so shared boilerplate produces no candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod

from daybook.llm.batches import (
    to_struct_array,
    iter_slices,
    repartition_corpus,
    sanitize_text_column,
)
from daybook.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_start_mask,
    stable_argsort,
)
from daybook.llm.words import NOT_SPACE, HashIndex, hash_words, mix64, hash_ngrams
from daybook.operators.sizes import get_shuffle_partitions

SUMMARY_FIELDS = "set_id long, n_shingles long, recurring array<long>"
SLICE_BYTES = 4 * 1024**2

_POSTINGS_PER_BUCKET = 1_500_000
_PACKED_SCHEMA = "bucket int, set_ids array<long>, tokens array<{}>"

# A shingle is recurring if at least _RECURRING_SETS sets in one slice contain it. It is hot if it recurs in at least
# _HOT_SHINGLE_ROWS corpus rows and makes up at least 1 / _MAX_HOT_SHINGLES of all postings, which caps their number.
_RECURRING_SETS = 3
_HOT_SHINGLE_ROWS = 64
_MAX_HOT_SHINGLES = 2**20

# A token packs a shingle's frequency class into its high bits and its id into the rest, so tokens sort rarest first.
_RARITY_SHIFT = 56
_HOT_SHINGLE_RARITY = 127


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return sorted, distinct 64-bit hashes of each text's ``width``-word shingles. Shorter texts are hashed whole."""
    words = hash_words(texts, NOT_SPACE)
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingles = hash_ngrams(
        Ragged(padded, lengths_to_offsets(words.lengths + pad_lengths)), width
    )
    return shingles.holding(mix64(shingles.values)).tally()[0]


def compute_set_ids(sets: Ragged) -> np.ndarray:
    return sets.reduce(np.add).view(np.int64)


def to_list_array(sets: Ragged) -> pa.ListArray:
    return sets.holding(sets.values.view(np.int64)).to_lists()


def summarise_shingle_sets(texts: pa.Array, width: int) -> pa.StructArray:
    """Return the hash and size of each text's shingle set, and its shingles that recur within this batch."""
    sets = build_shingle_sets(texts, width)
    set_ids = compute_set_ids(sets)
    ordered = np.sort(sets.take(np.unique(set_ids, return_index=True)[1]).values)
    lag = _RECURRING_SETS - 1
    positions, _ = HashIndex(
        np.unique(ordered[lag:][ordered[lag:] == ordered[:-lag]])
    ).find(sets.values)
    recurring = Ragged(sets.values[positions], np.searchsorted(positions, sets.offsets))
    return to_struct_array(
        set_id=set_ids, n_shingles=sets.lengths, recurring=to_list_array(recurring)
    )


def find_hot_shingles(summaries: DataFrame, num_postings: int) -> HashIndex:
    """Return an index of the shingles with too many postings for one task, rarest first.

    Hot shingles sort last and need no exact count. Which ones are detected affects load balancing, never results.
    """
    counts = (
        summaries.select(explode("recurring").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_shingles = counts.where(
        col("count") >= max(_HOT_SHINGLE_ROWS, num_postings / _MAX_HOT_SHINGLES)
    ).toArrow()
    return HashIndex(
        hot_shingles.sort_by("count")["shingle"].to_numpy().view(np.uint64)
    )


def build_prefix_tokens(
    docs: DataFrame,
    sets: DataFrame,
    hot_shingles: HashIndex,
    num_postings: int,
    width: int,
    threshold_pct: int,
) -> DataFrame:
    """Return each ``token`` in the prefix of each ``set_id``, excluding tokens unique to that set.

    Two similar sets share such a token that is also flagged ``early`` in the smaller set. Postings are
    shuffled as arrays, first by shingle bucket for counting and then by set bucket. The bucket count
    scales with ``num_postings`` so that each bucket fits in one task.
    """
    num_buckets = max(
        num_postings // _POSTINGS_PER_BUCKET + 1,
        get_shuffle_partitions(docs.sparkSession),
    )
    texts = repartition_corpus(docs.select("text")).select(
        sanitize_text_column().alias("text")
    )
    shared_postings = (
        texts.mapInArrow(
            lambda batches: _build_postings(batches, width, hot_shingles, num_buckets),
            _PACKED_SCHEMA.format("int"),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda packed: _find_shared_postings(packed, num_buckets),
            _PACKED_SCHEMA.format("long"),
        )
    )
    set_sizes = sets.select(
        pmod("set_id", lit(num_buckets)).cast("int").alias("bucket"),
        "set_id",
        "n_shingles",
    )
    return (
        shared_postings.groupBy("bucket")
        .cogroup(set_sizes.groupBy("bucket"))
        .applyInArrow(
            lambda packed, sizes: _extract_prefixes(packed, sizes, threshold_pct),
            "set_id long, token long, early boolean",
        )
    )


def _pack_postings(
    buckets: np.ndarray, set_ids: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    order = stable_argsort(buckets)
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    set_ids, tokens = (
        Ragged(values[order], np.append(starts, len(order))).to_lists()
        for values in (set_ids, tokens)
    )
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "set_ids": set_ids,
            "tokens": tokens,
        }
    )


def _unpack_postings(packed: pa.Table) -> list[np.ndarray]:
    return [
        packed[name].combine_chunks().flatten().to_numpy()
        for name in ("set_ids", "tokens")
    ]


def _build_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    hot_shingles: HashIndex,
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield bucketed postings for each distinct set in a task. Within a bucket, shingles have 32-bit keys.

    A key collision only causes an extra comparison. Hot shingles are keyed by rank instead, and
    their postings are salted across negative bucket numbers.
    """
    seen: set[int] = set()
    for texts in (
        part for batch in batches for part in iter_slices(batch["text"], SLICE_BYTES)
    ):
        sets = build_shingle_sets(texts, width)
        unseen = {
            set_id: row
            for row, set_id in enumerate(compute_set_ids(sets).tolist())
            if set_id not in seen
        }
        seen.update(unseen)
        sets = sets.take(np.fromiter(unseen.values(), np.int64))
        set_ids = np.repeat(np.fromiter(unseen, np.int64), sets.lengths)
        buckets = ((sets.values >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)
        tokens = sets.values.astype(np.int32)
        positions, ranks = hot_shingles.find(sets.values)
        buckets[positions], tokens[positions] = (
            -1 - (set_ids[positions] + ranks) % num_buckets,
            ranks,
        )
        yield _pack_postings(buckets, set_ids, tokens)


def _find_shared_postings(packed: pa.Table, num_buckets: int) -> pa.Table:
    """Count one bucket's shingles and emit tokens for those found in multiple sets, rebucketed by set id."""
    bucket, (set_ids, keys) = packed["bucket"][0].as_py(), _unpack_postings(packed)
    if bucket < 0:
        return pa.table(
            _pack_postings(
                set_ids % num_buckets,
                set_ids,
                _HOT_SHINGLE_RARITY << _RARITY_SHIFT | keys.astype(np.int64),
            )
        )
    order = stable_argsort(keys)
    postings = Ragged(
        set_ids[order], lengths_to_offsets(run_lengths(run_start_mask(keys[order])))
    )
    shared = np.flatnonzero(postings.reduce(np.minimum) != postings.reduce(np.maximum))
    frequency_class = np.minimum(
        4 * np.log2(postings.lengths[shared]), _HOT_SHINGLE_RARITY - 1
    ).astype(np.int64)
    shingle_ids = (bucket << 32) % 2**_RARITY_SHIFT + keys[
        order[postings.offsets[shared]]
    ].view(np.uint32).astype(np.int64)
    set_ids = postings.take(shared)
    tokens = np.repeat(frequency_class << _RARITY_SHIFT | shingle_ids, set_ids.lengths)
    return pa.table(
        _pack_postings(set_ids.values % num_buckets, set_ids.values, tokens)
    )


def _extract_prefixes(packed: pa.Table, sets: pa.Table, threshold_pct: int) -> pa.Table:
    """Extract the prefixes of one bucket's sets. Shingles absent from ``packed`` are unique to a set and sort first."""
    (posting_set_ids, tokens), sets = _unpack_postings(packed), sets.sort_by("set_id")
    set_ids = sets["set_id"].to_numpy()
    sizes = sets["n_shingles"].to_numpy()
    rows = np.searchsorted(set_ids, posting_set_ids)
    order = stable_argsort(rows)
    shared, counts = Ragged.of_rows(tokens[order], rows[order], len(set_ids)).tally()
    # Each token appears once per task that saw the set, or twice as often if two shingles collide on it.
    num_shared = shared.holding(counts).reduce(np.add) // np.maximum(
        shared.holding(counts).reduce(np.minimum), 1
    )
    # Minimum overlap with any similar set, and with a similar set that is larger.
    min_overlap = -(-sizes * threshold_pct // 100)
    min_overlap_larger = -(-sizes * 2 * threshold_pct // (100 + threshold_pct))
    prefix_lengths = np.clip(num_shared - min_overlap + 1, 0, shared.lengths)
    return pa.table(
        {
            "set_id": np.repeat(set_ids, prefix_lengths),
            "token": shared.values[concat_ranges(shared.offsets[:-1], prefix_lengths)],
            "early": concat_ranges(0, prefix_lengths)
            <= np.repeat(num_shared - min_overlap_larger, prefix_lengths),
        }
    )
