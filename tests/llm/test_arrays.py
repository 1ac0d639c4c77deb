"""Test the array helpers against plain Python implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.batches import ChunkCache, iter_slices
from daybook.llm.boosting import NewtonBooster, sigmoid
from daybook.llm.ragged import Ragged
from daybook.llm.suffix_arrays import Patterns
from daybook.llm.words import NOT_SPACE, hash_words, hash_ngrams

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-2, 2))))
def test_ragged_counts_and_sums_values_per_row(rows):
    ragged = Ragged.of_lists(pa.array(rows, pa.list_(pa.int64())))
    distinct, counts = ragged.tally()
    assert distinct.to_lists().to_pylist() == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        count for row in rows for _, count in sorted(Counter(row).items())
    ]
    assert ragged.reduce(np.add).tolist() == [sum(row) for row in rows]


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([" ", "\n", "a", "A", "é", "\0", "abcdefgh", "hgfedcba"])
        ).map("".join)
    )
)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts):
    tokenized = [re.findall(r"[^ \n]+", text.lower()) for text in texts]
    for width in (1, 3):
        ngrams = [
            [tuple(row[start : start + width]) for start in range(len(row) - width + 1)]
            for row in tokenized
        ]
        hashes = hash_ngrams(hash_words(pa.array(texts, pa.string()), NOT_SPACE), width)
        flat_ngrams = [ngram for row in ngrams for ngram in row]
        assert hashes.lengths.tolist() == [len(row) for row in ngrams]
        assert (
            len(set(flat_ngrams))
            == len(set(hashes.values))
            == len(set(zip(flat_ngrams, hashes.values)))
        )


@hypothesis_settings
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"a" * 9]), min_size=1).map(
        b"".join
    )
)
def test_suffix_array_finds_all_occurrences(data):
    patterns = [
        b"a",
        b"ab",
        b"\x00",
        b"a\x00\x00",
        b"\xff",
        b"a" * 10,
        b"a" * 18 + b"b",
        b"ba" * 17,
    ]
    actual = zip(*(values.tolist() for values in Patterns(patterns).occurrences(data)))
    expected = [
        (offset, n)
        for offset in range(len(data))
        for n, pattern in enumerate(patterns)
        if data.startswith(pattern, offset)
    ]
    assert sorted(actual) == expected


def test_iter_slices_keeps_all_texts_intact():
    texts = pa.array(["", "abc", "x" * 50, "", "de", "f" * 9, "g"])
    slices = list(iter_slices(texts, 10))
    assert len(slices) > 1 and pa.concat_arrays(slices).equals(texts)


def test_chunk_cache_recomputes_only_after_eviction():
    for limit, expected in [(1000, ["ab", " c", " d"]), (1, ["ab", " c", "ab", " d"])]:
        computed = []
        cache = ChunkCache(
            lambda chunks: computed.extend(chunks.to_pylist()) or pc.utf8_upper(chunks),
            pa.string(),
            limit=limit,
        )
        for text in ("ab c c", "ab d"):
            data = Ragged.of_bytes(pa.array([text]))
            assert (
                "".join(cache.values(data, data.values == 0x20)[0].to_pylist())
                == text.upper()
            )
        assert computed == expected


def test_boosted_trees_learn_interaction_and_match_manual_traversal():
    features = np.random.default_rng(0).uniform(size=(6000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    forest = NewtonBooster().fit(features[:1500], labels[:1500])
    margins = forest.margins(features[1500:])
    assert np.mean((sigmoid(margins) >= 0.5) == labels[1500:]) > 0.97

    expected_margin = forest.bias
    for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf):
        node = 0
        while node < len(feature):
            node = 2 * node + 1 + int(features[-1, feature[node]] > threshold[node])
        expected_margin += leaf[node - len(feature)]
    assert np.isclose(margins[-1], expected_margin)
