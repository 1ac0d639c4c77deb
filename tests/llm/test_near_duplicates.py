"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import near_duplicates
from daybook.llm.crosscheck import DUPLICATE_GROUPS_SQL
from daybook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from daybook.llm.queries import duplicate_groups
from daybook.llm.ragged import Ragged
from daybook.llm.signature_trees import find_similar_pairs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    apply_random_edits,
    create_docs_df,
    generate_words,
)
from tests.support import assert_equals_sql


def is_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_duplicate_groups(texts: list, width: int, percent: int) -> list[tuple]:
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        {
            tuple(row[start : start + width])
            for start in range(max(len(row) - width + 1, 1))
        }
        - {()}
        for row in tokenized
    ]
    edges = [
        pair
        for pair in combinations(range(len(shingles)), 2)
        if is_similar(shingles[pair[0]], shingles[pair[1]], percent)
    ]
    component_ids = list(range(len(shingles)))
    degrees = np.bincount(np.ravel(edges), minlength=len(shingles))
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in range(len(shingles))
    ]


def generate_corpus() -> list[str | None]:
    """Generate near-duplicate groups (one large), a long chain, boilerplate, and pairs at and just below 75% similarity."""
    rng = Random(4)
    originals = [generate_words(rng, rng.randrange(8, 120)) for _ in range(40)]
    texts = [
        apply_random_edits(rng, original, rng.randrange(4))
        for original in originals
        for _ in range(3)
    ]
    large_group_words = generate_words(rng, 70)
    footer = generate_words(rng, 30)
    chain_words = generate_words(rng, 200)
    texts += [
        apply_random_edits(rng, large_group_words, rng.randrange(4)) for _ in range(220)
    ]
    texts += [generate_words(rng, rng.randrange(12)) + footer for _ in range(100)]
    texts += [chain_words[start : start + 50] for start in range(0, 150, 5)]
    for n_shared_shingles in (30, 29):
        base = generate_words(rng, 44)
        texts += [base, base[: n_shared_shingles + 4]]
    short_texts = [
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a b c d e",
        "a b c d e a b c d e",
        None,
        "",
    ]
    corpus = [*map(" ".join, texts), *short_texts, *EDGE_CASE_TEXTS]
    rng.shuffle(corpus)
    return corpus


TEXTS = generate_corpus()


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_signature_trees_return_each_similar_pair_once(percent):
    rng = Random(percent)
    sets = [
        set(rng.sample(range(start, start + 12), rng.randint(1, 11)))
        for start in [0, 5, 300, 700] * 40
    ]
    ragged = Ragged.of_lists(pa.array(map(list, sets)))
    is_left = np.arange(len(sets)) % 3 == 0
    similar_pairs = [
        pair
        for pair in combinations(range(len(sets)), 2)
        if is_similar(sets[pair[0]], sets[pair[1]], percent)
    ]
    for sides, expected in [
        (None, similar_pairs),
        (is_left, [(a, b) for a, b in similar_pairs if is_left[a] != is_left[b]]),
    ]:
        actual = [
            tuple(sorted(pair))
            for batch in find_similar_pairs(ragged, sides, percent)
            for pair in zip(*batch)
        ]
        assert expected and sorted(actual) == expected


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_shingles=500),
        SimilarityConfig(2, 50, 3000),
    ],
)
def test_groups_and_edge_counts_match_brute_force(shuffling_spark, similarity):
    actual = find_near_duplicate_groups(
        create_docs_df(shuffling_spark, TEXTS), similarity
    ).collect()
    assert sorted(actual) == brute_force_duplicate_groups(
        TEXTS, similarity.width, similarity.percent
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(tile_shingles=500)]
)
def test_deduplication_keeps_first_document_per_group(spark, similarity):
    component_ids = {
        component_id
        for _, _, component_id, _ in brute_force_duplicate_groups(TEXTS, 5, 75)
    }
    actual = drop_near_duplicates(create_docs_df(spark, TEXTS), similarity).collect()
    assert sorted(actual) == [
        (doc_id, TEXTS[doc_id]) for doc_id in sorted(component_ids)
    ]


def test_deduplicates_large_group_without_joining_all_tiles(spark, monkeypatch):
    base_text = " ".join(generate_words(Random(5), 30))
    join_tiles = near_duplicates._join_tiles
    partner_counts = []
    single_match_text = f"{base_text} 1 2 3 4 5 6 7 8 9"
    unmatched_text = f"{base_text} a b c d e f g h"
    texts = [
        *(f"{base_text} {number}" for number in range(2000)),
        single_match_text,
        unmatched_text,
    ]

    def join_tiles_spy(docs_df, routes_df, similarity):
        partner_counts.append(routes_df.selectExpr("sum(size(partners))").first()[0])
        return join_tiles(docs_df, routes_df, similarity)

    monkeypatch.setattr(near_duplicates, "_join_tiles", join_tiles_spy)
    deduplicated_df = drop_near_duplicates(
        create_docs_df(spark, texts), SimilarityConfig(tile_shingles=500)
    )
    assert column(deduplicated_df, "text") == [texts[0], unmatched_text]
    assert sum(partner_counts) < 5 * len(texts)


def test_sample_corpus_groups_match_reference_sql(spark, samples):
    folder = str(samples / "sf0.01")
    assert_equals_sql(duplicate_groups(spark, folder), folder, DUPLICATE_GROUPS_SQL)
