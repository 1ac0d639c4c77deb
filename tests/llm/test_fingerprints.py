"""Test I-Match fingerprints against the term sets they represent."""

import math
import re
from collections import Counter
from random import Random
from statistics import mean

from daybook.llm.fingerprints import (
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.llm.corpora import column, create_docs_df, generate_words
from tests.support import get_query_plan


def test_fingerprints_match_iff_terms_in_idf_range_match(either_spark):
    rng = Random(1)
    texts = [
        " ".join(
            ["the", *rng.choices("a b c d é f g h i j k l".split(), k=2), f"rare{n}"]
        )
        for n in range(200)
    ]
    texts += [text.upper().replace(" ", ", ") for text in texts[:20]] + [
        "the",
        "the",
        "the rare1",
        "",
        None,
    ]
    term_sets = [set(re.findall(r"\w+", (text or "").lower())) for text in texts]
    doc_frequencies = Counter(term for terms in term_sets for term in terms)
    lexicon = {
        term
        for term, count in doc_frequencies.items()
        if 1 <= math.log(len(texts) / count) <= 3
    }
    expected_keys = [
        frozenset(terms & lexicon) or text or ""
        for terms, text in zip(term_sets, texts)
    ]

    docs_df = create_docs_df(either_spark, texts)
    fingerprints_df = fingerprint_texts(docs_df, build_lexicon(docs_df, 1, 3))
    assert column(fingerprints_df, "n_terms") == [
        len(terms & lexicon) for terms in term_sets
    ]
    fingerprints = column(fingerprints_df, "fingerprint")
    assert (
        len(set(fingerprints))
        == len(set(expected_keys))
        == len(set(zip(fingerprints, expected_keys)))
        < 100
    )
    assert not re.search("Python|Pandas|InArrow", get_query_plan(fingerprints_df))


def test_similarity_decreases_as_more_words_are_replaced(spark):
    rng = Random(2)
    replacement_counts = [0, 2, 30, 100, 200]
    originals = [generate_words(rng, 200) for _ in range(40)]
    docs_df = create_docs_df(
        spark,
        [
            " ".join(generate_words(rng, count) + text[count:])
            for count in replacement_counts
            for text in originals
        ],
    )
    fingerprints = column(
        fingerprint_texts(docs_df, build_lexicon(docs_df)), "fingerprint"
    )
    pairs_df = create_docs_df(
        spark, fingerprints, original=fingerprints[:40] * len(replacement_counts)
    )
    scores = column(
        pairs_df.withColumn("likeness", fingerprint_similarity("text", "original")),
        "likeness",
    )
    identical, lightly_edited, partly_edited, half_replaced, unrelated = (
        mean(scores[start : start + 40]) for start in range(0, 200, 40)
    )
    assert (
        identical
        == 1
        > lightly_edited
        > 0.8
        > partly_edited
        > half_replaced
        > 0.1
        > 0.03
        > unrelated
    )
