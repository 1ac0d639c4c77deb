"""Test license scanning against a brute-force comparison of every block with every template."""

import re
from itertools import pairwise
from random import Random

import pytest

from daybook.llm.license_templates import PHRASES, TEMPLATES
from daybook.llm.licenses import scan_licenses
from daybook.llm.queries import license_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_docs_df,
    generate_words,
)


def split(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


NOTICES = [(label, split(text)) for label, texts in TEMPLATES.items() for text in texts]


def brute_force_license_matches(words: list[str], percent: int) -> list[tuple]:
    stride = max(len(notice) for _, notice in NOTICES)
    matches = []
    for start in range(0, len(words), stride):
        block_bigrams = set(pairwise(words[start : start + 2 * stride]))
        for label, notice in NOTICES:
            notice_bigrams = set(pairwise(notice))
            if 100 * len(notice_bigrams & block_bigrams) >= percent * len(
                notice_bigrams
            ):
                matches.append(
                    (
                        label,
                        start,
                        len(notice_bigrams & block_bigrams) / len(notice_bigrams),
                    )
                )
    return sorted(matches)


@pytest.mark.side_by_side
@pytest.mark.parametrize("percent", [35, 80, 100])
def test_scan_finds_all_matching_blocks_and_phrases(spark, percent):
    rng = Random(percent)
    sources = [notice for _, notice in NOTICES] + [
        phrase.split() * 2 for phrase in PHRASES
    ]

    def generate_passage() -> str:
        notice = apply_random_edits(rng, rng.choice(sources), rng.randrange(3))
        return (
            " ".join(generate_words(rng, rng.randrange(60)))
            + " "
            + rng.choice(" -\n").join(notice).upper()
        )

    texts = [f"{generate_passage()}. {generate_passage()}" for _ in range(150)] + [
        "all rights",
        "reserved cc",
        "by",
        *EDGE_CASE_TEXTS[:-1],
    ]
    for row in scan_licenses(create_docs_df(spark, texts), percent=percent).collect():
        words = split(row.text)
        expected_phrases = [
            (PHRASES[phrase], offset)
            for offset in range(len(words))
            for phrase in PHRASES
            if phrase_matches_at(phrase, words, offset)
        ]
        assert (row.n_words, row.phrases, sorted(row.blocks)) == (
            len(words),
            expected_phrases,
            brute_force_license_matches(words, percent),
        )


def phrase_matches_at(phrase: str, words: list[str], start: int) -> bool:
    return words[start : start + len(phrase.split())] == phrase.split()


def test_report_combines_template_and_phrase_labels(spark, tmp_path):
    texts = [
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        "Released under the MIT License.",
        "mit dir",
        None,
    ]
    create_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(license_labels(spark, str(tmp_path)).collect()) == [
        (0, 10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (1, 5, 0, None, None, "", "mit", 1.0),
        (2, 2, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]
