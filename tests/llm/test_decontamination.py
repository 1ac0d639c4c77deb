"""Test benchmark decontamination against a full dynamic programming edit distance table."""

from random import Random

import pytest

from daybook.llm.decontamination import (
    find_closest_match,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import column, apply_random_edits, create_docs_df, generate_words


def reference_closest_match(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (text_token != pattern_token),
                )
            )
    return min(row), row.index(min(row))


def test_bit_parallel_edit_distance_matches_reference():
    rng = Random(1)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randrange(min_length, 80))
            for min_length in (1, 0)
        )
        assert find_closest_match(pattern, text) == reference_closest_match(
            pattern, text
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(20, 10**6), (20, 500), (0, 10**6), (45, 10**6)]
)
def test_finds_exactly_the_items_within_edit_distance_threshold(
    spark, percent, block_bytes
):
    rng = Random(2)
    items = [generate_words(rng, rng.randrange(8, 30)) for _ in range(9)] + [
        ["on", "an"] * 5
    ]

    def generate_contaminated_passage() -> list[str]:
        return generate_words(rng, rng.randrange(6)) + apply_random_edits(
            rng, rng.choice(items), rng.randrange(8)
        )

    texts = [
        generate_contaminated_passage() + generate_contaminated_passage()
        for _ in range(70)
    ] + [items[0][:4], items[0][4:], ["on", "an"] * 99]
    matches = [
        [reference_closest_match(item, text) for item in items] for text in texts
    ]
    expected = [
        [
            (item_id, *match)
            for item_id, match in enumerate(row)
            if 100 * match[0] <= percent * len(items[item_id])
        ]
        for row in matches
    ]
    docs_df = create_docs_df(spark, list(map(" ".join, texts)))
    benchmark_df = create_docs_df(spark, list(map(" ".join, items)), key="item_id")
    actual = column(
        find_leaks(docs_df, benchmark_df, percent, block_bytes=block_bytes), "leaks"
    )
    assert [[tuple(leak.values()) for leak in leaks] for leaks in actual] == expected
    clean_df = drop_contaminated(
        docs_df, benchmark_df, percent, block_bytes=block_bytes
    )
    assert column(clean_df, "text") == [
        " ".join(text) for text, leaks in zip(texts, expected) if not leaks
    ]


def test_matching_ignores_formatting_and_skips_trivial_items(spark):
    question = "Élan: what’s the capital of the moon?"
    cjk_question = "月の首都はどこですか"
    benchmark_df = create_docs_df(
        spark,
        [question, question, cjk_question, None, "", "the moon"],
        [1, 1, None, 3, 4, 5],
        key="item_id",
    )
    texts = [
        "So — éLAN,\n what's the “capital” of THE moon",
        f"質問{cjk_question}答え",
        "the moon",
        None,
    ]
    actual = column(find_leaks(create_docs_df(spark, texts), benchmark_df), "leaks")
    matches = [
        [(leak["item_id"], leak["distance"]) for leak in leaks] for leaks in actual
    ]
    assert matches == [[(1, 0)], [(None, 0)], [], []]
    assert drop_contaminated(
        create_docs_df(spark, texts), benchmark_df.limit(0)
    ).count() == len(texts)
