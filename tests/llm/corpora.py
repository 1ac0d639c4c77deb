"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ou wh".split(),
    "de": "sch ein ung ich der keit ü ß ge be ver tz ach".split(),
    "ru": "ст но то на ен ов ни ра во ко ый".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "a",
    "...",
    "12345",
    "  Two  spaces,\ttabs\nand lines.\n\n",
    "It's we'll I'M they'd O'Neil's",
    "é É İ ß ΟΔΟΣ ǅ ﬁ  x y\u0085z​\x1c",
    "日本語のテキストには空白がない。龘𠀀",
    "👩‍👩‍👧 🙂🙂 \x00 � ﻿",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "a" * 3001,
    "-" * 777 + " " * 531 + "ab" * 400,
    "word " * 250_000,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score predicted lang_pred n_tokens n_bytes token_ids round_trip findings leaks phrases blocks n_words size shard
    slot digest fingerprint term code key whole set_id text_hash n_shingles first count label features stays
""".split() + ["a.b c"]


def generate_words(rng: Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: Random, count: int, language: str = "en") -> str:
    return "".join(
        word + rng.choice("      ,.").replace(".", ".\n")
        for word in generate_words(rng, count, language)
    )


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` random insertions, deletions or substitutions."""
    result = list(words)
    for _ in range(n_edits):
        index, (n_removed, n_added) = rng.randrange(len(result)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        result[index : index + n_removed] = generate_words(rng, n_added)
    return result


def create_docs_df(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    key: str = "doc_id",
    **columns: list,
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(pa.table({key: ids, **string_columns})).coalesce(3)


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()
