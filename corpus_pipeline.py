"""Corpus preprocessing: language filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage takes the Spark session, the previous stage's output and the dataset folder. All stages except the
last preserve the input columns, including extra ones. Every stage processes texts without truncation, passes
through nulls in other columns, and returns an empty result for empty input. Duplicate rows are treated
identically, except that deduplication keeps only one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import drop_contaminated
from daybook.llm.language import fit_language_model, filter_by_language
from daybook.llm.near_duplicates import drop_near_duplicates
from daybook.llm.pieces import encode_pieces
from daybook.llm.pii import redact
from daybook.llm.queries import PIECE_MODEL, read_table, resolve_tokenizer_path
from daybook.scratch import stage


def filter_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts that match no known language.

    A text is dropped if it is null, contains no letters, or its top language probability is below 0.5.
    Rows with a null ``lang`` are excluded from training but still classified. If no rows are labelled,
    only null texts and texts without letters are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Null ids sort last, and ties are broken by text hash. Rows without words are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table, allowing edits to up to 20% of its words.

    Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Replace PII and secrets with entity type placeholders. Rows without matches are unchanged."""
    return redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's ``token_ids``, token count, and whether the tokens decode to the original text.

    Null and empty texts have no tokens. Existing ``token_ids``, ``n_tokens`` and ``round_trip`` columns are replaced.
    """
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table.

    Each stage's output is checkpointed as Parquet in shared storage, so losing an executor recomputes
    at most one stage. Each checkpoint is deleted once the next one is written.
    """
    docs = read_table(spark, dataset_dir)
    previous_checkpoint = None
    for _, transform in STAGES:
        checkpoint = stage(transform(spark, docs, dataset_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
