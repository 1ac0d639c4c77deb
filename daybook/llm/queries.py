"""Queries that apply each operator to the full ``documents`` table in a dataset directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from daybook.llm.decontamination import find_leaks
from daybook.llm.language import fit_language_model, identify_languages
from daybook.llm.licenses import scan_licenses
from daybook.llm.near_duplicates import find_near_duplicate_groups
from daybook.llm.pieces import encode_pieces
from daybook.llm.pii import find_pii
from daybook.llm.pii_rules import RULE_KINDS
from daybook.llm.quality import fit_quality_model, score_quality
from daybook.llm.sharding import shard_documents
from daybook.llm.token_counts import count_tokens

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts and digest, and all its PII spans as ``kind:start:end``."""
    rule_findings = F.filter("findings", lambda span: span.by_rule)

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_findings(kind: str) -> Column:
        return (
            size(F.filter(rule_findings, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *map(count_rule_findings, RULE_KINDS),
        sha2(format_spans(rule_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, co-locating identical texts and balancing shards by byte size."""
    return shard_documents(read_table(spark, data_dir), num_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and minimum word edit distance."""
    return find_leaks(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "array_min(leaks.distance) AS distance",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for the ``held_out`` third are excluded from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of ``max_tokens``."""
    counts = count_tokens(
        read_table(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_limit"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 75% similarity over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions, phrase labels, and combined phrase and template labels.

    ``score`` is 1 if a phrase matches, otherwise the highest containment among matched templates, or 0 if none match.
    """
    return scan_licenses(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(phrases) AS long) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, blocks.label)), ',') AS labels",
        "if(size(phrases) > 0, 1D, coalesce(array_max(blocks.containment), 0D)) AS score",
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, and whether decoding them reproduces its text."""
    encoded = encode_pieces(
        read_table(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select("doc_id", "n_tokens", "round_trip", "token_ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` quarter is excluded from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
