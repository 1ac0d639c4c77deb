"""Document quality classification using gradient-boosted trees over full-text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, xxhash64

from daybook.llm.batches import (
    map_text_batches,
    to_struct_array,
    repartition_corpus,
    with_fields,
)
from daybook.llm.boosting import NewtonBooster, TreeEnsemble, sigmoid
from daybook.llm.ragged import Ragged
from daybook.llm.words import (
    ALPHANUMERIC,
    NOT_LINE_BREAK,
    byte_class,
    hash_words_with_sizes,
    hash_ngrams,
)

_BYTE_CLASSES = {
    "lower_case": rb"[a-z]",
    "upper_case": rb"[A-Z]",
    "digits": rb"[0-9]",
    "spaces": rb"[ \t]",
    "line_breaks": rb"\n",
    "sentence_ends": rb"\.",
    "pauses": rb"[,;:]",
    "exclamations": rb"[!?]",
    "symbols": rb"[#$%&*+=@^_~]",
    "markup": rb"[<>{}\[\]|/\\]",
    "beyond_ascii": rb"[\x80-\xFF]",
}
_BYTE_CLASS_MATRIX = np.array(
    [list(byte_class(pattern)) for pattern in _BYTE_CLASSES.values()], np.float64
).T

# Human labels are noisy, so require a split gain above what would occur by chance.
_BOOSTING = NewtonBooster(min_gain=6.0)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute size, character distribution, word and line length, and repetition statistics for each text."""
    text_bytes = Ragged.of_bytes(texts)
    words, word_sizes = hash_words_with_sizes(texts, ALPHANUMERIC)
    lines, line_sizes = hash_words_with_sizes(texts, NOT_LINE_BREAK)

    def row_mean(items: Ragged, values: np.ndarray) -> np.ndarray:
        return items.holding(values).reduce(np.add) / np.maximum(items.lengths, 1)

    byte_counts = np.bincount(
        text_bytes.rows * 256 + text_bytes.values, minlength=256 * len(text_bytes)
    ).reshape(-1, 256)
    byte_fractions = byte_counts / np.maximum(text_bytes.lengths, 1)[:, None]
    class_fractions = (
        byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(text_bytes.lengths, 1)[:, None]
    )
    statistics = {
        "bytes": text_bytes.lengths,
        "words": words.lengths,
        "lines": lines.lengths,
        **dict(zip(_BYTE_CLASSES, class_fractions.T)),
        "byte_entropy": -(
            byte_fractions * np.log2(np.maximum(byte_fractions, 1e-12))
        ).sum(axis=1),
        "word_size": row_mean(words, word_sizes),
        "longest_word": words.holding(word_sizes).reduce(np.maximum),
        "short_words": row_mean(words, word_sizes <= 3),
        "line_size": row_mean(lines, line_sizes),
        "short_lines": row_mean(lines, line_sizes < 30),
    }
    for name, items in {
        "line": lines,
        "word": words,
        "pair": hash_ngrams(words, 2),
        "phrase": hash_ngrams(words, 5),
    }.items():
        distinct, counts = items.tally()
        total = np.maximum(items.lengths, 1)
        statistics[f"repeated_{name}s"] = (items.lengths - distinct.lengths) / total
        statistics[f"commonest_{name}"] = (
            distinct.holding(counts).reduce(np.maximum) / total
        )
    return statistics


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    booster: NewtonBooster = _BOOSTING,
) -> TreeEnsemble:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from document text.

    At most ``max_rows`` labelled documents are sampled by id hash, so the model is independent of row order
    and partitioning. Null labels and labels without a matching document are ignored, and multiple labels for
    one id are averaged. With no labels, the model scores every text 0.5.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    mean_labels = (
        labels.dropna(subset="quality")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sampled_labels = (
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_rows)
    )
    features = map_text_batches(
        lambda texts: pa.array(list(_extract_features(texts))), "array<float>"
    )
    training_data = (
        repartition_corpus(docs.select("doc_id", "text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(features).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return booster.fit(
        np.array(list(training_data["features"].to_numpy())),
        training_data["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add or replace ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Scores depend only on the full, untruncated text, so duplicate rows get the same score. Null texts are
    scored as empty strings. Empty input yields empty output.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        scores = sigmoid(model.margins(_extract_features(texts)))
        return to_struct_array(score=scores, predicted=scores >= 0.5)

    return with_fields(docs, score_batch, "score double, predicted int")
