"""Language identification using a byte-level network trained on the corpus's own labels."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from daybook.llm.batches import (
    map_text_batches,
    to_struct_array,
    repartition_corpus,
    sanitize_text_column,
    with_fields,
)
from daybook.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    WindowExtractor,
    log_softmax,
    train_network,
)
from daybook.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from daybook.operators.joins import broadcast_if_small
from daybook.scratch import stage

UNDETERMINED = "und"

_FIELDS = "lang_pred string, score double"
_LETTER = r"\p{L}"
_EXCERPT_CHARACTERS = 1024


def _prepare_network_input(texts: pa.Array) -> Ragged:
    """Convert texts to ASCII-lowercased bytes, prepending a space so the first word is delimited like the rest."""
    return Ragged.of_bytes(pc.binary_join_element_wise("", pc.ascii_lower(texts), " "))


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier and its language labels. Both are empty if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language by averaging log-probabilities over all its windows, weighted by byte count."""
        if not self.languages:
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        data = _prepare_network_input(texts)
        n_windows = -(-data.lengths // WINDOW_BYTES)
        starts = np.repeat(data.offsets[:-1], n_windows) + WINDOW_BYTES * concat_ranges(
            0, n_windows
        )
        remaining = np.repeat(data.offsets[1:], n_windows) - starts
        log_probs = self.network.log_probabilities(
            WindowExtractor(data.values).cut(starts, remaining)
        )
        totals = np.add.reduceat(
            log_probs * np.minimum(remaining, WINDOW_BYTES)[:, None],
            lengths_to_offsets(n_windows)[:-1],
        )
        probabilities = np.exp(log_softmax(totals / data.lengths[:, None]))
        has_letter = pc.match_substring_regex(texts, _LETTER)
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(probabilities.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, probabilities.max(axis=1).round(6), 0.0),
        )


def fit_language_model(
    docs: DataFrame, max_rows: int = 8_000, steps: int = 500
) -> LanguageModel:
    """Train a model to predict ``lang`` on at most ``max_rows`` documents, sampled evenly across languages.

    Each document contributes an excerpt of up to 1,024 characters. Documents and excerpt offsets are
    selected by hash, so the model does not depend on row order or partitioning. Rows with no language
    label or no letters are excluded, and excerpts are deduplicated.
    """
    text = col("text")
    labelled = docs.select(
        "doc_id", sanitize_text_column().alias("text"), col("lang").cast("string")
    ).where(col("lang") != UNDETERMINED)
    with stage(labelled.groupBy("lang").count(), languages=count("*")) as lang_counts:
        rows_per_lang = max_rows / max(lang_counts.figures["languages"], 1)
        excerpt_offset = pmod(
            F.hash(text), greatest(length(text) - _EXCERPT_CHARACTERS, lit(0)) + 1
        )
        sample = (
            labelled.join(broadcast_if_small(lang_counts.rows), "lang")
            .where(
                (pmod(xxhash64("doc_id", text), col("count")) < rows_per_lang)
                & text.rlike(_LETTER)
            )
            .select(
                "lang",
                substring(text, excerpt_offset + 1, _EXCERPT_CHARACTERS).alias("text"),
            )
            .distinct()
            .orderBy(xxhash64(text), text, "lang")
            .limit(max_rows)
            .toArrow()
        )
    if not len(sample):
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    excerpts = _prepare_network_input(sample["text"].combine_chunks().cast(pa.string()))
    return LanguageModel(
        tuple(languages), train_network(excerpts, labels, len(languages), steps)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` (the most likely language) and ``score`` (its probability) for each row.

    Predictions depend only on the text, so duplicate rows get the same result. Ties resolve to the language
    that sorts first. Null texts and texts with no letters get ``und`` with score 0, as do all texts if the
    model has no languages. Long texts are not truncated, and empty input produces empty output.
    """
    return with_fields(docs, model.predict, _FIELDS)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all of the model's) with at least ``min_score``.

    Rows are returned unchanged. Null texts and texts with no letters are always dropped. If the model has
    no languages, no other rows are dropped.
    """
    if not model.languages:
        return docs.where(sanitize_text_column().rlike(_LETTER))
    prediction = map_text_batches(model.predict, _FIELDS)
    allowed = list(model.languages if languages is None else languages)
    return repartition_corpus(docs).where(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )
