"""Test the language and quality models on held-out documents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from daybook.llm.byte_network import ByteNetwork, WindowExtractor
from daybook.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from daybook.llm.quality import fit_quality_model, score_quality
from daybook.llm.queries import predicted_languages, quality_scores, read_table
from tests.llm.corpora import SYLLABLES, column, create_docs_df, generate_prose
from tests.support import to_multiset


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(weights.astype(np.float64) for weights in ByteNetwork.untrained(3, rng))
    )
    windows = WindowExtractor(rng.integers(97, 105, 400).astype(np.uint8)).cut(
        np.arange(0, 300, 50), np.arange(20, 80, 10)
    )
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        return -network.log_probabilities(windows)[np.arange(6), labels].mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[index], rel=1e-3
        )


def test_language_identification_uses_full_text_and_requires_letters(spark):
    rng, languages = Random(1), [*SYLLABLES] * 20
    train_texts = [generate_prose(rng, 50, language) for language in languages]
    model = fit_language_model(
        create_docs_df(spark, [*train_texts, None, "x"], lang=[*languages, "xx", None]),
        steps=100,
    )
    texts = [
        generate_prose(rng, 400, "en") + generate_prose(rng, 9000, "de"),
        generate_prose(rng, 4, "ru"),
        "12 + 34",
        "",
        None,
    ]
    docs_df = create_docs_df(spark, texts)

    assert model.languages == ("de", "en", "ru")
    assert column(identify_languages(docs_df, model), "lang_pred") == [
        "de",
        "ru",
        "und",
        "und",
        "und",
    ]
    assert column(filter_by_language(docs_df, model), "text") == texts[:2]
    assert (
        column(filter_by_language(docs_df, model, languages=["ru"]), "text")
        == texts[1:2]
    )
    assert (
        column(identify_languages(docs_df, LanguageModel()), "lang_pred") == ["und"] * 5
    )
    assert column(filter_by_language(docs_df, LanguageModel()), "text") == texts[:2]


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, samples, tmp_path
):
    folder = str(samples / "sf0.01")
    predictions_df = spark.createDataFrame(predicted_languages(spark, folder).toArrow())
    labelled_df = predictions_df.join(read_table(spark, folder), "doc_id")
    assert (
        labelled_df.where("held_out").agg(avg(expr("int(lang = lang_pred)"))).first()[0]
        > 0.97
    )

    relabelled_df = labelled_df.selectExpr(
        "doc_id", "text", "if(held_out, 'xx', lang) AS lang"
    ).repartition(3)
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(predicted_languages(spark, str(tmp_path))) == to_multiset(
        predictions_df
    )


def test_held_out_quality_predictions_are_accurate_without_label_leakage(
    spark, samples, tmp_path
):
    folder = str(samples / "sf0.01")
    predictions_df = spark.createDataFrame(quality_scores(spark, folder).toArrow())
    labelled_df = predictions_df.join(read_table(spark, folder, "labels"), "doc_id")
    accuracy, positive_rate = (
        labelled_df.where("held_out")
        .agg(avg(expr("int(quality = predicted)")), avg("quality"))
        .first()
    )
    assert accuracy > 0.93 and accuracy > positive_rate + 0.05

    read_table(spark, folder).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    relabelled_df = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    relabelled_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(
        predictions_df
    )


def test_quality_score_defaults_to_half_without_valid_labels(spark):
    docs_df = create_docs_df(spark, ["Some text.", None])
    labels_df = spark.createDataFrame(
        [(0, None), (7, 1), (None, 0)], "doc_id long, quality int"
    )
    assert to_multiset(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df)).select(
            "score", "predicted"
        )
    ) == to_multiset([(0.5, 1)] * 2)
