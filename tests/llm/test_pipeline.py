"""Test the pipeline end to end on a corpus with known cases. Addresses, phone numbers and accounts are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import redact_personal_data, run
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    column,
    create_docs_df,
    generate_words,
)

RESULT_COLUMNS = ["token_ids", "n_tokens", "round_trip"]


@pytest.mark.side_by_side
@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path_factory, piece_model, empty
):
    rng = Random(1)
    folder = tmp_path_factory.getbasetemp() / f"pipeline-{empty}"
    languages = ["en", "de"] * 15
    clean_texts = [
        " ".join(generate_words(rng, 80, language)) for language in languages
    ]
    benchmark_item = " ".join(generate_words(rng, 25))
    pii_prefix = " ".join(generate_words(rng, 40))
    dropped_texts = [
        None,
        "",
        "12 + 34",
        clean_texts[0],
        clean_texts[1].replace("e", "E") + " ein",
        f"on {benchmark_item}",
    ]
    texts = [*clean_texts, f"{pii_prefix} jo@example.org", *dropped_texts]
    docs_df = create_docs_df(
        spark, texts, lang=languages + [None] * 7, source=[None] * len(texts)
    )
    extra_columns = {
        name: lit("kept")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in RESULT_COLUMNS
    }
    docs_df = docs_df.union(docs_df.where("doc_id = 5")).withColumns(
        {"n_chars": length("text").cast("long"), **extra_columns}
    )
    docs_df.where(lit(not empty)).write.parquet(str(folder / "documents.parquet"))
    create_docs_df(spark, [benchmark_item], key="item_id").write.parquet(
        str(folder / "benchmark.parquet")
    )

    result = run(spark, str(folder)).toArrow().sort_by("doc_id")
    expected = [] if empty else [*clean_texts, f"{pii_prefix} <EMAIL>"]
    assert result.column_names == docs_df.columns + RESULT_COLUMNS
    assert result["text"].to_pylist() == expected
    assert result["n_chars"].to_pylist() == [len(text) for text in expected]
    assert result["token_ids"].to_pylist() == SentencePieceProcessor(
        str(piece_model)
    ).encode(expected)
    assert all(
        value == "kept" for name in extra_columns for value in result[name].to_pylist()
    )


def test_redacts_all_phone_numbers_in_long_lists_and_tables(spark, tmp_path):
    cells = " ".join(str(number * 37 % 1000) for number in range(30))
    redactions = {
        " ".join(f"01 99 00 67 {suffix}" for suffix in range(10, 50)): " ".join(
            ["<PHONE>"] * 40
        ),
        f"{cells} 01 99 00 67 89 {cells}": f"{cells} <PHONE> {cells}",
        "Call 00 33 1 99 00 67 89 today": "Call <PHONE> today",
        cells: cells,
    }
    redacted_df = redact_personal_data(
        spark, create_docs_df(spark, list(redactions)), str(tmp_path)
    )
    assert column(redacted_df, "text") == list(redactions.values())


def test_fully_redacts_iban_lists_and_long_email_addresses(spark, tmp_path):
    redactions = {
        " ".join(["ES91 2100 0418 4502 0005 1332"] * 40): " ".join(["<IBAN>"] * 40),
        "Flight LH45 DE89 3704 0044 0532 0130 00": "Flight LH45 <IBAN>",
        f"Write to jo.doe+{'newsletter.' * 8}eu [at] example [dot] org today": "Write to <EMAIL> today",
        f"Write to zoë.doe+{'newsletter.' * 8}zoë@example.org today": "Write to <EMAIL> today",
    }
    redacted_df = redact_personal_data(
        spark, create_docs_df(spark, list(redactions)), str(tmp_path)
    )
    assert column(redacted_df, "text") == list(redactions.values())
