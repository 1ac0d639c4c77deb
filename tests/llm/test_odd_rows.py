"""Test every operator on null, empty, very long and duplicate rows, column name conflicts, and empty input."""

import pytest
from pyspark.sql.functions import col, lit

from daybook.llm.decontamination import find_leaks
from daybook.llm.fingerprints import build_lexicon, fingerprint_texts
from daybook.llm.language import fit_language_model, identify_languages
from daybook.llm.licenses import scan_licenses
from daybook.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from daybook.llm.pieces import encode_pieces
from daybook.llm.pii import find_pii
from daybook.llm.quality import fit_quality_model, score_quality
from daybook.llm.queries import PIECE_MODEL, WORD_TOKENIZER, resolve_tokenizer_path
from daybook.llm.sharding import shard_documents
from daybook.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, CONFLICTING_COLUMN_NAMES, create_docs_df
from tests.support import to_multiset

OPERATORS = {
    "personal_data": find_pii,
    "fingerprints": lambda df: fingerprint_texts(df, build_lexicon(df)),
    "shards": lambda df: shard_documents(df, 3),
    "leaks": lambda df: find_leaks(
        df, df.selectExpr("doc_id AS item_id", "left(text, 99) AS text")
    ),
    "quality": lambda df: score_quality(
        df, fit_quality_model(df, df.withColumn("quality", col("doc_id") % 2))
    ),
    "token_counts": lambda df: count_tokens(df, resolve_tokenizer_path(WORD_TOKENIZER)),
    "groups": find_near_duplicate_groups,
    "licenses": scan_licenses,
    "pieces": lambda df: encode_pieces(df, resolve_tokenizer_path(PIECE_MODEL)),
    "languages": lambda df: identify_languages(df, fit_language_model(df, steps=5)),
}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, "twice"),
    (50, "twice"),
    (51, "one id"),
    (51, "two texts"),
    (None, "twice"),
]


def create_edge_case_corpus(spark, rows):
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    docs_df = create_docs_df(
        spark,
        texts,
        ids,
        lang=[(None, "en", "de")[index % 3] for index in range(len(rows))],
    )
    return docs_df.withColumns({name: lit("kept") for name in CONFLICTING_COLUMN_NAMES})


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "rows", [ROWS, [(None, None)], []], ids=["odd", "null", "none"]
)
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_non_null_result_for_every_row(spark, name, rows):
    result = (
        OPERATORS[name](create_edge_case_corpus(spark, rows))
        .drop("text", "lang", "component_id")
        .toArrow()
    )
    expected = set(rows) if name == "fingerprints" else rows
    assert to_multiset(
        [(doc_id,) for doc_id in result["doc_id"].to_pylist()]
    ) == to_multiset([row[:1] for row in expected])
    assert len(set(result.column_names)) == result.num_columns
    assert not any(values.null_count for values in result.drop("doc_id").columns)


def test_grouping_handles_duplicate_rows_and_null_ids(spark):
    groups_df = find_near_duplicate_groups(
        create_edge_case_corpus(
            spark, [*ROWS[-5:], (None, "alone"), (60, None), (60, None)]
        )
    )
    expected_duplicates = [(50, 1, 50, 2), (50, 1, 50, 2), (None, 1, 50, 2)]
    assert to_multiset(groups_df) == to_multiset(
        [
            *expected_duplicates,
            (None, 1, None, 0),
            *[(51, 1, 51, 0), (60, 0, 60, 0)] * 2,
        ]
    )


def test_deduplication_keeps_one_copy_and_preserves_schema(spark):
    docs_df = create_edge_case_corpus(
        spark, [*ROWS[-5:], (None, "alone"), (None, "alone"), (60, None), (60, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [*ROWS[-4:-1], (None, "alone"), (60, None), (60, None)]
    )
