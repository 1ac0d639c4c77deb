"""Test writing shard files from a manifest."""

import pyarrow.parquet as pq
import pytest

from daybook.llm.sharding import shard_documents, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df
from tests.support import to_multiset


def test_writes_rows_to_assigned_slots_and_fails_on_changed_text(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id", "no id either"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None, None]
    docs_df = create_docs_df(
        spark,
        texts,
        ids,
        **dict.fromkeys(["shard", "slot", "entry"], ["clash"] * len(texts)),
    )
    manifest_df = shard_documents(docs_df, 3)
    write_shards(docs_df, manifest_df, f"{tmp_path}/shards", slots_per_task=2)

    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert to_multiset(written_df.select("doc_id", "text")) == to_multiset(
        [(doc_id, text or "") for doc_id, text in zip(ids, texts)]
    )
    assignments_df = written_df.selectExpr(
        "doc_id", "crc32(binary(text))", "shard", "slot"
    )
    assert to_multiset(assignments_df) == to_multiset(manifest_df.drop("size"))
    for path in (tmp_path / "shards").glob("*/*.parquet"):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == sorted(slots)

    with pytest.raises(
        Exception, match="no single text fits the manifest for document 99"
    ):
        write_shards(
            docs_df.replace("twice", "other", "text"),
            manifest_df,
            f"{tmp_path}/changed",
        )
    write_shards(docs_df.limit(0), manifest_df.limit(0), f"{tmp_path}/empty")
    assert not list((tmp_path / "empty").glob("shard=*"))
