"""Tests that shards are balanced and linked documents are co-located."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pytest

from daybook.llm.sharding import shard_documents
from tests.llm.corpora import create_docs_df, generate_prose


def assert_balanced_and_contiguous(
    manifest: list, num_shards: int, slack: float = 0
) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in manifest:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    mean_size = sum(shard_sizes.values()) / num_shards
    max_doc_size = max(row.size for row in manifest)
    assert set(shard_sizes) <= set(range(num_shards))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= max_doc_size + slack * mean_size
        for shard in range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("popular_copies", [0, 400])
def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(
    shuffling_spark, popular_copies
):
    rng = Random(1)
    duplicated_texts = [generate_prose(rng, rng.randrange(1, 30)) for _ in range(60)]
    texts = (
        duplicated_texts * 3
        + [generate_prose(rng, rng.randrange(2, 30)) for _ in range(600)]
        + [None]
    )
    texts += ["Ünï " * 20] * popular_copies
    rng.shuffle(texts)
    manifest = sorted(
        shard_documents(create_docs_df(shuffling_spark, texts), 10).collect()
    )

    encoded = [(text or "").encode() for text in texts]
    assert [row[:3] for row in manifest] == [
        (n, len(data) + 16, crc32(data)) for n, data in enumerate(encoded)
    ]
    assert_balanced_and_contiguous(manifest, 10)
    split_texts = [
        text
        for text in duplicated_texts
        if len({row.shard for row in manifest if texts[row.doc_id] == text}) > 1
    ]
    assert len(split_texts) <= (1 if popular_copies else 0)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("iterations", "least_cut", "most_cut"), [(0, 0.5, 1), (6, 0, 0.4)]
)
def test_label_propagation_reduces_edge_cut_and_keeps_shards_balanced(
    spark, iterations, least_cut, most_cut
):
    rng = Random(2)
    edges = [
        (node, rng.randrange(node % 30, 600, 30))
        for node in range(600)
        for _ in range(3)
    ]
    edges_df = spark.createDataFrame(
        [*edges, (1, 999), (None, 2)], "doc_id long, other_id long"
    )
    manifest = sorted(
        shard_documents(
            create_docs_df(spark, ["text"] * 600), 5, edges_df, iterations, slack=0.15
        ).collect()
    )

    assert_balanced_and_contiguous(manifest, 5, slack=0.15)
    cut_ratio = sum(
        manifest[source].shard != manifest[target].shard for source, target in edges
    ) / len(edges)
    assert least_cut <= cut_ratio <= most_cut
