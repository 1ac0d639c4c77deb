"""Group near-duplicate documents using an exact n-gram Jaccard self-join.

1. Texts with identical shingle sets are first collapsed into a single set, however many there are.
2. Sets that could have a match are clustered with their likely matches. Clusters are split into bounded tiles.
3. Each tile is indexed as a signature tree. Corpus-wide bitmaps would saturate, so a cluster's signature is the
   union of its sets' prefix tokens. A join finds the clusters that share a token, as only those can be linked.
4. Each task traverses the two trees of a tile pair. It emits a spanning forest of the links and a link count
   per set, rather than every matching pair.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from daybook.llm import shingles
from daybook.llm.batches import map_text_batches, with_fields
from daybook.llm.ragged import Ragged
from daybook.llm.shingles import (
    to_list_array,
    build_shingle_sets,
    summarise_shingle_sets,
)
from daybook.llm.signature_trees import find_similar_pairs
from daybook.operators.graphs import connected_components
from daybook.operators.joins import join_skewed, broadcast_if_small
from daybook.operators.merge import union_all
from daybook.operators.skew import HotKeys
from daybook.scratch import StagedData, stage

_SETS_PER_TILE = 1024

# For clusters with at most this many tiles, joining all tile pairs is cheaper than a second pass.
_SMALL_CLUSTER_TILES = 8


class SimilarityConfig(NamedTuple):
    """Settings for near-duplicate detection.

    Two texts are linked if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.
    Each tile holds about ``tile_shingles`` shingles, which bounds task memory without affecting results.
    """

    width: int = 5
    percent: int = 75
    tile_shingles: int = 250_000


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width gets one
    shingle of all its words. Null texts and texts without words have no shingles and no links.
    ``component_id`` is the smallest id in the row's connected component, including its own, and ``n_links``
    is the number of other rows directly linked to it.

    Each row is a separate document, so duplicate rows link to each other. Null ids sort last. Other columns
    are ignored. Long texts are not truncated, and empty input produces empty output.

    Counting links requires a pairwise comparison of all distinct texts in a group, tile by tile.
    """
    return _assign_duplicate_groups(docs, similarity, count_links=True).select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`find_near_duplicate_groups` group.

    Ties are broken by text hash, and rows with the same id and text are deduplicated. Rows without words
    are always kept. Texts are shuffled only if the list of rows to drop is too large to broadcast.

    Texts already known to be in the same large group are not compared again, so mutually similar near
    duplicates are processed in linear time.
    """
    linked = _assign_duplicate_groups(docs, similarity, count_links=False).where(
        "n_links > 0"
    )
    is_canonical = col("first.doc_id").eqNullSafe(col("doc_id")) & (
        col("first.text_hash") == col("text_hash")
    )
    duplicate_keys = (
        linked.groupBy("doc_id", "text_hash", is_canonical.alias("stays"))
        .count()
        .where("NOT stays OR count > 1")
    )
    staged_keys = stage(duplicate_keys, repeated=count_if("stays"))
    unique_docs = docs.join(
        broadcast_if_small(staged_keys.rows),
        _matches_document(docs, staged_keys.rows),
        "left_anti",
    )
    if not staged_keys.figures["repeated"]:
        return unique_docs
    canonical_copies = docs.join(
        broadcast_if_small(staged_keys.rows.where("stays")),
        _matches_document(docs, staged_keys.rows),
        "left_semi",
    )
    return unique_docs.union(canonical_copies.dropDuplicates(["doc_id", "text"]))


def _matches_document(docs: DataFrame, doc_keys: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(doc_keys["doc_id"]) & (
        xxhash64(docs["text"]) == doc_keys["text_hash"]
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles``, ``n_links`` and group's canonical row (``first``).

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    if similarity.width < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "a shingle needs a word, and percent must be above 0 and at most 100"
        )
    docs = docs.select("doc_id", "text")
    summaries = with_fields(
        docs.withColumn("text_hash", xxhash64("text")),
        lambda texts: summarise_shingle_sets(texts, similarity.width),
        shingles.SUMMARY_FIELDS,
        shingles.SLICE_BYTES,
    )
    members = stage(
        summaries.drop("text"), postings=coalesce(F.sum("n_shingles"), lit(0))
    )
    n_postings = members.figures["postings"]
    row_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    by_set = members.rows.where("n_shingles > 0").groupBy("set_id", "n_shingles")
    with stage(
        by_set.agg(count("*").alias("copies"), F.min(row_key).alias("first"))
    ) as sets:
        hot_shingles = shingles.find_hot_shingles(members.rows, n_postings)
        prefixes = shingles.build_prefix_tokens(
            docs,
            sets.rows,
            hot_shingles,
            n_postings,
            similarity.width,
            similarity.percent,
        )
        with _build_spanning_links(
            docs, sets.rows, prefixes, similarity, count_links
        ) as links:
            groups = stage(_summarise_groups(sets.rows, links.rows)).rows
    return join_skewed(members.rows, groups, ["set_id"], "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("first", row_key).alias("first"),
    )


def _build_spanning_links(
    docs: DataFrame,
    sets: DataFrame,
    prefixes: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> StagedData:
    """Run :func:`_link_similar_sets` on all candidate tile pairs and stage the resulting links."""
    with ExitStack() as stack:

        def stage_temporary(df: DataFrame) -> DataFrame:
            return stack.enter_context(stage(df)).rows

        prefixes = stage_temporary(prefixes)
        hot_tokens = HotKeys(prefixes, "token")
        clustered = stage_temporary(
            _assign_clusters(prefixes, sets, hot_tokens, similarity)
        )
        tiles, known_links = stage_temporary(_assign_tiles(clustered)), []
        large_clusters = tiles.where(col("tiles") > _SMALL_CLUSTER_TILES)
        if not count_links and not large_clusters.isEmpty():
            large_groups = stage_temporary(
                _find_large_groups(
                    large_clusters,
                    stage_temporary(
                        _join_tiles(
                            docs, _pair_tiles_by_tree(large_clusters), similarity
                        )
                    ),
                )
            )
            reclustered = clustered.join(large_groups, "set_id", "left").withColumns(
                {
                    "cluster": expr("if(root IS NULL, cluster, xxhash64(root))"),
                    "settled": isnotnull("root"),
                }
            )
            tiles, known_links = stage_temporary(_assign_tiles(reclustered)), [
                large_groups.withColumn("partner_rows", lit(1))
            ]
        routes = stage_temporary(
            tiles.join(_find_candidate_tiles(prefixes, tiles, hot_tokens), "set_id")
        )
        return stage(union_all(_join_tiles(docs, routes, similarity), *known_links))


def _assign_clusters(
    prefixes: DataFrame, sets: DataFrame, busy: HotKeys, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set that could have a match a ``cluster``: the smallest set id sharing one of its prefix tokens."""
    by_token = prefixes.groupBy("token").agg(
        F.min("set_id").alias("cluster"),
        expr("count(*) > 1 AND bool_or(early)").alias("useful"),
    )
    candidates = join_skewed(prefixes, by_token.where("useful"), ["token"], busy=busy)
    # Decimal sums are order-independent, so a retried task splits a cluster into the same tiles.
    tile_share = greatest(
        col("n_shingles") / similarity.tile_shingles, lit(1 / _SETS_PER_TILE)
    ).cast("decimal(18,6)")
    return (
        sets.join(
            candidates.groupBy("set_id").agg(F.min("cluster").alias("cluster")),
            "set_id",
        )
        .select(
            "set_id",
            "copies",
            "first.doc_id",
            "first.text_hash",
            "cluster",
            tile_share.alias("tile_share"),
        )
        .withColumn("settled", lit(False))
    )


def _assign_tiles(sets: DataFrame) -> DataFrame:
    """Hash-partition each cluster's sets into the required number of ``tiles``."""
    tile_counts = sets.groupBy("cluster").agg(
        ceil(F.sum("tile_share")).cast("long").alias("tiles")
    )
    return join_skewed(sets, tile_counts, ["cluster"]).withColumn(
        "tile", xxhash64("cluster", pmod("set_id", "tiles"))
    )


def _find_candidate_tiles(
    prefixes: DataFrame, tiles: DataFrame, busy: HotKeys
) -> DataFrame:
    """List the tiles that may contain a match for each set as ``partners``.

    A ``settled`` cluster is already connected, so comparisons within it are skipped.
    """
    cluster_prefixes = prefixes.join(
        tiles.select("set_id", "cluster", "tiles", "settled"), "set_id"
    )
    signatures = cluster_prefixes.groupBy(
        "token", col("cluster").alias("other"), col("tiles").alias("other_tiles")
    ).agg(bool_or("early").alias("early_there"))
    is_candidate = expr("(early OR early_there) AND NOT (settled AND cluster = other)")
    candidates = join_skewed(
        cluster_prefixes, signatures, ["token"], where=is_candidate, busy=busy
    )
    partners = expr(
        "flatten(collect_list(transform(sequence(0L, other_tiles - 1), n -> xxhash64(other, n))))"
    )
    return (
        candidates.select("set_id", "other", "other_tiles")
        .distinct()
        .groupBy("set_id")
        .agg(partners.alias("partners"))
    )


def _pair_tiles_by_tree(tiles: DataFrame) -> DataFrame:
    """Set each tile's ``partners`` to just itself and its neighbours in a binary tree of the cluster's tiles."""
    index = "pmod(set_id, tiles)"
    neighbours = f"filter(array_distinct(array({index}, {index} div 2, 2 * {index}, 2 * {index} + 1)), n -> n < tiles)"
    return tiles.withColumn(
        "partners", expr(f"transform({neighbours}, n -> xxhash64(cluster, n))")
    )


def _find_large_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``set_id`` and ``root`` for the sets in connected components larger than one tile."""
    members = sets.join(_find_components(links), "set_id")
    large_groups = (
        members.groupBy("component")
        .agg(F.sum("tile_share").alias("tiles"))
        .where("tiles > 1")
    )
    return join_skewed(members, large_groups, ["component"], "left_semi").selectExpr(
        "set_id", "component AS root"
    )


def _join_tiles(
    docs: DataFrame, routes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each set to its (tile, partner tile) pairs and link matches. Two sets are compared at most once."""
    shingle_sets = map_text_batches(
        lambda texts: to_list_array(build_shingle_sets(texts, similarity.width)),
        "array<long>",
    )
    return (
        docs.join(broadcast_if_small(routes), _matches_document(docs, routes))
        .dropDuplicates(["set_id"])
        .select("set_id", "copies", "tile", "partners", shingle_sets.alias("shingles"))
        .select(
            "set_id", "copies", "tile", "shingles", explode("partners").alias("partner")
        )
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda table: _link_similar_sets(table, similarity.percent),
            "set_id long, root long, partner_rows long",
        )
    )


def _link_similar_sets(table: pa.Table, percent: int) -> pa.Table:
    """Return the union-find ``root`` of each linked set in a tile pair, and the total row count of its matches."""
    ids, copies, tile, partner = (
        table[name].to_numpy() for name in ("set_id", "copies", "tile", "partner")
    )
    sets = Ragged.of_lists(table["shingles"].combine_chunks())
    roots = np.arange(len(ids))
    partner_rows = np.zeros(len(ids), np.int64)
    for left, right in find_similar_pairs(
        sets, None if tile[0] == partner[0] else tile < partner, percent
    ):
        np.add.at(partner_rows, left, copies[right])
        np.add.at(partner_rows, right, copies[left])
        roots = _union_roots(roots, left, right)
    is_linked = partner_rows > 0
    return pa.table(
        {
            "set_id": ids[is_linked],
            "root": ids[roots[is_linked]],
            "partner_rows": partner_rows[is_linked],
        }
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's root after adding the edges, attaching larger root ids to smaller and compressing paths."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.where("set_id != root").selectExpr(
        "least(set_id, root) AS low", "greatest(set_id, root) AS high"
    )
    return connected_components(edges.distinct()).withColumnRenamed("node", "set_id")


def _summarise_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the group's canonical row (``first``) and ``n_links`` for each set with exact or near duplicates."""
    components = _find_components(links)
    match_counts = links.groupBy("set_id").agg(
        F.sum("partner_rows").alias("partner_rows")
    )
    linked = sets.join(match_counts, "set_id").join(components, "set_id")
    canonical_rows = linked.groupBy("component").agg(F.min("first").alias("first"))
    near_duplicates = join_skewed(
        linked.drop("first"),
        canonical_rows,
        ["component"],
        busy=HotKeys(components, "component"),
    )
    exact_duplicates_only = sets.where("copies > 1").join(
        match_counts, "set_id", "left_anti"
    )
    return near_duplicates.selectExpr(
        "set_id", "first", "copies - 1 + partner_rows AS n_links"
    ).union(exact_duplicates_only.selectExpr("set_id", "first", "copies - 1"))
