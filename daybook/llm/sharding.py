"""Sharding by balanced label propagation (Ugander and Backstrom 2013).

Linked documents move to the shard that holds most of their neighbours, subject to size quotas. Unlinked documents
have no shard preference, so they are assigned last to balance the number of bytes per shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    desc,
    first,
    least,
    lit,
    log2,
    md5,
    octet_length,
    pmod,
    raise_error,
    shiftleft,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from daybook.llm.batches import sanitize_text_column
from daybook.operators.joins import join_skewed
from daybook.operators.running import running_totals_sliced
from daybook.operators.skew import HotKeys
from daybook.scratch import StagedData, stage

# Documents above this fraction of a shard are too large for final balancing, so they are assigned with the linked ones.
_COARSE_SHARE = 1 / 16

# Moves between two shards with similar gains are hashed into this many buckets, each accepted or rejected as a whole.
_LOTS = 64


@dataclass(frozen=True)
class ShardQuotas:
    """Shard size limits in bytes. No move may take a shard above ``capacity`` or below ``floor``."""

    shards: int
    floor: float
    capacity: float

    @classmethod
    def for_bytes(
        cls, num_shards: int, movable_bytes: int, total_bytes: int, slack: float
    ) -> ShardQuotas:
        """Compute quotas. With enough unlinked bytes for balancing, a shard gets its full share and needs no floor."""
        if movable_bytes * (1 + slack) <= total_bytes:
            return cls(num_shards, 0, total_bytes / num_shards)
        return cls(
            num_shards,
            movable_bytes * (1 - slack) / num_shards,
            movable_bytes * (1 + slack) / num_shards,
        )


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    max_iterations: int = 10,
    slack: float = 0.03,
) -> DataFrame:
    """Build a manifest of size-balanced shards: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``links`` (``doc_id``, ``other_id``) lists documents to co-locate and defaults to exact duplicates.
    A group too large for one shard is split. A row's size is its text's UTF-8 length plus 16 bytes.
    Shard sizes differ from the mean by at most the largest document, plus ``slack`` if nearly all
    bytes are linked. Slots are numbered from 0 within each shard, ordered by ``doc_id``.

    Every row gets its own slot, including duplicates. Null text is treated as empty. Rows that share a
    linked id move as one document. Null ids have no links; links to unknown ids and extra columns are
    ignored. Ties are broken by id hashes, so the result does not depend on row order. Oversized texts
    are never split, which can leave shards empty, as can an input with too few or no rows.
    Texts are read once and never shuffled.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    metadata = docs.select(
        *_manifest_metadata_columns(),
        unhex(md5(sanitize_text_column().cast("binary"))).alias("digest"),
    )
    with stage(metadata, total=_total_size()) as staged:
        rows = staged.rows.drop("digest")
        total_bytes = staged.figures["total"]
        with stage(
            _symmetrise_links(
                _link_exact_duplicates(staged.rows) if links is None else links
            )
        ) as edges:
            labels = _initialise_labels(
                rows, edges.rows, num_shards, _COARSE_SHARE * total_bytes / num_shards
            )
            quotas = ShardQuotas.for_bytes(
                num_shards, labels.figures["total"], total_bytes, slack
            )
            labels = _propagate_labels(labels, edges.rows, quotas, max_iterations)
        with labels:
            assigned = _assign_remaining_rows(
                rows, labels.rows, num_shards, total_bytes
            )
            numbered = running_totals_sliced(assigned, ["shard"], rows.columns, {}, ())
    return numbered.select(*rows.columns, "shard", (col("place") - 1).alias("slot"))


def write_shards(
    docs: DataFrame, manifest: DataFrame, path: str, slots_per_task: int = 100_000
) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` as Parquet under ``path/shard=<number>``; ``path`` must not exist.

    ``manifest`` is the result of :func:`shard_documents`. One row is written per manifest row, including duplicates.
    Null text is written as an empty string, and empty shards get no directory. The job fails if a text no longer
    matches the manifest, or if its id, size and checksum do not identify it uniquely.

    Each shard is written in parallel, in ranges of ``slots_per_task`` slots. Each file is sorted by slot.
    """
    texts = docs.groupBy(struct(*_manifest_metadata_columns()).alias("entry")).agg(
        first(sanitize_text_column()).alias("text"),
        (
            F.min(xxhash64(sanitize_text_column()))
            == F.max(xxhash64(sanitize_text_column()))
        ).alias("is_certain"),
    )
    error = raise_error(
        concat_ws(
            " ", lit("no single text fits the manifest for document"), "entry.doc_id"
        )
    )
    (
        manifest.select(
            struct("doc_id", "size", "text_crc32").alias("entry"), "shard", "slot"
        )
        .join(texts.hint("merge"), "entry", "left")
        .select(
            "shard",
            "slot",
            "entry.doc_id",
            when(col("is_certain"), texts.text).otherwise(error).alias("text"),
        )
        .repartition("shard", F.floor(col("slot") / slots_per_task))
        .sortWithinPartitions("shard", "slot")
        .write.parquet(path, partitionBy="shard")
    )


def _manifest_metadata_columns() -> list[Column]:
    """Return the manifest columns that identify a document: id, size and checksum."""
    text = sanitize_text_column().cast("binary")
    return [
        col("doc_id"),
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
    ]


def _total_size() -> Column:
    return coalesce(F.sum("size"), lit(0))


def _link_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest ``doc_id`` with the same text, so n duplicates need only n links."""
    canonical = rows.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), count("*").alias("copies")
    )
    skew_key = F.hash("digest").alias("digest_hash")
    duplicates = canonical.where("copies > 1").select(skew_key, "digest", "other_id")
    return join_skewed(
        rows.select(skew_key, "digest", "doc_id"), duplicates, ["digest_hash", "digest"]
    )


def _symmetrise_links(links: DataFrame) -> DataFrame:
    both_directions = "array(struct(doc_id, other_id), struct(other_id AS doc_id, doc_id AS other_id))"
    return (
        links.where("doc_id != other_id")
        .selectExpr(f"inline({both_directions})")
        .distinct()
    )


def _with_byte_midpoints(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``middle``, the midpoint of each row's byte range in the running total of ``size``."""
    cumulative = running_totals_sliced(
        rows, [], order_by, {"end_byte": col("size")}, ()
    )
    return cumulative.withColumn("middle", col("end_byte") - col("size") / 2)


def _initialise_labels(
    rows: DataFrame, edges: DataFrame, num_shards: int, size_threshold: float
) -> StagedData:
    """Spread linked and large documents evenly over shards, keeping those with the same lowest neighbour adjacent."""
    anchors = edges.groupBy("doc_id").agg(F.min("other_id").alias("anchor"))
    sizes = (
        rows.dropna(subset="doc_id").groupBy("doc_id").agg(F.sum("size").alias("size"))
    )
    nodes = sizes.join(anchors, "doc_id", "left").where(
        col("anchor").isNotNull() | (col("size") > size_threshold)
    )
    with stage(nodes, total=_total_size()) as staged:
        shard = F.floor(
            col("middle") * num_shards / max(staged.figures["total"], 1)
        ).cast("int")
        midpoints = _with_byte_midpoints(
            staged.rows, xxhash64(least("anchor", "doc_id")), "doc_id"
        )
        return stage(
            midpoints.select("doc_id", "size", shard.alias("shard")),
            total=_total_size(),
        )


def _propagate_labels(
    labels: StagedData, edges: DataFrame, quotas: ShardQuotas, max_iterations: int
) -> StagedData:
    """Run label propagation, stopping early if no moves are proposed or the quotas allow none in either direction."""
    hot_keys = HotKeys(edges, "other_id")
    idle_iterations = 0
    for iteration in range(max_iterations):
        with stage(
            _propose_moves(labels.rows, edges, hot_keys, iteration), count=count("*")
        ) as proposals:
            if not proposals.figures["count"]:
                break
            with labels:
                moves = _select_moves_within_quotas(
                    proposals.rows, labels.rows, quotas, iteration
                )
                updated_labels = labels.rows.join(moves, "doc_id", "left").selectExpr(
                    "doc_id",
                    "size",
                    "coalesce(target, shard) AS shard",
                    "target IS NOT NULL AS moved",
                )
                labels = stage(updated_labels, moves=count_if("moved"))
        idle_iterations = 0 if labels.figures["moves"] else idle_iterations + 1
        if idle_iterations == 2:
            break
    return labels


def _propose_moves(
    labels: DataFrame, edges: DataFrame, hot_keys: HotKeys, iteration: int
) -> DataFrame:
    """Find documents with more neighbours in a ``target`` shard than in their own; ``gain`` is the difference."""
    neighbours = labels.selectExpr("doc_id AS other_id", "shard AS target")
    votes = (
        join_skewed(edges, neighbours, ["other_id"], busy=hot_keys)
        .groupBy("doc_id", "target")
        .count()
    )
    local_votes = F.max(when(col("target") == col("shard"), col("count")).otherwise(0))
    score = shiftleft("count", 16) + pmod(
        F.hash("doc_id", "target", lit(iteration)), lit(2**16)
    )
    return (
        votes.join(labels, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(struct(score, "target")).target.alias("target"),
            (F.max("count") - local_votes).alias("gain"),
        )
        .where("gain > 0")
    )


def _select_moves_within_quotas(
    proposals: DataFrame, labels: DataFrame, quotas: ShardQuotas, iteration: int
) -> DataFrame:
    """Select the proposed moves that fit the quotas, highest gains first.

    The allowed direction between two shards alternates each iteration, so two neighbours never
    just swap shards. Proposals are aggregated into buckets before the window is applied, so the size
    of a window partition depends on the number of shards rather than on the corpus size.
    """
    shard = col("shard")
    target = col("target")
    bucket_keys = ["shard", "target", "urgency", "ticket"]
    eligible = proposals.where(
        (shard + target + iteration + (shard < target).cast("int")) % 2 == 0
    ).withColumns(
        {
            "urgency": F.floor(log2("gain")),
            "ticket": pmod(F.hash("doc_id", lit(iteration)), lit(_LOTS)),
        }
    )
    buckets = eligible.groupBy(*bucket_keys).agg(F.sum("size").alias("bytes"))
    loads = lit(_compute_shard_loads(labels, quotas.shards)).cast("array<long>")
    for partition_key, budget in (
        (target, quotas.capacity - loads[target]),
        (shard, loads[shard] - quotas.floor),
    ):
        window = Window.partitionBy(partition_key).orderBy(
            desc("urgency"), "ticket", "shard", "target"
        )
        cumulative = buckets.where(col("bytes") <= budget).withColumn(
            "queued", F.sum("bytes").over(window)
        )
        buckets = cumulative.where(col("queued") <= budget)
    return eligible.join(buckets, bucket_keys, "left_semi").select("doc_id", "target")


def _compute_shard_loads(labels: DataFrame, num_shards: int) -> list[int]:
    loads = dict(labels.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _assign_remaining_rows(
    rows: DataFrame, labels: DataFrame, num_shards: int, total_bytes: int
) -> DataFrame:
    """Return every row with its ``shard``, using unlabelled rows to fill underloaded shards to a common size."""
    loads, target_load = (
        _compute_shard_loads(labels, num_shards),
        total_bytes / num_shards,
    )
    for num_overloaded, load in enumerate(sorted(loads, reverse=True)[:-1], 1):
        if load > target_load:
            total_bytes -= load
            target_load = total_bytes / (num_shards - num_overloaded)
    bounds = list(accumulate(max(target_load - load, 0.0) for load in loads))
    shard = least(
        size(F.filter(lit(bounds), lambda bound: bound <= col("middle"))),
        lit(num_shards - 1),
    )
    unlabelled = _with_byte_midpoints(
        rows.join(labels, "doc_id", "left_anti"), xxhash64(*rows.columns), *rows.columns
    )
    labelled = rows.join(labels.select("doc_id", "shard"), "doc_id")
    return labelled.unionByName(unlabelled.select(*rows.columns, shard.alias("shard")))
