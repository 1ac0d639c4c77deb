"""SHA-256 file digests, computed on the executors in bounded memory.

A file's bytes must be hashed in order, so files are hashed in parallel but each within a single task.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, sha2, when

from daybook.paths import FileInfo, StoragePath
from daybook.sources.lines import scanned_file_name

# Files up to this size are read as a single value. Larger files are streamed, which yields the same digest.
MAX_WHOLE_FILE_BYTES = 64 * 1024**2


def build_file_listing(folder: StoragePath, files: Sequence[FileInfo]) -> DataFrame:
    """Build a DataFrame with the ``file_name``, ``size_bytes`` and ``modified`` time of each file."""
    schema = pa.schema(
        {"file_name": pa.string(), "size_bytes": pa.int64(), "modified": pa.int64()}
    )
    return folder.spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, file)) for file in files], schema)
    )


def compute_file_digests(
    folder: StoragePath,
    files: Sequence[FileInfo],
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return the output of :func:`build_file_listing` with each file's ``sha256`` digest in lowercase hexadecimal."""

    def to_escaped_path(file: FileInfo) -> str:
        return str(folder / re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.name))

    # A file containing only a byte-order mark (BOM) has no lines to stream, and Spark skips zero-byte files entirely.
    size_threshold = max(max_whole_file_bytes, len(BOM_UTF8))
    empty_file_digest = when(col("size_bytes") == 0, sha256().hexdigest())
    small_file_paths = [
        to_escaped_path(file) for file in files if 0 < file.size <= size_threshold
    ]
    contents_df = folder.spark.read.format("binaryFile").load(small_file_paths)
    digests_df = contents_df.select(
        scanned_file_name(), sha2("content", 256).alias("sha256")
    )
    if large_file_paths := [
        to_escaped_path(file) for file in files if file.size > size_threshold
    ]:
        digests_df = digests_df.union(
            _compute_digests_from_lines(
                folder.spark.read.text(large_file_paths, lineSep="\n")
            )
        )
    joined_df = build_file_listing(folder, files).join(digests_df, "file_name", "left")
    return joined_df.withColumn("sha256", coalesce("sha256", empty_file_digest))


def _compute_digests_from_lines(text_df: DataFrame) -> DataFrame:
    """Hash each file in a text scan incrementally from its lines.

    The text reader strips the BOM and does not report whether the file ends with a newline.
    Both are inferred from the difference between the file size and the number of bytes read.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers_by_file, remaining_bytes = {}, {}
        for batch in batches:
            for file_name in pc.unique(batch["file_name"]).to_pylist():
                lines = batch.filter(pc.equal(batch["file_name"], file_name))
                chunk = (b"\n" if file_name in hashers_by_file else b"") + b"\n".join(
                    lines["line"].to_pylist()
                )
                remaining_bytes[file_name] = remaining_bytes.get(
                    file_name, lines["file_size"][0].as_py()
                ) - len(chunk)
                for hasher in hashers_by_file.setdefault(
                    file_name, (sha256(), sha256(BOM_UTF8))
                ):
                    hasher.update(chunk)
        for file_name, hashers in hashers_by_file.items():
            bom_count, trailing_newlines = divmod(
                remaining_bytes[file_name], len(BOM_UTF8)
            )
            hasher = hashers[bom_count]
            hasher.update(b"\n" * trailing_newlines)
            yield pa.record_batch(
                {"file_name": [file_name], "sha256": [hasher.hexdigest()]}
            )

    line = col("value").cast("binary").alias("line")
    row_id = monotonically_increasing_id().alias("place")
    return (
        text_df.select(
            scanned_file_name(),
            "_metadata.file_size",
            "_metadata.file_block_start",
            line,
        )
        .select("*", row_id)
        .repartition("file_name")
        .sortWithinPartitions("file_name", "file_block_start", "place")
        .mapInArrow(hash_files, "file_name string, sha256 string")
    )
