"""Apply NumPy functions to a text column in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from daybook.llm.ragged import Ragged, run_start_mask
from daybook.operators.sizes import estimate_size_bytes

# Intermediate arrays use tens of bytes per byte of text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1024**2

# The JVM and Python each hold several copies of a batch and of its result, all outside Spark's memory management.
BATCH_BYTES = 4 * 1024**2
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark does not split input below _MIN_SPLIT_BYTES, but a Python task is worth its overhead from _MIN_TASK_BYTES up.
_MIN_SPLIT_BYTES = 4 * 1024**2
_MIN_TASK_BYTES = 512 * 1024


def sanitize_text_column() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, each at most ``limit`` bytes plus one text. Texts are never split."""
    # Arrow's pool retains freed memory, even from earlier tasks. Release it so it does not add to NumPy's usage.
    pa.default_memory_pool().release_unused()
    texts = texts.cast(pa.string())
    starts = np.flatnonzero(
        run_start_mask(Ragged.of_bytes(texts).offsets[:-1] // limit)
    )
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end]


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to slices of the ``text`` column in an Arrow UDF, returning a column of ``return_type``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(text_slice).cast(arrow_type)
            for text_slice in iter_slices(texts, limit)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(sanitize_text_column())


def with_fields(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.StructArray],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns that ``func`` computes from each text, replacing columns of the same name."""
    # Spark does not push filters below a generator, so a downstream filter cannot evaluate the UDF twice.
    computed_columns = inline(array(map_text_batches(func, schema, limit)))
    return (
        repartition_corpus(docs)
        .drop(*DataType.fromDDL(schema).names)
        .select("*", computed_columns)
    )


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def repartition_corpus(docs: DataFrame) -> DataFrame:
    """Prepare a corpus for parallel text processing.

    A corpus too small for Spark to split is repartitioned to use the idle cores. The session's Arrow batch
    size is capped at ``BATCH_BYTES``, unless a limit is already configured.
    """
    spark = docs.sparkSession
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, BATCH_BYTES)
    size_bytes = estimate_size_bytes(docs)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        docs.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else docs
    )


class ChunkCache:
    """Splits texts into chunks such as words, and caches results so a task computes each distinct chunk once.

    ``func`` receives uncached chunks in slices of ``slice_bytes``. The cache is cleared above ``limit`` bytes.
    """

    def __init__(
        self,
        func: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        slice_bytes: int = 2**18,
        limit: int = 2**25,
    ) -> None:
        self._compute = func
        self._step = slice_bytes
        self._limit = limit
        self._chunks = pa.array([], pa.string())
        self._values = pa.array([], kind)

    def values(
        self, texts: Ragged, chunk_start_mask: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the value of every chunk in order, and each text's offset into those values."""
        boundary_mask = np.append(chunk_start_mask, True)
        boundary_mask[texts.offsets] = True
        chunk_offsets = np.flatnonzero(boundary_mask)
        chunks = Ragged(texts.values, chunk_offsets).to_binary().view(pa.string())
        if self._chunks.nbytes + self._values.nbytes > self._limit:
            self._chunks, self._values = self._chunks[:0], self._values[:0]
        # Dictionary encoding assigns indices in order of first appearance, so cached chunks keep their indices.
        num_cached = len(self._chunks)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._chunks, chunks]))
        new_values = [
            self._compute(uncached)
            for uncached in iter_slices(encoded.dictionary[num_cached:], self._step)
        ]
        self._chunks, self._values = encoded.dictionary, pa.concat_arrays(
            [self._values, *new_values]
        )
        return self._values.take(encoded.indices[num_cached:]), np.searchsorted(
            chunk_offsets, texts.offsets
        )
