"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import bounded_slices, flatten_lists, lengths_to_offsets

# Batch functions allocate tens of bytes of array memory per byte of text.
BATCH_BYTES = 1024 * 1024


def temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def named_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def sanitize_text(col_name: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def text_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a batch into slices of at most ``limit`` bytes of text. An oversized text gets its own slice."""
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), limit
    )


def list_slices(lists: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of at most ``BATCH_BYTES`` list elements. An oversized list gets its own slice."""
    return bounded_slices(flatten_lists(lists)[1], BATCH_BYTES)


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The ``inline`` generator prevents Spark from re-evaluating the struct for a downstream filter.
    """
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .drop(*names)
        .select("*", F.inline(F.array(temp_col)))
        .drop(temp_col)
    )


def with_batch_results(
    df: DataFrame,
    batch_fn: Callable[..., Sequence[pa.Array | np.ndarray]],
    inputs: Sequence[Column],
    output_schema: Mapping[str, str],
    slice_fn: Callable[[pa.Array], Iterator[slice]] = text_slices,
) -> DataFrame:
    """Apply ``batch_fn`` to the inputs as Arrow arrays and add or replace its output columns.

    ``output_schema`` maps column names to types. ``slice_fn`` splits each batch by its first input to bound memory.
    All other columns stay in the JVM, so Spark can still prune them.
    """
    names = list(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_fn(batch.field(0)):
                yield pa.StructArray.from_arrays(
                    batch_fn(*batch[batch_slice].flatten()), names
                )

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in output_schema.items())
    )
    def batch_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _iter_and_free_memory(process_batches(batches))

    input_struct = named_struct(
        {f"input_{i}": column for i, column in enumerate(inputs)}
    )
    return with_struct_fields(df, batch_results(input_struct), names)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    output_schema: str,
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow`` and release its working memory at the end of each task."""
    return df.mapInArrow(
        lambda batches: _iter_and_free_memory(transform(batches)), output_schema
    )


def _iter_and_free_memory(results: Iterator) -> Iterator:
    """Yield the results, then free unused memory so Spark's idle Python workers don't retain their peak allocation."""
    yield from results
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def bounded_sample(df: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows of ``candidates``, which must be unique by ``id``, and join their ``text``.

    Ids are sampled by hash, so the result is deterministic. Duplicate ids in ``df`` resolve to the minimum
    text, and null ids are never sampled. Only the sampled texts are shuffled.
    """
    sampled = (
        candidates.join(df.select("id"), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    return (
        df.join(F.broadcast(sampled), "id")
        .groupBy(*candidates.columns)
        .agg(F.min("text").alias("text"))
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``id``, ``label`` and ``text`` for a ``bounded_sample`` of the documents labelled 0 or 1.

    Rows are deduplicated by text and their labels averaged. Other label values, and labels with no
    matching document, are ignored.
    """
    doc_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    sample = bounded_sample(
        docs.select(F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")),
        doc_labels,
        limit,
    )
    return sample.groupBy("text").agg(
        F.min("id").alias("id"), F.avg("label").alias("label")
    )
