"""Helpers for running Arrow kernels on text columns and adding their results to a DataFrame."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.llm.arrays import counts_to_offsets, run_offsets
from segue.operators.joins import sized_join

SLICE_BYTES = 1 << 19

# Per-row overhead added to the text size, which bounds the row count of a slice of very short texts.
ROW_BYTES = 256

DOCUMENT_KEY = "struct<id: bigint, text_hash: bigint>"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str = "text") -> Column:
    """Cast the column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a composite key (id, text hash) that identifies and orders documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash")
    )


def text_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel(texts, *other_columns)`` on row slices of each batch."""

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [kernel(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    limit_arrow_batch_size()
    return F.arrow_udf(apply_kernel, return_type)


def flat_map_texts(
    docs: DataFrame, key: Column, kernel: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``kernel(texts, keys)`` to row slices of each batch and return all output rows."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                yield kernel(batch["text"][row_slice], batch["key"][row_slice])

    limit_arrow_batch_size()
    return docs.select(sanitize_text().alias("text"), key.alias("key")).mapInArrow(
        apply_kernel, schema
    )


def limit_arrow_batch_size() -> None:
    """Cap Arrow batches at 4 MB unless the session sets a limit; Spark's 10,000-row default is too large for documents."""
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns."""
    name = unique_column_name(df, "fields")
    with_struct = df.withColumn(name, struct)
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in with_struct.schema[name].dataType.names}
    ).drop(name)


def join_by_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``key`` (a :func:`document_key`)."""
    join_key = unique_column_name(docs, "key")
    results = results.withColumnRenamed("key", join_key)
    keyed_docs = docs.drop(*results.columns).withColumn(join_key, document_key())
    return sized_join(keyed_docs, results, join_key, "left").drop(join_key)


def hash_sample(df: DataFrame, key: Column, fraction: float) -> DataFrame:
    """Sample about ``fraction`` of the rows by hashing ``key``, so the sample is deterministic across task retries."""
    return (
        df
        if fraction >= 1
        else df.filter(F.pmod(F.xxhash64(key), F.lit(2**53)) < fraction * 2**53)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_slices(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return consecutive row slices of about ``slice_bytes`` each, without splitting any text."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)[
        :-1
    ]
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(byte_offsets // slice_bytes).tolist())
    ]
