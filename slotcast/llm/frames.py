"""DataFrame helpers shared by the operators for reading text and adding result columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.kernels.arrays import slice_by_bytes
from slotcast.llm.kernels.memory import releases_memory
from slotcast.operators.staging import scratch_scope
from slotcast.paths import generate_unique_name
from slotcast.shipping import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20
# Larger slices amortize the cost of work that runs once per distinct word.
WORD_SLICE_BYTES = 32 << 20

_WORKSPACE_SETTINGS = {
    # Every step materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def document_key(*extra_columns: Column) -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(text_bytes())
    return F.struct(
        doc_id.alias("doc_id"), text_hash.alias("text_hash"), *extra_columns
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope with Spark settings tuned for multi-step jobs.

    Only DataFrames passed to the yielded function remain on disk after the context exits.
    """
    ship_package(spark)
    original_settings = {name: spark.conf.get(name) for name in _WORKSPACE_SETTINGS}
    for name, value in _WORKSPACE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        with scratch_scope() as retain:
            yield retain
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@dataclass(frozen=True)
class AnnotatedFrame:
    """A DataFrame with a result struct, uniquely named to avoid collisions with input columns."""

    rows: DataFrame
    name: str

    def __getitem__(self, field: str) -> Column:
        return F.col(self.name)[field]

    def where(self, condition: Column) -> DataFrame:
        """Return the rows matching the condition, with the input columns only."""
        return self.rows.where(condition).drop(self.name)

    def with_columns(self, *fields: str, **derived: Column) -> DataFrame:
        """Return the input columns plus the given result fields and derived columns."""
        columns = {field: self[field] for field in fields} | derived
        return self.rows.withColumns(columns).drop(self.name)


def temp_column_name() -> str:
    return f"_{generate_unique_name()[:12]}"


def annotate(df: DataFrame, results: Column) -> AnnotatedFrame:
    result_col = temp_column_name()
    return AnnotatedFrame(df.withColumn(result_col, results), result_col)


def join_results(
    df: DataFrame, join_key: Column, results_df: DataFrame
) -> AnnotatedFrame:
    """Left join ``results_df`` on its ``key`` column, which must be unique. No match gives null."""
    left_key = temp_column_name()
    right_key = temp_column_name()
    result_col = temp_column_name()
    result_struct = F.struct(*results_df.drop("key").columns).alias(result_col)
    joined_df = df.withColumn(left_key, join_key).join(
        results_df.select(F.col("key").alias(right_key), result_struct),
        F.col(left_key) == F.col(right_key),
        "left",
    )
    return AnnotatedFrame(joined_df.drop(left_key, right_key), result_col)


def map_texts(
    df: DataFrame,
    compute_fn: Callable[[Iterator[pa.Array]], Iterator[dict]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> AnnotatedFrame:
    """Annotate rows by applying an Arrow UDF to ``text``; no other column leaves the JVM.

    ``compute_fn`` is called once per task. It receives slices of UTF-8 texts of about
    ``slice_bytes`` each and yields one dict of ``schema`` columns, keyed by name, per slice.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf(f"struct<{schema}>")
    @releases_memory
    def compute_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            texts[row_slice]
            for texts in batches
            for row_slice in slice_by_bytes(texts, slice_bytes)
        )
        for columns in compute_fn(slices):
            yield pa.record_batch(columns).to_struct_array()

    return annotate(df, compute_results(text_bytes()))
