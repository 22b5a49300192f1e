"""File formats used by the sinks: gzipped JSON Lines for documents, Parquet for other data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

DOCUMENT_FILE_SCHEMA = StructType().add("document", StringType())

# A slot's documents differ only in their address, so they compress very well. Gzip is not
# splittable, so the number of records per file is capped to keep reads parallel.
DOCUMENT_COMPRESSION = "gzip"
DOCUMENTS_PER_FILE = 100_000

PARQUET_COMPRESSION = "zstd"


def get_file_format(schema: StructType) -> str:
    return "text" if schema == DOCUMENT_FILE_SCHEMA else "parquet"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def write_rows(
    df: DataFrame, schema: StructType, path: str, partition_by: Sequence[str] = ()
) -> int:
    """Write ``df`` to an empty directory and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.select(*schema.names, *partition_by).observe(
        observation, F.count("*").alias("rows")
    )
    writer = observed_df.write
    if schema == DOCUMENT_FILE_SCHEMA:
        writer = writer.options(
            compression=DOCUMENT_COMPRESSION, maxRecordsPerFile=DOCUMENTS_PER_FILE
        )
    else:
        writer = writer.options(compression=PARQUET_COMPRESSION)
    writer.save(path, get_file_format(schema), "append", list(partition_by))
    return observation.get["rows"]
