"""Helpers for reading source tables as file streams and running streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slotcast.session import configure_session
from slotcast.sources import SCHEMAS


def read_table_stream(
    spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the declared schema of ``table``."""
    reader = configure_session(spark).readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def create_checkpointed_writer(df: DataFrame, root: str) -> DataStreamWriter:
    """Create a writer that checkpoints under ``root``, keeping checkpoint and output together."""
    return df.writeStream.option("checkpointLocation", f"{root}/_progress")
