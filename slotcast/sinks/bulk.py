"""Bulk-load files for a search index. Each entry is an action line followed by a document line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.sinks.files import DOCUMENTS_PER_FILE

# Prefix of every action line. JSON lines contain no raw newlines, so it marks an entry boundary.
_ACTION_PREFIX = '{"index":{"_index":'


def format_bulk_entry(index: str, doc_id: Column, document: Column) -> Column:
    """Combine both lines into one value so they are never split across tasks, files or requests."""
    metadata = F.struct(F.lit(index).alias("_index"), doc_id.alias("_id"))
    return F.concat(F.to_json(F.struct(metadata.alias("index"))), F.lit("\n"), document)


def write_bulk_files(
    documents_df: DataFrame,
    index: str,
    id_column: str,
    path: str,
    per_file: int = DOCUMENTS_PER_FILE,
    compression: str | None = None,
) -> None:
    """Write documents, keyed by ``id_column``, to a new directory as request-sized files."""
    entries_df = documents_df.select(
        format_bulk_entry(index, F.col(id_column), F.col("document"))
    )
    entries_df.write.option("maxRecordsPerFile", per_file).text(
        path, compression=compression
    )


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read bulk files into one ``(doc_id, index_name, document)`` row per entry."""
    # Using the action prefix as the line separator keeps the files splittable, but strips the
    # prefix from every record except the first in each file.
    record = F.col("value")
    prefixed = F.concat(F.lit(_ACTION_PREFIX), record)
    lines = F.split(
        F.when(record.startswith(_ACTION_PREFIX), record).otherwise(prefixed), "\n"
    )
    action = F.from_json(lines[0], "index struct<_index: string, _id: string>")["index"]
    entries_df = spark.read.text(path, lineSep="\n" + _ACTION_PREFIX).select(
        action.alias("action"), lines[1].alias("document")
    )
    return entries_df.selectExpr(
        "action._id AS doc_id", "action._index AS index_name", "document"
    )
