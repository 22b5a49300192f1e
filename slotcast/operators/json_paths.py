"""Flatten JSON documents of unknown schema and depth into one row per value."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.json_text import parse, walk
from slotcast.functions.payloads import parse_json_variant
from slotcast.operators.staging import materialize
from slotcast.shipping import ship_package

MAX_NATIVE_DEPTH = 5

_ROWS_PER_BATCH = 1_000


def extract_json_paths(documents: DataFrame, key: str, json_text: Column) -> DataFrame:
    """Return ``(key, path, json_type)`` for every value in valid JSON, including containers.

    The root is ``$``, an object member appends ``.name`` and an array element appends ``[]``. The
    top levels are expanded natively as variants. Deeper documents, and those that Spark's parser
    rejects, fall back to traversal in Python.
    """
    parsed = materialize(
        documents.select(
            key,
            json_text.alias("text"),
            parse_json_variant(json_text).alias("unopened"),
        )
        .withColumn(
            "text", F.when(F.col("unopened").isNull(), F.make_valid_utf8("text"))
        )
        .withColumn("path", F.lit("$"))
    )
    nodes = parsed.withColumn("json_type", F.lit(None).cast("string"))
    for _ in range(MAX_NATIVE_DEPTH):
        nodes = _expand_one_level(nodes, key)
    nodes = materialize(nodes.withColumn("unopened", F.col("unopened").isNotNull()))

    def extract_paths_in_python(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema(
                [batch.field(key), ("path", pa.string()), ("json_type", pa.string())]
            )
            path_records = (
                {
                    key: row[key],
                    "path": path.encode(errors="replace"),
                    "json_type": json_type,
                }
                for row in batch.to_pylist()
                if (value := parse(row["text"])) is not None
                for path, json_type in walk(value, "$")
            )
            while rows := list(islice(path_records, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, schema)

    ship_package(documents.sparkSession)
    too_deep_keys = nodes.where("unopened").select(key).distinct()
    native_paths = (
        nodes.dropna(subset="json_type")
        .join(too_deep_keys, key, "left_anti")
        .drop("unopened")
    )
    unparsed_docs = parsed.dropna(subset="text").select(key, "text")
    fallback_docs = unparsed_docs.union(
        documents.join(too_deep_keys, key).select(key, F.make_valid_utf8(json_text))
    )
    return native_paths.union(
        fallback_docs.mapInArrow(extract_paths_in_python, native_paths.schema)
    )


def _expand_one_level(nodes: DataFrame, key: str) -> DataFrame:
    """Resolve the type of each unexpanded value and add its children as new unexpanded rows."""
    value, members, items, position = map(
        F.col, ("unopened", "members", "items", "position")
    )
    json_type = (
        F.when(members.isNotNull(), "object")
        .when(items.isNotNull(), "array")
        .when(value.isNull(), F.col("json_type"))
        .when(F.is_variant_null(value), "null")
        .when(F.schema_of_variant(value) == "STRING", "string")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )
    children = F.coalesce(F.map_values(members), items, F.array())
    # Prepend a null placeholder so the parent keeps its own row at position 0.
    parent_and_children = F.posexplode(F.concat(F.array(F.lit(None)), children)).alias(
        "position", "unopened"
    )
    path_suffix = F.coalesce(
        F.concat(F.lit("."), F.get("names", position - 1)), F.lit("[]")
    )
    return (
        nodes.withColumn("members", value.try_cast("map<string, variant>"))
        .withColumn("items", value.try_cast("array<variant>"))
        .withColumns({"json_type": json_type, "names": F.map_keys(members)})
        .select(key, "path", "json_type", "names", parent_and_children)
        .select(
            key,
            F.concat("path", F.when(position > 0, path_suffix).otherwise("")).alias(
                "path"
            ),
            "unopened",
            F.when(position == 0, F.col("json_type")).alias("json_type"),
        )
    )
