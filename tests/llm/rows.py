"""Helpers for building and checking small test DataFrames. All text is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "item",
    "start",
    "number",
    "count",
    "weight",
    "words",
    "line",
    "found",
    "a.b",
)


def prose(seed, num_words, vocabulary=2000):
    rng = Random(seed)
    octal_words = (f"{rng.randrange(vocabulary):o}" for _ in range(num_words))
    return " ".join(octal_words).translate(str.maketrans("01234567", "etaoinsé"))


# Nulls, blanks, duplicate rows, an ID with two texts, extreme IDs, and very long texts and words.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (None, None),
    (None, prose(1, 60)),
    (4, prose(1, 60)),
    (5, prose(2, 60)),
    (5, prose(2, 60)),
    (5, prose(3, 60)),
    (-(2**63), "Ünï\0code 😀 İ x"),
    (2**63 - 2, "one"),
    (6, prose(4, 30_000)),
    (7, "z" * 70_000),
]


def documents(spark, rows, **extra_columns):
    """Build a DataFrame of ``(doc_id, text)`` rows with ``position`` and pass-through columns."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "position": pa.array(range(len(rows)), pa.int64()),
            **{
                name: pa.array(values, pa.string())
                for name, values in extra_columns.items()
            },
        }
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")))
    )


def in_order(result):
    """Collect the rows in input order and assert that the pass-through columns are unchanged."""
    rows = sorted(result.collect(), key=lambda row: row.position)
    assert set(CONFLICTING_COLUMNS) <= set(result.columns) and len(
        set(result.columns)
    ) == len(result.columns)
    assert not any(name.startswith("_") for name in result.columns)
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def uses_python_udf(result):
    plan = result._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
