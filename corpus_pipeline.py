"""Pipeline that turns raw documents into token IDs for a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve their input
columns. Null and empty texts pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm import queries
from slotcast.llm.jaccard import drop_near_duplicates
from slotcast.llm.mixing import resample_sources
from slotcast.llm.repeated_spans import remove_repeats
from slotcast.llm.toxicity import drop_toxic
from slotcast.operators.staging import scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, queries.fit_lexicon_from_labels(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def without_repeated_spans(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in earlier documents, and drop documents with no other content."""
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return remove_repeats(docs).withColumn(
        "n_chars", F.coalesce(text_length, "n_chars")
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled rows keep their original ID."""
    return resample_sources(docs, queries.TRAINING_MIXTURE)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token IDs per input row, with hashes of the IDs and the decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_spans", without_repeated_spans),
    ("mixing", mixed),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with scratch_scope() as materialize_result:
        for _, stage in STAGES[:-1]:
            with scratch_scope() as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))
