"""Queries that run each operator on a full input table with production parameters.

The input folder contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<table>.parquet``. Results summarize the operator output, with one row per input row unless stated
otherwise. Models are trained on a deterministic split of the ids, and ``held_out`` flags the rows
excluded from training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm import bpe, warc
from slotcast.llm.frames import text_bytes
from slotcast.llm.jaccard import cluster_near_duplicates
from slotcast.llm.language_id import fit_identifier
from slotcast.llm.language_model import score_with_baseline
from slotcast.llm.mixing import MixtureConfig, plan_mix
from slotcast.llm.nearest import quantize, find_top_k
from slotcast.llm.quality import STATISTIC_COLUMNS, check_quality
from slotcast.llm.repeated_spans import mark_repeats
from slotcast.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from slotcast.llm.vocabulary import Vocabulary
from slotcast.operators.staging import scratch_folder, scratch_scope

TRAINING_MIXTURE = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 matches for every 20th embedding, quantized in steps of 1/64."""
    vector = quantize(F.col("embedding"), 64).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return find_top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    return tokenize_documents(read_table(spark, folder, "documents")).drop("ids")


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return the columns of :func:`token_round_trip` plus the token ``ids``."""
    return bpe.encode(docs, Vocabulary.load(), decode_again=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the word baseline and the attention model."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", _is_held_out(10, 0)
    )
    return score_with_baseline(docs, ~F.col("held_out"), Vocabulary.load())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the ``labels`` table."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_lexicon_from_labels(spark, folder))
    return scored.select("doc_id", _is_held_out(3, 1), "score", "predicted")


def fit_lexicon_from_labels(spark: SparkSession, folder: str) -> Lexicon:
    labels = read_table(spark, folder, "labels").where(~_is_held_out(3, 1))
    return fit_lexicon(read_table(spark, folder, "documents"), labels)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the most likely language of each document."""
    docs = read_table(spark, folder, "documents")
    predictions = fit_identifier(docs.where(~_is_held_out(3, 1))).identify(docs)
    return predictions.select("doc_id", _is_held_out(3, 1), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the training mixture samples from each document."""
    planned = plan_mix(read_table(spark, folder, "documents"), TRAINING_MIXTURE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a temporary WARC archive and read back each page's record metadata."""
    with scratch_scope() as persist_result:
        archive_dir = scratch_folder(spark)
        warc.write_archive(read_table(spark, folder, "pages"), archive_dir)
        records = persist_result(warc.read_records(spark, archive_dir).drop("payload"))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return warc.resolve_revisits(records).select(*columns)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and quality flags, using ``source`` as the host."""
    checked = check_quality(read_table(spark, folder, "documents"))
    return checked.select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "depleted",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings of earlier documents, and hash the rest."""
    n_bytes = F.octet_length(text_bytes()).cast("long")
    return mark_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, using 5-word shingles at 0.75 similarity."""
    clustered = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(held_out_fold).alias("held_out")
