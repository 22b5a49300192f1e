"""End-to-end corpus pipeline tests. All documents, including the toxic one, are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slotcast.operators.staging import materialize
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_ROWS, documents, in_order, prose


@pytest.fixture
def folder(tmp_path):
    """Return a directory containing empty documents and labels Parquet tables."""
    ids = pa.array([], pa.int64())
    texts = pa.array([], pa.string())
    doc_columns = {
        "doc_id": ids,
        "text": texts,
        "lang": texts,
        "source": texts,
        "n_chars": ids,
    }
    pq.write_table(pa.table(doc_columns), tmp_path / "documents.parquet")
    pq.write_table(pa.table({"doc_id": ids, "toxic": ids}), tmp_path / "labels.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, vocabulary):
    original, passage = prose(10, 200), prose(11, 60)
    rows = [
        (10, f"{original} you idiot, moron, scum and loser"),
        (11, original),
        (12, f"{original} more"),
    ]
    rows += [
        (13, f"{prose(13, 80)}|{passage}"),
        (14, f"{prose(14, 80)}\n{passage}"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows, source=[None] * len(rows), score=["own"] * len(rows))
    results = [docs.withColumn("n_chars", F.length("text").cast("long"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    input_rows, non_toxic, deduplicated, spans_removed, resampled = map(
        in_order, results[:-1]
    )
    assert non_toxic == input_rows[1:]
    assert [row.doc_id for row in non_toxic if row not in deduplicated] == [12, None, 5]
    assert [
        (row.text, row.n_chars) for row in spans_removed if row not in deduplicated
    ] == [(prose(14, 80) + "\n", len(prose(14, 80)) + 1)]
    assert set(resampled) == set(spans_removed) and set(
        Counter(resampled).values()
    ) == {1, 2}
    encode = plain.build_tokenizer(vocabulary)
    assert Counter(
        (row.doc_id, tuple(row.ids)) for row in results[-1].collect()
    ) == Counter((row.doc_id, tuple(encode(row.text or ""))) for row in resampled)


def test_empty_input_produces_empty_output(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()
