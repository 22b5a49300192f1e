"""Test every query on tables with only null or empty content, so no task gets tokens or numbers."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotcast.llm import queries
from tests.llm import plain

EMPTY_SHA256 = plain.sha256(b"")
EMPTY_PAGE_RECORDS = plain.build_expected_archive({0: None, 20: ""})


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    ids = [0, 20]
    texts = [None, ""]
    null_strings = pa.nulls(2, pa.string())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": null_strings,
            "source": null_strings,
        },
        "pages": {"page_id": ids, "url": null_strings, "html": texts},
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.array([None, []], pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.token_round_trip,
            {"n_tokens": 0, "ids_sha256": EMPTY_SHA256, "decoded_sha256": EMPTY_SHA256},
        ),
        (queries.language_model_scores, {"n_tokens": 1, "n_known": 1, "n_subwords": 1}),
        (queries.source_mix, {"size": 0, "target": 0, "taken": 0}),
        (queries.quality_verdicts, {"n_words": 0, "base_failed": True, "kept": False}),
        (
            queries.repeated_bytes,
            {"n_bytes": 0, "n_spans": 0, "kept_sha256": EMPTY_SHA256},
        ),
        (queries.near_duplicate_groups, {"n_shingles": 0, "n_links": 0}),
    ],
)
def test_blank_documents_return_expected_values(spark, folder, query, columns):
    assert [
        row.asDict() for row in query(spark, folder).select(*columns).collect()
    ] == [columns] * 2


def test_blank_pages_are_deduplicated_and_single_vector_has_no_neighbors(spark, folder):
    assert (
        sorted(queries.archive_round_trip(spark, folder).collect())
        == EMPTY_PAGE_RECORDS
    )
    assert queries.nearest_vectors(spark, folder).isEmpty()
