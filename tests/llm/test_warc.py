"""WARC archive read and write tests. All pages and URLs are synthetic."""

import gzip
import re
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from slotcast.llm import warc
from slotcast.llm.queries import archive_round_trip, read_table
from slotcast.llm.warc import (
    ArchiveLayout,
    read_records,
    resolve_revisits,
    write_archive,
)
from tests.llm import plain
from tests.llm.rows import prose
from tests.support import bag, inject_task_failure, settings

SMALL_FILE_LAYOUT = ArchiveLayout(shard_bytes=40_000, file_bytes=8_000)
PAGES = [
    (
        n,
        f"http://site{n % 7}.example/{n % 90}",
        "<p>not found</p>" if n % 3 == 0 else prose(n % 250, 100),
    )
    for n in range(-20, 280)
]


def pages(spark, rows):
    rows = spark.createDataFrame(rows, "page_id long, url string, html string")
    return rows.withColumns(dict.fromkeys(["key", "payload", "shard"], F.lit("own")))


def read_warc_files(directory):
    return {
        file.name: file.read_bytes()
        for file in sorted(Path(directory).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("an archive"))
    write_archive(pages(spark, PAGES), archive_dir, SMALL_FILE_LAYOUT)
    return archive_dir


def test_pages_round_trip_and_revisits_refer_to_max_page_id(spark, archive):
    records = (
        resolve_revisits(read_records(spark, archive)).orderBy("page_id").collect()
    )
    assert [(row.page_id, row.url, row.payload.decode()) for row in records] == PAGES
    assert [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in records
    ] == plain.build_expected_archive({page_id: html for page_id, _, html in PAGES})


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest = warc.read_manifest(spark, archive).orderBy("file").collect()
    manifest_entries = [(entry.file, entry.n_bytes, entry.sha256) for entry in manifest]
    assert manifest_entries == [
        (name, len(content), plain.sha256(content)) for name, content in files.items()
    ]
    assert len(files) > len({entry.shard for entry in manifest}) > 1
    assert max(map(len, files.values())) <= SMALL_FILE_LAYOUT.file_bytes
    ids = re.findall(rb"X-Page-ID: (\S+)", gzip.decompress(b"".join(files.values())))
    assert list(map(int, ids)) == [
        page[0] for page in sorted(PAGES, key=lambda page: page[1])
    ]
    assert {path.name for path in Path(archive).iterdir()} == {*files, warc.MANIFEST}


def test_each_record_is_a_gzip_member_with_correct_content_length(archive):
    remaining = next(iter(read_warc_files(archive).values()))
    record_types = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and len(block) == int(fields["Content-Length"]) + 4
        )
        remaining = decompressor.unused_data
        record_types.append(fields["WARC-Type"])
    assert record_types[0] == "warcinfo" and set(record_types[1:]) == {
        "response",
        "revisit",
    }


def test_output_is_deterministic_across_partitioning_and_task_retries(
    spark, archive, tmp_path, monkeypatch
):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 8 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    original_sort = warc._sorted
    monkeypatch.setattr(
        warc,
        "_sorted",
        lambda *args: (df := original_sort(*args)).mapInArrow(
            fail_on_first_attempt, df.schema
        ),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        write_archive(
            pages(spark, PAGES[::-1]).repartition(3), str(tmp_path), SMALL_FILE_LAYOUT
        )
    assert read_warc_files(tmp_path) == read_warc_files(archive)


def test_failed_write_is_not_committed_and_existing_archive_is_not_overwritten(
    spark, archive, tmp_path
):
    with pytest.raises(Exception, match="task lost"):
        write_archive(
            inject_task_failure(pages(spark, PAGES), "page_id", 7), str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, PAGES), archive)
    assert write_archive(pages(spark, []), str(tmp_path)).isEmpty()
    assert read_records(spark, str(tmp_path)).isEmpty()


def test_edge_case_pages_round_trip_and_corruption_is_detected(spark, tmp_path):
    long_html = prose(1, 200_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\n😀"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "a b\r\nX: é", warc_like_html),
        (3, "u", warc_like_html),
    ]
    rows += [(4, "u", long_html), (4, "u", long_html)]
    write_archive(pages(spark, rows), str(tmp_path), ArchiveLayout(min_revisit_bytes=1))
    records = resolve_revisits(read_records(spark, str(tmp_path))).collect()
    assert len({row.record_id for row in records}) == len(rows)
    assert bag(
        (row.page_id, row.url, row.payload.decode(), row.refers_to) for row in records
    ) == bag(
        [
            (1, None, "", None),
            (2, "", "", None),
            (None, "a%20b%0D%0AX:%20%C3%A9", warc_like_html, 3),
        ]
        + [
            (3, "u", warc_like_html, None),
            (4, "u", long_html, None),
            (4, "u", long_html, 4),
        ]
    )

    # Deliberately corrupt the file so that the digest check fails.
    ((name, content),) = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"200 OK", b"200 NO"))
    )
    with pytest.raises(Exception, match="does not match its digest"):
        read_records(spark, str(tmp_path)).collect()


def test_sample_table_round_trips(spark, sample_source):
    html_by_id = {
        row.page_id: row.html
        for row in read_table(spark, sample_source, "pages").collect()
    }
    assert sorted(
        archive_round_trip(spark, sample_source).collect()
    ) == plain.build_expected_archive(html_by_id)
