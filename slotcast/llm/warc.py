"""Write pages to a sharded, byte-for-byte reproducible WARC archive, and read it back.

Pages are sorted by URL and id, and range-partitioned into shards with deterministic boundaries.
Each task writes one shard, rolling over to a new file when the next compressed record would not
fit. Payloads are shuffled only once: a marker row sorted directly before a duplicate page tells
the writer to emit a revisit record.

Each file is written under a temporary name and renamed on completion. The final name includes its
digest, so retried or speculative tasks produce the same file. The archive is committed by renaming
its manifest into place, and readers open only the files listed there.

Tasks access the folder through ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from slotcast.llm.frames import SLICE_BYTES, text_bytes, workspace
from slotcast.llm.kernels import warc_records as records
from slotcast.llm.kernels.arrays import to_object_list
from slotcast.operators.staging import materialize
from slotcast.paths import ManagedDirectory, StoragePath, generate_unique_name
from slotcast.shipping import ship_package

MANIFEST = "_manifest"

_SAMPLES_PER_SHARD = 16
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "response_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Shard and file size settings for an archive, and the ``date`` written to its records.

    A shard holds about ``shard_bytes`` before compression, or more if needed to stay within
    ``max_shards``. No file exceeds ``file_bytes`` unless it holds a single page. Payloads shorter
    than ``min_revisit_bytes`` are never deduplicated.
    """

    shard_bytes: int = 32 << 20
    max_shards: int = 16_384
    file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 0
    date: datetime = datetime(1970, 1, 1, tzinfo=UTC)


DEFAULT_LAYOUT = ArchiveLayout()


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write a record for each ``(page_id, url, html)`` row, and return the manifest.

    The payload is the UTF-8 encoded html, or empty if the html is null. Identical payloads are
    deduplicated: the page with the largest id becomes the response record, and the others become
    revisit records that refer to it. Null ids sort lowest, and only one of a set of duplicate rows
    can be that response. Empty input produces an archive with no files. Raises ``FileExistsError``
    if the folder already contains an archive.
    """
    spark = pages.sparkSession
    root = StoragePath(spark, folder)
    if (root / MANIFEST).exists():
        raise FileExistsError(f"{folder} holds an archive already")
    staging_dir = ManagedDirectory(root, f"_draft-{generate_unique_name()}")
    root_uri = root.uri()
    staging_uri = staging_dir.uri()

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_rows(batch))
        for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
            entries = _write_rolling_files(
                _compress_records(shard_rows, layout),
                shard,
                root_uri,
                staging_uri,
                layout,
            )
            yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

    try:
        with workspace(spark):
            manifest = _sorted(pages, layout).mapInArrow(
                write_shards, from_arrow_schema(_MANIFEST_SCHEMA)
            )
            manifest.write.json(str(staging_dir / "manifest"))
        staging_dir.rename_part("manifest", root / MANIFEST)
    finally:
        staging_dir.remove()
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: name, shard, record count, size, SHA-256, and first and last URL."""
    manifest_path = StoragePath(spark, folder) / MANIFEST
    if not manifest_path.exists():
        raise FileNotFoundError(f"{folder} holds no finished archive")
    return spark.read.json(
        str(manifest_path), from_arrow_schema(_MANIFEST_SCHEMA), mode="FAILFAST"
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per response or revisit record, streaming files and verifying all digests.

    Revisit rows have null ``payload`` and ``payload_bytes``; their ``response_id`` identifies the
    record that holds the payload. URLs are returned percent-encoded.
    """
    ship_package(spark)
    root_uri = StoragePath(spark, folder).uri()
    manifest = read_manifest(spark, folder)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in _read_file(root_uri, entry):
                buffer.append(row)
                buffered_bytes += (row["payload_bytes"] or 0) + 1024
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    files = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return files.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit to its response's payload columns and ``page_id`` (as ``refers_to``).

    Takes the result of :func:`read_records`, with or without ``payload``, and scans it three times.
    """
    payload_columns = [
        name for name in ("payload", "payload_bytes") if name in records_df.columns
    ]
    responses = records_df.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("response_id"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = records_df.where(F.col("record_type") == "revisit").drop(
        *payload_columns
    )
    resolved = revisits.join(originals.hint("merge"), "response_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _sorted(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Shard and sort pages. A marker row before each duplicate page identifies its response."""
    page_id = F.col("page_id").cast("long")
    payload = text_bytes("html")
    content_hash = F.unhex(F.sha2(payload, 256))
    # Flip the sign bit so that the encoded ids sort in numeric order.
    sortable_id = F.unhex(F.lpad(F.hex(page_id.bitwiseXOR(-(2**63))), 16, "0"))
    separator = F.when(F.col("url").isNull(), F.lit(b"\0\0")).otherwise(F.lit(b"\0\1"))
    sort_key = F.concat(
        text_bytes("url"), separator, F.coalesce(sortable_id, F.lit(b"")), content_hash
    )
    keyed_pages = pages.select(
        sort_key.alias("key"),
        page_id.alias("page_id"),
        F.col("url").cast("string").cast("binary").alias("url"),
        payload.alias("payload"),
    )
    index = materialize(
        keyed_pages.withColumn("size", F.octet_length("payload")).drop("payload")
    )

    eligible = index.where(F.col("size") >= layout.min_revisit_bytes)
    eligible = eligible.withColumn("content", F.substring("key", -32, 32))
    responses = eligible.groupBy("content").agg(
        F.max(F.struct("page_id", "key", "url")).alias("response"),
        F.count("*").alias("pages"),
    )
    markers = eligible.join(
        materialize(responses.where(F.col("pages") > 1)), "content"
    ).select(
        "key",
        F.col("response.key").alias("response_key"),
        F.col("response.url").alias("url"),
    )

    boundaries = _compute_shard_boundaries(index, layout)

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in to_object_list(keys)], pa.int32()
        )

    rows = keyed_pages.unionByName(markers, allowMissingColumns=True).withColumn(
        "shard", assign_shard("key")
    )
    partitioned = rows.repartitionById(len(boundaries) + 1, F.col("shard"))
    return partitioned.sortWithinPartitions("key", F.col("response_key").isNull())


def _compute_shard_boundaries(index: DataFrame, layout: ArchiveLayout) -> list[bytes]:
    """Compute range boundaries from a deterministic, size-weighted hash sample of the keys.

    Spark's own range sampling differs between runs. About ``_SAMPLES_PER_SHARD`` keys per shard
    are collected to the driver, so ``max_shards`` bounds the sample size.
    """
    weight = F.col("size").cast("long") + F.octet_length("key")
    total_bytes = index.agg(F.sum(weight)).first()[0] or 0
    sample_interval = (
        max(layout.shard_bytes, total_bytes // layout.max_shards) // _SAMPLES_PER_SHARD
        + 1
    )
    sampled_keys = (
        index.where(F.pmod(F.xxhash64("key"), F.lit(sample_interval)) < weight)
        .select("key")
        .distinct()
    )
    return sorted(to_object_list(sampled_keys.toArrow()["key"]))[
        _SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD
    ]


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _format_warc_date(layout: ArchiveLayout) -> str:
    utc = layout.date.astimezone(UTC) if layout.date.tzinfo else layout.date
    return f"{utc:%Y-%m-%dT%H:%M:%SZ}"


def _compress_records(
    rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[str, bytes]]:
    """Yield each page's URL and its WARC record, compressed as a gzip member."""
    date = _format_warc_date(layout)
    for key, key_rows in groupby(rows, lambda row: row["key"]):
        marker, copy_index = None, 0
        for row in key_rows:
            if row["response_key"] is not None:
                marker = row
                continue
            url = records.encode_target_uri(row["url"])
            http_header = records.build_http_header(len(row["payload"]))
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": records.record_id(key, copy_index),
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Payload-Digest": f"sha1:{records.digest(row['payload'])}",
                records.PAGE_ID: row["page_id"],
                "Content-Type": records.HTTP_RESPONSE,
            }
            if marker is None or (marker["response_key"] == key and copy_index == 0):
                yield url, records.build_gzip_record(
                    fields, http_header + row["payload"]
                )
            else:
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": records.IDENTICAL_PAYLOAD,
                    "WARC-Refers-To": records.record_id(marker["response_key"]),
                    "WARC-Refers-To-Target-URI": records.encode_target_uri(
                        marker["url"]
                    ),
                    "WARC-Refers-To-Date": date,
                    "WARC-Truncated": "length",
                }
                yield url, records.build_gzip_record(fields, http_header)
            copy_index += 1


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_rolling_files(
    members: Iterator[tuple[str, bytes]],
    shard: int,
    root_uri: str,
    staging_uri: str,
    layout: ArchiveLayout,
) -> Iterator[dict]:
    """Write gzip members to size-limited files, and yield each file's manifest entry."""
    (fs, root), staging_dir = (
        _resolve_file_system(root_uri),
        _resolve_file_system(staging_uri)[1],
    )
    pending, file_index = next(members, None), 0
    while pending is not None:
        stem = f"pages-{shard:05}-{file_index:05}"
        temp_path = f"{staging_dir}/{generate_unique_name()}.open"
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": records.record_id(stem.encode() + pending[1]),
            "WARC-Date": _format_warc_date(layout),
            "Content-Type": "application/warc-fields",
        }
        warcinfo = records.build_gzip_record(fields, b"software: slotcast\r\n")
        entry = {
            "shard": shard,
            "n_records": 0,
            "n_bytes": len(warcinfo),
            "first_url": pending[0],
        }
        checksum = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            stream.write(warcinfo)
            while pending is not None:
                url, member = pending
                size = entry["n_bytes"] + len(member)
                if entry["n_records"] and size > layout.file_bytes:
                    break
                stream.write(member)
                checksum.update(member)
                entry |= {
                    "n_records": entry["n_records"] + 1,
                    "n_bytes": size,
                    "last_url": url,
                }
                pending = next(members, None)

        file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        if fs.get_file_info(f"{root}/{file_name}").type == FileType.NotFound:
            fs.move(temp_path, f"{root}/{file_name}")
        yield entry | {"file": file_name, "sha256": checksum.hexdigest()}
        file_index += 1


class _ChecksumReader:
    """A stream wrapper that computes the SHA-256 checksum of the bytes read."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        content = self._stream.read(size)
        self.checksum.update(content)
        return content


def _read_file(root_uri: str, entry: dict) -> Iterator[dict]:
    fs, root = _resolve_file_system(root_uri)
    with fs.open_input_stream(f"{root}/{entry['file']}", None, SLICE_BYTES) as stream:
        reader = _ChecksumReader(stream)
        for fields, block in records.read_records(
            gzip.GzipFile(fileobj=reader, mode="rb")
        ):
            if fields["WARC-Type"] != "warcinfo":
                yield _record_to_row(fields, block) | {"file": entry["file"]}
    if reader.checksum.hexdigest() != entry["sha256"]:
        raise records.CorruptArchiveError(
            f"{entry['file']} does not match the manifest"
        )


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    payload = (
        records.extract_payload(block) if fields["WARC-Type"] == "response" else None
    )
    expected_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    url = fields["WARC-Target-URI"]
    if payload is not None and records.digest(payload) != expected_digest:
        raise records.CorruptArchiveError(
            f"the payload of {url} does not match its digest"
        )
    return {
        "page_id": int(fields[records.PAGE_ID]) if records.PAGE_ID in fields else None,
        "url": None if url == records.NO_URL else url,
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "response_id": fields.get("WARC-Refers-To"),
        "payload_digest": expected_digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }
