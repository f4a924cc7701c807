"""Read and write indexed web archives (WARC 1.1).

Each record is a separate gzip member, and the index stores its file, offset, length, URL and digest.
Readers filter and sort the index, then coalesce nearby records into a few byte-range reads to avoid
a full scan. Executors access the files through PyArrow, so they can be stored on a shared
filesystem, HDFS or an object store.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.batches import MAX_SLICE_BYTES, rows_to_batch, slices_by_size
from playtally.llm.documents import get_shuffle_partitions, text_or_empty
from playtally.operators.skew import LookupTable, salted_join
from playtally.storage import filesystem
from playtally.storage.scratch import materialize
from playtally.storage.versioned import VersionedTable

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Reading through a gap of up to this size is cheaper than issuing another request.
MAX_GAP_BYTES = 64 * 2**10

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_INDEX_ROWS_PER_BATCH = 10_000
_IDENTITY_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "digest": pa.string(),
}
_REFERENCE_FIELDS = {"record_id": pa.string(), "response_id": pa.string()}
_INDEX_SCHEMA = pa.schema(
    {
        **_IDENTITY_FIELDS,
        **_REFERENCE_FIELDS,
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {**_IDENTITY_FIELDS, **_REFERENCE_FIELDS, "payload": pa.binary()}
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{content_hash.hex()}').urn}>"


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _file_header(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: playtally\r\nformat: WARC File Format 1.1\r\n"
    )


def _record(page: dict, date: str) -> tuple[tuple, bytes]:
    """Build a page's index entry (without file, offset and length) and its compressed WARC record."""
    page_id = page["page_id"]
    payload = page["payload"]
    digest = _digest(page["payload"])
    record_type = RESPONSE if page["original"] in (None, page_id) else REVISIT
    record_id = _record_id(page_id, page["content"])
    response_id = (
        _record_id(page["original"], page["content"])
        if record_type == REVISIT
        else None
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": response_id and REVISIT_PROFILE,
        "WARC-Refers-To": response_id,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_headers + _BLANK_LINE + (payload if record_type == RESPONSE else b"")
    return (
        page_id,
        page["url"],
        record_type,
        digest,
        record_id,
        response_id,
    ), _build_gzip_member(headers, block)


def _write_files(
    pages: Iterable[dict], records_uri: str, date: str, file_bytes: int
) -> Iterator[tuple]:
    """Write pages to new WARC files, rolling over at `file_bytes`, and yield their index entries."""
    file_system, records_dir = FileSystem.from_uri(records_uri)
    records = (_record(page, date) for page in pages)
    for first_record in records:
        filename = f"{uuid4().hex}.warc.gz"
        file_system.create_dir(records_dir)
        with file_system.open_output_stream(
            f"{records_dir}/{filename}", compression=None, buffer_size=2**20
        ) as file:
            offset = file.write(_file_header(filename, date))
            for entry, member in chain([first_record], records):
                yield *entry, filename, offset, file.write(member)
                offset += len(member)
                if offset >= file_bytes:
                    break


def _parse_record(member: bytes, entry: dict) -> tuple:
    """Parse a compressed WARC record and validate its digest against the index entry."""
    header_bytes, _, body = zlib.decompress(member, wbits=_GZIP_WBITS).partition(
        _BLANK_LINE
    )
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    record_type = headers["WARC-Type"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
        if record_type == RESPONSE
        else None
    )
    if digest != entry["digest"] or (
        payload is not None and digest != _digest(payload)
    ):
        raise ValueError(
            f"The record at byte {entry['offset']} of {entry['file']} does not match its digest"
        )
    page_id = int(headers["Page-ID"]) if "Page-ID" in headers else None
    return (
        page_id,
        entry["url"],
        record_type,
        digest,
        headers["WARC-Record-ID"],
        headers.get("WARC-Refers-To"),
        payload,
    )


def coalesce_byte_ranges(
    entries: Iterable[dict],
    max_gap: int = MAX_GAP_BYTES,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Iterator[list]:
    """Group index entries, already sorted by file and offset, so each group needs one byte-range read."""
    group = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or entry["offset"] + entry["length"] - group[0]["offset"] > max_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


@dataclass(frozen=True)
class WarcArchive:
    """A directory with WARC files under `records` and their index under `index`."""

    spark: SparkSession
    path: str

    @property
    def _index_table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/index", schema=from_arrow_schema(_INDEX_SCHEMA)
        )

    @property
    def _records_uri(self) -> str:
        return filesystem.qualify_path(self.spark, f"{self.path}/records")

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        file_bytes: int = 2**30,
        date: datetime | None = None,
    ) -> None:
        """Overwrite the archive with `pages` (page_id, url, html), writing one record per row.

        The payload is the UTF-8 encoded html, or empty if null. Payloads of at least `min_revisit_bytes`
        are deduplicated: the row with the largest page_id is stored as a response and the rest as revisits.
        Null IDs sort lowest, and rows tied for the largest ID are all stored as responses.

        Only files referenced by the committed index belong to the archive, so orphan files from
        failed tasks or aborted runs are ignored.
        """
        records_uri = self._records_uri
        warc_date = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        pages = pages.select(
            "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
        )
        # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
        pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
        payload_groups = pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        duplicates = payload_groups.agg(
            F.when(F.count("*") > 1, F.max("page_id")).alias("original")
        )
        pages = LookupTable(
            duplicates.where(F.isnotnull("original")), ["content"]
        ).attach(pages, "page_id", "left")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = (
                batch[rows].to_pylist()
                for batch in batches
                for rows in slices_by_size(batch["payload"])
            )
            entries = _write_files(
                chain.from_iterable(slices), records_uri, warc_date, file_bytes
            )
            return (
                rows_to_batch(rows, _INDEX_SCHEMA)
                for rows in batched(entries, _INDEX_ROWS_PER_BATCH)
            )

        self._index_table.replace(
            pages.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        )

    def index(self) -> DataFrame:
        """Return each record's page_id, url, record_type, digest, record_id, response_id, file, offset and length."""
        return self._index_table.read()

    def read_records(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given index entries. `payload` is null for revisit records."""
        records_uri = self._records_uri

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, records_dir = FileSystem.from_uri(records_uri)
            for group in coalesce_byte_ranges(
                entry for batch in batches for entry in batch.to_pylist()
            ):
                start, end = (
                    group[0]["offset"],
                    group[-1]["offset"] + group[-1]["length"],
                )
                with file_system.open_input_file(
                    f"{records_dir}/{group[0]['file']}"
                ) as file:
                    buffer = memoryview(file.read_at(end - start, start))
                members = (
                    buffer[entry["offset"] - start :][: entry["length"]]
                    for entry in group
                )
                yield rows_to_batch(
                    list(map(_parse_record, members, group)), _RECORDS_SCHEMA
                )

        # Repartition by file split, so large files are read in parallel. Set the partition count explicitly,
        # because the size of the index rows does not reflect the size of the records they point to.
        locations = entries.select("file", "offset", "length", "url", "digest")
        file_split = F.col("offset") / MAX_SLICE_BYTES
        locations = locations.repartition(
            get_shuffle_partitions(locations), "file", F.floor(file_split)
        )
        locations = locations.sortWithinPartitions("file", "offset")
        return locations.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))

    def read_pages(self, where: Column | None = None) -> DataFrame:
        """Read the pages whose index rows match `where`: page_id, url, record_type, refers_to and payload.

        Revisits resolve to their response's payload and page_id (`refers_to`), even if `where` excludes the response.
        """
        index = self.index()
        is_revisit = F.col("record_type") == REVISIT
        selected = index if where is None else index.where(where)
        revisits = materialize(
            self.read_records(selected.where(is_revisit)).drop("payload"), "revisits"
        )
        referenced_ids = revisits.select(
            F.col("response_id").alias("record_id")
        ).distinct()
        originals = (
            index.where(~is_revisit)
            .join(referenced_ids, "record_id", "left_semi")
            .dropDuplicates(["record_id"])
        )
        originals = self.read_records(originals).select(
            F.col("record_id").alias("response_id"),
            F.col("page_id").alias("refers_to"),
            "payload",
        )
        resolved = salted_join(
            revisits, originals, ["response_id"], spread_by="page_id"
        )
        pages = self.read_records(selected.where(~is_revisit)).unionByName(
            resolved, allowMissingColumns=True
        )
        return pages.select("page_id", "url", "record_type", "refers_to", "payload")
