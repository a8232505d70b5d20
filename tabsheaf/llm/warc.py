"""Indexed WARC archives with random access to records.

Writing stores each record's archive, offset, length, URL and digest in a Parquet index. Reading
takes rows of that index, selected with ordinary filters and joins. They are sorted by archive and
offset, and nearby records are coalesced into one byte-range read, which avoids scanning the archives.

Every task attempt writes archives under unique names, and only the attempt that Spark commits is
indexed. A lost executor therefore leaves at most an orphaned file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabsheaf.llm.corpus import TEXT_JOIN_BROADCAST_BYTES
from tabsheaf.llm.warc_records import Capture, decode_record, encode_record, sha1_base32
from tabsheaf.llm.workers import prepare_workers
from tabsheaf.plans.joins import lookup_join, salted_join
from tabsheaf.plans.scratch import materialize
from tabsheaf.storage.files import HadoopPath, without_wildcards

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_PAYLOAD_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class ReadCoalescingConfig:
    """Limits for coalescing reads: at most `max_gap` bytes between records and `max_read` bytes per coalesced read."""

    max_gap: int = 64 << 10
    max_read: int = 8 << 20

    def reads(self, entries: Iterable[dict]) -> Iterator[list[dict]]:
        """Group one archive's index entries into byte-range reads. Entries must be sorted by offset."""
        group: list[dict] = []
        for entry in entries:
            if group and (
                entry["offset"] - _end_offset(group[-1]) > self.max_gap
                or _end_offset(entry) - group[0]["offset"] > self.max_read
            ):
                yield group
                group = []
            group.append(entry)
        if group:
            yield group


class WarcCollection:
    """A directory of `archives/*.warc.gz` and their `index`, which must be accessible to both Spark and pyarrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = HadoopPath(spark, folder).path

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        archive_bytes: int = 1 << 30,
        gzip_level: int = 3,
    ) -> None:
        """Write one record per `(page_id, url, html)` row. The collection must not have an index yet.

        The payload is the UTF-8 encoded html, with null treated as empty. Identical payloads of at least
        `min_revisit_bytes` are deduplicated: the row with the largest id, then URL, is written as the
        response and the others as revisit records. Null ids sort first. Rows that match on all three
        columns produce identical records.

        The index stores URLs verbatim. Records percent-encode whitespace and control characters, and use
        `about:blank` for a missing URL. Other columns are ignored, and empty input produces an empty index.
        """
        archive_dir = f"{self.folder}/archives"
        date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with _ArchiveWriter(archive_dir, archive_bytes) as writer:
                for batch in batches:
                    entries = []
                    captures = (batch[name].to_pylist() for name in ("page", "latest"))
                    for page, latest, html in zip(*captures, batch["html"]):
                        payload, original = html.as_py(), (
                            Capture(**latest) if latest and latest != page else None
                        )
                        digest = sha1_base32(payload)
                        record = encode_record(
                            Capture(**page), payload, digest, original, date, gzip_level
                        )
                        record_type = "revisit" if original else "response"
                        entries.append(
                            {
                                **page,
                                "record_type": record_type,
                                "payload_digest": digest,
                                **writer.add(record),
                            }
                        )
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

        html = F.coalesce("html", F.lit("")).cast("binary")
        # Deduplicate payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
        hashed_pages = pages.select(
            F.struct(F.col("page_id").cast("bigint").alias("page_id"), "url").alias(
                "page"
            ),
            html.alias("html"),
            F.unhex(F.sha2(html, 256)).alias("content"),
        )
        duplicates = materialize(
            hashed_pages.where(F.length("html") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("page").alias("latest"), F.count("*").alias("n_pages"))
            .where("n_pages > 1")
        )
        pages_with_latest = lookup_join(
            hashed_pages,
            duplicates,
            ["content"],
            "left",
            spread_by=["page"],
            max_broadcast_bytes=TEXT_JOIN_BROADCAST_BYTES,
        )
        prepare_workers(self.spark)
        index = pages_with_latest.select("page", "latest", "html").mapInArrow(
            write_records, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Return each record's `page_id`, `url`, `record_type`, `payload_digest`, `archive`, `offset` and `length`."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            without_wildcards(f"{self.folder}/index")
        )

    def read(
        self,
        index_rows: DataFrame,
        coalescing: ReadCoalescingConfig = ReadCoalescingConfig(),
    ) -> DataFrame:
        """Read the record for each index row, taking all output columns from the archive.

        Returns `page_id`, `url`, `record_type`, `refers_to`, and the `payload_digest` and `payload_bytes`
        of the full payload. `payload` is null for revisit records. A corrupt record fails the job.
        """
        archive_dir = f"{self.folder}/archives"

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records, n_bytes = [], 0
            for record in _fetch(
                archive_dir,
                (entry for batch in batches for entry in batch.to_pylist()),
                coalescing,
            ):
                records.append(record)
                n_bytes += len(record["payload"] or b"") + 512
                if n_bytes >= _PAYLOAD_BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, n_bytes = [], 0
            if records:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

        prepare_workers(self.spark)
        entries = index_rows.select("archive", "offset", "length", "payload_digest")
        sorted_entries = entries.repartitionByRange(
            "archive", "offset"
        ).sortWithinPartitions("archive", "offset")
        return sorted_entries.mapInArrow(
            read_records, from_arrow_schema(_RECORD_SCHEMA)
        )

    def read_pages(
        self,
        index_rows: DataFrame,
        coalescing: ReadCoalescingConfig = ReadCoalescingConfig(),
    ) -> DataFrame:
        """Return `(page_id, url, html)` for each index row, resolving revisits. Each payload is fetched once."""
        requested_pages = index_rows.select("page_id", "url", "payload_digest")
        responses = (
            self.index()
            .where("record_type = 'response'")
            .dropDuplicates(["payload_digest"])
        )
        matching_responses = materialize(
            responses.join(
                requested_pages.select("payload_digest").distinct(), "payload_digest"
            )
        )
        payloads = self.read(matching_responses, coalescing).selectExpr(
            "payload_digest", "string(payload) as html"
        )
        return salted_join(
            requested_pages, payloads, ["payload_digest"], spread_by=["page_id", "url"]
        ).drop("payload_digest")


class _ArchiveWriter(ExitStack):
    """Appends records to an archive, rolling over to a new file once it reaches `archive_bytes`."""

    def __init__(self, folder: str, archive_bytes: int):
        super().__init__()
        self._files, self._folder = _resolve_file_system(folder)
        self._archive_bytes = archive_bytes
        self._name = None
        self._offset = 0

    def add(self, record: bytes) -> dict:
        if self._name is None or self._offset >= self._archive_bytes:
            self.close()
            self._name, self._offset = f"{uuid.uuid4().hex}.warc.gz", 0
            self._files.create_dir(self._folder)
            path = f"{self._folder}/{self._name}"
            self._stream = self.enter_context(
                self._files.open_output_stream(path, None, buffer_size=1 << 20)
            )
        self._stream.write(record)
        self._offset += len(record)
        return {
            "archive": self._name,
            "offset": self._offset - len(record),
            "length": len(record),
        }


def _fetch(
    folder: str, entries: Iterable[dict], coalescing: ReadCoalescingConfig
) -> Iterator[dict]:
    fs, folder = _resolve_file_system(folder)
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        with fs.open_input_file(f"{folder}/{archive}") as file:
            for group in coalescing.reads(archive_entries):
                start = group[0]["offset"]
                content = memoryview(
                    file.read_at(_end_offset(group[-1]) - start, start)
                )
                for entry in group:
                    yield decode_record(
                        content[entry["offset"] - start : _end_offset(entry) - start],
                        entry["payload_digest"],
                    )


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _resolve_file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to a pyarrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + path.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
