"""Read and write indexed WARC archives.

Writing produces ``.warc.gz`` files and a Parquet index with each record's location, URL and digest. To read, filter the
index like any DataFrame: the selected byte ranges are sorted, nearby ranges are coalesced into larger reads, and the
rest of the archive is skipped. The folder can be on any file system accessible to both Spark and PyArrow.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.warc_records import WarcRecord, decode, encode
from reelrank.plans.joins import lookup_join
from reelrank.plans.limits import shuffle_partitions
from reelrank.plans.staging import stage
from reelrank.sources.filesystem import full_uri

METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "refers_to": pa.int64(),
}
INDEX_SCHEMA = pa.schema(
    METADATA_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    METADATA_FIELDS | {"payload": pa.binary(), "refers_to_url": pa.string()}
)
INDEX_ROWS_PER_BATCH = 4096
PAYLOAD_BYTES_PER_BATCH = 8 * 2**20


@dataclass(frozen=True)
class ArchiveSettings:
    """File layout and read settings for an archive.

    Attributes:
        min_revisit_bytes: minimum payload size for deduplication with revisit records.
        file_bytes, file_records: a task rolls over to a new file at either limit. It holds one file's index in memory.
        compression: gzip level, from 1 to 9.
        gap_bytes: maximum gap between two records to read through in order to save a request.
        read_bytes: maximum size of a coalesced read.
    """

    min_revisit_bytes: int = 1000
    file_bytes: int = 2**30
    file_records: int = 100_000
    compression: int = 3
    gap_bytes: int = 2**16
    read_bytes: int = 4 * 2**20


@dataclass(frozen=True)
class Archive:
    """A folder containing ``warc/*.warc.gz`` and ``index/``. Its path is resolved the same way as in Spark readers."""

    spark: SparkSession
    folder: str
    settings: ArchiveSettings = ArchiveSettings()

    def write(self, pages: DataFrame, fetched_at: datetime | None = None) -> DataFrame:
        """Write one record per ``(page_id, url, html)`` row and return the index. Fails if the archive already exists.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a ``response`` and
        the others are ``revisit`` records. Rows that tie for that id are all responses, and null ids sort first.
        Null HTML is stored as empty. The index keeps the original URL; the record stores it percent-encoded, or as
        ``about:blank`` if missing. Pages are never truncated, extra columns are ignored, and empty input produces
        an empty index.

        Completed files are renamed using a content hash, so a retried task overwrites its earlier output. Only
        files listed in the index belong to the archive.
        """
        payload = coalesce(col("html"), lit("")).cast("binary").alias("payload")
        hashed_pages = pages.select(
            col("page_id").cast("long"), make_valid_utf8("url").alias("url"), payload
        ).withColumns(
            {
                "payload_bytes": F.length("payload").cast("long"),
                "payload_digest": sha1("payload"),
            }
        )
        dedup_candidates = hashed_pages.where(
            col("payload_bytes") >= self.settings.min_revisit_bytes
        )
        original_page = F.max(struct("page_id", "url")).alias("original")
        digest_counts = dedup_candidates.groupBy("payload_digest").agg(
            original_page, count("*").alias("n")
        )
        originals = stage(digest_counts.where(col("n") > 1).drop("n"))
        original_id = col("original.page_id")
        is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
        records = lookup_join(
            hashed_pages, originals, "payload_digest", "left"
        ).withColumns(
            {
                "record_type": when(is_revisit, "revisit").otherwise("response"),
                "refers_to": when(is_revisit, original_id),
                "refers_to_url": when(is_revisit, col("original.url")),
                "payload": when(~is_revisit, col("payload")),
            }
        )
        date = (
            (fetched_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write = partial(_write_partition, self._uri(), date, self.settings)
        records.select(RECORD_SCHEMA.names).mapInArrow(
            write, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{self.folder}/index")
        return self.index()

    def index(self) -> DataFrame:
        """Return one row per record with the ``METADATA_FIELDS`` columns, then ``file``, ``offset`` and ``length``."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read_records(self, index_rows: DataFrame) -> DataFrame:
        """Read the records referenced by ``index_rows`` as stored. Revisit records have a null ``payload``.

        The read fails if a payload does not match its digest.
        """
        offset_bucket = floor(col("offset") / self.settings.read_bytes)
        # Set the partition count explicitly, since a small index can reference a large amount of data.
        locations = index_rows.select("file", "offset", "length").repartition(
            shuffle_partitions(index_rows), "file", offset_bucket
        )
        read = partial(_read_partition, self._uri(), self.settings)
        return locations.sortWithinPartitions("file", "offset").mapInArrow(
            read, from_arrow_schema(RECORD_SCHEMA)
        )

    def read_pages(self, index_rows: DataFrame) -> DataFrame:
        """Return ``(page_id, url, html)`` for ``index_rows``, resolving revisits and reading each payload only once."""
        responses = (
            self.index()
            .where(col("record_type") == "response")
            .groupBy("payload_digest")
        )
        responses = responses.agg(
            F.min(struct("file", "offset", "length")).alias("place")
        )
        locations = responses.join(
            index_rows.select("payload_digest").distinct(), "payload_digest"
        ).select("place.*")
        payloads = stage(
            self.read_records(locations).select(
                "payload_digest", col("payload").cast("string")
            )
        )
        pages = lookup_join(
            index_rows.select("page_id", "url", "payload_digest"),
            payloads,
            "payload_digest",
        )
        return pages.select("page_id", "url", col("payload").alias("html"))

    def _uri(self) -> str:
        """Return the folder's fully qualified URI, since PyArrow would treat a bare path as local to each executor."""
        return re.sub("^s3[an]:", "s3:", full_uri(self.spark, self.folder))


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], settings: ArchiveSettings
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` byte ranges into single reads, subject to the gap and read size limits."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > settings.gap_bytes
            or end - group[0][0] > settings.read_bytes
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _write_partition(
    folder: str, date: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(f"{folder}/warc")
    filesystem.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    rows = enumerate(_iter_rows(batches))
    while first := list(islice(rows, 1)):
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        entries = []
        content_hash = hashlib.sha1()
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for row_number, row in chain(first, rows):
                member = encode(
                    WarcRecord(*row),
                    date,
                    f"{folder} {partition_id} {row_number}",
                    settings.compression,
                )
                entries.append((*row[: len(METADATA_FIELDS)], file.tell(), len(member)))
                file.write(member)
                content_hash.update(member[-8:])
                if (
                    file.tell() >= settings.file_bytes
                    or len(entries) >= settings.file_records
                ):
                    break
        filename = f"{partition_id:05d}-{content_hash.hexdigest()}.warc.gz"
        filesystem.move(temp_path, f"{path}/{filename}")
        *metadata_columns, offsets, lengths = map(list, zip(*entries))
        index = pa.table(
            [*metadata_columns, [filename] * len(entries), offsets, lengths],
            INDEX_SCHEMA,
        )
        yield from index.to_batches(INDEX_ROWS_PER_BATCH)


def _read_partition(
    folder: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for record in _read_records_at_offsets(folder, settings, _iter_rows(batches)):
        if (
            record.payload is not None
            and hashlib.sha1(record.payload).hexdigest() != record.payload_digest
        ):
            raise ValueError(
                f"The payload of page {record.page_id} in {folder} does not match its digest."
            )
        records.append(vars(record))
        n_bytes += len(record.payload or b"")
        if n_bytes >= PAYLOAD_BYTES_PER_BATCH or len(records) >= INDEX_ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
            records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _read_records_at_offsets(
    folder: str, settings: ArchiveSettings, locations: Iterable[tuple[str, int, int]]
) -> Iterator[WarcRecord]:
    filesystem, path = FileSystem.from_uri(f"{folder}/warc")
    for filename, file_locations in groupby(locations, itemgetter(0)):
        with filesystem.open_input_file(f"{path}/{filename}") as file:
            for group in coalesce_ranges(
                ((offset, offset + length) for _, offset, length in file_locations),
                settings,
            ):
                base_offset = group[0][0]
                data = memoryview(file.read_at(group[-1][1] - base_offset, base_offset))
                yield from (
                    decode(data[start - base_offset : end - base_offset])
                    for start, end in group
                )
