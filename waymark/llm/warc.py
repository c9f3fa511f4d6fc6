"""Read and write indexed WARC web archives.

An archive folder contains `warcs/*.warc.gz` and an `index` table with the file, offset, length, URL
and digest of every record. Readers filter the index and fetch only the matching byte ranges. Each
task attempt writes its own files, which only become visible through the index, so a lost executor
leaves at most an orphaned file.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    greatest,
    isnull,
    md5,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from waymark.llm import warc_records
from waymark.llm.batches import MAX_SLICE_BYTES, slice_by_size
from waymark.llm.rows import join_with_salting
from waymark.operators.joins import hot_keys
from waymark.storage.files import FileStore
from waymark.storage.scratch import materialize
from waymark.storage.tables import Table

MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 1 << 30
# Reading through a gap of up to this size is cheaper than another object store request.
MAX_GAP_BYTES = 256 << 10
MAX_READ_BYTES = 8 << 20
BYTES_PER_TASK = 128 << 20
MAX_READERS = 100_000

_WARC_FOLDER = "/warcs"
_INDEX_ROWS_PER_BATCH = 10_000
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "payload_bytes": pa.int64(),
        "file": pa.string(),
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
        "payload": pa.binary(),
    }
)


class ByteRange(NamedTuple):
    """The location of a record within an archive file."""

    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        """The record's exclusive end offset."""
        return self.offset + self.length


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html), and return the new index.

    The payload is the UTF-8 encoded HTML, with no size limit; null HTML gives an empty payload.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the first page by ID (nulls
    last), then URL, is stored as a response and the rest as revisits of it. Duplicate rows are
    written as identical records. A null URL stays null in the index and becomes `about:blank` in the
    record. Other columns are ignored. Empty input produces an empty index and no files.
    """
    spark = pages.sparkSession
    store = FileStore.at(spark, folder)
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "make_valid_utf8(CAST(url AS STRING)) AS url",
        "CAST(coalesce(CAST(html AS STRING), '') AS BINARY) AS payload",
    ).selectExpr(
        "*", "sha2(payload, 256) AS digest", "length(payload) AS payload_bytes"
    )
    captures = captures.withColumn("record_id", _record_id())
    precedence = struct(
        isnull("page_id").alias("anonymous"), "page_id", "url", "record_id"
    )
    duplicates = materialize(
        captures.groupBy("digest", "payload_bytes")
        .agg(F.min(precedence).alias("original"), count("*").alias("n_copies"))
        .where("n_copies > 1"),
        "repeated-payloads",
    )
    originals = duplicates.where(f"payload_bytes >= {min_revisit_bytes}").select(
        "digest", "original"
    )
    get_hot_keys = partial(hot_keys, duplicates, ["digest"], "n_copies")
    records = join_with_salting(
        captures, originals, "digest", "record_id", hot=get_hot_keys
    ).withColumn(
        "original", expr("IF(original.record_id != record_id, original, NULL)")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_rows = chain.from_iterable(_iter_row_chunks(batches, MAX_SLICE_BYTES))
        for first_row in pending_rows:
            yield from _write_file(
                store, chain([first_row], pending_rows), warc_date, file_bytes
            )

    index = records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    return Table(spark, f"{folder}/index").replace(index)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's index, which has one row per record."""
    return Table(spark, f"{folder}/index").read()


def read_archive(
    spark: SparkSession,
    folder: str,
    predicate: Column | str = "true",
    task_bytes: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read the records whose index rows match `predicate` from the archive files.

    Returns `page_id`, `url`, `record_type`, `refers_to` (the original page's ID, for revisits) and
    the full `payload`. A revisit's payload is read from the original record, even if that record is
    filtered out. A payload digest mismatch fails the job. An empty selection returns no rows.

    Each task reads adjacent records totalling about `task_bytes` of payload, or less if cores would
    otherwise be idle. By default, Spark would size the tasks by the much smaller index rows.
    """
    store = FileStore.at(spark, folder)
    index = read_index(spark, folder)
    byte_range = struct(*ByteRange._fields)
    selected_df = index.where(predicate)
    revisit_digests = (
        selected_df.where("record_type = 'revisit'").select("digest").distinct()
    )
    response_ranges = materialize(
        index.where("record_type = 'response'")
        .groupBy("digest")
        .agg(F.min(byte_range).alias("holder"))
        .join(revisit_digests, "digest", "left_semi"),
        "holders",
    )
    n_bytes = (
        selected_df.agg(F.sum(greatest("payload_bytes", "length"))).first()[0] or 0
    )
    n_partitions = max(
        math.ceil(n_bytes / task_bytes), spark.sparkContext.defaultParallelism
    )
    requests = (
        join_with_salting(selected_df, response_ranges, "digest", "offset")
        .select("url", "payload_bytes", byte_range.alias("place"), "holder")
        .repartitionByRange(min(n_partitions, MAX_READERS), "place")
        .sortWithinPartitions("place")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_row_chunks(batches, MAX_READ_BYTES):
            yield pa.RecordBatch.from_pylist(
                list(_read_records(store, rows)), _RECORD_SCHEMA
            )

    return requests.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def coalesce_ranges(
    ranges: Iterable[ByteRange],
    max_gap: int = MAX_GAP_BYTES,
    max_bytes: int = MAX_READ_BYTES,
) -> list[list[ByteRange]]:
    """Deduplicate and sort the ranges, then group those that a single read can fetch."""
    groups: list[list[ByteRange]] = []
    for byte_range in sorted(set(ranges)):
        last_group = groups[-1] if groups else None
        if (
            last_group
            and byte_range.file == last_group[0].file
            and byte_range.offset - last_group[-1].end <= max_gap
            and byte_range.end - last_group[0].offset <= max_bytes
        ):
            last_group.append(byte_range)
        else:
            groups.append([byte_range])
    return groups


def _record_id() -> Column:
    """Build a name-based UUID, so a revisit can reference its response before either is written."""
    hex_digest = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _iter_row_chunks(
    batches: Iterable[pa.RecordBatch], payload_limit: int
) -> Iterator[list[dict]]:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["payload_bytes"].to_numpy(), payload_limit
        ):
            yield batch[row_slice].to_pylist()


def _write_file(
    store: FileStore, pages: Iterator[dict], warc_date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write pages to a new file until it reaches `file_bytes`, and yield their index rows."""
    file_id = uuid.uuid4()
    file_name = f"{file_id.hex}.warc.gz"
    index_rows = []
    with store.create(_WARC_FOLDER, file_name) as stream:
        offset = stream.write(
            warc_records.build_warcinfo_record(f"<{file_id.urn}>", warc_date, file_name)
        )
        for page in pages:
            length = stream.write(warc_records.build_page_record(page, warc_date))
            record_type = "revisit" if page["original"] else "response"
            byte_range = ByteRange(file_name, offset, length)
            index_rows.append(
                page
                | byte_range._asdict()
                | {"record_type": record_type, "payload": None}
            )
            offset = byte_range.end
            if offset >= file_bytes:
                break
            if len(index_rows) == _INDEX_ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)
                index_rows = []
    yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _read_records(store: FileStore, rows: list[dict]) -> Iterator[dict]:
    record_ranges = [ByteRange(**row["place"]) for row in rows]
    response_ranges = [ByteRange(**(row["holder"] or row["place"])) for row in rows]
    records = dict(_fetch_ranges(store, record_ranges + response_ranges))
    for row, record_range, response_range in zip(rows, record_ranges, response_ranges):
        record = records[record_range]
        response = records[response_range]
        warc_records.verify_payload_digest(record, response.payload)
        record_type = record.fields["WARC-Type"]
        yield {
            "page_id": _parse_page_id(record),
            "url": row["url"],
            "record_type": record_type,
            "refers_to": _parse_page_id(response) if record_type == "revisit" else None,
            "payload": response.payload,
        }


def _fetch_ranges(
    store: FileStore, ranges: Iterable[ByteRange]
) -> Iterator[tuple[ByteRange, warc_records.Record]]:
    for file_name, groups in groupby(
        coalesce_ranges(ranges), key=lambda group: group[0].file
    ):
        with store.open(_WARC_FOLDER, file_name) as file:
            for group in groups:
                start = group[0].offset
                data = file.read_at(group[-1].end - start, start)
                for byte_range in group:
                    gzip_member = data[
                        byte_range.offset - start : byte_range.end - start
                    ]
                    yield byte_range, warc_records.decode(gzip_member)


def _parse_page_id(record: warc_records.Record) -> int | None:
    raw_id = record.fields.get("WARC-Page-ID")
    return None if raw_id is None else int(raw_id)
