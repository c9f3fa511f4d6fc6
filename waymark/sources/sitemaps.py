"""Read sitemap files from a folder or from a table of file bodies.

Spark's XML source splits a file on its row tags, so it cannot check that the whole file is
well-formed, and crawlers discard files that are not. Instead, Spark distributes the files and each
task validates and parses them incrementally with a strict parser.
"""

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, islice
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StructType

from waymark.defaults import URLS_PER_FILE
from waymark.operators.joins import join_lookup, join_sites, union_all
from waymark.session import conf_unless_set
from waymark.storage.files import FileStore
from waymark.storage.scratch import materialize

FIELDS = ("loc", "lastmod", "changefreq", "priority")

_PARSED_SCHEMA = "problem string, url_no int, loc string, lastmod string, changefreq string, priority string"
_LISTING_SCHEMA = "folder string, name string, is_file boolean"
_CHUNK_BYTES = 64 << 10
_XML_WHITESPACE = " \t\r\n"
_ROWS_PER_BATCH = 50_000
# A row can contain an entire file, so a row limit alone does not bound the Arrow batch size.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


class InvalidSitemapError(ValueError):
    """Raised when a file is not well-formed XML with the expected root element."""


def read_elements(
    data: bytes, root: str = "urlset", child: str = "url"
) -> list[list[str]]:
    """Parse an in-memory document with `stream_elements` and return the results as a list."""
    return list(stream_elements(io.BytesIO(data), root, child))


def stream_elements(
    stream: BinaryIO, root: str = "urlset", child: str = "url"
) -> Iterator[list[str]]:
    """Yield the untrimmed text of `FIELDS` for each `child` of the root, with '' for missing fields.

    Tags match in any namespace, the first occurrence of a repeated field is used, and nested
    elements are skipped. Input is decoded as UTF-8, as the protocol requires, regardless of the
    declared encoding. An error anywhere in the file raises `InvalidSitemapError`, possibly after
    many elements have been yielded.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder, encoding="utf-8")

    def drain_completed_children(n_open: int) -> Iterator[list[str]]:
        for tree in document:
            completed = slice(max(len(tree) - n_open, 0))
            for element in tree[completed]:
                if _local_name(element.tag) == child:
                    texts = [""] * len(FIELDS)
                    for field in element[::-1]:
                        if (index := _field_index(field.tag)) is not None:
                            texts[index] = (
                                _direct_text(field) if len(field) else field.text or ""
                            )
                    yield texts
            del tree[completed]

    try:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            yield from drain_completed_children(n_open=1)
        if not stream.tell():
            raise InvalidSitemapError("empty")
        parser.close()
    except ElementTree.ParseError as error:
        raise InvalidSitemapError(f"malformed: {error}") from None
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise InvalidSitemapError(f"bad_gzip: {error}") from None
    if _local_name(document[0].tag) != root:
        raise InvalidSitemapError(f"wrong_root: {_local_name(document[0].tag)}")
    yield from drain_completed_children(n_open=0)


def decompress(data: bytes) -> bytes:
    """Decompress a gzipped file, or raise `InvalidSitemapError`."""
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error) as error:
        raise InvalidSitemapError(f"bad_gzip: {error}") from None


@dataclass(frozen=True)
class ParsedSitemaps:
    """Parse results: one status row per file (`url_no` 0), then one row per url element."""

    rows: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file, with its validation error in `problem`, or null if it is valid."""
        return self.rows.where("url_no = 0").drop("url_no", *FIELDS)

    @property
    def texts(self) -> DataFrame:
        """One row per url element, with fields as trimmed strings. Empty fields are null."""
        return self.rows.where("url_no > 0").drop("problem")

    @property
    def urls(self) -> DataFrame:
        """Like `texts`, with `lastmod` cast to date and `priority` to double (null if invalid)."""
        date_expr = "regexp_substr(lastmod, '^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}')"
        number_expr = (
            r"regexp_substr(priority, r'\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z')"
        )
        return self.texts.withColumns(
            {
                "lastmod": expr(f"try_cast({date_expr} AS DATE)"),
                "priority": expr(f"try_cast({number_expr} AS DOUBLE)"),
            }
        )

    @property
    def snapshots(self) -> DataFrame:
        """Distinct (`site_id`, `stored_on`) pairs that have a valid file, even one with no URLs."""
        return (
            self.files.where("problem IS NULL")
            .select("site_id", "stored_on")
            .distinct()
        )


def over_all_cores(sitemap_files: DataFrame) -> DataFrame:
    """Repartition across all cores if the table has fewer Parquet files than there are cores.

    Bodies compress so well that file size understates the parsing work.
    """
    cores = sitemap_files.sparkSession.sparkContext.defaultParallelism
    if 0 < len(sitemap_files.inputFiles()) < cores:
        return sitemap_files.repartition(cores, "file_id")
    return sitemap_files


def parse_bodies(sitemap_files: DataFrame) -> ParsedSitemaps:
    """Parse a table of files with `file_id`, `site_id`, `stored_on` and an unzipped text `body`."""
    files = over_all_cores(sitemap_files).selectExpr(
        "file_id", "site_id", "stored_on", "CAST(body AS BINARY) AS content"
    )
    return _parse_contents(files, lambda body: stream_elements(io.BytesIO(body)))


def parse_latest_snapshots(sitemap_files: DataFrame) -> ParsedSitemaps:
    """Like `parse_bodies`, but only for the files in each site's latest snapshot.

    Falls back to a site's older files only if all of its latest files are invalid.
    """
    latest = parse_bodies(
        _filter_to_latest_day(sitemap_files, sitemap_files, "file_id")
    )
    sites = latest.files.groupBy("site_id").agg(
        expr("bool_and(problem IS NOT NULL) AS unsound")
    )
    sites = materialize(sites.where("unsound"), "sites")
    if sites.isEmpty():
        return latest
    history = parse_bodies(join_sites(sitemap_files, sites, "file_id", how="left_semi"))
    fallback = _filter_to_latest_day(history.rows, history.snapshots, "url_no")
    return ParsedSitemaps(latest.rows.unionByName(fallback))


def parse_files(files: DataFrame, store: FileStore) -> ParsedSitemaps:
    """Open and parse the plain or gzipped file at each row's `folder` and `name` on the executors."""

    def read_file(file: dict) -> Iterator[list[str]]:
        with store.open(file["folder"], file["name"]) as stream:
            gzipped = file["name"].endswith(".gz")
            yield from stream_elements(
                gzip.GzipFile(fileobj=stream) if gzipped else stream
            )

    return _parse_contents(
        _repartition_paths(files).withColumn("content", struct("folder", "name")),
        read_file,
    )


def parse_folder(spark: SparkSession, folder: str) -> ParsedSitemaps:
    """Parse every `.xml` and `.xml.gz` file under a folder, listed breadth-first on the executors."""
    store = FileStore.at(spark, folder)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        children = (
            {"folder": parent, "name": child.base_name, "is_file": child.is_file}
            for batch in batches
            for parent in batch["folder"].to_pylist()
            for child in store.children(parent)
        )
        return map(pa.RecordBatch.from_pylist, batched(children, _ROWS_PER_BATCH))

    levels = []
    parents = spark.sql("SELECT '' AS folder")
    while not parents.isEmpty():
        levels.append(
            materialize(
                _repartition_paths(parents).mapInArrow(list_children, _LISTING_SCHEMA),
                "listing",
            )
        )
        parents = (
            levels[-1]
            .where("NOT is_file")
            .selectExpr("folder || '/' || name AS folder")
        )
    xml_files = union_all(levels).where("is_file AND name RLIKE '[.]xml([.]gz)?$'")
    return parse_files(xml_files.drop("is_file"), store)


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition across all cores. Path rows are too small for size-based partitioning."""
    return paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, *paths.columns
    )


def _filter_to_latest_day(
    df: DataFrame, snapshots: DataFrame, salt_column: str
) -> DataFrame:
    latest = snapshots.groupBy("site_id").agg(expr("max(stored_on) AS stored_on"))
    return join_lookup(df, latest, ["site_id", "stored_on"], [salt_column], "left_semi")


def _parse_contents(
    files: DataFrame, read_fn: Callable[..., Iterator[list[str]]]
) -> ParsedSitemaps:
    """Parse each file's `content` with `read_fn`, passing the other columns through."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (index, *row)
                for index, content in enumerate(batch["content"])
                for row in _iter_file_rows(partial(read_fn, content.as_py()))
            )
            for chunk in batched(rows, _ROWS_PER_BATCH):
                yield _to_record_batch(batch.drop_columns("content"), chunk)

    schema = StructType(
        files.drop("content").schema.fields + StructType.fromDDL(_PARSED_SCHEMA).fields
    )
    with conf_unless_set(files.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return ParsedSitemaps(
            materialize(files.mapInArrow(parse_batches, schema), "sitemaps")
        )


def _iter_file_rows(read_fn: Callable[[], Iterator[list[str]]]) -> Iterator[tuple]:
    """Yield a file's status row, followed by one row per URL.

    Validity is only known at the end of a file, so one with too many URLs to buffer is read twice.
    """
    try:
        elements = read_fn()
        records, error_message = list(islice(elements, URLS_PER_FILE)), None
        if sum(1 for _ in elements):
            records = read_fn()
    except InvalidSitemapError as error:
        records, error_message = [], str(error)
    yield (error_message, 0, *(None for _ in FIELDS))
    for url_no, texts in enumerate(records, start=1):
        yield (None, url_no, *[text.strip(_XML_WHITESPACE) or None for text in texts])


def _to_record_batch(files: pa.RecordBatch, rows: tuple[tuple, ...]) -> pa.RecordBatch:
    indices, error_messages, url_numbers, *fields = zip(*rows)
    batch = (
        files.take(pa.array(indices))
        .append_column("problem", pa.array(error_messages, pa.string()))
        .append_column("url_no", pa.array(url_numbers, pa.int32()))
    )
    for name, texts in zip(FIELDS, fields):
        batch = batch.append_column(name, pa.array(texts, pa.string()))
    return batch


@lru_cache
def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


@lru_cache
def _field_index(tag: str) -> int | None:
    return FIELDS.index(name) if (name := _local_name(tag)) in FIELDS else None


def _direct_text(element: ElementTree.Element) -> str:
    return (element.text or "") + "".join(nested.tail or "" for nested in element)
