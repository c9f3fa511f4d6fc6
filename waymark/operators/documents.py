"""Build sitemap documents by sorting, rendering, sharding and concatenating entries."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, octet_length, when
from pyspark.sql.types import StructType

from waymark import defaults
from waymark.functions import markup
from waymark.functions.frequency import CHANGEFREQ_LABELS
from waymark.functions.urls import SITEMAP_FILE, percent_encode
from waymark.operators.cutting import ONE_PASS_ROWS, cut_greedily, cut_in_one_pass
from waymark.operators.entries import SECTIONS, URL_FIELDS
from waymark.operators.joins import join_sites, union_all
from waymark.operators.numbering import number_rows, materialize_with_row_id
from waymark.storage.scratch import materialize

_SORT_COLUMNS = [
    "section_no",
    "sort_name",
    "sort_parent",
    "entity_id",
    "page_no",
    "lastmod",
    "changefreq",
    "priority",
]
_DOCUMENT_STATS_SCHEMA = "n_urls long, first_loc string, last_loc string, lastmod date"


@dataclass(frozen=True)
class SitemapLayout:
    """Sharding and header settings for sitemaps. `generator` names the release that writes them.

    If `bytes_per_file` is set, a file also ends before the entry that would exceed that size.
    `on_invalid` controls how documents that crawlers would reject are handled: 'publish' writes
    them unchanged and records the problem; 'repair' percent-encodes URLs and omits unknown
    frequency labels; 'hold' withholds all of the site's files; 'fail' aborts before any file is
    replaced.
    """

    urls_per_file: int = defaults.URLS_PER_FILE
    generator: str = defaults.GENERATOR
    stylesheet: str = defaults.STYLESHEET
    bytes_per_file: int | None = None
    on_invalid: str = "publish"

    def __post_init__(self):
        if not 1 <= self.urls_per_file <= defaults.URLS_PER_FILE:
            raise ValueError(f"a sitemap file holds 1 to {defaults.URLS_PER_FILE} URLs")
        if not 1 <= self.max_bytes <= defaults.BYTES_PER_FILE:
            raise ValueError(
                f"a sitemap file holds 1 to {defaults.BYTES_PER_FILE} bytes"
            )
        if self.on_invalid not in ("publish", "repair", "hold", "fail"):
            raise ValueError("on_invalid must be 'publish', 'repair', 'hold' or 'fail'")
        markup.validate_comment_text(self.generator)

    @property
    def max_bytes(self) -> int:
        """The maximum allowed file size in bytes."""
        return (
            defaults.BYTES_PER_FILE
            if self.bytes_per_file is None
            else self.bytes_per_file
        )

    def address(self, url: str) -> Column:
        """Return the SQL expression `url` as a column, percent-encoded in 'repair' mode."""
        return percent_encode(url) if self.on_invalid == "repair" else expr(url)


def order_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Select `site_id` and `columns` and add `url_no`, the entry's position in its site's sitemap.

    `group_size` is the site's entry count.
    """
    sort_only_columns = [name for name in _SORT_COLUMNS if name not in columns]
    sortable = _with_sort_columns(entries, *columns)
    numbered = number_rows(
        sortable, ["site_id"], _SORT_COLUMNS, "url_no", drop=sort_only_columns
    )
    return numbered.selectExpr("site_id", "url_no", *columns, "group_size")


def render(entries: DataFrame, layout: SitemapLayout = SitemapLayout()) -> DataFrame:
    """Add `element`, the entry's XML in its site's format, and `address`, the URL it contains."""
    label = col("changefreq")
    if layout.on_invalid == "repair":
        label = when(label.isin(*CHANGEFREQ_LABELS), label)
    formatted = entries.withColumns({"address": layout.address("loc"), "label": label})
    mobile_element = when(col("mobile_sitemap"), markup.mobile_url_element("address"))
    element = mobile_element.otherwise(markup.url_element("address", "label"))
    return formatted.withColumn("element", element).drop("label")


def sitemap_documents(
    entries: DataFrame,
    sites: DataFrame,
    layout: SitemapLayout,
    sink: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda documents: documents,
    sink_fields: str = "document string",
) -> DataFrame:
    """Build one `document` per shard of each site in `sites`; empty sites get an empty sitemap.

    `sites` requires `debug` and `mobile_sitemap`; an optional `release` column overrides the
    layout's generator. All its columns are passed through, and `shard`, `n_shards`, `file_name`,
    `n_urls`, `first_loc`, `last_loc` and `lastmod` are added.

    Spark's built-in string aggregates buffer over a hundred groups on the heap, which is too many
    when each is a whole file. Instead, Spark partitions and sorts the elements, and each task
    concatenates one shard at a time. `sink` receives the documents in the same task, with the site
    columns in the `file` struct, and returns `sink_fields` in place of `document`.
    """
    generator = col("release") if "release" in sites.columns else layout.generator
    site_headers = sites.withColumn(
        "head", markup.document_header(generator, layout.stylesheet)
    )
    urls = materialize_with_row_id(
        _with_sort_columns(entries, *URL_FIELDS, "mobile_sitemap")
    )
    if layout.bytes_per_file:
        urls, shard_counts = _shard_by_size(urls, site_headers, layout)
    else:
        urls, shard_counts = _shard_by_count(urls, layout.urls_per_file)
    # Each shard's header row sorts before its entries, which avoids joining sites to documents.
    file_name = f"if(n_shards = 1, '{SITEMAP_FILE}', 'sitemap-' || shard || '.xml') AS file_name"
    shard_headers = (
        site_headers.join(shard_counts, "site_id", "left")
        .fillna({"n_shards": 1})
        .selectExpr("*", "explode(sequence(1, n_shards)) AS shard")
        .selectExpr(
            "site_id",
            "shard",
            "head",
            f"struct({', '.join(sites.columns)}, shard, n_shards, {file_name}) AS file",
        )
    )
    parts = union_all([urls, shard_headers])
    schema = StructType(
        [
            parts.schema["file"],
            *StructType.fromDDL(f"{_DOCUMENT_STATS_SCHEMA}, {sink_fields}"),
        ]
    )
    return (
        parts.repartition("site_id", "shard")
        .sortWithinPartitions("site_id", "shard", *_SORT_COLUMNS)
        .transform(render, layout)
        .withColumns({"loc": col("address"), "element": coalesce("head", "element")})
        .select("site_id", "shard", "file", "loc", "lastmod", "element")
        .mapInArrow(lambda batches: map(sink, _fold(batches)), schema)
        .selectExpr("file.*", "* EXCEPT (file)")
    )


def render_index_documents(shards: DataFrame, layout: SitemapLayout) -> DataFrame:
    """Render the sitemap index of each multi-shard site as `file` and `document`.

    `shards` must include `base` and `folder`.
    """
    element = markup.index_element(
        layout.address("concat(base, '/', file_name)"), col("lastmod")
    )
    document = concat(
        lit(markup.XML_DECLARATION + markup.INDEX_START),
        expr("listagg(element) WITHIN GROUP (ORDER BY shard)"),
        lit(markup.INDEX_END),
    )
    return (
        shards.where("n_shards > 1")
        .withColumn("element", element)
        .groupBy("site_id", "folder", "n_shards")
        .agg(document.alias("document"))
        .withColumn("file_name", lit(SITEMAP_FILE))
        .selectExpr("struct(site_id, folder, file_name, n_shards) AS file", "document")
    )


def _with_sort_columns(entries: DataFrame, *columns: str) -> DataFrame:
    rank_cases = " ".join(
        f"WHEN '{section}' THEN {rank}" for rank, section in enumerate(SECTIONS)
    )
    ranked = entries.withColumn("section_no", expr(f"CASE section {rank_cases} END"))
    return ranked.selectExpr(*dict.fromkeys(["site_id", *columns, *_SORT_COLUMNS]))


def _shard_by_count(urls: DataFrame, urls_per_file: int) -> tuple[DataFrame, DataFrame]:
    """Return the sortable entries with `shard` added, and `n_shards` for each multi-shard site.

    Only the entries of multi-shard sites need row numbers.
    """

    def shard_expr(position: str) -> Column:
        return expr(f"CAST(({position} - 1) DIV {urls_per_file} + 1 AS INT)")

    shard_counts = urls.groupBy("site_id").agg(shard_expr("count(*)").alias("n_shards"))
    shard_counts = materialize(shard_counts.where("n_shards > 1"), "sites")
    if shard_counts.isEmpty():
        return urls.withColumn("shard", lit(1)), shard_counts
    joined = join_sites(urls, shard_counts, "_row", how="left")
    unsplit = joined.where("n_shards IS NULL").withColumn("shard", lit(1))
    numbered = number_rows(
        joined.where("n_shards > 1"), ["site_id"], _SORT_COLUMNS, "url_no"
    )
    return (
        union_all([unsplit, numbered.withColumn("shard", shard_expr("url_no"))]),
        shard_counts,
    )


def _shard_by_size(
    urls: DataFrame, sites: DataFrame, layout: SitemapLayout
) -> tuple[DataFrame, DataFrame]:
    """Like `_shard_by_count`, but also apply the byte limit, which includes each file's `head`."""
    sized = render(urls, layout).select(
        *urls.columns, octet_length("element").alias("size")
    )
    byte_budget = lit(layout.max_bytes - len(markup.URLSET_END)) - octet_length("head")
    oversized = materialize(
        sized.groupBy("site_id")
        .agg(expr("count(*) AS n_urls"), expr("sum(size) AS n_bytes"))
        .join(sites.select("site_id", byte_budget.alias("room")), "site_id")
        .where(f"n_urls > {layout.urls_per_file} OR n_bytes > room")
        .selectExpr("site_id", "room", f"n_urls > {ONE_PASS_ROWS} AS needs_blocks"),
        "sites",
    )
    if oversized.isEmpty():
        return urls.withColumn("shard", lit(1)), oversized.selectExpr(
            "site_id", "1 AS n_shards"
        )
    joined = join_sites(sized, oversized, "_row", how="left")
    unsplit = joined.where("room IS NULL").withColumn("shard", lit(1))
    splits = [
        cut_in_one_pass(
            joined.where("NOT needs_blocks"), _SORT_COLUMNS, layout.urls_per_file
        )
    ]
    if not oversized.where("needs_blocks").isEmpty():
        numbered = number_rows(
            joined.where("needs_blocks"), ["site_id"], _SORT_COLUMNS, "url_no"
        )
        splits.append(cut_greedily(numbered, layout.urls_per_file))
    sharded, shard_counts = zip(*splits)
    return union_all([unsplit, *sharded]), union_all(shard_counts)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate sorted elements into documents, buffering shards that span batch boundaries."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        site_ids = table["site_id"].to_numpy()
        shards = table["shard"].to_numpy()
        starts = [
            0,
            *np.flatnonzero((np.diff(site_ids) != 0) | (np.diff(shards) != 0)) + 1,
        ]
        yield from _assemble_documents(table, starts)
        pending = table.slice(starts[-1]).to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield from _assemble_documents(table, [0, len(table)])


def _assemble_documents(table: pa.Table, bounds: list[int]) -> list[pa.RecordBatch]:
    """Build one document per row range between consecutive `bounds`.

    Ranges without a header row have no matching site and are dropped.
    """
    if len(bounds) < 2:
        return []
    offsets = np.array(bounds, np.int32)
    header_idx = offsets[:-1]
    last_idx = offsets[1:] - 1

    def group_by_shard(column: str) -> pa.ListArray:
        return pa.ListArray.from_arrays(offsets, table[column].combine_chunks())

    separator, footer = (
        pa.scalar(text, table["element"].type) for text in ("", markup.URLSET_END)
    )
    bodies = pc.binary_join(group_by_shard("element"), separator)
    documents = {
        "file": table["file"].take(header_idx),
        "n_urls": pa.array(last_idx - header_idx, pa.int64()),
        "first_loc": table["loc"].take(np.minimum(header_idx + 1, last_idx)),
        "last_loc": table["loc"].take(last_idx),
        "lastmod": _max_date_per_segment(
            table["lastmod"].slice(0, bounds[-1]), header_idx
        ),
        "document": pc.binary_join_element_wise(bodies, footer, separator),
    }
    return pa.table(documents).filter(documents["file"].is_valid()).to_batches()


def _max_date_per_segment(dates: pa.ChunkedArray, starts: np.ndarray) -> pa.Array:
    """Return the latest date in each segment delimited by `starts`, or null if all are null."""
    sentinel = np.iinfo(np.int32).min
    latest = np.maximum.reduceat(
        dates.cast(pa.int32()).fill_null(sentinel).to_numpy(), starts
    )
    return pa.array(latest, pa.int32(), mask=latest == sentinel).cast(pa.date32())
