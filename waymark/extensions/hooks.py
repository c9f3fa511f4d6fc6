"""The extension API and the build step that applies extensions."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce, wraps
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, arrow_udtf, coalesce, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from waymark.operators.entries import URL_FIELDS, UrlRewriter, build_entries
from waymark.operators.joins import join_sites, union_all
from waymark.operators.pages import SitePages
from waymark.operators.pagination import PAGE_SIZE_COLUMNS
from waymark.operators.permalinks import with_permalinks
from waymark.operators.visibility import ITEM_SECTIONS, select_listed_items
from waymark.sources.content import EMPTY_EXTENSIONS_EXPR, Content
from waymark.sources.export import conform_to_schema
from waymark.storage.scratch import materialize


@dataclass(frozen=True)
class Contribution:
    """The output of one extension. All fields are optional.

    - `entries`: URLs to add, in the `extra_entries` schema; only `site_id` and `loc` are required.
    - `page_sizes`: rows of `PAGE_SIZE_COLUMNS`; a null `entity_key` applies to the whole section.
    - `rewrite`: a function that rewrites item URLs, as in `rewrite_locs`.
    - `failures`: the `site_id` and `error` of each site for which the extension failed.
    """

    entries: DataFrame | None = None
    page_sizes: DataFrame | None = None
    rewrite: UrlRewriter | None = None
    failures: DataFrame | None = None


Extension = Callable[[Content, date], Contribution]


@dataclass(frozen=True)
class Installed:
    """A named extension, enabled for sites whose settings match the SQL predicate `active`.

    Builds record the extension names used by each site, and incremental jobs rebuild the sites
    where that list has changed, so include a version in the name to roll out new code. An extension
    passed without this wrapper is enabled for all sites and named after its function.
    """

    name: str
    extension: Extension
    active: str = "true"

    def __post_init__(self):
        if not re.fullmatch(r"[\w<>.@:/+ -]+", self.name):
            raise ValueError(f"not a name for an extension: {self.name!r}")

    @classmethod
    def of(cls, extension: Extension) -> "Installed":
        """Wrap an extension in `Installed`, or return it unchanged if it is already wrapped."""
        if isinstance(extension, cls):
            return extension
        func = getattr(extension, "func", extension)
        return cls(getattr(func, "__name__", type(func).__name__), extension)

    def __call__(self, content: Content, as_of: date) -> Contribution:
        """Run the extension for the sites where it is active, hiding all other sites' settings."""
        if self.active == "true":
            return self.extension(content, as_of)
        active_df = materialize(
            conform_to_schema(content.settings.where(self.active), "sites"), "sites"
        )
        contribution = self.extension(content.with_tables(sites=active_df), as_of)

        def filter_to_active_sites(df: DataFrame | None) -> DataFrame | None:
            if df is None:
                return None
            return join_sites(
                df, active_df.select("site_id"), *df.columns, how="left_semi"
            )

        def rewrite_if_active(loc: Column) -> Column:
            return when(
                array_contains("extensions", self.name), contribution.rewrite(loc)
            )

        return Contribution(
            entries=filter_to_active_sites(contribution.entries),
            page_sizes=filter_to_active_sites(contribution.page_sizes),
            rewrite=contribution.rewrite and rewrite_if_active,
            failures=filter_to_active_sites(contribution.failures),
        )


@dataclass(frozen=True)
class Url:
    """A URL added by a hook. `changefreq` is a label, or the days between changes as a string."""

    loc: str
    lastmod: date | None = None
    changefreq: str | None = None
    priority: float | None = None


@dataclass(frozen=True)
class PageSize:
    """A page size override set by a hook, for one listing or a whole section."""

    section: str
    posts_per_page: int
    entity_key: str | None = None


Hook = Callable[[dict], Iterable[Url | PageSize]]

ROWS_PER_BATCH = 10_000
_CONVERSION_ERRORS = (pa.ArrowException, OverflowError, TypeError, ValueError)
_ITEM_FIELDS = [
    "site_id",
    "post_id",
    "post_type",
    "post_name",
    "base",
    "loc",
    "modified_on",
]
_HOOK_OUTPUT_SCHEMA = pa.schema(
    {
        "site_id": pa.int64(),
        "loc": pa.string(),
        "lastmod": pa.date32(),
        "changefreq": pa.string(),
        "priority": pa.float64(),
        "section": pa.string(),
        "entity_key": pa.string(),
        "posts_per_page": pa.int32(),
        "error": pa.string(),
    }
)


def per_site(hook: Hook) -> Extension:
    """Create an extension that calls `hook` with the settings of each site where `is_open` is true.

    The hook runs on the executors and may yield any number of rows, since its output is streamed.
    If it raises for a site, its output for that site is discarded and the error is reported. Other
    sites are unaffected.
    """

    @wraps(hook)
    def extension(content: Content, _as_of: date) -> Contribution:
        return _build_contribution(hook, content.settings.where("is_open"))

    return extension


def per_item(hook: Hook, sections: Sequence[str] = ITEM_SECTIONS) -> Extension:
    """Like `per_site`, but call `hook` per listed item, so large sites are spread across tasks.

    The hook receives `site_id`, `post_id`, `post_type`, `post_name`, `base`, `loc` and
    `modified_on`.
    """

    @wraps(hook)
    def extension(content: Content, _as_of: date) -> Contribution:
        paths_df = SitePages(content).paths if "page" in sections else None
        items_df = with_permalinks(select_listed_items(content, sections), paths_df)
        return _build_contribution(hook, items_df.select(_ITEM_FIELDS))

    return extension


def make_hook_udtf(hook: Hook):
    """Wrap a hook in an Arrow UDTF that accepts any table with a `site_id` column.

    Call it with `df.asTable()`, or register it and select from `NAME(TABLE(rows))` in SQL. Each
    output row is a URL, a page size or an `error`. At most one output batch is held in memory.
    """

    @arrow_udtf(returnType=from_arrow_schema(_HOOK_OUTPUT_SCHEMA))
    class HookRows:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            return iter_hook_batches(hook, batch.to_pylist())

    return HookRows


def iter_hook_batches(hook: Hook, rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Run the hook on each row and yield its output in batches of up to `ROWS_PER_BATCH` rows."""
    results = (result for row in rows for result in _run_hook(hook, row))
    for chunk in batched(results, ROWS_PER_BATCH):
        try:
            yield pa.RecordBatch.from_pylist(chunk, _HOOK_OUTPUT_SCHEMA)
        except _CONVERSION_ERRORS:
            yield from (
                _to_record_batch(list(group))
                for _, group in groupby(chunk, itemgetter("site_id"))
            )


def with_extensions(content: Content, extensions: Sequence[Extension]) -> Content:
    """Return the content with the names of each site's active extensions added to its settings."""
    installed = map(Installed.of, extensions)
    names_sql = ", ".join(f"if({ext.active}, '{ext.name}', NULL)" for ext in installed)
    return content.with_extensions(
        f"array_compact(array({names_sql}))" if names_sql else EMPTY_EXTENSIONS_EXPR
    )


def build_with_extensions(
    content: Content, as_of: date, extensions: Sequence[Extension]
) -> tuple[DataFrame, DataFrame]:
    """Build all entries with the extensions applied, and return the entries and the failures.

    Rewrites are applied in the order given. If two extensions set a page size for the same target,
    the later one takes precedence. A failure's `extension_no` is its extension's zero-based index.
    """
    content = with_extensions(content, extensions)
    entry_dfs = [content.extra_entries]
    page_size_dfs = []
    rewriters = []
    failure_dfs = [
        content.sites.selectExpr("site_id", "'' AS error", "0 AS extension_no").limit(0)
    ]
    for index, extension in enumerate(extensions):
        contribution = extension(content, as_of)
        if contribution.entries is not None:
            entry_dfs.append(conform_to_schema(contribution.entries, "extra_entries"))
        if contribution.page_sizes is not None:
            page_size_dfs.append(
                contribution.page_sizes.withColumn("precedence", lit(index))
            )
        if contribution.rewrite is not None:
            rewriters.append(contribution.rewrite)
        if contribution.failures is not None:
            failure_dfs.append(
                contribution.failures.withColumn("extension_no", lit(index))
            )

    entries_df = build_entries(
        content.with_tables(extra_entries=union_all(entry_dfs)),
        as_of,
        rewrite=partial(
            reduce, lambda loc, rewriter: coalesce(rewriter(loc), loc), rewriters
        ),
        page_sizes=union_all(page_size_dfs) if page_size_dfs else None,
    )
    return entries_df, union_all(failure_dfs)


def _build_contribution(hook: Hook, df: DataFrame) -> Contribution:
    results_df = materialize(make_hook_udtf(hook)(df.asTable()), "hook")
    failures_df = (
        results_df.where("error IS NOT NULL")
        .groupBy("site_id")
        .agg(expr("min(error) error"))
    )
    failures_df = materialize(failures_df, "failures")
    # A task may have emitted rows for a site before its hook fails, so drop the partial output here.
    if not failures_df.isEmpty():
        results_df = join_sites(
            results_df, failures_df.select("site_id"), "loc", how="left_anti"
        )
    return Contribution(
        entries=results_df.where("loc IS NOT NULL").select("site_id", *URL_FIELDS),
        page_sizes=results_df.where("section IS NOT NULL").select(PAGE_SIZE_COLUMNS),
        failures=failures_df,
    )


def _run_hook(hook: Hook, row: dict) -> Iterator[dict]:
    site_key = {"site_id": row["site_id"]}
    try:
        for result in hook(row):
            yield vars(result) | site_key
    except Exception as error:
        yield site_key | {"error": repr(error)}


def _to_record_batch(results: list[dict]) -> pa.RecordBatch:
    """Convert results from one site to a batch, or to a single error row if conversion fails."""
    try:
        return pa.RecordBatch.from_pylist(results, _HOOK_OUTPUT_SCHEMA)
    except _CONVERSION_ERRORS as error:
        failure = {"site_id": results[0]["site_id"], "error": repr(error)}
        return pa.RecordBatch.from_pylist([failure], _HOOK_OUTPUT_SCHEMA)
