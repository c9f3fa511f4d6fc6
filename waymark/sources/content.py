"""The content tables that sitemaps are built from."""

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from waymark.operators.joins import fits_broadcast, hot_keys, join_sites
from waymark.session import conf_unless_set
from waymark.sources.catalog import CATALOG_SOURCE, Catalog
from waymark.sources.export import conform_to_schema, read_table
from waymark.sources.saved_settings import SavedSettings
from waymark.sources.settings import resolve_settings
from waymark.storage.scratch import materialize
from waymark.storage.site_index import SITE_FILTER_PUSHDOWN_CONF, push_down_site_filter

# For each table, a column with high enough cardinality to spread a site's rows across partitions.
DISTRIBUTION_COLUMNS = {
    "posts": "post_id",
    "postmeta": "post_id",
    "terms": "term_id",
    "term_taxonomy": "term_taxonomy_id",
    "term_relationships": "object_id",
    "site_users": "user_id",
    "extra_entries": "loc",
}
CONTENT_TABLES = ("sites", *DISTRIBUTION_COLUMNS)
EMPTY_EXTENSIONS_EXPR = "CAST(array() AS ARRAY<STRING>)"


class Content:
    """The content tables of any number of sites, exposed as the attributes in `CONTENT_TABLES`.

    `load_table` returns the DataFrame for a table name. It is called lazily, so
    `Content(spark.table)` works with a catalog that has only the tables a job uses. The optional
    `load_subset`, for storage that supports pruning, takes a table name and a DataFrame of sites and
    returns a subset of the table that includes all their rows. `extensions` is a SQL expression over
    the settings that returns the names of a site's enabled extensions.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        load_subset: Callable[[str, DataFrame], DataFrame] | None = None,
        extensions: str = EMPTY_EXTENSIONS_EXPR,
    ):
        self.table = cache(load_table)
        self.part = load_subset or (
            lambda name, sites: push_down_site_filter(self.table(name), sites)
        )
        self._extensions = extensions
        self.hot_sites = cache(lambda: hot_keys(self.posts, ["site_id"]))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in CONTENT_TABLES:
            raise AttributeError(f"there is no content table named {name}")
        return self.table(name)

    @cached_property
    def settings(self) -> DataFrame:
        """The effective settings of every site, including the names of its `extensions`."""
        return resolve_settings(self.sites).withColumn(
            "extensions", expr(self._extensions)
        )

    def with_extensions(self, extensions: str) -> "Content":
        """Return a copy that uses a different `extensions` expression."""
        return Content(self.table, self.part, extensions)

    def with_tables(self, **tables: DataFrame) -> "Content":
        """Return a copy with the given tables overridden."""
        return Content(
            lambda name: tables[name] if name in tables else self.table(name),
            lambda name, sites: (
                tables[name] if name in tables else self.part(name, sites)
            ),
            self._extensions,
        )

    def for_sites(self, selected_sites: DataFrame) -> "Content":
        """Filter the content to the `site_id` values in `selected_sites`, for a partial rebuild.

        A build reads `sites` and `posts` several times, so both are filtered once and materialized.
        """
        site_ids = selected_sites.select("site_id")
        # Spark estimates a subset of a large table as large, and would shuffle every table to join it.
        if not fits_broadcast(site_ids):
            site_ids = materialize(site_ids.distinct(), "sites")

        def load_filtered_table(name: str) -> DataFrame:
            if name == "sites":
                return materialize(
                    self.sites.join(site_ids, "site_id", "left_semi"), name
                )
            df = join_sites(
                self.part(name, site_ids),
                site_ids,
                DISTRIBUTION_COLUMNS[name],
                how="left_semi",
            )
            with conf_unless_set(site_ids.sparkSession, SITE_FILTER_PUSHDOWN_CONF):
                return materialize(df, name) if name == "posts" else df

        return Content(load_filtered_table, extensions=self._extensions)


def read_content(
    spark: SparkSession, source: str, output: str | None = None
) -> Content:
    """Read an export's content tables, overriding its settings with those saved in `output`."""
    if str(source).startswith(CATALOG_SOURCE):
        catalog = Catalog(spark, source.removeprefix(CATALOG_SOURCE))
        content = Content(lambda name: conform_to_schema(catalog.read(name), name))
    else:
        load_table = partial(read_table, spark, source)
        content = Content(load_table, load_table)
    if output is None:
        return content
    return content.with_tables(
        sites=SavedSettings(spark, output).laid_over(content.sites)
    )


def read_settings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the effective settings of every site, as resolved by `read_content`."""
    return read_content(spark, source, output).settings
