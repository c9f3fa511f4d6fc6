"""Jobs that ingest content exports and site settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from waymark.operators.entries import HAS_LOC
from waymark.operators.joins import join_sites, union_all
from waymark.operators.saves import (
    FORM_SETTINGS,
    FORM_SWITCHES,
    parse_accepted_forms,
    apply_forms,
)
from waymark.session import run_concurrently
from waymark.sources.catalog import Catalog
from waymark.sources.content import CONTENT_TABLES, DISTRIBUTION_COLUMNS, read_settings
from waymark.sources.databases import DatabaseConfig, copy_sites
from waymark.sources.export import validate_schema, read_table
from waymark.sources.saved_settings import SavedSettings
from waymark.sources.schemas import COLUMNS
from waymark.sources.settings import CURRENT_VERSION
from waymark.storage.scratch import materialize, resolve_output_folder, scratch_scope
from waymark.storage.site_index import (
    ClusteringConfig,
    SiteIndex,
    partition_by_site_range,
)
from waymark.storage.tables import Table, TableSet

_COMPLETENESS_CHECKS = {"postmeta": "meta_key IS NOT NULL", "extra_entries": HAS_LOC}


def load_content(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clustering: ClusteringConfig = ClusteringConfig(),
) -> DataFrame:
    """Validate an export, load the valid rows, quarantine the rest and return the row counts.

    All schemas are validated before anything is written. `output` gets one table per input table,
    all committed atomically, and can be used as the `source` of other jobs. A job for a few sites
    then reads only the files and Parquet pages that contain them. Rows for unknown sites, metadata
    without a key and extra entries without a URL go to `output/quarantine/TABLE` with a `reason`.
    """
    for table in CONTENT_TABLES:
        validate_schema(spark, source, table)
    output = resolve_output_folder(spark, output)
    sites = read_table(spark, source, "sites")
    inputs = {table: read_table(spark, source, table) for table in DISTRIBUTION_COLUMNS}
    # There are far fewer unknown sites than known ones, so joining against them avoids a shuffle.
    referenced_sites = union_all(
        df.select("site_id") for df in inputs.values()
    ).distinct()
    unknown_sites = materialize(
        referenced_sites.join(sites, "site_id", "left_anti").selectExpr(
            "*", "true AS unknown"
        ),
        "sites",
    )

    valid, invalid = {}, {}
    for name, df in inputs.items():
        valid[name], invalid[name] = _split_valid_invalid(name, df, unknown_sites)
    quarantined = TableSet(spark, f"{output}/quarantine").replace(invalid)
    loaded = _write_landing_tables(
        TableSet(spark, output), valid | {"sites": sites}, clustering
    )

    outcomes = (
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"{outcome} AS outcome", "site_id"
        )
        for name in inputs
        for tables, outcome in ((loaded, "'loaded'"), (quarantined, "reason"))
    )
    return (
        union_all(outcomes)
        .groupBy("table_name", "outcome")
        .agg(expr("count(*) AS n_rows"), expr("count(DISTINCT site_id) AS n_sites"))
    )


def load_catalog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str = "waymark",
    n_buckets: int | None = None,
) -> DataFrame:
    """Load the content tables into a catalog database, bucketed and sorted by their join keys.

    Jobs can then use `catalog:DATABASE` as their `source` and join `posts` to `postmeta` and
    `terms` to `term_taxonomy` without a shuffle. Use this for full builds and `load_content` for
    partial ones. Files are written to `output/catalog`. `n_buckets` defaults to the number of
    shuffle partitions and also sets the task count of those joins. Returns each table's row count.
    """
    tables = {name: read_table(spark, source, name) for name in CONTENT_TABLES}
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    catalog = Catalog(spark, database)
    catalog.load(tables, f"{resolve_output_folder(spark, output)}/catalog", n_buckets)
    return union_all(
        catalog.read(name).selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name in tables
    )


def snapshot_live_databases(
    spark: SparkSession,
    source: str,
    databases: DatabaseConfig,
    output: str | None = None,
    clustering: ClusteringConfig = ClusteringConfig(),
) -> DataFrame:
    """Snapshot each site's tables and settings from its live database and return a status report.

    `source` only needs the `site_databases` table, which maps each site to its database. As with
    `load_content`, `output` can be used as the `source` of other jobs, which see the old tables
    until all the new ones are committed. A site that cannot be read keeps the rows from its last
    successful snapshot, and the cause is recorded in `output/snapshot_report`.
    """
    output = resolve_output_folder(spark, output)
    snapshot, tables = TableSet(spark, output), {}
    with scratch_scope():
        content, report = copy_sites(
            read_table(spark, source, "site_databases"), databases
        )
        failed_sites = report.where("status <> 'copied'").select("site_id")
        for name in CONTENT_TABLES:
            tables[name] = content.table(name)
            if snapshot.committed(name):
                previous_rows = read_table(spark, output, name, failed_sites)
                distribution_column = DISTRIBUTION_COLUMNS.get(name, "site_id")
                retained_rows = join_sites(
                    previous_rows, failed_sites, distribution_column, how="left_semi"
                )
                tables[name] = tables[name].unionByName(retained_rows)
        _write_landing_tables(snapshot, tables, clustering)
        return Table(spark, f"{output}/snapshot_report").replace(report)


def resolve_site_settings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge each site's stored settings over the defaults and migrate those from older versions.

    The full result is written to `output/resolved_settings`.
    """
    version = expr(f"if(upgraded, '{CURRENT_VERSION}', settings_version)")
    resolved = read_settings(spark, source).withColumn("settings_version", version)
    table = Table(spark, f"{resolve_output_folder(spark, output)}/resolved_settings")
    return table.replace(resolved).selectExpr(
        "site_id",
        "base",
        "is_open",
        "permalink_structure",
        "front_page_id",
        "blog_page_id",
        *FORM_SWITCHES,
        "paged",
        "posts_per_page",
        "upgraded",
    )


def apply_settings_saves(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert submitted settings forms into the site settings, keeping the latest form per site.

    Writes three tables to `output`: `site_settings`, used by all subsequent builds into `output`;
    `refused_saves`, the rejected submissions with a `reason`; and `rebuild_requests`, the sites
    queued for publishing with their new settings. A form applies until a newer one supersedes it,
    even after it expires from the log.
    """
    output = resolve_output_folder(spark, output)
    sites = read_settings(spark, source).selectExpr(*COLUMNS["sites"])
    saves = read_table(spark, source, "settings_saves")

    reason = """CASE WHEN can_manage IS NOT TRUE THEN 'not_allowed'
                     WHEN token_ok IS NOT TRUE THEN 'bad_token'
                     WHEN known IS NULL THEN 'unknown_site' END"""
    rejected_saves = (
        join_sites(
            saves, sites.selectExpr("site_id", "true AS known"), "save_id", how="left"
        )
        .selectExpr(*saves.columns, f"{reason} AS reason")
        .where("reason IS NOT NULL")
        .distinct()
    )
    Table(spark, f"{output}/refused_saves", key=["save_id"]).upsert(rejected_saves)

    saved_settings = SavedSettings(spark, output)
    saved_settings.store(parse_accepted_forms(saves), sites)
    return apply_forms(sites, saved_settings.forms()).select(
        "site_id", "save_id", *FORM_SETTINGS
    )


def _write_landing_tables(
    landing: TableSet, tables: dict[str, DataFrame], clustering: ClusteringConfig
) -> dict[str, DataFrame]:
    def cluster_table(name: str) -> DataFrame:
        # Most scans of posts filter on one post_type, so sorting by it enables data skipping.
        sort_columns = ["post_type"] if name == "posts" else []
        return partition_by_site_range(
            tables[name], *sort_columns, DISTRIBUTION_COLUMNS[name]
        )

    clustered = tables | {name: cluster_table(name) for name in DISTRIBUTION_COLUMNS}
    written = landing.replace(clustered, **clustering.write_options())
    indexes = (
        SiteIndex(landing.spark, landing.committed(name))
        for name in DISTRIBUTION_COLUMNS
    )
    run_concurrently(landing.spark, [index.build for index in indexes])
    return written


def _split_valid_invalid(
    table: str, df: DataFrame, unknown_sites: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a table into valid rows and invalid rows, adding a `reason` to the invalid ones."""
    reason = f"""CASE WHEN unknown THEN 'unknown_site'
                      WHEN NOT {_COMPLETENESS_CHECKS.get(table, "true")} THEN 'incomplete' END"""
    checked = join_sites(
        df, unknown_sites, DISTRIBUTION_COLUMNS[table], how="left"
    ).selectExpr(*df.columns, f"{reason} AS reason")
    return checked.where("reason IS NULL").drop("reason"), checked.where(
        "reason IS NOT NULL"
    )
