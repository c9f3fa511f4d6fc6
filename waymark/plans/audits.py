"""Audit jobs that validate site settings, site content and the built sitemap entries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from waymark.defaults import AS_OF
from waymark.functions.frequency import CHANGEFREQ_LABELS
from waymark.functions.links import HAS_UNKNOWN_TOKEN, link_shape, post_loc
from waymark.functions.predicates import (
    IS_ITEM,
    IS_PAGE,
    IS_REVISION,
    matching_condition_names_sql,
)
from waymark.functions.times import sql_date_literal
from waymark.operators.entries import (
    ENTRY_COLUMNS,
    SECTIONS,
    URL_FIELDS,
    build_entries,
    listing_entries,
)
from waymark.operators.joins import join_sites, union_all
from waymark.operators.listings import IS_LISTED_TAXONOMY, LISTING_KEY, listing_posts
from waymark.operators.pages import resolve_page_paths
from waymark.operators.permalinks import with_permalinks
from waymark.operators.visibility import (
    ITEM_KEY,
    parse_excluded_ids,
    select_listed_items,
    filter_visible_items,
)
from waymark.sources.content import read_content
from waymark.storage.scratch import materialize, resolve_output_folder
from waymark.storage.tables import Table

MAX_URL_LENGTH = 2047
RECENT_DAYS = 30


def validate_entries(
    spark: SparkSession, source: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Validate the built entries against the sitemap protocol and count violations per URL.

    Entries that a search engine would accept are written to `output/valid_entries`. The rest are
    written to `output/invalid_entries`, with all failed checks in `problems`.
    """
    output = resolve_output_folder(spark, output)
    content = read_content(spark, source, output)
    problems_sql = matching_condition_names_sql(
        outside_home="host IS NULL OR NOT startswith(loc, base || '/')",
        too_long=f"length(loc) > {MAX_URL_LENGTH}",
        unencoded="loc RLIKE '[^!-~]'",
        future_lastmod=f"lastmod > {sql_date_literal(as_of)}",
        bad_changefreq=f"changefreq NOT IN {CHANGEFREQ_LABELS}",
        bad_priority="priority NOT BETWEEN 0 AND 1",
    )
    base_urls = content.settings.select("site_id", "base", "host")
    built_entries = build_entries(content, as_of)
    entries = join_sites(
        built_entries, base_urls, "entity_key", "page_no", hot=content.hot_sites
    )
    checked = materialize(
        entries.selectExpr(*ENTRY_COLUMNS, f"{problems_sql} AS problems"), "checked"
    )

    valid = checked.where("size(problems) = 0").drop("problems")
    Table(spark, f"{output}/valid_entries").replace(valid)
    invalid = Table(spark, f"{output}/invalid_entries").replace(
        checked.where("size(problems) > 0")
    )
    return (
        invalid.selectExpr("site_id", "loc", "explode(problems) AS problem")
        .groupBy("site_id", "loc", "problem")
        .agg(expr("count(*) AS n_entries"))
    )


def duplicate_urls(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Find URLs that are listed more than once, within a site or across sites.

    `conflicting` is true when the duplicates differ in `lastmod`, `changefreq` or `priority`.
    """
    metadata_sql = "(lastmod, changefreq, priority)"
    return (
        build_entries(read_content(spark, source), as_of)
        .groupBy("loc")
        .agg(
            expr("count(*) AS n_entries"),
            expr("count(DISTINCT site_id) AS n_sites"),
            expr("min(site_id) AS first_site_id"),
            expr("array_join(sort_array(collect_set(section)), ',') AS sections"),
            expr(f"min({metadata_sql}) <> max({metadata_sql}) AS conflicting"),
        )
        .where("n_entries > 1")
    )


def sitemap_summary(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Summarize URL counts, freshness and change frequencies by site and section, with totals.

    Total rows use site 0 for all sites and section 'all' for all sections. `grain` identifies the
    aggregation level.
    """
    grains_sql = "array('site_section', 'site', 'section', 'total')"
    labels = ["daily", "weekly", "monthly", "yearly"]
    age_sql = f"datediff({sql_date_literal(as_of)}, lastmod)"
    built_entries = build_entries(read_content(spark, source), as_of)
    entries = materialize(
        built_entries.select("site_id", "section", *URL_FIELDS), "entries"
    )
    priority_sql = "if(priority BETWEEN 0 AND 1, priority, NULL)"
    counts = {f"n_{label}": f"count_if(changefreq = '{label}')" for label in labels}
    counts["n_recent"] = f"count_if({age_sql} >= 0 AND {age_sql} < {RECENT_DAYS})"
    metrics = counts | {
        "n_urls": "count(*)",
        "weight": f"sum({priority_sql})",
        "n": f"count({priority_sql})",
    }
    totals = (
        entries.groupBy("site_id", "section")
        .agg(*(expr(sql).alias(name) for name, sql in metrics.items()))
        .cube("site_id", "section")
        .agg(
            expr(f"{grains_sql}[grouping_id()] AS grain"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
    by_site = _partial_distinct_url_counts(entries, "site_id").withColumn(
        "grain", expr("nvl2(section, 'site_section', 'site')")
    )
    overall = _partial_distinct_url_counts(entries).selectExpr(
        "*", "nvl2(section, 'section', 'total') AS grain"
    )
    group_keys = ["grain", "site_id", "section"]
    return (
        union_all([totals, by_site, overall])
        .groupBy(group_keys)
        .agg(*(F.sum(name).alias(name) for name in (*metrics, "n_distinct_urls")))
        .fillna({"site_id": 0, "section": "all"})
        .withColumn("mean_priority", try_divide("weight", "n"))
        .select(*group_keys, "n_urls", "n_distinct_urls", *counts, "mean_priority")
    )


def _partial_distinct_url_counts(entries: DataFrame, *keys: str) -> DataFrame:
    """Return partial counts that sum to `n_distinct_urls` per `keys` and `section`.

    A null section represents all sections. Each URL is shuffled only once, with a bitmask of the
    sections that list it.
    """
    all_sections_sql = f"array{SECTIONS}"
    section_bit_sql = (
        f"shiftleft(1, CAST(array_position({all_sections_sql}, section) AS INT) - 1)"
    )
    url_sections_sql = (
        f"filter({all_sections_sql}, (name, place) -> getbit(listed_in, place) = 1)"
    )
    return (
        entries.groupBy(*keys, "loc")
        .agg(expr(f"bit_or({section_bit_sql}) AS listed_in"))
        .groupBy(*keys, "listed_in")
        .agg(expr("count(loc) AS n_distinct_urls"))
        .selectExpr(
            *keys,
            f"explode({url_sections_sql} || array(NULL)) AS section",
            "n_distinct_urls",
        )
    )


def permalink_migration_map(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    structure: str = "/%postname%/",
) -> DataFrame:
    """Map each listed post's current URL to its URL under a new permalink structure.

    `collides` flags new URLs that would be shared with another listed item on the same site. The
    result overwrites the `output/redirects` table.
    """
    content = read_content(spark, source, output)
    items = with_permalinks(
        select_listed_items(content), resolve_page_paths(content.posts)
    )
    new_loc = when(col("section") == "post", post_loc("new_shape")).otherwise(
        col("loc")
    )
    url_mapping = materialize(
        items.withColumn("new_shape", link_shape(lit(structure))).select(
            *ITEM_KEY, col("loc").alias("old_loc"), new_loc.alias("new_loc")
        ),
        "moves",
    )
    collisions = url_mapping.groupBy("site_id", "new_loc").count().where("count > 1")
    redirects = (
        url_mapping.where("old_loc <> new_loc")
        .join(materialize(collisions, "contested"), ["site_id", "new_loc"], "left")
        .selectExpr(*ITEM_KEY, "old_loc", "new_loc", "count IS NOT NULL AS collides")
    )
    return Table(spark, f"{resolve_output_folder(spark, output)}/redirects").replace(
        redirects
    )


def site_config_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find settings that disable a site's sitemap or make it reference the wrong pages."""
    content = read_content(spark, source)
    settings = content.settings
    findings_sql = matching_condition_names_sql(
        private="NOT blog_public",
        no_host="host IS NULL",
        plain_permalinks="permalink_structure = ''",
        unknown_token=HAS_UNKNOWN_TOKEN,
    )
    settings_findings = settings.selectExpr(
        "site_id", f"explode({findings_sql}) AS finding"
    )
    page_ids_sql = "map('bad_front_page', front_page_id, 'bad_blog_page', blog_page_id)"
    special_pages = settings.selectExpr(
        "site_id", f"explode({page_ids_sql}) AS (finding, post_id)"
    )
    invalid_pages = special_pages.where("post_id <> 0").join(
        filter_visible_items(content.posts, "page"), ITEM_KEY, "left_anti"
    )
    stale_exclusions = (
        parse_excluded_ids(settings)
        .join(content.posts.where(IS_ITEM), ITEM_KEY, "left_anti")
        .selectExpr("site_id", "'stale_exclusions' AS finding")
    )
    findings = union_all([settings_findings, invalid_pages, stale_exclusions])
    return findings.groupBy("site_id", "finding").agg(expr("count(*) AS n_cases"))


def content_integrity_audit(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Count referential integrity violations and missing or future dates per site."""
    content = read_content(spark, source)
    posts = content.posts
    term_relationships = content.term_relationships
    term_taxonomy = content.term_taxonomy
    pages = posts.where(IS_PAGE)
    dangling_counts = {
        "revision_without_item": _count_dangling_references(
            posts.where(IS_REVISION), "post_parent", posts.where(IS_ITEM), "post_id"
        ),
        "page_without_parent": _count_dangling_references(
            pages.where("post_parent <> 0"), "post_parent", pages, "post_id"
        ),
        "post_without_author": _count_dangling_references(
            filter_visible_items(posts, "post"),
            "post_author",
            content.site_users,
            "user_id",
        ),
        "meta_without_post": _count_dangling_references(
            content.postmeta, "post_id", posts, "post_id"
        ),
        "assignment_without_post": _count_dangling_references(
            term_relationships, "object_id", posts, "post_id"
        ),
        "assignment_without_taxonomy": _count_dangling_references(
            term_relationships, "term_taxonomy_id", term_taxonomy, "term_taxonomy_id"
        ),
        "taxonomy_without_term": _count_dangling_references(
            term_taxonomy, "term_id", content.terms, "term_id"
        ),
    }
    date_violations_sql = matching_condition_names_sql(
        undated="published_on IS NULL OR modified_on IS NULL",
        future_dated=f"greatest(published_on, modified_on) > {sql_date_literal(as_of)}",
    )
    violations = [
        df.withColumn("fault", lit(name)) for name, df in dangling_counts.items()
    ]
    items = filter_visible_items(posts)
    violations.append(
        items.selectExpr(
            "site_id", f"explode({date_violations_sql}) AS fault", "1L AS count"
        )
    )
    return (
        union_all(violations)
        .groupBy("site_id", "fault")
        .agg(expr("sum(count) AS n_rows"))
    )


def term_count_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find stale category and tag post counts, which can wrongly hide or list a term's page."""
    content = read_content(spark, source)
    join_keys = ["site_id", "term_taxonomy_id"]
    published_posts = content.posts.where(
        "post_type = 'post' AND post_status = 'publish'"
    )
    actual_counts = (
        content.term_relationships.withColumnRenamed("object_id", "post_id")
        .join(published_posts, ITEM_KEY, "left_semi")
        .groupBy(join_keys)
        .count()
    )
    effect = """CASE WHEN term_count <= 0 AND actual_count > 0 THEN 'wrongly_hidden'
                     WHEN term_count > 0 AND actual_count = 0 THEN 'wrongly_listed'
                     ELSE 'harmless' END"""
    return (
        content.term_taxonomy.where(IS_LISTED_TAXONOMY)
        .join(actual_counts, join_keys, "left")
        .selectExpr(*join_keys, "term_count", "coalesce(count, 0) AS actual_count")
        .where("term_count <> actual_count")
        .withColumn("effect", expr(effect))
    )


def hollow_listings(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Find listed category, tag and author pages whose posts are all excluded from the sitemap."""
    sections = ["category", "tag", "author"]
    content = read_content(spark, source)
    listed_posts = select_listed_items(content, ["post"]).select(content.posts.columns)
    posts_by_listing = listing_posts(content.with_tables(posts=listed_posts), sections)
    return (
        listing_entries(content, as_of, sections)
        .join(posts_by_listing.select(LISTING_KEY).distinct(), LISTING_KEY, "left_anti")
        .select(*LISTING_KEY, "loc", "num_posts")
    )


def _count_dangling_references(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Count the `child_df` rows with no match in `parent_df`, per site and foreign key value."""
    reference_counts = child_df.groupBy("site_id", col(foreign_key).alias("id")).count()
    parent_ids = parent_df.selectExpr("site_id", f"{parent_key} AS id")
    return reference_counts.join(parent_ids, ["site_id", "id"], "left_anti")
