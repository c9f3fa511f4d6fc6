"""Resolve per-site settings. Settings are columns, so one run handles differently configured sites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from waymark.functions.links import link_shape
from waymark.functions.urls import url_host, url_after_host
from waymark.sources.export import conform_to_schema

CURRENT_VERSION = "3.0"

# Default values for null settings, as SQL expressions.
DEFAULTS = {
    "subdomain_install": "false",
    "blog_public": "true",
    "debug": "false",
    "permalink_structure": "'/%postname%/'",
    "show_on_front": "'posts'",
    "page_on_front": "0",
    "page_for_posts": "0",
    "inc_authors": "true",
    "inc_categories": "true",
    "inc_tags": "true",
    "inc_archives": "true",
    "inc_custom_posts": "true",
    "mobile_sitemap": "false",
    "empty_author": "false",
    "paged": "false",
    "posts_per_page": "10",
    "exclude_pages": "''",
    "post_types": "array()",
    "page_sizes": "array()",
}

_OUTPUT_AFFECTING_SETTINGS = ("home", "main_cat_id", *DEFAULTS)

_CUSTOM_POST_TYPES_EXPR = """filter(
    post_types,
    t -> t.is_public AND NOT t.is_builtin AND t.post_type NOT IN ('post', 'page', 'revision')
).post_type"""

# Matches major versions of 3 or higher, including multi-digit ones.
_UP_TO_DATE_VERSION_PATTERN = "^0*([3-9]|[1-9][0-9])"


def resolve_settings(sites: DataFrame) -> DataFrame:
    """Apply defaults to null or missing settings and add derived columns.

    The derived columns are `base` (home without trailing slashes) with its `host` and `home_path`;
    `is_open` (the site lists its content); `front_page_id` and `blog_page_id` (0 if unset);
    `link_shape`; `custom_types`; `upgraded` (an older release wrote the settings); and
    `settings_digest`, a hash of all settings that affect sitemap output.
    """
    with_defaults = {
        name: expr(f"coalesce({name}, {value})") for name, value in DEFAULTS.items()
    }
    return (
        conform_to_schema(sites, "sites")
        .withColumns(with_defaults | {"base": expr("trim(TRAILING '/' FROM home)")})
        .withColumns(
            {
                "host": url_host("base"),
                "home_path": url_after_host("base"),
                "link_shape": link_shape(col("permalink_structure")),
            }
        )
        .selectExpr(
            "*",
            "blog_public OR debug AS is_open",
            "if(show_on_front = 'page', page_on_front, 0) AS front_page_id",
            "if(show_on_front = 'page', page_for_posts, 0) AS blog_page_id",
            f"{_CUSTOM_POST_TYPES_EXPR} AS custom_types",
            f"NOT coalesce(settings_version RLIKE '{_UP_TO_DATE_VERSION_PATTERN}', false) AS upgraded",
            f"xxhash64(to_json(struct({', '.join(_OUTPUT_AFFECTING_SETTINGS)}))) AS settings_digest",
        )
    )
