"""Declared schemas for all input tables, as mappings from column name to SQL type.

Site ids are unique across the network. All other ids are unique only within a site, so every join
key includes `site_id`.
"""

COLUMNS = {
    "sites": {
        "site_id": "bigint",
        "home": "string",
        "subdomain_install": "boolean",
        "blog_public": "boolean",
        "debug": "boolean",
        "permalink_structure": "string",
        "show_on_front": "string",
        "page_on_front": "bigint",
        "page_for_posts": "bigint",
        "main_cat_id": "bigint",
        "inc_authors": "boolean",
        "inc_categories": "boolean",
        "inc_tags": "boolean",
        "inc_archives": "boolean",
        "inc_custom_posts": "boolean",
        "mobile_sitemap": "boolean",
        "empty_author": "boolean",
        "paged": "boolean",
        "posts_per_page": "int",
        "exclude_pages": "string",
        "settings_version": "string",
        "post_types": "array<struct<post_type:string,is_public:boolean,is_builtin:boolean>>",
        "page_sizes": "array<struct<section:string,entity_key:string,posts_per_page:int>>",
    },
    "posts": {
        "site_id": "bigint",
        "post_id": "bigint",
        "post_type": "string",
        "post_status": "string",
        "post_password": "string",
        "post_parent": "bigint",
        "post_author": "bigint",
        "post_name": "string",
        "post_date": "timestamp_ntz",
        "post_modified": "timestamp_ntz",
    },
    "postmeta": {
        "site_id": "bigint",
        "post_id": "bigint",
        "meta_key": "string",
        "meta_value": "string",
    },
    "terms": {"site_id": "bigint", "term_id": "bigint", "slug": "string"},
    "term_taxonomy": {
        "site_id": "bigint",
        "term_taxonomy_id": "bigint",
        "term_id": "bigint",
        "taxonomy": "string",
        "parent_term_id": "bigint",
        "term_count": "bigint",
    },
    "term_relationships": {
        "site_id": "bigint",
        "object_id": "bigint",
        "term_taxonomy_id": "bigint",
    },
    "site_users": {
        "site_id": "bigint",
        "user_id": "bigint",
        "user_nicename": "string",
        "is_author": "boolean",
    },
    "extra_entries": {
        "site_id": "bigint",
        "loc": "string",
        "lastmod": "date",
        "changefreq": "string",
        "priority": "double",
    },
    "save_events": {
        "event_id": "bigint",
        "site_id": "bigint",
        "ts": "timestamp",
        "received_at": "timestamp",
        "post_id": "bigint",
        "post_status": "string",
        "post_password": "string",
        "is_revision": "boolean",
        "can_edit": "boolean",
    },
    "settings_saves": {
        "save_id": "bigint",
        "site_id": "bigint",
        "ts": "timestamp",
        "can_manage": "boolean",
        "token_ok": "boolean",
        "ticked": "array<string>",
        "exclude_pages": "string",
    },
    "crawl_requests": {
        "request_id": "bigint",
        "ts": "timestamp",
        "host": "string",
        "uri": "string",
        "agent": "string",
        "http_status": "int",
    },
    "sitemap_files": {
        "file_id": "bigint",
        "site_id": "bigint",
        "stored_on": "date",
        "file_name": "string",
        "body": "string",
    },
    "site_databases": {"site_id": "bigint", "dsn": "string"},
}

# Required columns for tables that allow a partial schema; other missing columns are read as null.
_REQUIRED_COLUMNS = {"sites": ("site_id", "home"), "extra_entries": ("site_id", "loc")}


def schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def required_columns(table: str) -> tuple[str, ...]:
    """Return the columns that must be present in the table."""
    return _REQUIRED_COLUMNS.get(table, tuple(COLUMNS[table]))
