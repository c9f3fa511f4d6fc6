"""Filter the content and settings save logs, and apply the settings changes they record.

Both logs have at-least-once delivery, so they may contain duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waymark.functions.predicates import IS_ACCEPTED, IS_CHANGE
from waymark.sources.settings import CURRENT_VERSION

# The settings form's checkboxes. A form can set only these and the list of excluded ids.
FORM_SWITCHES = (
    "inc_authors",
    "inc_categories",
    "inc_tags",
    "inc_archives",
    "inc_custom_posts",
    "mobile_sitemap",
    "empty_author",
)
FORM_SETTINGS = (*FORM_SWITCHES, "exclude_pages")


def content_changes(save_events: DataFrame) -> DataFrame:
    """Return the deduplicated save events that invalidate a sitemap. Supports streaming input.

    Saves that revert an item to draft or password-protect it are not included.
    """
    changes = save_events.where(IS_CHANGE)
    return changes.selectExpr(
        "event_id", "site_id", "post_id", "ts", "post_status"
    ).distinct()


def get_invalidation_events(
    save_events: DataFrame, settings_saves: DataFrame
) -> DataFrame:
    """Union changes and accepted forms as (`site_id`, `kind`, `log_id`, `ts`, `received_at`).

    `kind` is 'content' or 'settings'. Duplicates are kept, as most callers only need a maximum.
    """
    content_events = save_events.where(IS_CHANGE).selectExpr(
        "site_id", "'content' AS kind", "event_id AS log_id", "ts", "received_at"
    )
    settings_events = settings_saves.where(IS_ACCEPTED).selectExpr(
        "site_id", "'settings' AS kind", "save_id AS log_id", "ts", "ts AS received_at"
    )
    return content_events.unionByName(settings_events)


def parse_accepted_forms(settings_saves: DataFrame) -> DataFrame:
    """Parse each accepted form into settings columns, with `site_id`, `save_id` and `saved_at`.

    `exclude_pages` is normalized to numeric ids separated by single commas.
    """
    tokens_sql = (
        "split(regexp_replace(coalesce(exclude_pages, ''), '[^0-9,]', ''), ',')"
    )
    return settings_saves.where(IS_ACCEPTED).selectExpr(
        "site_id",
        "ts AS saved_at",
        "save_id",
        *(
            f"array_contains(ticked, '{name}') IS TRUE AS {name}"
            for name in FORM_SWITCHES
        ),
        f"array_join(array_remove({tokens_sql}, ''), ',') AS exclude_pages",
    )


def get_latest_forms(forms: DataFrame) -> DataFrame:
    """Return each site's latest form as a `form` struct, breaking ties by highest `save_id`."""
    return forms.groupBy("site_id").agg(
        expr(f"max(struct(saved_at, save_id, {', '.join(FORM_SETTINGS)})) AS form")
    )


def apply_forms(sites: DataFrame, forms: DataFrame) -> DataFrame:
    """Overwrite each site's settings with its latest form, and add `save_id` and `saved_at`."""
    updates = {name: f"coalesce(form.{name}, {name})" for name in FORM_SETTINGS} | {
        "settings_version": f"if(form IS NULL, settings_version, '{CURRENT_VERSION}')",
        "save_id": "form.save_id",
        "saved_at": "form.saved_at",
    }
    return (
        sites.join(get_latest_forms(forms), "site_id", "left")
        .withColumns({name: expr(sql) for name, sql in updates.items()})
        .drop("form")
    )
