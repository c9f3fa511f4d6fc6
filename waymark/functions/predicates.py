"""SQL predicates for the core business rules, for use in `where` and `selectExpr`."""

# Predicates on posts.
IS_ITEM = "(post_type <> 'revision')"
IS_REVISION = "(post_type = 'revision')"
IS_PAGE = "(post_type = 'page')"

# Predicate on posts or save events. Never null, so it is safe to negate.
IS_VISIBLE = "(post_status <=> 'publish' AND post_password <=> '')"

# Predicate on save events: the save makes the sitemap stale. Never null.
IS_CHANGE = """(
    is_revision <=> false AND can_edit <=> true AND post_password <=> ''
    AND (post_status <=> 'publish' OR post_status <=> 'trash'))"""

# Predicate on settings saves: the user was authorized and the form token was valid. Never null.
IS_ACCEPTED = "(can_manage <=> true AND token_ok <=> true)"


def matching_condition_names_sql(**conditions: str) -> str:
    """Build a SQL expression for an array of the names of the conditions that a row matches."""
    names_sql = ", ".join(
        f"if({sql}, '{name}', NULL)" for name, sql in conditions.items()
    )
    return f"array_compact(array({names_sql}))"
