"""Filling in a site's link structure, such as `/%year%/%postname%/`.

Replacing one token after another would let two tokens share a percent sign, and would read a slug
like `%year%` as a token. So the structure is first marked, in one pass from the left and once per
site: a token becomes `%name;` and any other percent sign `%;`. Filling in is then plain replacing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

# Maps each permalink token to the SQL expression for its value.
PERMALINK_TOKENS = {
    "year": "lpad(year(post_date), 4, '0')",
    "monthnum": "lpad(month(post_date), 2, '0')",
    "day": "lpad(day(post_date), 2, '0')",
    "post_id": "CAST(post_id AS STRING)",
    "postname": "replace(post_name, '%', '%;')",
}

# Predicate on site settings: the permalink structure has a percent sign outside any known token.
HAS_UNKNOWN_TOKEN = "contains(link_shape, '%;')"


def link_shape(structure: Column) -> Column:
    """Convert a permalink structure to an escaped template."""
    return regexp_replace(structure, f"%(?:({'|'.join(PERMALINK_TOKENS)})%)?", "%$1;")


def post_loc(template_col: str = "link_shape") -> Column:
    """Build a post's URL from a `link_shape` template column, falling back to a `/?p=ID` link."""
    path_sql = template_col
    for token, value_sql in PERMALINK_TOKENS.items():
        path_sql = f"replace({path_sql}, '%{token};', {value_sql})"
    is_plain = f"{template_col} = '' OR post_name = '' OR post_date IS NULL"
    return expr(
        f"base || if({is_plain}, '/?p=' || post_id, replace({path_sql}, '%;', '%'))"
    )
