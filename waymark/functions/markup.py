"""Column expressions that render sitemap XML."""

from xml.sax.saxutils import escape

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, replace, when

# Constants from the sitemap protocol and its mobile extension.
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'
SITEMAP_NAMESPACE = "http://www.sitemaps.org/schemas/sitemap/0.9"
MOBILE_NAMESPACE = "http://www.google.com/schemas/sitemap-mobile/1.0"
URLSET_START = f'<urlset xmlns="{SITEMAP_NAMESPACE}">\n'
MOBILE_URLSET_START = (
    f'<urlset xmlns="{SITEMAP_NAMESPACE}" xmlns:mobile="{MOBILE_NAMESPACE}">\n'
)
URLSET_END = "</urlset>"
INDEX_START = f'<sitemapindex xmlns="{SITEMAP_NAMESPACE}">\n'
INDEX_END = "</sitemapindex>"

# The ampersand comes first so that the other entities are not escaped twice.
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def xml_escape(text: Column) -> Column:
    """Escape `&`, `<`, `>` and `"` for XML. All other characters are left as UTF-8."""
    for character, entity in _XML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def format_decimal(column: str) -> Column:
    """Format a double in its shortest form, with no exponent or trailing zeros: 0.8, 1, 0.00002."""
    text = f"CAST(abs({column}) AS STRING)"
    digits = f"trim(TRAILING '0' FROM replace(substring_index({text}, 'E', 1), '.'))"
    point_pos = f"(CAST(substring_index({text}, 'E', -1) AS INT) + 1)"
    return expr(f"""if({column} < 0, '-', '') || CASE
            WHEN NOT contains({text}, 'E')
                THEN trim(TRAILING '.' FROM trim(TRAILING '0' FROM {text}))
            WHEN {point_pos} <= 0 THEN '0.' || repeat('0', -{point_pos}) || {digits}
            WHEN {point_pos} >= length({digits}) THEN rpad({digits}, {point_pos}, '0')
            ELSE overlay({digits} PLACING '.' FROM {point_pos} + 1 FOR 0) END""")


def url_element(loc_col: str = "loc", changefreq_col: str = "changefreq") -> Column:
    """Render an entry as a `<url>` element with one field per line, omitting null fields."""
    return _parent_element(
        "url",
        _leaf_element("loc", xml_escape(col(loc_col))),
        _leaf_element("lastmod", col("lastmod").cast("string")),
        _leaf_element("changefreq", xml_escape(col(changefreq_col))),
        _leaf_element("priority", format_decimal("priority")),
    )


def mobile_url_element(loc_col: str = "loc") -> Column:
    """Render a mobile `<url>` element: no changefreq or priority, and a lastmod even if empty."""
    return _parent_element(
        "url",
        _leaf_element("loc", xml_escape(col(loc_col))),
        _leaf_element("lastmod", expr("coalesce(CAST(lastmod AS STRING), '')")),
        lit("<mobile:mobile/>\n"),
    )


def index_element(loc: Column, lastmod: Column) -> Column:
    """Render the `<sitemap>` element for one file in a sitemap index."""
    return _parent_element(
        "sitemap",
        _leaf_element("loc", xml_escape(loc)),
        _leaf_element("lastmod", lastmod.cast("string")),
    )


def validate_comment_text(text: str) -> str:
    """Return the text unchanged, or raise `ValueError` if it is not allowed in an XML comment."""
    if "--" in text:
        raise ValueError(f"an XML comment cannot hold '--': {text!r}")
    return text


def document_header(generator: str | Column, stylesheet: str) -> Column:
    """Render the XML before the first `<url>`, using the `debug` and `mobile_sitemap` columns."""
    href = escape(stylesheet, {'"': "&quot;"})
    return concat(
        lit(XML_DECLARATION),
        when(col("debug"), "<!-- Debug: ").otherwise("<!-- Generator: "),
        (
            lit(validate_comment_text(generator))
            if isinstance(generator, str)
            else generator
        ),
        lit(" -->\n"),
        when(col("mobile_sitemap"), MOBILE_URLSET_START).otherwise(
            f'<?xml-stylesheet type="text/xsl" href="{href}" ?>\n{URLSET_START}'
        ),
    )


def _leaf_element(tag: str, value: Column) -> Column:
    return concat(lit(f"<{tag}>"), value, lit(f"</{tag}>\n"))


def _parent_element(tag: str, *children: Column) -> Column:
    return concat_ws("", lit(f"<{tag}>\n"), *children, lit(f"</{tag}>\n"))
