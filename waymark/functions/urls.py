"""URL parsing and encoding. Each function takes a column name or SQL expression."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr

SITEMAP_FILE = "sitemap.xml"
GZIPPED_SITEMAP_FILE = "sitemap.xml.gz"


def normalize_host(host: str) -> Column:
    """Lowercase ASCII letters only, since hostname comparison ignores only ASCII case."""
    return expr(f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')")


def url_host(url: str) -> Column:
    """Extract the normalized host and port of an HTTP(S) URL, or null if it has no host."""
    return normalize_host(f"nullif(regexp_extract({url}, '^https?://([^/]*)', 1), '')")


def url_after_host(url: str) -> Column:
    """Extract everything after the host (path, query and fragment) without normalizing it."""
    return expr(f"regexp_extract({url}, '(?s)^https?://[^/]*(.*)', 1)")


def form_encode(text: str) -> Column:
    """URL-encode a query value, leaving only ASCII letters, digits, '-', '_' and '.' unescaped."""
    return expr(f"replace(url_encode({text}), '*', '%2A')")


def percent_encode(url: str) -> Column:
    """Percent-encode every UTF-8 byte that is not visible ASCII. Existing '%' signs are kept."""
    runs_sql = f"regexp_extract_all({url}, '[!-~]+|[^!-~]+', 0)"
    encoded_run_sql = (
        "if(run RLIKE '^[!-~]', run, regexp_replace(hex(run), '..', '%$0'))"
    )
    encoded_url_sql = f"array_join(transform({runs_sql}, run -> {encoded_run_sql}), '')"
    return expr(f"if({url} RLIKE '[^!-~]', {encoded_url_sql}, {url})")
