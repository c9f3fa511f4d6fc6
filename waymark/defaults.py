"""Default values for job parameters.

Sitemap content never depends on the system clock: the same input tables and as-of date always give
the same result. The dates below describe an export taken on `AS_OF`; scheduled runs pass their own.
"""

from datetime import date, datetime, timezone

AS_OF = date(2024, 6, 30)
LAST_RUN = datetime(2024, 6, 28, tzinfo=timezone.utc)
QUARTER_CUTOFF = date(2024, 3, 31)

REBUILD_DELAY_SECONDS = 600
PING_ENDPOINT = "https://search.example/ping?sitemap="

URLS_PER_FILE = 50_000
BYTES_PER_FILE = 50 << 20
GENERATOR = "builder"
STYLESHEET = "/sitemap.xsl"
