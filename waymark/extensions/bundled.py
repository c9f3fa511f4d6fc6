"""Built-in extensions, covering the DataFrame, per-site and per-item styles."""

from collections.abc import Iterator
from datetime import date

from waymark.extensions.hooks import Contribution, PageSize, Url, per_item, per_site
from waymark.operators.listings import ARCHIVE_GRANULARITIES
from waymark.operators.permalinks import with_permalinks
from waymark.operators.visibility import select_listed_items
from waymark.sources.content import Content

ATTACHMENT_PRIORITY = 0.3
FEED_PRIORITY = 0.1
HEADLINES_PER_POST = 3


def attachment_pages(content: Content, _as_of: date) -> Contribution:
    """Add entries for the attachment pages of listed items, which the core build omits."""
    parents_df = select_listed_items(content).selectExpr(
        "site_id", "post_id AS post_parent", "base", "link_shape"
    )
    attachments_df = content.posts.where(
        "post_type = 'attachment' AND post_status IN ('inherit', 'publish') AND post_password = ''"
    )
    pages_df = with_permalinks(
        attachments_df.join(parents_df, ["site_id", "post_parent"]), paths=None
    )
    return Contribution(
        entries=pages_df.selectExpr(
            "site_id",
            "loc",
            "CAST(post_modified AS DATE) AS lastmod",
            "'yearly' AS changefreq",
            f"{ATTACHMENT_PRIORITY}D AS priority",
        )
    )


def site_feed(site: dict) -> Iterator[Url]:
    """Yield the URL of a site's recent posts feed."""
    feed_path = "/feed/" if site["permalink_structure"] else "/?feed=rss"
    yield Url(site["base"] + feed_path, changefreq="hourly", priority=FEED_PRIORITY)


def comment_feed(item: dict) -> Iterator[Url]:
    """Yield the URL of an item's comment feed."""
    loc = item["loc"]
    feed_url = f"{loc}&feed=rss" if "?" in loc else f"{loc.rstrip('/')}/feed/"
    yield Url(feed_url, item["modified_on"], priority=FEED_PRIORITY)


def headline_archives(site: dict) -> Iterator[PageSize]:
    """Yield page sizes for headline-only archives, which fit more posts per page."""
    for section in ARCHIVE_GRANULARITIES:
        yield PageSize(section, site["posts_per_page"] * HEADLINES_PER_POST)


def magazine_theme(site: dict) -> Iterator[Url | PageSize]:
    """Yield the feed URL and page sizes for a theme with headline-only archives."""
    yield from site_feed(site)
    yield from headline_archives(site)


BUNDLED_EXTENSIONS = (attachment_pages, per_site(magazine_theme))
FEED_EXTENSIONS = (per_site(site_feed), per_item(comment_feed, ["post"]))
