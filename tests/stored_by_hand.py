"""Reference DOM-based parser for stored sitemaps, used to compute expected test results."""

import re
from collections import defaultdict
from datetime import date
from xml.dom import minidom
from xml.parsers.expat import ExpatError


def parse_valid_files(files: list[dict]) -> list[dict]:
    """Return valid files sorted by ID, adding `texts` with the four raw fields of each URL."""
    parsed = (file | {"texts": _parse_url_fields(file["body"])} for file in files)
    return sorted(
        (file for file in parsed if file["texts"] is not None),
        key=lambda f: f["file_id"],
    )


def typed(texts: list[str | None]) -> tuple:
    loc, lastmod, changefreq, priority = texts
    try:
        lastmod_date = date(
            *map(int, re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", lastmod[:10]).groups())
        )
    except (TypeError, AttributeError, ValueError):
        lastmod_date = None
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", priority or "")
    return loc, lastmod_date, changefreq, float(priority) if is_number else None


def snapshots(files: list[dict]) -> dict[int, dict[date, dict[str, list[tuple]]]]:
    """Group (lastmod, changefreq, priority) rows by site, date and loc, preserving file order."""
    snapshots_by_site = defaultdict(dict)
    for file in parse_valid_files(files):
        snapshot = snapshots_by_site[file["site_id"]].setdefault(file["stored_on"], {})
        for loc, *values in map(typed, file["texts"]):
            if loc is not None:
                snapshot.setdefault(loc, []).append(tuple(values))
    return snapshots_by_site


def latest_lastmod(rows: list[tuple]) -> date | None:
    return max((row[0] for row in rows if row[0]), default=None)


def _parse_url_fields(body: str | None) -> list[list[str | None]] | None:
    try:
        root = minidom.parseString(body or "").documentElement
    except ExpatError:
        return None
    if root.localName != "urlset":
        return None
    field_names = ("loc", "lastmod", "changefreq", "priority")
    return [
        [_get_child_text(url, name) for name in field_names]
        for url in _find_children(root, "url")
    ]


def _get_child_text(url_element, name: str) -> str | None:
    nodes = [
        node
        for field in _find_children(url_element, name)[:1]
        for node in field.childNodes
    ]
    text = "".join(node.data for node in nodes if isinstance(node, minidom.Text))
    return text.strip(" \t\r\n") or None


def _find_children(element, name: str) -> list:
    return [child for child in element.childNodes if child.localName == name]
