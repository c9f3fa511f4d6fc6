"""Generate a small random multisite network in which nearly every row is an edge case.

All data, including passwords and malformed files, is synthetic. IDs come from narrow ranges, so
they collide across sites, form cycles and leave dangling references. Site 1 is the hot key.
"""

import random
import re
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

from tests.support import (
    append_parquet_file,
    at,
    run_sql_definition,
    to_records,
    write_export,
)
from waymark.operators.saves import FORM_SWITCHES

HOME_URLS = [
    "https://big.example",
    "https://net.example",
    "https://net.example/a/",
    "http://NET.example/a/b//",
    "https://net.example/a",
    "https://WWW.Éclair.example/Journal",
    "http://localhost/dev",
    "http://localhost:8080/dev2",
    "https://odd.example/x y*~&é",
    "https://net.example/../up",
    "https://net.example//twice",
    "no-scheme.example/blog",
    "https:///no-host",
    "https://dots.example/_a/.b/...",
]
PERMALINK_STRUCTURES = [
    "/%year%/%monthnum%/%day%/%postname%/",
    None,
    "",
    "/%day%year%/%%post_id%%/%topic%",
    "/%postname%/",
    "/%postname%-%postname%.html",
]
SLUGS = [
    "",
    "a",
    "b",
    "c",
    "%year%",
    "é&<\"'>",
    "x y",
    "%C3%A9",
    "$1\\",
    "😀",
    "～",
    "&amp;",
]
UNKNOWN_SITE_ID = 99
BIG_ID = 5_000_000_000


def write_edge_case_network(output_dir: Path, seed: int) -> str:
    """Write the content tables first, then the tables that reference their URLs."""
    rng = _RandomDataGenerator(seed)
    source = write_export(
        output_dir,
        sites=_sites(rng),
        posts=_posts(rng),
        **_generate_terms_and_users(rng),
    )
    permalinks = _sorted_records(run_sql_definition(source, "item_permalinks"))
    append_parquet_file(source, "postmeta", _generate_postmeta(rng, permalinks))
    append_parquet_file(
        source, "extra_entries", _generate_extra_entries(rng, permalinks)
    )
    urls = permalinks + _sorted_records(run_sql_definition(source, "build_sitemap"))
    save_events = _generate_save_events(rng)
    append_parquet_file(source, "save_events", rng.with_repeats(save_events))
    append_parquet_file(source, "settings_saves", rng.with_repeats(_forms(rng)))
    append_parquet_file(
        source, "crawl_requests", rng.with_repeats(_requests(rng, urls))
    )
    append_parquet_file(source, "sitemap_files", _generate_sitemap_files(rng, urls))
    return source


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *alternatives):
        return default if self.random() < 0.75 else self.choice(alternatives)

    def site_id(self) -> int:
        return self.choice([1] * 6 + [*range(1, len(HOME_URLS) + 1), UNKNOWN_SITE_ID])

    def post_id(self, site_id: int) -> int:
        return self.choice(_post_ids(site_id) + [777])

    def site_time(self) -> datetime | None:
        days = self.choice(
            [0, 3, 10, 11, 45, 46, 91, 366, 450, -5, self.randrange(900)]
        )
        timestamp = datetime(2024, 6, 30, 23, 30) - timedelta(
            days, hours=self.randrange(60)
        )
        return None if self.random() < 0.06 else timestamp

    def instant(self) -> datetime:
        """Return a random timestamp, often equal to others or exactly 10 minutes or a day apart."""
        day = self.choice([0, 1, 2, 14, 26, 27, 28, self.randrange(30)])
        jitter = self.mostly(0, 1, -1, 0.000001, -0.000001, 299.5)
        return at(day * 86400 + self.randrange(-8, 9) * 300 + jitter)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))


def _post_ids(site_id: int) -> list[int]:
    return [*range(1, 150 if site_id == 1 else 22), BIG_ID]


def _all_site_ids() -> list[int]:
    return [*range(1, len(HOME_URLS) + 1), UNKNOWN_SITE_ID]


def _sorted_records(table) -> list[dict]:
    return sorted(to_records(table), key=repr)


def _sites(rng: _RandomDataGenerator) -> list[dict]:
    post_types = [
        {"post_type": name, "is_public": is_public, "is_builtin": is_builtin}
        for name in ("product", "memo", "page", "revision", None)
        for is_public, is_builtin in (
            (True, False),
            (True, False),
            (True, None),
            (False, False),
        )
    ]
    page_sizes = [
        {"section": section, "entity_key": key, "posts_per_page": size}
        for section in ("blog", "category", "tag", "author", "archive_year", None)
        for key in (None, "", "1", "2024-01-01")
        for size in (1, 2, 0, -1, None)
    ]
    sites = [
        {
            "site_id": site_id,
            "home": home,
            "subdomain_install": rng.mostly(True, False, None),
            "blog_public": rng.mostly(True, False, False, None),
            "debug": rng.mostly(False, True, None),
            "permalink_structure": PERMALINK_STRUCTURES[
                (site_id - 1) % len(PERMALINK_STRUCTURES)
            ],
            "show_on_front": rng.choice(
                ["page", "page", "page", "posts", "Page", None]
            ),
            "page_on_front": rng.mostly(rng.post_id(site_id), 0, None),
            "page_for_posts": rng.mostly(rng.post_id(site_id), 0, None),
            "main_cat_id": rng.choice([None, 1, 2]),
            "paged": rng.mostly(True, False, None),
            "posts_per_page": rng.choice([2, 3, 3, 0, -1, None]),
            "exclude_pages": rng.choice(
                [None, "", ",,1, 2,,x3,", "1 2,-5,007,7,٣", "9" * 25 + ",4"]
            ),
            "settings_version": rng.choice(
                [None, "", "2.9", "3.0", "3.0", "10.1", "02", "003", "v3"]
            ),
            "post_types": rng.mostly(rng.choices([*post_types, None], k=10), None, []),
            "page_sizes": rng.mostly(rng.choices([*page_sizes, None], k=20), None, []),
        }
        | {
            name: rng.mostly(name.startswith("inc"), True, False, None)
            for name in FORM_SWITCHES
        }
        for site_id, home in enumerate(HOME_URLS, start=1)
    ]
    sites[0] |= {
        "blog_public": True,
        "subdomain_install": True,
        "mobile_sitemap": False,
    }
    sites[5] |= {"blog_public": True, "mobile_sitemap": True}
    return [
        *sites,
        {"site_id": len(HOME_URLS) + 1, "home": "https://empty.example/nothing"},
    ]


def _posts(rng: _RandomDataGenerator) -> list[dict]:
    weighted_types = ["post"] * 5 + ["page"] * 4 + ["product", "memo", "attachment"]
    rows = []
    for site_id in _all_site_ids():
        ids = _post_ids(site_id)
        type_by_id = {post_id: rng.choice(weighted_types) for post_id in ids}
        page_ids = [post_id for post_id in ids if type_by_id[post_id] == "page"] or [0]
        type_by_id |= dict.fromkeys(range(1000, 1000 + 3 * len(ids)), "revision")
        for post_id, post_type in type_by_id.items():
            is_revision = post_type == "revision"
            parent_id = rng.choice(ids[: len(ids) // 3] if is_revision else page_ids)
            rows.append(
                {
                    "site_id": site_id,
                    "post_id": post_id,
                    "post_type": post_type,
                    "post_status": rng.mostly(
                        "publish", "publish", "draft", "Publish", "trash"
                    ),
                    "post_password": rng.mostly("", "", "", "x", " ", None),
                    "post_parent": rng.mostly(
                        parent_id, 0, 0, 0, 1000, rng.post_id(site_id)
                    ),
                    "post_author": rng.randrange(5),
                    "post_name": rng.choice([f"p{post_id}", rng.choice(SLUGS)]),
                    "post_date": rng.site_time(),
                    "post_modified": rng.site_time(),
                }
            )
    return rows


def _generate_terms_and_users(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    tables = {
        "terms": [],
        "term_taxonomy": [],
        "term_relationships": [],
        "site_users": [],
    }
    for site_id in _all_site_ids():
        site_key = {"site_id": site_id}
        for term_id in range(1, 8):
            tables["terms"].append(
                site_key | {"term_id": term_id, "slug": rng.choice(SLUGS)}
            )
        for user_id in (1, 2, 3, 10):
            user = {
                "user_nicename": rng.choice(SLUGS),
                "is_author": rng.mostly(True, False, None),
            }
            tables["site_users"].append(site_key | user | {"user_id": user_id})
        post_ids = set()
        for term_taxonomy_id in range(101, 113):
            taxonomy_row = {
                "term_taxonomy_id": term_taxonomy_id,
                "term_id": rng.randrange(1, 9),
                "taxonomy": rng.choice(
                    ["category", "category", "post_tag", "post_tag", "menu"]
                ),
                "parent_term_id": rng.randrange(9),
                "term_count": rng.mostly(3, 0, -1),
            }
            if term_taxonomy_id < 112:
                tables["term_taxonomy"].append(site_key | taxonomy_row)
            new_ids = {
                rng.post_id(site_id)
                for _ in range(rng.randrange(len(_post_ids(site_id))))
            }
            post_ids = rng.choice(
                [new_ids, new_ids, post_ids, post_ids ^ {rng.post_id(site_id)}]
            )
            tables["term_relationships"] += (
                site_key | {"object_id": post_id, "term_taxonomy_id": term_taxonomy_id}
                for post_id in sorted(post_ids)
            )
    return tables


def _get_site_locs(urls: list[dict], site_id: int) -> list[str]:
    return [url["loc"] for url in urls if url["site_id"] == site_id] or [
        "https://gone.example/"
    ]


def _generate_postmeta(rng: _RandomDataGenerator, permalinks: list[dict]) -> list[dict]:
    keys = [
        "_redirect_url",
        "_widgets_exclude",
        "_widgets_exception",
        "_Redirect_URL",
        None,
    ]
    rows = []
    for _ in range(200):
        site_id = rng.site_id()
        value = rng.mostly(
            rng.choice(_get_site_locs(permalinks, site_id)),
            None,
            "",
            "https://out.example/",
        )
        base_row = {
            "site_id": site_id,
            "post_id": rng.post_id(site_id),
            "meta_value": value,
        }
        rows += (
            base_row | {"meta_key": key}
            for key in rng.sample(keys, rng.mostly(1, 2, 3))
        )
    cycle_links = [
        link
        for link in permalinks
        if link["site_id"] == 1 and f"/p{link['post_id']}/" in link["loc"]
    ]
    for source, target in zip(cycle_links[:4], [*cycle_links[1:4], cycle_links[1]]):
        redirect = {"meta_key": "_redirect_url", "meta_value": target["loc"]}
        rows.append({"site_id": 1, "post_id": source["post_id"]} | redirect)
    return rng.with_repeats(rows)


def _generate_extra_entries(
    rng: _RandomDataGenerator, permalinks: list[dict]
) -> list[dict]:
    locs = [
        None,
        "",
        "/relative",
        " https://big.example/padded ",
        "https://BIG.example/",
        "http://",
    ]
    locs += ["https://big.example/" + "é" * length for length in (2027, 2028)]
    freqs = [
        None,
        "",
        "hourly",
        "Weekly",
        "<b>",
        " 7",
        "7 ",
        ".5",
        "5.",
        "1e2",
        "1d",
        "NaN",
        "-1",
    ]
    freqs += ["0", "3.5", "14", "91", "91.01", "+4", "1e999", "."]
    priorities = [
        None,
        0.0,
        1.0,
        0.25,
        -0.1,
        10.0,
        1e-5,
        1.25e7,
        float("nan"),
        float("-inf"),
    ]
    return rng.with_repeats(
        [
            {
                "site_id": rng.site_id(),
                "loc": rng.choice([rng.choice(locs), rng.choice(permalinks)["loc"]]),
                "lastmod": rng.choice(
                    [None, date(2024, 6, 1), date(2024, 6, 30), date(2024, 7, 1)]
                ),
                "changefreq": rng.choice(freqs),
                "priority": rng.choice(priorities),
            }
            for _ in range(150)
        ]
    )


def _generate_save_events(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for event_id in rng.sample(range(10_000), 900):
        event_time = rng.instant()
        rows.append(
            {
                "event_id": event_id,
                "site_id": rng.site_id(),
                "ts": event_time,
                "received_at": event_time
                + timedelta(seconds=rng.mostly(1, 600, 600.5, 400_000)),
                "post_id": rng.mostly(rng.randrange(1, 6), 777, 1000, BIG_ID),
                "post_status": rng.mostly("publish", "trash", "draft", "Publish", None),
                "post_password": rng.mostly("", "", "x", " ", None),
                "is_revision": rng.mostly(False, False, True),
                "can_edit": rng.mostly(True, True, False, None),
            }
        )
    return [row for row in rows if row["site_id"] not in (8, 14)]


def _forms(rng: _RandomDataGenerator) -> list[dict]:
    checkboxes = [*FORM_SWITCHES, "INC_TAGS", "paged", None]
    forms = [
        {
            "save_id": save_id,
            "site_id": rng.site_id(),
            "ts": rng.choice([rng.instant(), at(28 * 86400)]),
            "can_manage": rng.mostly(True, False, None),
            "token_ok": rng.mostly(True, False, None),
            "ticked": rng.mostly(rng.choices(checkboxes, k=8), None, []),
            "exclude_pages": rng.choice([None, "", ",1 2,,x03,", ",,,", "4,5"]),
        }
        for save_id in rng.sample(range(1000), 40)
    ]
    return [form for form in forms if form["site_id"] not in (8, 14)]


def _requests(rng: _RandomDataGenerator, urls: list[dict]) -> list[dict]:
    saved_urls = [url for url in urls if url.get("post_id", 99) < 6]
    paths = ["/sitemap.xml", "/sitemap.xml.gz"] * 3 + [
        "/Sitemap.xml",
        "/robots.txt",
        "",
        "/other/",
    ]
    rows = []
    for request_id in rng.sample(range(10_000), 1500):
        endpoint_url = rng.choice([HOME_URLS[0], *HOME_URLS]).rstrip("/") + rng.choice(
            paths
        )
        loc = rng.choice(
            [endpoint_url, rng.choice(urls)["loc"], rng.choice(saved_urls)["loc"]]
        )
        host, uri = re.fullmatch("(?:https?://)?([^/]*)(.*)", loc).groups()
        rows.append(
            {
                "request_id": request_id,
                "ts": rng.instant(),
                "host": rng.mostly(host, host.upper(), host.lower(), f"{host}/a", None),
                "uri": rng.mostly(
                    uri, uri, f"{uri}?x=1", uri.removeprefix("/a"), uri[1:], None
                ),
                "agent": rng.choice(["bot", None]),
                "http_status": rng.mostly(200, 304, 404, 500, None),
            }
        )
    return rows


def _generate_sitemap_files(rng: _RandomDataGenerator, urls: list[dict]) -> list[dict]:
    days = [date(2024, month, 1) for month in (1, 2, 3, 4)] + [
        date(2024, 6, 29),
        date(2024, 6, 30),
    ]
    rows = []
    for file_id in range(1, 111):
        site_id = rng.site_id()
        body = _generate_urlset(rng, _get_site_locs(urls, site_id)[::4][:8])
        malformed_bodies = [
            None,
            "",
            body[:-3],
            f"{body}<x/>",
            "<html/>",
            body.replace("<!--c-->", "&eacute;"),
        ]
        rows.append(
            {
                "file_id": file_id,
                "site_id": site_id,
                "stored_on": rng.mostly(rng.choice(days[:4]), *days, date(2024, 7, 5)),
                "file_name": rng.choice(
                    ["sitemap.xml", "sitemap-2.xml.gz", "../_x.gz"]
                ),
                "body": rng.mostly(body, *malformed_bodies),
            }
        )
    return rows


def _generate_urlset(rng: _RandomDataGenerator, locs: list[str]) -> str:
    lastmods = [
        "2024-02-30",
        "2023-05-06T23:30:00-05:00",
        "2024-1-5",
        " 2022-01-02\r\n",
        "",
    ]
    elements = []
    for loc in rng.choices(locs, k=rng.choice([0, 8, 12, 12])):
        text = rng.mostly(
            escape(loc), f"\n\t<![CDATA[{loc}]]> ", f"<!--c-->{escape(loc)}", " "
        )
        fields = [
            "<p:image><p:loc>https://media.example/a.png</p:loc></p:image>",
            rng.mostly(f"<loc>{text}</loc>", f"<p:loc>{text}</p:loc><loc>second</loc>"),
            f"<lastmod>{rng.mostly('2024-06-30', *lastmods)}</lastmod>",
            f"<changefreq>{rng.mostly('daily', 'daily', 'bi-WEEKLY', 'été', '')}</changefreq>",
            f"<priority>{rng.mostly('0.60', '.6', '1.', '+1', 'high', '1e0', '')}</priority>",
        ]
        elements.append(
            f"<url>{''.join(rng.sample(fields, rng.mostly(5, 5, 4)))}</url>"
        )
    declaration = rng.choice(["", '<?xml version="1.0" encoding="ISO-8859-1"?>\n'])
    inner_xml = "<!--c--><group><url><loc>nested</loc></url></group>" + "".join(
        elements
    )
    return f'{declaration}<urlset xmlns="urn:a" xmlns:p="urn:b">{inner_xml}</urlset>'
