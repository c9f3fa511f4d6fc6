"""End-to-end tests against a small site with a hand-computed sitemap, plus single-setting variants.

All variants are built in one run and share the same post IDs, to expose data leaks between sites.
"""

from datetime import date, datetime

import pytest

from tests.support import post, to_records, write_export
from waymark.operators.documents import order_entries
from waymark.operators.entries import build_entries
from waymark.plans.build import sitemap_documents
from waymark.plans.sections import custom_post_entries
from waymark.sources.content import read_content

HOME_URL = "https://example.com"
SETTINGS = {
    "home": HOME_URL,
    "show_on_front": "page",
    "page_on_front": 1,
    "page_for_posts": 2,
    "exclude_pages": "13",
    "main_cat_id": 3,
    "post_types": [
        {"post_type": "attachment", "is_public": True, "is_builtin": True},
        {"post_type": "product", "is_public": True, "is_builtin": False},
    ],
}
VARIANTS = {
    "plain": {},
    "empty authors": {"empty_author": True},
    "special pages excluded": {"exclude_pages": "1,2,13"},
    "no blog page": {"page_for_posts": 0},
    "posts on front": {"show_on_front": "posts"},
    "paged": {"paged": True, "posts_per_page": 2},
    "small pages, not paged": {"posts_per_page": 2},
    "no custom types": {"inc_custom_posts": False},
    "private": {"blog_public": False},
    "private in debug": {"blog_public": False, "debug": True},
    "mobile": {"mobile_sitemap": True},
}

# id, type, status, password (dummy value), parent, author, slug, published, modified
ITEMS = [
    (1, "page", "publish", "", 0, 1, "home", "2023-01-01", "2024-06-01"),
    (2, "page", "publish", "", 0, 1, "blog", "2023-01-01", "2023-01-01"),
    (3, "page", "publish", "", 0, 1, "docs", "2024-01-02", "2024-05-01"),
    (4, "page", "publish", "", 3, 1, "guide", "2023-01-01", "2023-07-01"),
    (5, "page", "publish", "x", 4, 1, "secret", "2024-01-01", "2024-01-01"),
    (6, "page", "publish", "", 3, 1, "faq", "2024-06-16", "2024-06-20"),
    (7, "page", "draft", "", 6, 1, "wip", "2024-06-17", "2024-06-17"),
    (10, "post", "publish", "", 0, 1, "alpha", "2024-06-23", "2024-06-28"),
    (11, "post", "publish", "", 0, 1, "beta", "2024-06-01", "2024-06-02"),
    (12, "post", "publish", "", 0, 2, "gamma", "2022-03-10", "2024-06-29"),
    (13, "post", "publish", "", 0, 1, "delta", "2024-06-01", "2024-06-01"),
    (14, "post", "publish", "x", 0, 3, "locked", "2024-06-10", "2024-06-10"),
    (15, "post", "publish", "", 0, 2, "hidden", "2022-03-10", "2022-03-10"),
    (20, "product", "publish", "", 0, 1, "widget", "2024-03-01", "2024-03-02"),
    (21, "attachment", "publish", "", 10, 1, "photo", "2024-06-23", "2024-06-23"),
]
REVISIONS = {
    3: ["2024-01-04", "2024-01-05", "2024-05-01", "2024-05-01"],
    4: ["2023-06-30", "2023-07-01"],
    6: ["2024-06-20"],
    10: ["2024-06-26", "2024-06-28"],
}
POSTMETA_FLAGS = [
    (11, "_widgets_exclude"),
    (11, "_widgets_exception"),
    (12, "_redirect_url"),
    (15, "_widgets_exclude"),
]
TERMS = [
    (1, "category", "news", [10, 11]),
    (2, "category", "vault", [14]),
    (3, "category", "main", [10]),
    (4, "category", "empty", []),
    (5, "post_tag", "spark", [10, 11]),
]

EXPECTED_ENTRIES = [
    ("/", "2024-06-01", "daily", 0.8),
    ("/blog/", "2024-06-29", "yearly", 0.8),
    ("/docs/", "2024-05-01", "monthly", 0.4),
    ("/docs/guide/", "2023-07-01", "yearly", 0.4),
    ("/docs/faq/", "2024-06-20", "weekly", 0.8),
    ("/alpha/", "2024-06-28", "daily", 0.6),
    ("/beta/", "2024-06-02", "yearly", 0.6),
    ("/product/widget/", "2024-03-02", "yearly", 0.6),
    ("/category/news/", "2024-06-23", "monthly", 0.2),
    ("/category/vault/", None, "yearly", 0.2),
    ("/tag/spark/", "2024-06-28", "monthly", 0.2),
    ("/author/ann/", "2024-06-28", "weekly", 0.2),
    ("/author/bo/", "2024-06-29", "yearly", 0.2),
    ("/2022/", "2024-06-29", "yearly", 0.1),
    ("/2024/", "2024-06-28", "weekly", 0.1),
    ("/2022/03/", "2024-06-29", "yearly", 0.1),
    ("/2024/06/", "2024-06-28", "weekly", 0.1),
    ("/2022/03/10/", "2024-06-29", "yearly", 0.1),
    ("/2024/06/01/", "2024-06-02", "yearly", 0.1),
    ("/2024/06/23/", "2024-06-28", "weekly", 0.1),
]


def build_site_tables(site_id: int) -> dict[str, list[dict]]:
    site_key = {"site_id": site_id}
    columns = (
        "post_type",
        "post_status",
        "post_password",
        "post_parent",
        "post_author",
        "post_name",
    )
    revisions = [(parent, day) for parent, days in REVISIONS.items() for day in days]
    return {
        "posts": [
            post(
                site_id,
                post_id,
                published,
                post_modified=datetime.fromisoformat(modified),
            )
            | dict(zip(columns, values))
            for post_id, *values, published, modified in ITEMS
        ]
        + [
            post(site_id, post_id, day, post_type="revision", post_parent=parent)
            for post_id, (parent, day) in enumerate(revisions, start=30)
        ],
        "postmeta": [
            site_key | {"post_id": post_id, "meta_key": key}
            for post_id, key in POSTMETA_FLAGS
        ],
        "terms": [
            site_key | {"term_id": term_id, "slug": slug}
            for term_id, _, slug, _ in TERMS
        ],
        "term_taxonomy": [
            site_key
            | {
                "term_taxonomy_id": term_id + 100,
                "term_id": term_id,
                "taxonomy": taxonomy,
            }
            | {"parent_term_id": 0, "term_count": len(post_ids)}
            for term_id, taxonomy, _, post_ids in TERMS
        ],
        "term_relationships": [
            site_key | {"object_id": post_id, "term_taxonomy_id": term_id + 100}
            for term_id, _, _, post_ids in TERMS
            for post_id in post_ids
        ],
        "site_users": [
            site_key | {"user_id": user_id, "user_nicename": name, "is_author": True}
            for user_id, name in enumerate(["ann", "bo", "cy"], start=1)
        ],
    }


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    sites = [
        SETTINGS | {"site_id": n} | overrides
        for n, overrides in enumerate(VARIANTS.values())
    ]
    tables = {
        table: [row for n in range(len(sites)) for row in build_site_tables(n)[table]]
        for table in build_site_tables(0)
    }
    return write_export(tmp_path_factory.mktemp("worked"), sites=sites, **tables)


@pytest.fixture(scope="module")
def built(spark, source):
    entries_df = build_entries(read_content(spark, source), date(2024, 6, 30))
    ordered_df = order_entries(
        entries_df, "loc", "lastmod", "changefreq", "priority"
    ).orderBy("url_no")
    sitemaps = {name: [] for name in VARIANTS}
    for row in ordered_df.collect():
        entry = (
            row.loc.removeprefix(HOME_URL),
            row.lastmod and str(row.lastmod),
            *row[4:6],
        )
        sitemaps[list(VARIANTS)[row.site_id]].append(entry)
    return sitemaps


@pytest.mark.parametrize(
    "variant", ["plain", "small pages, not paged", "private in debug", "mobile"]
)
def test_builds_expected_entries_in_order(built, variant):
    assert built[variant] == EXPECTED_ENTRIES


@pytest.mark.parametrize(
    ("variant", "gone", "new"),
    [
        ("empty authors", [], [("/author/cy/", None, "yearly", 0.2)]),
        ("special pages excluded", ["/blog/"], []),
        ("no blog page", ["/blog/"], [("/blog/", "2023-01-01", "yearly", 0.4)]),
        ("no custom types", ["/product/widget/"], []),
        (
            "posts on front",
            ["/", "/blog/"],
            [
                ("/", "2024-06-29", "yearly", 0.8),
                ("/home/", "2024-06-01", "yearly", 0.4),
                ("/blog/", "2023-01-01", "yearly", 0.4),
            ],
        ),
        (
            "paged",
            [],
            [
                ("/blog/page/2/", "2024-06-29", "yearly", 0.4),
                ("/blog/page/3/", "2024-06-29", "yearly", 0.4),
                ("/author/ann/page/2/", "2024-06-28", "weekly", 0.2),
                ("/2024/page/2/", "2024-06-28", "weekly", 0.1),
                ("/2024/06/page/2/", "2024-06-28", "weekly", 0.1),
            ],
        ),
        ("private", [entry[0] for entry in EXPECTED_ENTRIES], []),
    ],
)
def test_setting_override_removes_and_adds_expected_entries(built, variant, gone, new):
    assert [
        entry[0] for entry in EXPECTED_ENTRIES if entry not in built[variant]
    ] == gone
    assert [entry for entry in built[variant] if entry not in EXPECTED_ENTRIES] == new


def test_renders_sitemap_xml(spark, source):
    rows = to_records(sitemap_documents(spark, source))
    documents = {list(VARIANTS)[row["site_id"]]: row["document"] for row in rows}
    assert documents["private"] == (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        "<!-- Generator: builder -->\n"
        '<?xml-stylesheet type="text/xsl" href="/sitemap.xsl" ?>\n'
        '<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">\n'
        "</urlset>"
    )
    assert "<!-- Debug: builder -->" in documents["private in debug"]
    vault_prefix = f"<url>\n<loc>{HOME_URL}/category/vault/</loc>\n"
    crawl_hints = "<changefreq>yearly</changefreq>\n<priority>0.2</priority>\n"
    assert f"{vault_prefix}{crawl_hints}</url>\n" in documents["plain"]
    assert (
        f"{vault_prefix}<lastmod></lastmod>\n<mobile:mobile/>\n</url>\n"
        in documents["mobile"]
    )
    assert "stylesheet" not in documents["mobile"]


def test_custom_post_types_can_be_excluded(spark, source):
    assert (
        custom_post_entries(spark, source, exclude_types=["recipe"]).count()
        == len(VARIANTS) - 2
    )
    assert custom_post_entries(spark, source, exclude_types=["product"]).isEmpty()
