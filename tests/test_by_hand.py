"""Tests for audit and analysis jobs on small exports with hand-computed expected rows.

Each case covers the ties, nulls and boundary values that affect the result. Passwords are fake.
"""

from datetime import date

import pytest

from tests.support import assert_same_rows, at, post, save, site, write_export
from waymark.jobs import JOBS

SECONDS_PER_DAY = 86_400
JUNE_1 = date(2024, 6, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, options=None, **tables):
        return JOBS[name](spark, write_export(tmp_path, **tables), **options or {})

    return run_job


def site_without_archives(site_id, **settings):
    return site(site_id, inc_archives=False, **settings)


def page(post_id, parent=0, day="2024-06-01", **columns):
    return post(1, post_id, day, post_type="page", post_parent=parent, **columns)


def revision(post_id, parent_id, day, **columns):
    return post(1, post_id, day, post_type="revision", post_parent=parent_id, **columns)


def postmeta_row(post_id, key, value=None):
    return {"site_id": 1, "post_id": post_id, "meta_key": key, "meta_value": value}


def term_taxonomy_row(term_id, taxonomy="category", count=1, parent=0):
    ids = {"site_id": 1, "term_taxonomy_id": term_id, "term_id": term_id}
    return ids | {"taxonomy": taxonomy, "parent_term_id": parent, "term_count": count}


def term_relationship_rows(*pairs):
    return [
        {"site_id": 1, "object_id": post_id, "term_taxonomy_id": term_id}
        for post_id, term_id in pairs
    ]


def extra(site_id, loc, **fields):
    return {"site_id": site_id, "loc": loc} | fields


def crawl_request_row(request_id, uri, seconds=0, status=200, host="s1.example"):
    http_fields = {"host": host, "uri": uri, "http_status": status}
    return {"request_id": request_id, "ts": at(seconds)} | http_fields


def test_exclusion_reasons(run):
    sites = [
        site(1, show_on_front="page", page_on_front=6, exclude_pages="3, 7x"),
        site(2, blog_public=False),
    ]
    posts = [
        post(9, 1),
        post(2, 1, post_status="draft"),
        post(1, 1, post_type="attachment", post_status="inherit"),
        post(1, 2, post_status="Publish"),
        post(1, 3, post_password=None),
        post(1, 4, post_password=" "),
        revision(5, 4, "2024-06-02"),
        page(6),
        *(post(1, n) for n in (7, 8, 9, 10)),
    ]
    postmeta = [
        *(postmeta_row(n, "_redirect_url") for n in (7, 8, 8)),
        *(postmeta_row(n, "_widgets_exclude") for n in (8, 9, 10)),
        *(postmeta_row(n, "_widgets_exception") for n in (8, 10)),
    ]
    assert_same_rows(
        run("exclusion_reasons", sites=sites, posts=posts, postmeta=postmeta),
        [
            (9, 1, "unknown_site"),
            (2, 1, "private_site"),
            (1, 1, "type_not_listed"),
            (1, 2, "not_published"),
            (1, 3, "protected"),
            (1, 4, "protected"),
            (1, 6, "special_page"),
            (1, 7, "id_excluded"),
            (1, 8, "redirected"),
            (1, 9, "hidden"),
            (1, 10, "listed"),
        ],
    )


def test_recent_revisions(run):
    posts = [
        post(1, 1, "2024-06-01 23:59"),
        revision(11, 1, "2024-06-03 23:59"),
        revision(12, 1, "2024-06-04 00:00"),
        revision(13, 1, "2024-06-04 12:00"),
        revision(14, 1, "2025-01-01"),
        post(1, 2, "2020-01-01"),
        revision(21, 2, "2023-06-30 23:59"),
        revision(22, 2, "2023-07-01 00:00"),
        post(1, 3, post_date=None),
        revision(31, 3, "2024-06-20"),
        post(1, 4),
        revision(41, 4, "2024-06-20", post_date=None),
        post(1, 5, post_status="draft"),
    ]
    assert_same_rows(
        run("recent_revisions", posts=posts),
        [
            (1, 1, 12, date(2024, 6, 4)),
            (1, 1, 13, date(2024, 6, 4)),
            (1, 1, 14, date(2025, 1, 1)),
            (1, 2, 22, date(2023, 7, 1)),
            (1, 3, None, None),
            (1, 4, None, None),
        ],
    )


def test_duplicate_urls(run):
    extra_entries = [
        extra(2, "https://s1.example/p1/"),
        extra(2, "https://s1.example/p1"),
        extra(2, "twice"),
        extra(2, "twice"),
        extra(1, "TWICE"),
        extra(1, "dated", lastmod=JUNE_1),
        extra(1, "dated"),
    ]
    assert_same_rows(
        run(
            "duplicate_urls",
            sites=[site(1), site(2)],
            posts=[post(1, 1)],
            extra_entries=extra_entries,
        ),
        [
            ("https://s1.example/p1/", 2, 2, 1, "extra,post", True),
            ("twice", 2, 1, 2, "extra", False),
            ("dated", 2, 1, 1, "extra", True),
        ],
    )


def test_sitemap_summary(run):
    extra_entries = [
        extra(1, "a", lastmod=date(2024, 5, 31), changefreq="daily", priority=0.0),
        extra(1, "a", lastmod=JUNE_1, changefreq="Weekly", priority=1.0),
        extra(1, "b", lastmod=date(2024, 6, 30), changefreq="monthly", priority=1.5),
        extra(2, "b", lastmod=date(2024, 7, 1), priority=-0.1),
    ]
    assert_same_rows(
        run(
            "sitemap_summary",
            sites=[site(1), site(2), site(3)],
            extra_entries=extra_entries,
        ),
        [
            ("site_section", 1, "extra", 3, 2, 1, 0, 1, 0, 2, 0.5),
            ("site_section", 2, "extra", 1, 1, 0, 0, 0, 0, 0, None),
            ("site", 1, "all", 3, 2, 1, 0, 1, 0, 2, 0.5),
            ("site", 2, "all", 1, 1, 0, 0, 0, 0, 0, None),
            ("section", 0, "extra", 4, 2, 1, 0, 1, 0, 2, 0.5),
            ("total", 0, "all", 4, 2, 1, 0, 1, 0, 2, 0.5),
        ],
    )


def test_site_config_audit(run):
    sites = [
        site(
            1,
            show_on_front="page",
            page_on_front=1,
            page_for_posts=2,
            exclude_pages="1,3,8,08",
        ),
        site(
            2, blog_public=False, debug=True, home="no-scheme", permalink_structure=""
        ),
        site(3, permalink_structure="/%ye%day%ar%/", page_on_front=5),
        site(
            4,
            permalink_structure="/%year%%post_id%",
            show_on_front="page",
            page_on_front=1,
        ),
        site(5),
    ]
    posts = [page(1), post(1, 2), revision(3, 2, "2024-06-02")]
    assert_same_rows(
        run("site_config_audit", sites=sites, posts=posts),
        [
            (1, "bad_blog_page", 1),
            (1, "stale_exclusions", 2),
            (2, "private", 1),
            (2, "no_host", 1),
            (2, "plain_permalinks", 1),
            (3, "unknown_token", 1),
            (4, "bad_front_page", 1),
        ],
    )


def test_content_integrity_audit(run):
    posts = [
        post(1, 1, "2024-06-30 23:59"),
        post(1, 2, "2024-07-01", post_author=7, post_modified=None),
        post(1, 3, "2024-07-01", post_author=7, post_status="draft"),
        page(4, parent=1),
        revision(5, 1, "2024-06-02"),
        revision(6, 5, "2024-06-02"),
        post(2, 9),
    ]
    audit_df = run(
        "content_integrity_audit",
        posts=posts,
        site_users=[{"site_id": 1, "user_id": 1, "user_nicename": "a"}],
        postmeta=[postmeta_row(5, "k"), postmeta_row(9, "k"), postmeta_row(9, "k")],
        terms=[{"site_id": 1, "term_id": 1, "slug": "a"}],
        term_taxonomy=[term_taxonomy_row(1), term_taxonomy_row(2)],
        term_relationships=term_relationship_rows((1, 1), (9, 3)),
    )
    assert_same_rows(
        audit_df,
        [
            (1, "revision_without_item", 1),
            (1, "page_without_parent", 1),
            (1, "post_without_author", 1),
            (1, "undated", 1),
            (1, "future_dated", 1),
            (1, "meta_without_post", 2),
            (1, "assignment_without_post", 1),
            (1, "assignment_without_taxonomy", 1),
            (1, "taxonomy_without_term", 1),
            (2, "post_without_author", 1),
        ],
    )


def test_term_count_drift(run):
    drift_df = run(
        "term_count_drift",
        posts=[post(1, 1, post_password="x"), post(1, 2, post_status="draft"), page(3)],
        term_taxonomy=[
            term_taxonomy_row(1),
            term_taxonomy_row(2, count=-1),
            term_taxonomy_row(3, "post_tag"),
            term_taxonomy_row(4, count=-2),
        ]
        + [term_taxonomy_row(5, count=3), term_taxonomy_row(6, "nav_menu")],
        term_relationships=term_relationship_rows(
            (1, 1), (1, 2), (2, 3), (3, 3), (9, 3), (1, 5)
        ),
    )
    assert_same_rows(
        drift_df,
        [
            (1, 2, -1, 1, "wrongly_hidden"),
            (1, 3, 1, 0, "wrongly_listed"),
            (1, 4, -2, 0, "harmless"),
            (1, 5, 3, 1, "harmless"),
        ],
    )


def test_hollow_listings(run):
    authors = [
        {"site_id": 1, "user_id": n, "user_nicename": f"u{n}"} for n in (1, 2, 3)
    ]
    empty_listings_df = run(
        "hollow_listings",
        sites=[site(1, exclude_pages="2")],
        posts=[
            post(1, 1),
            post(1, 2, post_author=2),
            post(1, 3),
            post(1, 4, post_status="draft"),
        ],
        postmeta=[postmeta_row(3, "_widgets_exclude")],
        site_users=[author | {"is_author": True} for author in authors],
        terms=[{"site_id": 1, "term_id": n, "slug": f"t{n}"} for n in (1, 2, 3, 4)],
        term_taxonomy=[
            term_taxonomy_row(1),
            term_taxonomy_row(2),
            term_taxonomy_row(3, "post_tag"),
            term_taxonomy_row(4, count=0),
        ],
        term_relationships=term_relationship_rows(
            (1, 1), (2, 1), (2, 2), (3, 2), (4, 3), (2, 4)
        ),
    )
    assert_same_rows(
        empty_listings_df,
        [
            (1, "category", 2, "https://s1.example/category/t2/", 2),
            (1, "tag", 3, "https://s1.example/tag/t3/", 0),
            (1, "author", 2, "https://s1.example/author/u2/", 1),
        ],
    )


def test_frequency_calibration(run):
    posts = [
        post(1, 1, "2024-03-17"),
        revision(11, 1, "2024-03-31"),
        revision(12, 1, "2024-04-01 08:00"),
        revision(13, 1, "2024-04-01 09:00"),
        revision(14, 1, "2024-06-30"),
        revision(15, 1, "2024-07-01"),
        post(1, 2, "2024-03-16"),
        revision(21, 2, "2024-03-18"),
        revision(22, 2, "2024-03-19"),
        post(1, 3, "2024-03-31"),
        revision(31, 3, "2024-04-01"),
        post(1, 4, "2020-01-01"),
        post(1, 5, "2024-04-01"),
        post(1, 6, post_date=None),
    ]
    assert_same_rows(
        run("frequency_calibration", posts=posts),
        [
            ("post", "weekly", 1, 1, 2.0),
            ("post", "monthly", 1, 0, 0.0),
            ("post", "yearly", 2, 1, 0.5),
        ],
    )


# Edges point from child to parent. 1 -> 2 -> 3 -> 1 is a cycle, reached by 5 -> 4 -> 2 and 6 -> 3.
# In 8 -> 7 -> 9, the root is a post rather than a page.
PAGE_TREE = [
    page(1, parent=2, post_status="draft"),
    page(2, parent=3),
    page(3, parent=1, post_password="x"),
    page(4, parent=2, day="2024-06-20", post_status="trash"),
    page(5, parent=4, day="2024-06-09"),
    page(6, parent=3, post_modified=None),
    page(7, parent=9),
    page(8, parent=7),
    post(1, 9, post_status="draft"),
    page(10, parent=10, post_status="draft"),
]


def test_page_subtree_stats(run):
    assert_same_rows(
        run("page_subtree_stats", posts=PAGE_TREE),
        [
            (1, 1, 6, 3, 4, date(2024, 6, 9)),
            (1, 2, 6, 3, 3, date(2024, 6, 9)),
            (1, 3, 6, 3, 3, date(2024, 6, 9)),
            (1, 4, 2, 1, 1, date(2024, 6, 9)),
            (1, 5, 1, 1, 0, date(2024, 6, 9)),
            (1, 6, 1, 1, 0, None),
            (1, 7, 2, 2, 1, JUNE_1),
            (1, 8, 1, 1, 0, JUNE_1),
            (1, 10, 1, 0, 0, None),
        ],
    )


def test_pages_under_hidden_ancestors(run):
    assert_same_rows(
        run(
            "pages_under_hidden_ancestors",
            sites=[site(1, exclude_pages="7")],
            posts=PAGE_TREE,
        ),
        [
            (1, 2, 3, "publish", 1, 2),
            (1, 5, 4, "trash", 1, 3),
            (1, 6, 3, "publish", 1, 2),
        ],
    )


def test_category_rollup(run):
    rollup_df = run(
        "category_rollup",
        posts=[
            post(1, 1, "2024-06-10"),
            post(1, 2, "2024-06-20"),
            post(1, 3, post_date=None),
        ],
        term_taxonomy=[
            term_taxonomy_row(1, parent=2),
            term_taxonomy_row(2, parent=1),
            term_taxonomy_row(3, parent=2, count=0),
        ]
        + [
            term_taxonomy_row(4, parent=6),
            term_taxonomy_row(5),
            term_taxonomy_row(6, "post_tag", parent=5),
        ],
        term_relationships=term_relationship_rows(
            (1, 1), (2, 1), (2, 3), (3, 4), (1, 6)
        ),
    )
    assert_same_rows(
        rollup_df,
        [
            (1, 1, 3, 2, date(2024, 6, 20), 10.0),
            (1, 2, 3, 2, date(2024, 6, 20), 10.0),
            (1, 3, 1, 1, date(2024, 6, 20), 10.0),
            (1, 4, 1, 1, None, None),
            (1, 5, 1, 0, None, 0.0),
        ],
    )


def test_redirect_chains(run):
    def url_for(slug):
        return f"https://s1.example/{slug}/"

    redirects = [
        (1, url_for("p2")),
        (1, url_for("p9")),
        (1, ""),
        (2, url_for("same")),
        (2, url_for("same")),
        (3, None),
    ]
    redirects += [(5, url_for("p6")), (6, url_for("p6")), (7, url_for("P1"))]
    chains_df = run(
        "redirect_chains",
        sites=[site(1)],
        posts=[
            post(1, n, post_name="same" if n in (3, 4) else f"p{n}")
            for n in range(1, 8)
        ],
        postmeta=[postmeta_row(n, "_redirect_url", target) for n, target in redirects],
    )
    assert_same_rows(
        chains_df,
        [
            (1, 1, "item", 2, url_for("same"), 3),
            (1, 2, "item", 1, url_for("same"), 3),
            (1, 5, "loop", None, None, None),
            (1, 6, "loop", None, None, None),
            (1, 7, "outside", 1, url_for("P1"), None),
        ],
    )
