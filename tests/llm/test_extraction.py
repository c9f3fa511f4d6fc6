"""Test main text extraction. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import frame, write_tables
from tests.support import assert_same_rows
from waymark.llm.dom import parse_page
from waymark.llm.extraction import Extractor, extract_main_text, fit_extractor
from waymark.llm.jobs import extract_pages
from waymark.llm.starter_pages import generate_starter_pages
from waymark.llm.tree_model import Forest, sum_product

FIRST_PARAGRAPH = "The harbour wall gave way on Monday night, and by morning the lower town stood in water."
SECOND_PARAGRAPH = "Repairs will take until spring, the engineer said, provided the stone arrives in time."
READER_COMMENT = "I have lived here for forty years and never saw the like, though father told of worse."
ARTICLE = f"<h1>Storm damage</h1><p>{FIRST_PARAGRAPH}</p><p>No one was hurt.</p><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"Storm damage\n{FIRST_PARAGRAPH}\nNo one was hurt.\n{SECOND_PARAGRAPH}"
NAV_LINKS = '<a href="/">Home</a> <a href="/n">Local news</a> <a href="/s">Sport</a>'
LAYOUTS = {
    "semantic": f"""<header><h1>The Courier</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE}
        <footer>Filed under {NAV_LINKS}</footer></article><section id="comments"><article><p>{READER_COMMENT}
        </article></section></main><aside><p>{READER_COMMENT}</aside><footer>Imprint</footer>""",
    "named": f"""<div id=cookieBar>This site remembers you.</div><div class="page has-sidebar">
        <div class="story">{ARTICLE.replace("</p>", '</p><div class="ad-slot">Buy boots</div>', 1)}
        </div><div class="sidebar"><p>{READER_COMMENT}</p></div></div>""",
    "unmarked": f"""<div>{NAV_LINKS}</div><div>We use cookies. <button>Fine</button></div>
        <div><div>{ARTICLE}</div><div><h3>2 comments</h3><div><b>Jo</b> wrote:<p>{READER_COMMENT}</p></div>
        </div></div><div>&copy; The Courier</div>""",
    "table": f"""<table><tr><td colspan=2>{NAV_LINKS}<tr><td>{NAV_LINKS}<td>{ARTICLE}
        <tr><td>Copyright The Courier</table>""",
    "inside a form": f"<form><input type=hidden><nav>{NAV_LINKS}</nav><div>{ARTICLE}</div></form>",
    "bare": ARTICLE,
    "drowned in comments": f"""<article>{ARTICLE}<form><p>Tell us more<input></form></article>
        <div class="comments">{f"<div><p>{READER_COMMENT}</p></div>" * 3000}</div>""",
    "deep": "<div>" * 300 + f"<nav>{NAV_LINKS}</nav><article>{ARTICLE}",
    "plain comments": f"<article>{ARTICLE}</article>{f'<div><p>{READER_COMMENT}</p></div>' * 3}",
    "loose comments": f"<main><article>{ARTICLE}</article>{f'<div>Jo: {READER_COMMENT}</div>' * 2}</main>",
    "plain thread": f"<div>{ARTICLE}</div><div>{f'<div><b>Jo</b><p>{READER_COMMENT}</div>' * 4}</div>",
    "thread inside": f"""<article>{ARTICLE}<section id="discussion"><h2>Discussion</h2>
        {f"<div><b>Jo</b><p>{READER_COMMENT}</p></div>" * 3}</section></article>""",
    "foreign thread inside": f"""<article>{ARTICLE}<section id="comments"><h2>Leserbriefe</h2>
        <p>{READER_COMMENT}</p></section></article>""",
    "links inside": f"<article>{ARTICLE}<section id=popular><h2>Popular</h2>{NAV_LINKS}</article>",
}
# Article sections, keyed by heading, whose ids would indicate boilerplate in other contexts.
SECTION_TEMPLATES = {
    "Discussion": '<section id="discussion"><h2>{}</h2><p>{}</p></section>',
    "What the law says": '<section id="legal"><h2>{}</h2><p>{}</p></section>',
    "Social impact": '<h2 id="social-impact">{}</h2><p>{}</p>',
    "Sharing the cost": '<div class="part" id="sharing-the-cost"><h3>{}</h3><p>{}</p></div>',
}


@pytest.fixture(scope="module")
def extractor():
    return Extractor.fit(generate_starter_pages())


def test_sum_product_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    forest = Forest(parent, np.array([0, 1, 2, 2, 1, 0, 1]), None, None)
    edges = rng.normal(size=(3, 3, 7))
    evidence = rng.normal(size=(3, 7))

    expected = np.zeros_like(edges)
    nodes = np.arange(7)
    for states in map(np.array, product(range(3), repeat=7)):
        parent_states = np.where(forest.depth > 0, states[parent], 0)
        score = (
            edges[parent_states, states, nodes].sum() + evidence[states, nodes].sum()
        )
        expected[parent_states, states, nodes] += np.exp(score)

    assert sum_product(forest, edges, evidence) == pytest.approx(
        expected / expected[..., 0].sum()
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <B>b</b>c\n\t d&nbsp;&amp;lt; &#x1F600;<p>e<br>f",
            ["a bc d &lt; 😀", "e", "f"],
        ),
        (
            '<script>x = "</p><p>"</script><style>p {}</style><!-- <p>a -->1 < 2',
            ["1 < 2"],
        ),
        (
            '<title>t</title><p title="a > b" hidden>no</p><i style="display: none">no</i>a',
            ["a"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul></div></table>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<select><option>no</select><svg/>a<noscript><p>no</noscript>b<a href=",
            ["a", "b"],
        ),
        ("&#" + "9" * 5000 + ";" + "<a " * 50_000, ["�"]),
    ],
    ids=["text", "scripts", "hidden", "lists", "controls", "hostile"],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [node.text for node in parse_page(markup).nodes if node.text] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(extractor, layout):
    (text,), _ = extractor.extract(
        [f"<title>Storm damage - The Courier</title>{LAYOUTS[layout]}"]
    )
    assert text == MAIN_TEXT


def test_precision_and_recall_on_held_out_pages(extractor):
    pages, main_texts = zip(*generate_starter_pages(200, seed=1))
    extracted, _ = extractor.extract(pages)
    actual, expected = (
        set("\n".join(texts).split("\n")) for texts in (extracted, main_texts)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_learns_main_content_from_labelled_pages(spark):
    page = f"<article>{ARTICLE}</article><aside><p>Wanted</p><p>too</p></aside>"
    rows = [(page, "Wanted\ntoo"), (None, None), ("x" * 5000, "x" * 5000)]
    labelled_df = spark.createDataFrame(rows, "html string, main_text string").coalesce(
        1
    )
    assert fit_extractor(labelled_df, max_page_bytes=4000).extract([page])[0] == [
        "Wanted\ntoo"
    ]


def test_handles_edge_case_pages(spark, tmp_path, extractor):
    lines = [f"Paragraph {n}. {FIRST_PARAGRAPH}" for n in range(10_000)]
    long_page = f"<nav>{NAV_LINKS}</nav><article><p>{'<p>'.join(lines)}</article>"
    cases = [
        (1, "u", None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{NAV_LINKS}</nav>", ""),
    ]
    cases += [(None, None, ARTICLE, MAIN_TEXT)] * 2 + [
        (4, "u", long_page, "\n".join(lines))
    ]
    cases += [(5, "u", FIRST_PARAGRAPH, FIRST_PARAGRAPH)]
    pages = [dict(zip(("page_id", "url", "html"), case)) for case in cases]

    extracted_df = extract_main_text(frame(spark, tmp_path, pages=pages), extractor)

    assert_same_rows(
        extracted_df.drop("confidence"), [(*case[:2], case[3]) for case in cases]
    )


def test_job_keeps_named_sections_and_drops_unmarked_comments(spark, tmp_path):
    sections = {
        f"{title}\n{FIRST_PARAGRAPH} é😀": template
        for title, template in SECTION_TEMPLATES.items()
    }
    sections = {
        text: template.format(*text.split("\n")) for text, template in sections.items()
    }
    sections["\n".join(sections)] = "".join(sections.values())
    cases = [(None, ""), *((layout, MAIN_TEXT) for layout in LAYOUTS.values())]
    for text, markup in sections.items():
        page = f"<nav>{NAV_LINKS}</nav><article>{ARTICLE}{markup}</article><div><p>{READER_COMMENT}</div>"
        cases.append((page, f"{MAIN_TEXT}\n{text}"))
    pages = [{"page_id": n, "html": markup} for n, (markup, _) in enumerate(cases)]

    extracted_df = extract_pages(spark, write_tables(tmp_path, pages=pages))

    expected = [(n, None, text, len(text)) for n, (_, text) in enumerate(cases)]
    assert_same_rows(extracted_df.drop("confidence"), expected)
