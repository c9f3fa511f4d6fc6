import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    frame,
    generate_text,
    write_tables,
)
from tests.support import assert_same_rows
from waymark.llm.jobs import scan_licenses
from waymark.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from waymark.llm.licenses import find_licenses

PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def reference_words(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def base_by_loop(doc):
    words = reference_words(doc["text"])
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc["doc_id"], len(words), len(matches), *start_bounds, ",".join(labels)


def test_finds_every_occurrence_of_license_names(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = (
        "MIT mit License, license\n Apache general PUBLIC_ licensé MİT _ the".split(" ")
    )
    docs = [document(n, " ".join(rng.choices(vocabulary, k=n))) for n in range(150)]
    docs += EDGE_CASE_DOCUMENTS + [document(None, "mit license")] * 2
    docs += [
        document(200, "MIT license " * 500),
        document(201, generate_text(1, 100_000) + " MIT License"),
    ]

    rows = scan_licenses(spark, write_tables(tmp_path, documents=docs)).collect()

    assert_same_rows([row[:6] for row in rows], list(map(base_by_loop, docs)))
    assert all(
        (row.labels, row.score) == (row.base_labels, row.n_base > 0) for row in rows
    )


def test_matches_edited_notices_across_adjacent_diagonals(spark, tmp_path):
    docs, expected = [], []
    for doc_id, notice in enumerate(NOTICE_TEMPLATES):
        words = reference_words(notice.text)
        span = [
            *words[:6],
            "added",
            "twice",
            *words[6:13],
            "changed",
            *words[14:20],
            *words[21:],
        ]
        docs.append(
            document(
                doc_id,
                f"{generate_text(doc_id, 10 * doc_id)} {' '.join(span)} and so on",
            )
        )
        expected.append((doc_id, notice.name, 10 * doc_id, span, 4, 1 - 4 / len(words)))

    matches_df = find_licenses(frame(spark, tmp_path, documents=docs), NOTICE_TEMPLATES)

    columns = "document.doc_id", "template", "start", "span", "edits", "similarity"
    assert_same_rows(matches_df.select(*columns), expected)


def test_candidates_are_verified_by_edit_distance(spark, tmp_path):
    words = [f"w{n}" for n in range(40)]
    texts = [
        words[:31] + ["x"] * 9,
        words[20:] + words[:20],
        words[:32] + ["x"] * 8,
        words * 2,
    ]
    docs = [document(n, " ".join(text)) for n, text in enumerate([*texts, words[3:]])]
    templates = [LicenseTemplate("own", "own", " ".join(words))]

    matches_df = find_licenses(frame(spark, tmp_path, documents=docs), templates)

    assert_same_rows(
        matches_df.select("document.doc_id", "start", "edits"),
        [(2, 0, 8), (3, 0, 0), (3, 40, 0), (4, 0, 3)],
    )


def test_labels_additional_licenses_without_python_udfs(spark, tmp_path, plan_of):
    text = f"All rights reserved. GNU Lesser General Public License. {NOTICE_TEMPLATES[0].text}"
    result_df = scan_licenses(
        spark, write_tables(tmp_path, documents=[document(1, text)])
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan_of(result_df)
    )
    assert result_df.first()[5:] == ("gpl", "all-rights-reserved,gpl,lgpl,mit", 1.0)


def test_rejects_template_without_words(spark, tmp_path):
    with pytest.raises(ValueError, match="no words"):
        find_licenses(
            frame(spark, tmp_path, documents=[]), [LicenseTemplate("a", "a", "...")]
        )
