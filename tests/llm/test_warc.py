"""Test WARC reading and writing. The pages, malicious URL and file corruption are synthetic."""

import gzip
import hashlib
import re
from datetime import datetime, timezone
from pathlib import Path

import pytest

from tests.llm.corpus import run_reference_sql, frame, generate_text, write_tables
from tests.support import assert_same_rows
from waymark.llm import warc
from waymark.llm.jobs import archive_pages
from waymark.llm.warc import ByteRange

NOON = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5


def page(page_id, html, url="https://example.org/"):
    return {"page_id": page_id, "url": url, "html": html}


def reference_records(pages):
    first_ids = {}
    for page_id, html in sorted((row["page_id"], row["html"] or "") for row in pages):
        payload = html.encode()
        first_id = (
            first_ids.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_job_matches_reference_implementations(request, tmp_path, session):
    bodies = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        RECORD_LIKE_PAYLOAD,
        *[generate_text("popular")] * 5,
    ]
    pages = [page(200 - n, bodies[n % 10]) for n in range(200)] + [
        page(-1, generate_text(1, 400_000))
    ]
    source = write_tables(tmp_path, pages=pages)
    archived_df = archive_pages(request.getfixturevalue(session), source)
    assert_same_rows(archived_df, run_reference_sql(source, "pages", "archive_pages"))
    assert_same_rows(archived_df, list(reference_records(pages)))


def test_edge_case_rows_round_trip(spark, tmp_path, output):
    body = generate_text(1)
    malicious_url = "https://é.example/a b\r\nWARC-Type: other"
    pages = [
        page(None, body),
        *[page(2, body, None)] * 2,
        page(3, body, malicious_url),
        page(3, None),
    ]
    warc.write_archive(frame(spark, tmp_path, pages=pages), output, NOON)
    assert_same_rows(
        warc.read_archive(spark, output),
        [
            (None, "https://example.org/", "revisit", 2, body.encode()),
            *[(2, None, "response", None, body.encode())] * 2,
            (3, malicious_url, "revisit", 2, body.encode()),
            (3, "https://example.org/", "response", None, b""),
        ],
    )


def test_reads_only_selected_byte_ranges(spark, tmp_path, output):
    pages = [page(n, generate_text(n % 30)) for n in range(40)]
    index = warc.write_archive(
        frame(spark, tmp_path, pages=pages), output, NOON, file_bytes=5000
    )
    files = {
        path.name: bytearray(path.read_bytes())
        for path in Path(output, "warcs").iterdir()
    }
    decompressed = b"".join(map(gzip.decompress, files.values()))
    header_pattern = (
        rb"WARC/1.1\r\nWARC-Type: (\w+)\r\n.*\r\nWARC-Date: 2024-06-01T12:00:00Z"
    )
    record_types = re.findall(header_pattern, decompressed)
    assert len(files) > 4
    assert sorted(record_types) == [b"response"] * 30 + [b"revisit"] * 10 + [
        b"warcinfo"
    ] * len(files)

    for entry in index.where("page_id NOT IN (3, 5, 35)").collect():
        files[entry.file][entry.offset : entry.offset + entry.length] = bytes(
            entry.length
        )
        Path(output, "warcs", entry.file).write_bytes(files[entry.file])

    selected = warc.read_archive(spark, output, "page_id IN (3, 35)").select(
        "page_id", "payload"
    )
    assert_same_rows(
        selected, [(3, generate_text(3).encode()), (35, generate_text(5).encode())]
    )
    with pytest.raises(Exception, match="CorruptRecord"):
        warc.read_archive(spark, output, "page_id = 4").collect()


def test_read_tasks_are_balanced_by_selected_bytes(spark, tmp_path, output):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    pages = [page(n, f"{n:05}" * 2000) for n in range(8 * n_tasks)]
    warc.write_archive(frame(spark, tmp_path, pages=pages), output, NOON)
    records = warc.read_archive(spark, output, "page_id % 2 = 0", task_bytes=40_000)
    rows_per_task = (
        records.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert_same_rows(rows_per_task, [(task, 4) for task in range(n_tasks)])


def test_coalesces_nearby_ranges_within_a_file():
    range_specs = [
        ("a", 0, 10),
        ("a", 15, 5),
        ("a", 26, 4),
        ("a", 30, 97),
        ("b", 127, 1),
    ]
    ranges = [ByteRange(*spec) for spec in range_specs]
    groups = warc.coalesce_ranges(ranges[::-1] * 2, max_gap=5, max_bytes=100)
    assert groups == [ranges[:2], [ranges[2]], [ranges[3]], [ranges[4]]]
