import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    document,
    generate_text,
    write_tables,
)
from tests.llm.test_packing import reference_token_ids
from waymark.llm import jobs
from waymark.llm.__main__ import CORPUS_JOBS, main
from waymark.llm.mixing import USABLE_SUPPLY_FRACTION
from waymark.storage.tables import Table

LANGUAGES = ["en"] * 5 + ["de", "fr", "es"]


def reference_sample_value(doc):
    digest = 42 if doc["text"] is None else xxh64_intdigest(doc["text"].encode(), 42)
    hash_value = 42
    for value, n_bytes in ((doc["doc_id"], 8), (digest, 8), (0, 4)):
        if value is not None:
            hash_value = xxh64_intdigest(
                (value % 2**64).to_bytes(n_bytes, "little"), hash_value
            )
    return hash_value / 2**64


def is_sampled(doc):
    """Return whether the document is sampled into a single-language mix."""
    return USABLE_SUPPLY_FRACTION + reference_sample_value(doc) >= 1


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, output):
    clean_docs = [
        document(n, generate_text(n, 100, LANGUAGES[n % 8]), LANGUAGES[n % 8])
        for n in range(1600)
    ]
    long_text = generate_text("original", 3000)
    duplicates = list(
        map(
            document,
            (2000, 2001, 2002),
            (long_text, f"{long_text} more", clean_docs[0]["text"]),
        )
    )
    low_quality = [
        document(3000, generate_text(1).replace(" ", "### ")),
        document(3001, "too short"),
    ]
    labels = [{"doc_id": n, "quality": 1} for n in (*range(200), None)]
    source = write_tables(
        tmp_path,
        documents=clean_docs + duplicates + low_quality + EDGE_CASE_DOCUMENTS,
        labels=labels,
    )

    packed_df = corpus_pipeline.run(spark, source, output)

    stage_dfs = [
        Table(spark, f"{output}/{name}").read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    docs = jobs.read_corpus_table(spark, source, "documents")
    assert all(df.schema == docs.schema for df in stage_dfs)
    filtered, deduplicated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    valid_edge_case_ids = [9005, 9007, None, 9008, 9008, 9009, 9009]
    assert filtered == Counter([*range(1600), 2000, 2001, 2002, *valid_edge_case_ids])
    assert (
        filtered - deduplicated == Counter([2001, 2002, 9008])
        and deduplicated <= filtered
    )
    assert mixed <= deduplicated
    budget = corpus_pipeline.MIX_BUDGET_SHARE * (1600 * 100 + 3000 + 60_000 + 5 * 200)
    for doc in (doc for doc in clean_docs if doc["lang"] != "en"):
        rate = min(1, budget * jobs.LANGUAGE_TARGETS[doc["lang"]] / (200 * 100))
        assert mixed[doc["doc_id"]] == int(rate + reference_sample_value(doc))
    assert (
        Counter(row.doc_id for row in packed_df.where("piece = 0").collect()) == mixed
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.filter_quality, [9005, 9007, None, 9008, 9008, 9009, 9009]),
        (corpus_pipeline.deduplicate, [9001, *range(9004, 9010), 9009, None, -(2**63)]),
        (
            corpus_pipeline.mix_languages,
            [doc["doc_id"] for doc in EDGE_CASE_DOCUMENTS if is_sampled(doc)],
        ),
        (corpus_pipeline.pack, [doc["doc_id"] for doc in EDGE_CASE_DOCUMENTS]),
    ],
)
def test_each_stage_handles_edge_case_rows(cluster_like, tmp_path, stage, expected):
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id in (9001, 9008)]
    source = write_tables(tmp_path, documents=EDGE_CASE_DOCUMENTS, labels=labels)
    docs = jobs.read_corpus_table(cluster_like, source, "documents")
    rows = [row.asDict() for row in stage(cluster_like, docs, source).collect()]
    assert Counter(row["doc_id"] for row in rows if not row.get("piece")) == Counter(
        expected
    )


def test_run_writes_training_sequences_when_enabled(spark, tmp_path, output):
    docs = [
        document(n, generate_text(n, 60 + 9 * n)) for n in range(60)
    ] + EDGE_CASE_DOCUMENTS
    source = write_tables(
        tmp_path, documents=docs, labels=[{"doc_id": 1, "quality": 1}]
    )

    packed_df = corpus_pipeline.run(spark, source, output, write_sequences=True)

    mixed = Table(spark, f"{output}/mixing").read().collect()
    expected = Counter()
    for doc, ids in zip(mixed, reference_token_ids(doc.text for doc in mixed)):
        for end in range(len(ids) + 1, 0, -1024):
            expected[doc.doc_id, *[*ids, 2][max(end - 1024, 0) : end]] += 1
    sequences = Table(spark, f"{output}/sequences").read().collect()
    actual = Counter()
    for row in sequences:
        pieces = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual.update(
            (doc_id, *ids.tolist()) for doc_id, ids in zip(row.doc_ids, pieces)
        )
    assert len(mixed) > 50 and actual == expected
    assert max(sum(row.lengths) for row in sequences) == 1024
    assert len(sequences) == packed_df.select("sequence_id").distinct().count()


@pytest.mark.parametrize("job", [*CORPUS_JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert (
        job(spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))).collect() == []
    )


def test_jobs_run_without_package_installed_on_executors(tmp_path):
    source = write_tables(
        tmp_path / "source", documents=[document(1, generate_text(1))]
    )
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from waymark.llm import jobs
from waymark.session import get_session
spark = get_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
for job in (jobs.group_near_duplicates, jobs.score_fluency):
    assert len(job(spark, {source!r}).collect()) == 1
"""
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=clean_env,
        check=True,
        timeout=600,
    )


def test_job_runs_from_command_line(spark, tmp_path, output):
    source = write_tables(tmp_path, documents=[document(n, "") for n in range(30)])
    main(
        f"shard_documents --source {source} --n-shards 2 --save-result {output}".split()
    )
    assert {row.shard for row in Table(spark, output).read().collect()} == {0, 1}
