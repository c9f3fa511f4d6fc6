"""Test data skew where one duplicated row is a third of the table, so no column can split it."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    transform,
    when,
)

from tests.llm.corpus import generate_text
from waymark.llm import jobs, mixing, quality, simhash
from waymark.llm.rows import document_key

N_ROWS, N_REPEATS, N_PARTITIONS = 2400, 800, 12


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with no auto-broadcast or AQE skew handling, and one partition per file."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", N_PARTITIONS)
    session.conf.set("spark.sql.files.minPartitionNum", 2 * N_PARTITIONS)
    return session


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("repeated")
    doc_id = when(col("id") % (N_ROWS // N_REPEATS) > 0, col("id"))
    words = transform(sequence(lit(1), lit(60)), lambda i: F.hex(F.hash(doc_id, i)))
    spark.range(N_ROWS, numPartitions=N_PARTITIONS).select(
        doc_id.alias("doc_id"),
        concat_ws(" ", lit(generate_text(0, 9)), lit("MIT License"), words).alias(
            "text"
        ),
        lit("en").alias("lang"),
        lit("web").alias("source"),
    ).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture
def docs(unaided, source):
    return jobs.read_corpus_table(unaided, source, "documents")


def assert_copies_intact_and_spread(df, id_col="doc_id"):
    # Select all columns so the optimizer cannot eliminate a join.
    rows = df.select(spark_partition_id(), isnull(id_col), "*").collect()
    duplicate_counts = Counter(
        partition for partition, is_duplicate, *_ in rows if is_duplicate
    )
    assert (len(rows), duplicate_counts.total()) == (N_ROWS, N_REPEATS)
    assert max(duplicate_counts.values()) < N_REPEATS / 2


def test_license_scan_avoids_skew(unaided, source):
    assert_copies_intact_and_spread(jobs.scan_licenses(unaided, source))


def test_quality_filter_avoids_skew(docs):
    assert_copies_intact_and_spread(quality.drop_low_quality(docs))


def test_mix_sampling_avoids_skew(docs):
    mix_plan = docs.select(document_key(), lit(1).alias("copies"))
    assert_copies_intact_and_spread(mixing.sample_mix(docs, mix_plan))


def test_near_duplicate_grouping_avoids_skew(docs):
    assert_copies_intact_and_spread(
        simhash.find_near_duplicates(docs), "document.doc_id"
    )


def test_duplicates_are_partially_aggregated_before_single_text_shuffle(docs, plan_of):
    deduped_df = simhash.drop_near_duplicates(docs)

    plan_nodes = [
        node for node in plan_of(deduped_df).split("\n\n")[1:] if node.strip()
    ]
    shuffle_indices = [
        i for i, node in enumerate(plan_nodes) if "hashpartitioning" in node
    ]
    assert (
        len(shuffle_indices) == 2
        and "partial_first" in plan_nodes[shuffle_indices[0] - 1]
    )
    assert len(deduped_df.collect()) == N_ROWS - N_REPEATS + 1
