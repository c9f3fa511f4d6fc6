"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are written to Parquet and read
back by the next stage, so losing an executor never recomputes more than part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from waymark.llm import jobs, mixing, packing, quality, simhash
from waymark.storage.scratch import resolve_output_folder, scratch_scope
from waymark.storage.tables import Table

# The mix samples without replacement, so it must be smaller than the corpus to rebalance it.
# Its size is limited by the scarcest language, but never falls below this share of the tokens.
MIX_BUDGET_SHARE = 0.6


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts are dropped. See `quality.evaluate_quality` for other edge cases.
    """
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates.

    All null and empty texts form a single group. See `simhash` for other edge cases.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target share of each language.

    The language classifier is trained on documents marked as good in the `labels` table. Duplicate
    rows are kept or dropped together. See `mixing.plan_mix` for other edge cases.
    """
    classifier = jobs.fit_language_classifier(
        docs, jobs.read_corpus_table(spark, sf_dir, "labels")
    )
    targets = jobs.LANGUAGE_TARGETS
    plan = mixing.plan_mix(
        docs, classifier, targets, MIX_BUDGET_SHARE, max_rate=1.0, max_budget_share=1.0
    )
    return mixing.sample_mix(docs, plan)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep_ids: bool = False
) -> DataFrame:
    """Pack documents into sequences and return each piece's position and, optionally, token ids.

    A null or empty text becomes one end-of-document token, and a long text is split into pieces.
    Every row is packed, including duplicates, and pieces of equal length are ordered by hash.
    Columns other than `doc_id` and `text` are ignored, and empty input produces empty output.
    """
    return jobs.build_packing_layout(docs, keep_ids=keep_ids)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("mixing", mix_languages),
    ("best_fit_packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    write_sequences: bool = False,
) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, writing each result to a table in `output`.

    All stages but the last preserve the input columns, and empty input produces empty tables.
    With `write_sequences`, the packed pieces keep their token ids, and the `sequences` table is
    written with one row per training sequence. This shuffles all token ids twice.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"keep_ids": write_sequences} if stage is pack else {}
        with scratch_scope():
            docs = Table(spark, f"{output_dir}/{name}").replace(
                stage(spark, docs, sf_dir, **options)
            )
    if write_sequences:
        Table(spark, f"{output_dir}/sequences").replace(packing.build_sequences(docs))
    return docs
