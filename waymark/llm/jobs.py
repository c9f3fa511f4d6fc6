"""Corpus jobs that run the operators on the tables of a source folder with production parameters.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html), `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role,
text), each stored as `TABLE.parquet`.
"""

import os
from datetime import datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_if,
    crc32,
    sort_array,
    when,
)

from waymark.defaults import AS_OF
from waymark.llm import (
    bin_completion,
    byte_pairs,
    collocations,
    domains,
    extraction,
    licenses,
    mixing,
    packing,
    prefix_trie,
    pseudo_likelihood,
    quality,
    search,
    sharding,
    simhash,
    tokens,
    warc,
)
from waymark.llm.license_templates import FAMILY_NAME_TEMPLATES
from waymark.llm.rows import document_key, join_with_salting
from waymark.llm.starter_pages import generate_starter_pages
from waymark.storage.scratch import materialize, resolve_output_folder

LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
CAPTURED_AT = datetime.combine(AS_OF, time(), timezone.utc)
TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a source folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scan_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses it names or quotes.

    The `base` columns only cover matches of the MIT, Apache and GPL family names. `score` is the
    similarity of the best match, or 0 if there is none.
    """
    docs = read_corpus_table(spark, source, "documents")
    is_base = col("template").isin(
        [template.name for template in FAMILY_NAME_TEMPLATES]
    )

    def concat_distinct(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    license_stats = (
        licenses.find_licenses(docs)
        .groupBy("document")
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("start"))).alias("first_word"),
            F.max(when(is_base, col("start"))).alias("last_word"),
            concat_distinct(when(is_base, col("label"))).alias("base_labels"),
            concat_distinct(col("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    n_words = licenses.count_words().cast("long").alias("n_words")
    word_counts = materialize(
        docs.select(document_key(), "doc_id", n_words), "word-counts"
    )
    return (
        join_with_salting(
            word_counts, materialize(license_stats, "licenses"), "document"
        )
        .drop("document")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def mix_domains(
    spark: SparkSession,
    source: str,
    budget_share: float = 1.0,
    max_rate: float = 4.0,
    max_steps: int = mixing.MAX_STEPS,
) -> DataFrame:
    """Compute each document's sampling rate and copy count to reach the target language mix."""
    docs = read_corpus_table(spark, source, "documents")
    classifier = fit_language_classifier(
        docs, read_corpus_table(spark, source, "labels")
    )
    plan = mixing.plan_mix(
        docs, classifier, LANGUAGE_TARGETS, budget_share, max_rate, max_steps
    )
    return plan.selectExpr(
        "document.doc_id",
        "n_tokens",
        *(
            f"coalesce(posteriors['{lang}'], 0D) AS share_{lang}"
            for lang in LANGUAGE_TARGETS
        ),
        "rate",
        "copies",
        "residual",
        "converged",
    )


def fit_language_classifier(
    docs: DataFrame, labels: DataFrame
) -> domains.DomainClassifier:
    """Train a classifier for the target languages on the documents labelled as high quality."""
    high_quality_ids = labels.where("quality = 1").select("doc_id")
    examples = docs.selectExpr("doc_id", "lang AS domain").join(
        high_quality_ids, "doc_id", "left_semi"
    )
    return domains.fit_classifier(docs, examples, list(LANGUAGE_TARGETS))


def extract_pages(
    spark: SparkSession, source: str, labelled_pages: str | None = None
) -> DataFrame:
    """Extract each page's main text, removing menus, ads, notices, forms and comments.

    The model is trained on the Parquet table `labelled_pages` (html, main_text) if given, and on
    the starter pages otherwise.
    """
    if labelled_pages:
        extractor = extraction.fit_extractor(spark.read.parquet(labelled_pages))
    else:
        extractor = extraction.Extractor.fit(generate_starter_pages())
    return extraction.extract_main_text(
        read_corpus_table(spark, source, "pages"), extractor
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "CAST(length(text) AS BIGINT) AS n_chars",
        "confidence",
    )


def shard_documents(spark: SparkSession, source: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, plus the shard it would get with `n_shards + 1`."""
    doc_sizes = read_corpus_table(spark, source, "documents").selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) + 1 AS BIGINT) AS size",
        "crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32",
        "'key' AS law",
    )
    shard_after_resize = sharding.shard_for_key(
        col("doc_id"), sharding.uniform_shard_weights(n_shards + 1)
    )
    sharded = sharding.assign_shards(
        doc_sizes, sharding.uniform_shard_weights(n_shards)
    )
    return sharded.withColumn("grown_shard", shard_after_resize)


def archive_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    captured_at: datetime = CAPTURED_AT,
) -> DataFrame:
    """Write all pages to indexed WARC files in `output`, then read back each record's metadata."""
    folder = resolve_output_folder(spark, output)
    warc.write_archive(read_corpus_table(spark, source, "pages"), folder, captured_at)
    return warc.read_archive(spark, folder).selectExpr(
        "page_id",
        "CAST(length(payload) AS BIGINT) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def search_embeddings(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run a top-k inner product search for each vector whose id is a multiple of `query_every`."""
    vectors = materialize(
        search.quantise(read_corpus_table(spark, source, "embeddings")), "quantised"
    )
    queries = vectors.where(col("vec_id") % query_every == 0)
    return search.top_k(search.build_index(vectors), queries, k)


def score_fluency(spark: SparkSession, source: str, epochs: int = 1) -> DataFrame:
    """Train a masked language model on all documents and score each by its pseudo-likelihood."""
    docs = read_corpus_table(spark, source, "documents")
    return pseudo_likelihood.fit_and_score(docs, epochs)


def judge_documents(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics and flag short, repetitive and outlier documents as rejected."""
    return quality.evaluate_quality(
        read_corpus_table(spark, source, "documents")
    ).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicates(
        read_corpus_table(spark, source, "documents")
    ).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
        "group_size",
    )


def pack_documents(
    spark: SparkSession,
    source: str,
    tokenizer_file: str | None = None,
    max_steps: int = bin_completion.MAX_STEPS,
    exact: bool = False,
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each piece.

    The search for fewer sequences stops after `max_steps`, and `optimality_gap` is an upper bound
    on how many more could be saved. With `exact`, the search runs without a limit until it is 0.
    """
    docs = read_corpus_table(spark, source, "documents")
    return build_packing_layout(docs, tokenizer_file, None if exact else max_steps)


def build_packing_layout(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_steps: int | None = bin_completion.MAX_STEPS,
    keep_ids: bool = False,
) -> DataFrame:
    """Return the packed pieces of `docs` with a token id checksum and, if `keep_ids`, the `ids`.

    The tokenizer defaults to `TOKENIZER_NAME` in the $TOKENIZER_DIR directory.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = packing.split_into_pieces(
        tokens.tokenize(docs, tokenizer_file, END_OF_DOCUMENT)
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    return packing.pack_pieces(
        pieces if keep_ids else pieces.drop("ids"), max_steps=max_steps
    )


def build_conversation_trie(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct conversation prefix and the number of words saved by sharing it."""
    return prefix_trie.build_trie(
        read_corpus_table(spark, source, "conversations")
    ).nodes


def encode_and_decode(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text.

    The tokenizer defaults to `TOKENIZER_NAME` in the $TOKENIZER_DIR directory.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    codec = byte_pairs.Codec.from_file(tokenizer_file)
    return byte_pairs.round_trip(
        read_corpus_table(spark, source, "documents"), codec
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def mine_collocations(
    spark: SparkSession,
    source: str,
    max_words: int = 3,
    min_count: int = 10,
    top: int = 2000,
) -> DataFrame:
    """Rank each language's frequent n-grams by how consistently their parts co-occur."""
    docs = read_corpus_table(spark, source, "documents")
    return collocations.mine_collocations(docs, max_words, min_count, top=top)
