"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr
from xxhash import xxh64_intdigest

from waymark.llm.batches import map_texts
from waymark.llm.components import connected_components
from waymark.llm.pigeonhole import FINGERPRINT_BITS, link_fingerprints
from waymark.llm.rows import (
    document_key,
    join_with_salting,
    with_document_key,
    sanitize_text,
)
from waymark.operators.joins import join_lookup
from waymark.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed integer.

    A bit is set if it is set in more than half of the word shingle hashes. Words are split on ASCII
    whitespace, with A to Z lowercased. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents transitively linked by fingerprints within Hamming distance `max_distance`.

    Returns each row's `document` (see `document_key`), `fingerprint`, `group_size` and `leader`.
    The leader is the group's canonical document: the first by id (nulls last), then by digest.
    Fingerprints are deduplicated before the search, so exact copies add no search cost.

    Null and empty texts have fingerprint 0 and are grouped normally. Texts are never truncated.
    Duplicate rows are preserved and counted. Other columns are ignored, and empty input yields an
    empty result.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [[fingerprint(text, shingle_words) for text in encoded]]

    texts_df = docs_df.select(document_key(), sanitize_text().alias("text"))
    fingerprints_df = materialize(
        map_texts(texts_df, compute_fingerprints, "fingerprint long"), "fingerprints"
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        expr("min(struct(document.doc_id IS NULL AS anonymous, document)) AS first"),
        count("*").alias("n_members"),
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    components_df = connected_components(link_fingerprints(distinct_df, max_distance))
    roots_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    roots_df = materialize(
        roots_df.withColumn("root", coalesce("parent", "fingerprint")), "roots"
    )
    groups_df = roots_df.groupBy("root").agg(
        expr("min(first).document AS leader"), F.sum("n_members").alias("group_size")
    )
    groups_df = materialize(groups_df.where("group_size > 1"), "groups")
    leaders_df = join_lookup(
        roots_df.select("fingerprint", "root"), groups_df, ["root"], ["fingerprint"]
    )
    leaders_df = materialize(leaders_df.drop("root"), "leaders")
    return join_with_salting(fingerprints_df, leaders_df, "fingerprint").selectExpr(
        "document",
        "fingerprint",
        "coalesce(leader, document) AS leader",
        "coalesce(group_size, 1) AS group_size",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, for each group's leader; see `find_near_duplicates`."""
    groups_df = find_near_duplicates(docs_df, shingle_words, max_distance)
    leaders_df = materialize(
        groups_df.where("document = leader").select("document").distinct(), "kept"
    )
    # Rows are deduplicated map-side before the shuffle, and the join reuses its partitioning.
    deduplicated_df = with_document_key(docs_df, leaders_df).dropDuplicates(
        ["document"]
    )
    return deduplicated_df.join(leaders_df, "document", "left_semi").select("row.*")
