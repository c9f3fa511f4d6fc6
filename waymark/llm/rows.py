"""Column expressions and joins shared by the corpus operators. All of them run in the JVM."""

import json
import string
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

from waymark.operators.joins import HotKeys, hot_keys, join_lookup
from waymark.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing null with "" and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern`, by default the words delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def document_key(*attributes: str) -> Column:
    """Build a document's join key: its id and a hash of the text and the `attributes` columns.

    Per-document decisions carry this key instead of the full text. As a struct, it also matches
    when the id is null, and different texts that share an id are still handled separately.
    """
    return struct("doc_id", xxhash64("text", *attributes).alias("digest")).alias(
        "document"
    )


def join_with_salting(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_column: str = "document",
    how: str = "left",
    hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Run `join_lookup` on a corpus, where the rows of a hot key may be exact duplicates."""
    return join_lookup(
        df, lookup_df, [key], [salt_column], how, hot, split_equal_rows=True
    )


def with_document_key(
    docs_df: DataFrame, decisions_df: DataFrame, *attributes: str
) -> DataFrame:
    """Pack each row into a `row` struct and add the `document` key for joining `decisions_df`."""
    # Cast up front: a cast inside the join would hide the partitioning and add a shuffle.
    key = (
        document_key(*attributes)
        .cast(decisions_df.schema["document"].dataType)
        .alias("document")
    )
    return docs_df.select(struct("*").alias("row"), key)


def repeat_rows(
    docs_df: DataFrame, decisions_df: DataFrame, *attributes: str
) -> DataFrame:
    """Repeat each row of `docs_df` `copies` times with all its columns, dropping it if that is 0.

    `decisions_df` has `document` and `copies` for every input row, so hot keys can be detected
    without rescanning the texts.
    """
    counts_df = materialize(
        decisions_df.groupBy("document", "copies").count(), "decisions"
    )
    copies_df = counts_df.where("copies > 0").drop("count")
    get_hot_keys = partial(hot_keys, counts_df, ["document"], "count")
    keyed_df = with_document_key(docs_df, copies_df, *attributes)
    joined_df = join_with_salting(
        keyed_df, copies_df, "document", how="inner", hot=get_hot_keys
    )
    return joined_df.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def uniform_hash(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>"))
    )
