"""Detect license names and notices by diagonal voting, using only DataFrame operations.

When a document contains a template, their shared word k-grams all have nearly the same offset
between document position and template position. They lie on one diagonal, or on nearby diagonals
after a word insertion or deletion. Texts are scanned once; only the votes are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    get,
    levenshtein,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    xxhash64,
)

from waymark.llm.license_templates import TEMPLATES, LicenseTemplate
from waymark.llm.rows import (
    ascii_lower,
    document_key,
    create_literal_df,
    sanitize_text,
    extract_words,
)

# A word is a run of digits, ASCII letters and non-ASCII characters. Separators are listed one by
# one because the JVM matches single characters with one lookup but tests ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

_TEMPLATE_SCHEMA = (
    "template string, label string, wording array<string>, spelling string, "
    "length int, k int, max_edits int, min_votes int"
)
_BASE_CODE_POINT = 0x10000


def count_words() -> Column:
    """Count the words in `text`, using the same tokenization as match positions."""
    return size(extract_words(sanitize_text(), WORD_PATTERN))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    kgram_size: int = 4,
    max_edit_ratio: float = 0.2,
) -> DataFrame:
    """Return one row for each occurrence of a template in a document.

    The columns are `document` (see `document_key`), `template`, `label`, `start` (0-based word
    index), `span` (the matched words), `edits` (word-level edit distance) and `similarity`.
    Matching is case-insensitive for ASCII letters. Up to `max_edit_ratio` of a template's words may
    be edited, capped so that at least one k-gram always stays intact. A template shorter than
    `2 * kgram_size` words must therefore match exactly, and all such matches are found.

    Null texts, empty texts and empty input produce no rows. Null ids are kept. Texts are never
    truncated. Duplicate rows are reported once. When two neighbouring diagonals tie on votes, the
    earlier one represents the span. Other columns are ignored.
    """
    template_rows = [
        _prepare_template(template, kgram_size, max_edit_ratio)
        for template in templates
    ]
    if not template_rows or len({row["template"] for row in template_rows}) < len(
        template_rows
    ):
        raise ValueError("there must be templates, each under a name of its own")
    templates_df = create_literal_df(docs.sparkSession, template_rows, _TEMPLATE_SCHEMA)
    votes = _match_kgrams(
        docs, templates_df, sorted({row["k"] for row in template_rows})
    )
    diagonals = votes.groupBy("document", "template", "diagonal").agg(
        size(collect_set("at")).alias("votes"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.max("passage").alias("passage"),
    )
    return _filter_by_edit_distance(
        _merge_nearby_diagonals(diagonals.join(broadcast(templates_df), "template"))
    )


def _prepare_template(
    template: LicenseTemplate, kgram_size: int, max_edit_ratio: float
) -> dict:
    words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
    if not words:
        raise ValueError(f"the template {template.name} has no words")
    length = len(words)
    k = min(kgram_size, len(words))
    max_edits = min(int(max_edit_ratio * length), (length - k) // k)
    return {
        "template": template.name,
        "label": template.label,
        "wording": words,
        # Encode each word as one character so that Levenshtein distance counts word edits.
        "spelling": "".join(
            chr(_BASE_CODE_POINT + words.index(word)) for word in words
        ),
        "length": length,
        "k": k,
        "max_edits": max_edits,
        # Each edit invalidates at most k of the template's k-grams.
        "min_votes": length - k + 1 - k * max_edits,
    }


def _match_kgrams(
    docs: DataFrame, templates_df: DataFrame, kgram_sizes: Sequence[int]
) -> DataFrame:
    """Return one vote per k-gram shared by a document and a template, with its diagonal.

    The first vote of each contiguous run carries the passage that its diagonal could match, so
    verification does not need to join back to the texts.
    """
    template_kgrams = templates_df.selectExpr(
        "*", "explode(sequence(0, length - k)) AS template_at"
    ).selectExpr(
        "template",
        "length",
        "max_edits",
        "template_at",
        "get(wording, template_at - 1) AS word_before",
        "xxhash64(k, slice(wording, template_at + 1, k)) AS gram",
    )
    kgram_hashes = [
        xxhash64(lit(k), *(get("words", col("at") + offset) for offset in range(k)))
        for k in kgram_sizes
    ]
    # posexplode_outer stops the optimizer from inferring a filter that splits each text again.
    doc_kgrams = (
        docs.select(
            document_key(),
            extract_words(ascii_lower(sanitize_text()), WORD_PATTERN).alias("words"),
        )
        .select("*", posexplode_outer("words").alias("at", "word"))
        .select("document", "words", "at", explode(array(kgram_hashes)).alias("gram"))
    )
    return (
        doc_kgrams.join(broadcast(template_kgrams), "gram")
        .selectExpr("*", "at - template_at AS diagonal")
        .selectExpr(
            "document",
            "template",
            "diagonal",
            "at",
            """CASE WHEN template_at = 0 OR NOT get(words, at - 1) <=> word_before THEN array_join(
                slice(words, greatest(diagonal - max_edits, 0) + 1, length + 2 * max_edits), ' '
            ) END AS passage""",
        )
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Keep the top-voted diagonal of each neighbourhood with enough votes, and add span bounds."""
    neighbour_window = (
        Window.partitionBy("document", "template")
        .orderBy(col("diagonal") / (col("max_edits") + 0.5))
        .rangeBetween(-1, 1)
    )
    merged = diagonals.withColumns(
        {
            "merged_votes": F.sum("votes").over(neighbour_window),
            "strongest": F.min(struct(-col("votes"), "diagonal")).over(
                neighbour_window
            ),
            "head": F.min(struct("first_at", "diagonal")).over(neighbour_window),
            "tail": F.max(struct("last_at", "diagonal")).over(neighbour_window),
        }
    )
    return merged.where(
        "diagonal = strongest.diagonal AND merged_votes >= min_votes"
    ).selectExpr(
        "*", "greatest(head.diagonal, 0) AS start", "tail.diagonal + length AS stop"
    )


def _filter_by_edit_distance(candidates: DataFrame) -> DataFrame:
    """Keep the candidates within the allowed word-level edit distance of their template."""
    spans = candidates.selectExpr(
        "*",
        """slice(split(passage, ' '), start - greatest(diagonal - max_edits, 0) + 1, stop - start)
           AS span""",
    )
    encoded_span = transform(
        "span",
        lambda word: concat(lit("?"), "spelling").substr(
            array_position("wording", word).cast("int") + 1, lit(1)
        ),
    )
    return (
        spans.withColumn("edits", levenshtein("spelling", array_join(encoded_span, "")))
        .where("edits <= max_edits")
        .selectExpr(
            "document",
            "template",
            "label",
            "CAST(start AS BIGINT) AS start",
            "span",
            "edits",
            "1 - edits / length AS similarity",
        )
    )
