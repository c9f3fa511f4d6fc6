"""Encode conversations as paths of turn digests, split into sections to bound the record size.

The path for section 0 starts with the first turn. Paths for later sections start with a single
digest of all preceding turns, which has a word count of 0. Two paths therefore share a prefix if and
only if their conversations match up to that point. A full section is always followed by another
section, which may have no turns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count, struct

from waymark.llm.rows import WORD_PATTERN, join_with_salting, sanitize_text
from waymark.llm.turn_matrices import TURN_DIGEST_BYTES
from waymark.operators.joins import union_all
from waymark.operators.numbering import number_rows
from waymark.storage.scratch import materialize

SECTION_KEY = ["conv_id", "section"]
_POSITION_KEY = ["conv_id", "place"]
_TURN_ORDER = ["place", "role", "text"]
_HEX_DIGITS_PER_LONG = 15


def build_section_paths(
    turns: DataFrame, conversations: DataFrame | None, turns_per_section: int
) -> DataFrame:
    """Return one row per section, with `path` (concatenated digests) and per-turn `n_words`."""
    turns = turns.where("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        struct("turn").alias("place"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    turns = turns.withColumns(
        {
            "digest": F.expr(_digest_sql("length(role) || ':' || role || text")),
            "n_words": regexp_count("text", lit(WORD_PATTERN)),
        }
    )
    conv_ids = turns.limit(0) if conversations is None else conversations
    conv_ids = conv_ids.select(col("conv_id").cast("long")).dropna()

    counts = turns.groupingSets([_POSITION_KEY, ["conv_id"]], *_POSITION_KEY).count()
    large_groups = materialize(
        counts.where(f"count >= nvl2(place, 2, {turns_per_section})"), "crowded"
    )
    tied_keys = large_groups.where("place IS NOT NULL").select(_POSITION_KEY)
    long_conv_ids = large_groups.where("place IS NULL").select("conv_id")
    if long_conv_ids.isEmpty():
        return _single_section_paths(turns, conv_ids, tied_keys)
    short_paths = _single_section_paths(
        join_with_salting(turns, long_conv_ids, "conv_id", "place", "left_anti"),
        conv_ids.distinct().join(long_conv_ids, "conv_id", "left_anti"),
        tied_keys,
    )
    long_turns = join_with_salting(
        turns, long_conv_ids, "conv_id", "place", "left_semi"
    )
    return short_paths.unionByName(_multi_section_paths(long_turns, turns_per_section))


def _single_section_paths(
    turns: DataFrame, conv_ids: DataFrame, tied_keys: DataFrame
) -> DataFrame:
    """Build paths for single-section conversations. Text is only shuffled to break position ties."""
    join_key = [*_POSITION_KEY, "digest"]
    steps = turns.select(*join_key, "n_words")
    if tied_keys.isEmpty():
        steps = steps.withColumn("tie", lit(0))
    else:
        rank_sql = (
            "dense_rank() OVER (PARTITION BY conv_id, place ORDER BY role, text) AS tie"
        )
        ties = (
            turns.join(tied_keys, _POSITION_KEY, "left_semi")
            .distinct()
            .selectExpr(*join_key, rank_sql)
        )
        steps = steps.join(ties, join_key, "left")
    steps = steps.selectExpr("conv_id", "struct(place, tie, digest, n_words) AS step")
    return _collect_paths(union_all([steps, conv_ids]), ["conv_id"]).withColumn(
        "section", F.expr("0L")
    )


def _multi_section_paths(turns: DataFrame, turns_per_section: int) -> DataFrame:
    """Build paths for multi-section conversations, numbering turns with a range-partitioned sort."""
    numbered_turns = number_rows(
        turns, ["conv_id"], _TURN_ORDER, "depth", drop=_TURN_ORDER
    )
    steps = numbered_turns.selectExpr(
        "conv_id",
        f"(depth - 1) DIV {turns_per_section} AS section",
        "struct(depth, digest, n_words) AS step",
    )
    last_sections = numbered_turns.where("depth = group_size").selectExpr(
        "conv_id", f"depth DIV {turns_per_section} AS section"
    )
    sections = materialize(
        _collect_paths(union_all([steps, last_sections]), SECTION_KEY), "sections"
    )
    return sections.join(_section_prefix_digests(sections), SECTION_KEY).selectExpr(
        *SECTION_KEY,
        "if(section = 0, path, opening || path) AS path",
        "if(section = 0, n_words, array(0) || n_words) AS n_words",
    )


def _section_prefix_digests(sections: DataFrame) -> DataFrame:
    """Compute a digest of each section's predecessors. The window buffers 48 bytes per section."""
    hash_sql = "sha2(BINARY(section || ':') || path, 256) AS whole"
    hex_chunks = {
        f"part_{i}": f"substring(whole, {1 + i * _HEX_DIGITS_PER_LONG}, {_HEX_DIGITS_PER_LONG})"
        for i in range(4)
    }
    long_exprs = (
        f"BIGINT(conv({digits}, 16, 10)) AS {name}"
        for name, digits in hex_chunks.items()
    )
    window_sql = """OVER (PARTITION BY conv_id ORDER BY section
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    prefix_xor_sql = " || ':' || ".join(
        f"bit_xor({name}) {window_sql}" for name in hex_chunks
    )
    return (
        sections.selectExpr(*SECTION_KEY, hash_sql)
        .selectExpr(*SECTION_KEY, *long_exprs)
        .selectExpr(*SECTION_KEY, f"{_digest_sql(prefix_xor_sql)} AS opening")
    )


def _collect_paths(steps: DataFrame, group_key: list[str]) -> DataFrame:
    return (
        steps.groupBy(group_key)
        .agg(F.expr("sort_array(collect_list(step)) AS steps"))
        .selectExpr(
            *group_key,
            "unhex(array_join(transform(steps, step -> hex(step.digest)), '')) AS path",
            "steps.n_words AS n_words",
        )
    )


def _digest_sql(expr: str) -> str:
    return f"substring(unhex(sha2({expr}, 256)), 1, {TURN_DIGEST_BYTES})"
