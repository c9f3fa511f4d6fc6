"""Small test corpora. All texts are synthetic and use invented languages."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from waymark.definitions import build_definition_sql

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}
# Added to every test table to catch name collisions with the operators' internal columns.
CONFLICTING_COLUMNS = """row document digest key order words at length start score rank vector fingerprint kept
    rate copies ids offset shard slot payload group group_size _salt _row a.b""".split()
SYLLABLES = {
    "en": "th he an er on",
    "de": "ch ei ung ö sch",
    "fr": "é ou que ai eu",
    "es": "ci ñ os ll ó",
}


def generate_text(seed, n_words: int = 200, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def document(doc_id, text, lang="en", source="web") -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


EDGE_CASE_DOCUMENTS = [
    document(9001, None),
    document(9002, ""),
    document(9003, " \t\r\n\x0b\x0c "),
    document(9004, "ÉÀ İK x y \x00\x1f 😀 <|endoftext|>"),
    document(9005, generate_text("long", 60_000)),
    document(9006, "x" * 50_000),
    document(9007, generate_text("unknown origin"), lang=None, source=None),
    document(None, generate_text("no id")),
    document(None, None, None, None),
    *[document(9008, generate_text("repeated"))] * 2,
    document(9009, generate_text("one text of an id")),
    document(9009, generate_text("another text of that id")),
    document(-(2**63), "two words"),
]


def write_tables(folder, **tables: list[dict]) -> str:
    """Write each table as two Parquet files, with `CONFLICTING_COLUMNS` appended."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(rows), pa.string())
            )
        path = Path(folder, f"{name}.parquet")
        path.mkdir(parents=True)
        for part in (0, 1):
            part_table = table.take(pa.array(range(part, len(rows), 2), pa.int64()))
            pq.write_table(part_table, path / f"{part}.parquet")
    return str(folder)


def frame(spark, folder, **table: list[dict]):
    """Write a single table to Parquet and read it back as a DataFrame."""
    (name,) = table
    return spark.read.parquet(f"{write_tables(folder, **table)}/{name}.parquet")


def run_reference_sql(source, table_name: str, job_name: str) -> pa.Table:
    """Run the SQL definition of a single-table job in DuckDB and return the result."""
    with duckdb.connect() as conn:
        table = pq.read_table(
            Path(source, f"{table_name}.parquet"), columns=list(SCHEMAS[table_name])
        )
        conn.register(table_name, table)
        return conn.sql(build_definition_sql(job_name)).to_arrow_table()
