"""Exact top-k search by inner product over a bit-sliced index of quantised vectors.

The index is a table of blocks. Each task loads one block and streams the queries from shared
storage, so neither side has to fit in memory, and adding queries does not replicate the index
further. Only k rows per query and block are merged afterwards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pmod, row_number, size, xxhash64

from waymark.llm.bit_slices import WORD_BITS, SlicedBlock
from waymark.storage.files import FileStore
from waymark.storage.scratch import materialize, create_scratch_folder

QUANTISATION_SCALE = 256
BLOCK_ROWS = 16_384
QUERY_BATCH_SIZE = 1_024
# Queries are processed in chunks, sized so that one bit slice of one attribute spans this many
# machine words across the chunk.
WORDS_PER_CHUNK = 1_024
MAX_TASKS = 100_000

_BLOCK_SCHEMA = "stripe long, ids binary, minima binary, n_digits long, slices binary"
_MATCH_SCHEMA = "query_id long, query_digest long, vec_id long, score long"


def quantise(embeddings_df: DataFrame, scale: int = QUANTISATION_SCALE) -> DataFrame:
    """Return `vec_id` and `vector`, which holds floor(scale * x) for each x in `embedding`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. There is no
    limit on vector length, but a component or top score that overflows 64 bits raises an error.
    Rows are deduplicated, and other columns are ignored.
    """
    doubles = "CAST(embedding AS ARRAY<DOUBLE>)"
    is_finite = "abs(x) < double('inf')"
    on_overflow = (
        "raise_error('a component of vector ' || vec_id || ' does not fit 64 bits')"
    )
    # Reserve one bit, because the index stores differences between components.
    quantised = f"if({is_finite} AND abs({scale} * x) >= {2**62}D, {on_overflow}, floor({scale} * x))"
    return (
        embeddings_df.where(
            f"vec_id IS NOT NULL AND forall({doubles}, x -> {is_finite})"
        )
        .selectExpr(
            "CAST(vec_id AS BIGINT)",
            f"transform({doubles}, x -> {quantised}) AS vector",
        )
        .distinct()
    )


def build_index(vectors_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Bit-slice quantised vectors into blocks of about `block_rows` vectors of equal dimension.

    The result is a regular DataFrame that can be saved and reused for later searches.
    """
    stripe = _hash_bucket(math.ceil(vectors_df.count() / block_rows))
    grouped = vectors_df.withColumn("stripe", stripe).groupBy("stripe", size("vector"))
    return materialize(grouped.applyInArrow(_slice, _BLOCK_SCHEMA), "bit-slices")


def top_k(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    batch_queries: int = QUERY_BATCH_SIZE,
) -> DataFrame:
    """Find the k highest inner products for each quantised query.

    Returns `query_id`, `rank`, `vec_id` and `score`. Vectors with the query's own id are excluded.
    Ties are broken by the smaller id. If there are fewer than k candidates, all are returned.
    Shorter vectors are zero-padded, and different vectors that share an id are ranked separately.
    An empty index or query set yields an empty result.

    Queries are staged in the checkpoint directory, which executors must be able to read with
    PyArrow.
    """
    n_stripes = index_df.agg(F.max("stripe") + 1).first()[0] or 1
    n_batches = max(1, math.ceil(queries_df.count() / batch_queries))
    store = _store_queries(queries_df, min(n_batches, MAX_TASKS))
    # With fewer blocks than cores, replicate each block and split the queries among the replicas.
    n_cores = index_df.sparkSession.sparkContext.defaultParallelism
    n_replicas = min(n_batches, math.ceil(n_cores / n_stripes))
    n_tasks = min(n_stripes * n_replicas, MAX_TASKS)
    replicated_df = index_df.withColumn(
        "lane", expr(f"explode(sequence(0, {n_replicas - 1}))")
    )
    partition_id = expr(f"CAST((stripe * {n_replicas} + lane) % {n_tasks} AS INT)")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                block = _block(row)
                file_slice = slice(row["lane"].as_py(), None, n_replicas)
                for query_batch in _stream_queries(store, file_slice):
                    yield from _search_block(block, query_batch, k)

    rank_window = Window.partitionBy("query_id", "query_digest").orderBy(
        desc("score"), "vec_id"
    )
    return (
        replicated_df.repartitionById(n_tasks, partition_id)
        .mapInArrow(search_partition, _MATCH_SCHEMA)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _store_queries(queries_df: DataFrame, n_batches: int) -> FileStore:
    folder = create_scratch_folder(queries_df.sparkSession, "queries")
    keyed_df = queries_df.selectExpr("vec_id", "xxhash64(vector) AS digest", "vector")
    keyed_df.repartition(n_batches, "vec_id", "digest").write.mode("append").parquet(
        folder
    )
    return FileStore.at(queries_df.sparkSession, folder)


def _stream_queries(store: FileStore, file_slice: slice) -> Iterator[pa.StructArray]:
    names = sorted(
        file.base_name for file in store.children("") if file.extension == "parquet"
    )
    for name in names[file_slice]:
        with store.open("", name) as file:
            for batch in pq.ParquetFile(file).iter_batches(
                QUERY_BATCH_SIZE, use_threads=False
            ):
                yield batch.to_struct_array()


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), max(1, n_buckets))


def _slice(rows: pa.Table) -> pa.Table:
    block = SlicedBlock.of(
        rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())
    )
    return pa.table(
        {
            "stripe": rows["stripe"][:1],
            "ids": [block.ids.tobytes()],
            "minima": [block.minima.tobytes()],
            "n_digits": [len(block.slices)],
            "slices": [block.slices.tobytes()],
        }
    )


def _block(row: pa.StructScalar) -> SlicedBlock:
    ids, minima = (
        np.frombuffer(row[name].as_py(), np.int64) for name in ("ids", "minima")
    )
    shape = row["n_digits"].as_py(), len(minima), math.ceil(len(ids) / WORD_BITS)
    return SlicedBlock(
        ids, minima, np.frombuffer(row["slices"].as_py(), np.uint64).reshape(shape)
    )


def _search_block(
    block: SlicedBlock, queries: pa.StructArray, k: int
) -> Iterator[pa.RecordBatch]:
    ids, digests = (queries.field(name).to_numpy() for name in ("vec_id", "digest"))
    _, n_attributes, n_words = block.slices.shape
    weights = np.zeros((len(queries), n_attributes), np.int64)
    for row, vector in zip(weights, queries.field("vector")):
        row[: len(vector)] = vector.values[:n_attributes]
    chunk_size = max(1, WORDS_PER_CHUNK // n_words)
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        query_indices, vec_ids, scores = block.top_k(
            weights[chunk], ids[chunk, None] != block.ids, k
        )
        yield pa.record_batch(
            {
                "query_id": ids[chunk][query_indices],
                "query_digest": digests[chunk][query_indices],
                "vec_id": vec_ids,
                "score": scores,
            }
        )
