"""Size-bounded Arrow batch helpers for operators that run Python on the executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SLICE_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `limit`. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + limit, side="right")),
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about `MAX_SLICE_BYTES` of `column` to limit memory."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy() + 1, MAX_SLICE_BYTES
        ):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Iterable[Sequence]],
    fields_ddl: str,
    column: str = "text",
) -> DataFrame:
    """Replace a non-null string or binary `column` with the `fields_ddl` columns `func` returns."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    result_schema = StructType.fromDDL(fields_ddl)
    output_schema = StructType(passthrough_fields + result_schema.fields)
    arrow_types = to_arrow_schema(result_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, column):
            results = map(pa.array, func(batch[column]), arrow_types)
            yield pa.record_batch(
                [*batch.drop_columns(column).columns, *results], output_schema.names
            )

    return df.mapInArrow(map_batches, output_schema)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    end_offsets = np.cumsum(lengths, dtype=np.int64)
    return np.arange(lengths.sum()) + np.repeat(
        starts - (end_offsets - lengths), lengths
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    sizes = pc.binary_length(texts).to_numpy()
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    return np.frombuffer(data, np.uint8), np.append(0, np.cumsum(sizes, dtype=np.int64))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_word)
    return words.filter(is_word).dictionary_encode(), text_indices.to_numpy()
