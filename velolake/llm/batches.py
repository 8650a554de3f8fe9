"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from velolake.llm.shipping import prepare_workers

type Batches = Iterator[pa.RecordBatch]

# Intermediate arrays can be about 30x the size of the input text, so this keeps worker memory near 100 MB.
CHUNK_BYTES = 2 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], ddl: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`. It must yield each output batch as a list of columns in `ddl` order."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[Any, Batches], Iterable[list]], ddl: str
) -> DataFrame:
    """Like `map_batches`, but group by the `key` column and call `func` with each group's key and batches."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_group(
        keys: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(func(keys[0].as_py(), batches), arrow_schema)

    prepare_workers(df.sparkSession)
    return df.groupBy(key).applyInArrow(process_group, schema)


def _to_record_batches(results: Iterable[list], arrow_schema: pa.Schema) -> Batches:
    for columns in results:
        yield pa.record_batch(columns, schema=arrow_schema)
    release_memory()


def release_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS, so reused workers do not retain memory other stages need."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_text_batches(batches: Batches, max_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks of whole rows with about `max_bytes` of `text`. An oversized row gets its own chunk."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive non-empty index ranges totalling at most `limit` each. An oversized item gets its own range."""
    offsets = sizes_to_offsets(sizes)
    boundaries = [0]
    while boundaries[-1] < len(sizes):
        end = (
            int(np.searchsorted(offsets, offsets[boundaries[-1]] + limit, side="right"))
            - 1
        )
        boundaries.append(max(end, boundaries[-1] + 1))
    return pairwise(boundaries)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices `start, ..., start + size - 1` of every range."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and the string offsets. The array must not contain nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `as_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
