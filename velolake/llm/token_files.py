"""Read and write a tokenized corpus as Simple-8b files, sorted by document id.

Documents never span files. All numbers are little-endian, and each file has the following layout:

    words            uint64
    escapes          uint16 or uint32, depending on the vocabulary size
    word offsets     int64, one per block plus an end offset
    escape offsets   int64, one per block plus an end offset
    document offsets int64, in tokens, one per document plus an end offset
    document ids     int64
    null mask        one byte per document: 1 if its id is null
    footer           the word, escape, block and document counts, the bytes per escape, and `MAGIC`
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from velolake.llm import simple8b, task_files
from velolake.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    sizes_to_offsets,
    split_by_size,
)
from velolake.llm.corpus import TEXT_EXPR
from velolake.llm.simple8b import IDS_PER_BLOCK
from velolake.llm.tokens import encoder_for, broadcast_vocabulary

MAGIC = b"S8BTOK01"
_FOOTER = struct.Struct("<5q8s")
_IDS_PER_READ = 1 << 19

type Encoded = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary_file: str,
    end_id: int,
    file_ids: int = 1 << 27,
) -> None:
    """Write each document's token ids plus `end_id`, sorted by `doc_id`, to files of up to about `file_ids` tokens.

    Texts are smaller than their token ids, so they are range-partitioned once before tokenization; each task then
    streams its partition to files. A null or empty text produces only `end_id`. Null document ids sort first. Rows
    with duplicate ids are all written, ordered by text hash, and may span tasks. Empty input writes an empty manifest.
    """
    spark = docs.sparkSession
    folder, vocabulary = task_files.as_uri(spark, folder), broadcast_vocabulary(
        spark, vocabulary_file
    )

    def write_partition(batches: Batches) -> Iterator[list]:
        encoder = encoder_for(vocabulary.value)
        escape_dtype = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
        chunks = encoder.encode(batches, end_id)
        for file_index, first_chunk in enumerate(chunks):
            file_name = task_files.task_file_name(file_index, ".s8b")
            with task_files.create_file(folder, file_name) as sink:
                n_documents, n_tokens = _write_file(
                    sink, chain([first_chunk], chunks), escape_dtype, file_ids
                )
            yield [[file_name], [n_documents], [n_tokens]]

    # The last key only serves to spread otherwise identical duplicates across partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    texts = docs.selectExpr(
        "bigint(doc_id)",
        f"{TEXT_EXPR} AS text",
        "xxhash64(text) AS text_hash",
        "spark_partition_id() AS origin",
    )
    texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    task_files.commit_manifest(
        map_batches(
            texts, write_partition, "file string, n_documents long, n_tokens long"
        ),
        folder,
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its `n_tokens`, `ids` (little-endian uint32) and global token offset `start`."""

    def read_partition(batches: Batches) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with task_files.open_file(entry["path"]) as source:
                reader = TokenFile(source)
                for start, stop in split_by_size(
                    np.diff(reader.doc_offsets), _IDS_PER_READ
                ):
                    offsets = reader.doc_offsets[start : stop + 1]
                    ids = to_binary_array(
                        reader.ids(offsets[0], offsets[-1]).view(np.uint8),
                        4 * (offsets - offsets[0]),
                    )
                    yield [
                        reader.doc_ids[start:stop],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        ids,
                    ]

    # The unpartitioned window is safe because there is only one row per file.
    files = task_files.read_manifest(spark, folder).selectExpr(
        "path", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    )
    return map_batches(
        task_files.repartition_by_file(files),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """Random-access reader for the token ids in one file, for use by training data loaders."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer = source.read_at(_FOOTER.size, max(source.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_words, n_escapes, n_blocks, n_documents, escape_bytes, _ = _FOOTER.unpack(
            footer
        )
        self._source = source
        self._escapes_at = 8 * n_words
        self._escape_type = f"<u{escape_bytes}"

        sizes = [n_blocks + 1, n_blocks + 1, n_documents + 1, n_documents]
        tables_offset = self._escapes_at + escape_bytes * n_escapes
        tables = np.split(
            self._section(tables_offset, "<i8", 0, sum(sizes)), np.cumsum(sizes[:-1])
        )
        self._word_offsets, self._escape_offsets, self.doc_offsets, doc_ids = tables
        self.doc_ids = pa.array(
            doc_ids,
            mask=self._section(tables_offset + 8 * sum(sizes), "?", 0, n_documents),
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the blocks that contain them."""
        block_bounds = [start // IDS_PER_BLOCK, -(-stop // IDS_PER_BLOCK)]
        words = self._section(0, "<u8", *self._word_offsets[block_bounds])
        escapes = self._section(
            self._escapes_at, self._escape_type, *self._escape_offsets[block_bounds]
        )
        return simple8b.decode(words, escapes)[start % IDS_PER_BLOCK :][: stop - start]

    def _section(
        self, byte_offset: int, dtype: str, start: int, stop: int
    ) -> np.ndarray:
        item_size = np.dtype(dtype).itemsize
        return np.frombuffer(
            self._source.read_at(
                item_size * (stop - start), byte_offset + item_size * start
            ),
            dtype,
        )


def _write_file(
    sink: pa.NativeFile, chunks: Iterable[Encoded], escape_dtype: str, max_tokens: int
) -> tuple[int, int]:
    """Write chunks until the file reaches `max_tokens`, and return its document and token counts."""
    escapes, word_counts, escape_counts, doc_lengths, doc_ids = [], [], [], [], []

    def write_blocks(ids: np.ndarray) -> None:
        blocks = simple8b.encode(ids, escape_dtype)
        sink.write(blocks.words.tobytes())
        escapes.append(blocks.escapes)
        word_counts.append(np.diff(blocks.word_offsets))
        escape_counts.append(np.diff(blocks.escape_offsets))

    buffer, n_tokens = np.empty(0, "<u4"), 0
    for chunk, ids, offsets in chunks:
        doc_ids += chunk["doc_id"].to_pylist()
        doc_lengths.append(np.diff(offsets))
        buffer = np.append(buffer, ids)
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % IDS_PER_BLOCK]
        )
        write_blocks(full_blocks)
        n_tokens += len(ids)
        if n_tokens >= max_tokens:
            break
    write_blocks(buffer)

    tables = [
        sizes_to_offsets(np.concatenate(sizes))
        for sizes in (word_counts, escape_counts, doc_lengths)
    ]
    sink.write(np.concatenate(escapes).tobytes())
    sink.write(
        np.concatenate([*tables, [doc_id or 0 for doc_id in doc_ids]])
        .astype("<i8")
        .tobytes()
    )
    sink.write(bytes(doc_id is None for doc_id in doc_ids))
    n_words = tables[0][-1]
    n_escapes = tables[1][-1]
    n_blocks = len(tables[0]) - 1
    sink.write(
        _FOOTER.pack(
            n_words,
            n_escapes,
            n_blocks,
            len(doc_ids),
            np.dtype(escape_dtype).itemsize,
            MAGIC,
        )
    )
    return len(doc_ids), n_tokens
