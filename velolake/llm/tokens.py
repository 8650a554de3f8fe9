"""Encode batches of texts as token ids, using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from velolake.llm.batches import (
    Batches,
    as_bytes,
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    chunk_text_batches,
)
from velolake.llm.word_borders import get_word_boundaries

_MAX_REMEMBERED_BYTES = 64 << 20
_BYTES_PER_LOOKUP = 16 << 20
_PIECES_PER_CALL = 256


def broadcast_vocabulary(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a vocabulary file to the workers. Relative paths are resolved against TOKENIZER_DIR."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), file)
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word. Its ids match the tokenizer's without special tokens.

    Texts are split only where the tokenizer's configuration would split them anyway (see `get_word_boundaries`);
    tokenizers configured with other steps receive whole texts. If the tokenizer ignores case and whitespace, those
    variants of a word share one cache entry.
    """

    def __init__(self, vocabulary: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._borders = get_word_boundaries(self._tokenizer.to_str())
        self._forget()

    def encode(
        self, batches: Batches, end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk of rows, its token ids with `end_id` after every `text`, and each text's token offset."""
        for batch in chunk_text_batches(batches, _BYTES_PER_LOOKUP):
            chunks = list(chunk_text_batches([batch]))
            pieces, offsets_by_chunk = zip(
                *(self._cut(chunk["text"]) for chunk in chunks)
            )
            pieces = pa.concat_arrays(pieces).dictionary_encode()
            if self._borders.is_uncased:
                words = _normalize_pieces(pieces.dictionary).dictionary_encode()
                cache_idx = self._entries(words.dictionary)[words.indices.to_numpy()]
            else:
                cache_idx = self._entries(pieces.dictionary)
            starts = self._offsets[cache_idx]
            sizes = self._offsets[cache_idx + 1] - self._offsets[cache_idx]

            indices_by_chunk = np.split(
                pieces.indices.to_numpy(), np.cumsum([x[-1] for x in offsets_by_chunk])
            )
            for chunk, piece_idx, piece_offsets in zip(
                chunks, indices_by_chunk, offsets_by_chunk
            ):
                token_counts = sizes.take(piece_idx)
                offsets = sizes_to_offsets(token_counts)[piece_offsets]
                ids = self._ids.take(
                    concat_ranges(starts.take(piece_idx), token_counts)
                ).astype("<u4")
                yield chunk, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )

    def _cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts at word boundaries, and return the pieces and each text's offset into them."""
        data, offsets = as_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._borders.cuts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _entries(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each distinct piece, tokenizing and caching any misses."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._offsets.nbytes
            > _MAX_REMEMBERED_BYTES
        ):
            self._forget()
        input_idx = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[input_idx[hits]] = hits
        misses = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))

        ids, sizes = self._tokenize(misses)
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._offsets = np.append(
            self._offsets, len(self._ids) + np.cumsum(sizes, dtype=np.int32)
        )
        self._ids = np.append(self._ids, ids)
        return cache_idx

    def _tokenize(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each piece.

        Pieces are batched as the words of one pre-tokenized text to amortize the call overhead.
        """
        ids, sizes = [self._ids[:0]], [self._offsets[:0]]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            words = (
                pieces.slice(start, _PIECES_PER_CALL)
                .view(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._ids.dtype))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int32), minlength=len(words))
            )
        return np.concatenate(ids), np.concatenate(sizes)

    def _forget(self) -> None:
        self._pieces, self._offsets = pa.array([], pa.binary()), np.zeros(1, np.int32)
        self._ids = np.empty(0, np.min_scalar_type(self.largest_id))


def _normalize_pieces(pieces: pa.BinaryArray) -> pa.BinaryArray:
    """Lowercase and left-trim pieces that are a single word of ASCII letters, leaving the rest unchanged."""
    words = pc.ascii_ltrim(pieces.view(pa.string()), " \n")
    return pc.if_else(
        pc.ascii_is_alpha(words), pc.ascii_lower(words).view(pa.binary()), pieces
    )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> Encoder:
    """Return this worker's encoder, whose word cache is reused across tasks."""
    return Encoder(vocabulary)
