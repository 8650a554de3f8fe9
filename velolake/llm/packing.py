"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006) counts the partially filled windows at
each fill level and places each item so as to minimise the sum of the squared counts. This keeps windows open
at many fill levels, so later items are likely to fit exactly.

Each task packs its own documents in a streaming pass. Tokens are never shuffled and no sequence spans two
tasks, so a failed task can be retried independently.
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from velolake.llm.batches import Batches, map_batches
from velolake.llm.corpus import TEXT_EXPR, repartition_small_input
from velolake.llm.tokens import encoder_for, broadcast_vocabulary
from velolake.operators.frames import summarize

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_SEQUENCES_PER_TASK = 1 << 32


class Piece(NamedTuple):
    """A contiguous slice of a document's token `ids`, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


type Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer with no limit on open windows. `counts` holds the number open at each fill level."""

    def __init__(self, capacity: int, min_cut: int) -> None:
        self._capacity, self._min_cut = capacity, min_cut
        self.counts = np.zeros(capacity, np.int64)
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def add(self, document: Piece) -> Iterator[Window]:
        """Add a document and yield any completed windows. Long documents are first split into full windows."""
        while len(document.ids) >= self._capacity:
            full_piece, document = document.cut(self._capacity)
            yield [full_piece]
        if not len(document.ids):
            return
        level = self.best_level(len(document.ids))
        window = self._take(level) if level else []
        # Copy the slice, since a view would keep the entire batch's token ids in memory.
        window.append(document._replace(ids=document.ids.copy()))
        level += len(document.ids)
        if level == self._capacity:
            yield window
            return
        self._windows[level].append(window)
        self.counts[level] += 1

    def best_level(self, size: int) -> int:
        """Return the fill level (0 for a new window) that minimises the sum of squares; ties go to the fullest."""
        eligible_counts = self.counts[1 : self._capacity - size + 1]
        cost_delta = np.append(
            0, np.where(eligible_counts > 0, 1 - 2 * eligible_counts, np.inf)
        )
        cost_delta[:-1] += 1 + 2 * self.counts[size:]
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def close(self) -> Iterator[Window]:
        """Flush all open windows, splitting the emptiest to fill gaps of at least `min_cut` tokens in the others."""
        levels = np.repeat(np.arange(self._capacity), self.counts).tolist()
        pending = deque((level, self._take(level)) for level in levels)
        leftover: Window = []
        while pending:
            level, window = pending.pop()
            while self._capacity - level >= self._min_cut and (leftover or pending):
                leftover = leftover or pending.popleft()[1]
                head, tail = leftover.pop().cut(self._capacity - level)
                window.append(head)
                level += len(head.ids)
                if len(tail.ids):
                    leftover.append(tail)
            yield window
        if leftover:
            yield leftover

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        return self._windows[level].pop()


def pack(
    docs: DataFrame,
    vocabulary_file: str,
    end_id: int,
    capacity: int = 1024,
    min_cut: int = 16,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    Each document has `doc_tokens` tokens, including a trailing `end_id`. A piece holds `length` of them,
    beginning at `start`, and every token belongs to exactly one piece. The piece's `ids` (little-endian uint32)
    are placed at `offset` in sequence `sequence_id`.

    Every document is placed by the sum-of-squares algorithm. A task buffers the tokens of its open windows, at
    worst its entire input split. At the end of the task, the emptiest windows are split to fill gaps of at least
    `min_cut` tokens in the others; set `min_cut` to `capacity` to disable this step.

    Null or empty text encodes to just `end_id`. All rows are packed, including those with null or duplicate ids.
    Long texts span multiple sequences. Empty input produces empty output. Sequence ids are unique but not consecutive.
    """
    if min(capacity, min_cut) < 1:
        raise ValueError("capacity and min_cut must be positive")
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)

    def pack_windows(batches: Batches) -> Iterator[list[Window]]:
        packer = SumOfSquaresPacker(capacity, min_cut)
        for chunk, ids, offsets in encoder_for(vocabulary.value).encode(
            batches, end_id
        ):
            documents = zip(chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))
            yield [
                window
                for doc_id, tokens in documents
                for window in packer.add(Piece(doc_id, len(tokens), 0, tokens))
            ]
        yield list(packer.close())

    def pack_partition(batches: Batches) -> Iterator[list]:
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for windows in filter(None, pack_windows(batches)):
            rows = [
                row
                for seq_id, window in enumerate(windows, next_id)
                for row in _piece_rows(window, seq_id)
            ]
            next_id += len(windows)
            yield list(zip(*rows))

    # Sort within partitions so that a retried task produces the same sequences.
    texts = repartition_small_input(
        docs.selectExpr("bigint(doc_id)", f"{TEXT_EXPR} AS text")
    ).sortWithinPartitions("doc_id", "text")
    return map_batches(texts, pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Concatenate each sequence's pieces into `ids`, with `offsets` marking the attention boundaries.

    Sequences are padded to `capacity` unless their unpadded length, `n_tokens`, is a power of two.
    """
    sequences = summarize(
        pieces,
        ["sequence_id"],
        "sum(length) AS n_tokens",
        "sort_array(collect_list(offset)) AS offsets",
        "listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids",
    )
    pad_length = f"int(if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "offsets", f"concat(ids, {padding}) AS ids"
    )


def _piece_rows(window: Window, sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, doc_tokens, start, ids in window:
        yield doc_id, start, len(ids), ids.tobytes(), doc_tokens, sequence_id, offset
        offset += len(ids)
