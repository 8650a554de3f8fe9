"""Exact deduplication of long substrings across a corpus, using suffix arrays built column by column.

The construction (`collection_bwt`) takes one pass per column and works best on many short strings. Texts are
therefore split into fragments shorter than twice the minimum match length, such that identical substrings fall in
fragments with the same anchor (`iter_fragments`). Then:

1. Count the anchors and skip fragments with a unique anchor, since they have no match candidates.
2. Keep at most two copies of each distinct fragment, since a third would reveal no new duplicates.
3. Hash-partition the fragments by anchor into collections of bounded size. One task sorts each collection's suffixes.
   A suffix starts a duplicate if its longest common prefix (LCP) with a neighbour reaches the minimum match length.
4. Join the duplicate spans back to every occurrence of their fragments, and remove them from the texts.

A hot anchor, shared by too many distinct fragments, would skew its collection. Its fragments are processed
recursively as standalone texts, using whole windows as anchors to get the finest possible partitioning. Full texts
are never shuffled (`text_files`).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from velolake.llm import collection_bwt
from velolake.llm.batches import (
    CHUNK_BYTES,
    Batches,
    as_bytes,
    to_binary_array,
    map_groups,
    sizes_to_offsets,
    concat_ranges,
    split_by_size,
)
from velolake.llm.corpus import TEXT_EXPR, repartition_small_input
from velolake.llm.fragments import Fragments, iter_fragments
from velolake.llm.task_files import WorkFiles, as_uri
from velolake.llm.text_files import TextFiles
from velolake.operators.frames import stack, summarize
from velolake.operators.joins import lookup
from velolake.sources.scratch import materialize, allocate_scratch_path

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FRAGMENT_BATCHES = 16


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    collection_bytes: int = 4 << 20,
    phases: int = 16,
) -> DataFrame:
    """Remove duplicate substrings and return each row's `doc_id`, original `n_bytes`, removed `spans` and `kept` bytes.

    A byte is removed if it is part of a substring of `min_bytes` UTF-8 bytes that also occurs elsewhere, in the same
    text or another, overlaps included. All occurrences are removed, and matches never cross text boundaries. Spans are
    the maximal removed ranges, as zero-based half-open intervals [`start`, `end`). They may split a character.

    Null texts are treated as empty, and invalid UTF-8 as replacement characters. Texts may be any length; those
    shorter than `min_bytes` are unchanged. Ids do not affect matching and may be null or non-unique, and duplicate rows
    match each other. Extra columns are ignored, regardless of name. Empty input returns no rows.

    `collection_bytes` and `phases` set the size and file count of each suffix array; neither affects
    the result. Fragments are compared by their 128-bit BLAKE2 digests.
    """
    if (
        not 1 <= min_bytes <= collection_bwt.MAX_STRING_BYTES // 2
        or min(collection_bytes, phases) < 1
    ):
        raise ValueError(
            "min_bytes must be between 1 and 32,767, and collection_bytes and phases positive"
        )
    folder = as_uri(docs.sparkSession, allocate_scratch_path(docs.sparkSession))
    search = _DuplicateSearch(
        min_bytes, -(-min_bytes // 4), collection_bytes, phases, folder
    )
    texts = repartition_small_input(
        docs.selectExpr("bigint(doc_id) AS key", f"binary({TEXT_EXPR}) AS text")
    )
    return search.without_repeats(texts).withColumnRenamed("key", "doc_id")


@dataclass(frozen=True)
class _DuplicateSearch:
    """Configuration and steps of a duplicate search. Driver-side methods come first, then executor-side methods."""

    min_bytes: int
    anchor_bytes: int
    collection_bytes: int
    phases: int
    work_folder: str

    def without_repeats(self, texts: DataFrame) -> DataFrame:
        """Remove duplicate substrings from rows of `key` and binary `text`; return `key`, `n_bytes`, `spans`, `kept`."""
        files = TextFiles(texts)
        anchor_counts = files.visit(
            files.listing, self._count_anchors, "anchor long, count long"
        )
        # Counts are pre-aggregated, so even a hot anchor's window partition has at most one row per file.
        anchor_totals = anchor_counts.selectExpr(
            "file", "anchor", "sum(count) OVER (PARTITION BY anchor) AS total"
        )
        schema = "key binary, anchor long, start long, length long, lead long"
        occurrences = materialize(
            files.visit(
                anchor_totals.filter("total > 1").drop("total"), self._locate, schema
            )
        )

        fragment_spans = self._repeats_in_fragments(files, occurrences)
        file_spans = lookup(
            occurrences.selectExpr("key", "file", "start AS place"),
            fragment_spans,
            ["key"],
            "inner",
        )
        file_spans = file_spans.selectExpr(
            "file", "place + start AS start", "place + end AS end"
        )
        schema = f"key {texts.schema['key'].dataType.simpleString()}, n_bytes long, spans {_SPANS_TYPE}, kept binary"
        return files.visit(stack(file_spans, files.listing), _cut, schema).drop("file")

    def _repeats_in_fragments(
        self, files: TextFiles, occurrences: DataFrame
    ) -> DataFrame:
        """Return the `start` and `end` of the duplicate spans in each distinct fragment, identified by digest `key`."""
        first_exprs = (
            f"first({name}) AS {name}" for name in ("file", *Fragments._fields)
        )
        distinct = materialize(
            summarize(
                occurrences, ["key"], "least(count(*), 2) AS copies", *first_exprs
            )
        )
        anchor_sizes = materialize(
            summarize(distinct, ["anchor"], "sum(copies * length) AS bytes")
        )
        is_skewed = f"bytes > {self.collection_bytes // 2} AND {self.anchor_bytes < self.min_bytes}"
        n_skewed, regular_bytes = anchor_sizes.selectExpr(
            f"count_if({is_skewed})", f"sum(if({is_skewed}, 0, bytes))"
        ).first()

        def fetch_texts(wanted: DataFrame) -> DataFrame:
            return files.visit(
                wanted,
                _fetch_fragments,
                "key binary, anchor long, lead long, copies long, text binary",
            )

        if not n_skewed:
            return materialize(self._indexed(fetch_texts(distinct), regular_bytes or 0))
        skewed_anchors = anchor_sizes.filter(is_skewed).select("anchor")
        regular, skewed = (
            fetch_texts(lookup(distinct, skewed_anchors, ["anchor"], how))
            for how in ("left_anti", "left_semi")
        )
        refined_search = replace(self, anchor_bytes=self.min_bytes)
        deduped = refined_search.without_repeats(
            skewed.selectExpr("key", "explode(array_repeat(text, int(copies))) AS text")
        )
        return materialize(
            self._indexed(regular, regular_bytes).union(
                deduped.selectExpr("key", "inline(spans)").distinct()
            )
        )

    def _indexed(self, fragments: DataFrame, total_bytes: int) -> DataFrame:
        parallelism = fragments.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            -(-total_bytes // self.collection_bytes),
            min(parallelism, 1 + (total_bytes >> 16)),
        )
        keyed = fragments.selectExpr(
            f"int(pmod(xxhash64(anchor), {n_partitions})) AS collection",
            "* EXCEPT (file, anchor)",
        )
        collections = keyed.repartitionById(n_partitions, "collection")
        return map_groups(
            collections,
            "collection",
            self._find_repeats,
            "key binary, start long, end long",
        )

    def _fragments(self, rows: pa.RecordBatch) -> Iterator[Fragments]:
        batches = iter_fragments(
            *as_bytes(rows["text"]), self.min_bytes, self.anchor_bytes
        )
        return (
            Fragments(*map(np.concatenate, zip(*group)))
            for group in batched(batches, _FRAGMENT_BATCHES)
        )

    def _count_anchors(self, rows: pa.RecordBatch, _: Batches) -> Iterator[list]:
        if anchors := [fragments.anchor for fragments in self._fragments(rows)]:
            yield pa.chunked_array(anchors).value_counts().flatten()

    def _locate(self, rows: pa.RecordBatch, anchor_batches: Batches) -> Iterator[list]:
        """Yield the digest and location of each fragment whose anchor occurs more than once."""
        shared_anchors = np.sort(
            np.concatenate([batch["anchor"].to_numpy() for batch in anchor_batches])
        )
        data = as_bytes(rows["text"])[0].data
        for fragments in self._fragments(rows):
            is_shared = (
                shared_anchors[
                    shared_anchors.searchsorted(fragments.anchor) % len(shared_anchors)
                ]
                == fragments.anchor
            )
            fragments = Fragments(*(values[is_shared] for values in fragments))
            spans = zip(
                fragments.start.tolist(), (fragments.start + fragments.length).tolist()
            )
            yield [
                [
                    blake2b(data[start:end], digest_size=16).digest()
                    for start, end in spans
                ],
                *fragments,
            ]

    def _find_repeats(self, _: int, batches: Batches) -> Iterator[list]:
        """Find duplicate spans by suffix sorting. Anchors are aligned to one phase, so equal windows share a phase."""
        distinct = pa.concat_batches(list(batches))
        fragments = pa.concat_batches(
            [distinct, distinct.filter(distinct["copies"].to_numpy() > 1)]
        )
        text, bounds = collection_bwt.add_terminators(*as_bytes(fragments["text"]))
        phase_offsets = -fragments["lead"].to_numpy() % self.phases

        is_duplicate_start = np.zeros(len(text), bool)
        with WorkFiles(self.work_folder) as spill_files:
            for suffixes in collection_bwt.sorted_suffixes(
                text, bounds, phase_offsets, self.phases, spill_files
            ):
                matches = np.flatnonzero(suffixes["common"] >= self.min_bytes)
                is_duplicate_start[suffixes["start"][matches]] = is_duplicate_start[
                    suffixes["start"][matches - 1]
                ] = True
        starts, ends = _find_marked_runs(is_duplicate_start[: bounds[len(distinct)]])
        fragment_indices = bounds.searchsorted(starts) - 1
        base_offsets = bounds[fragment_indices] + 1
        yield [
            distinct["key"].take(fragment_indices),
            starts - base_offsets,
            ends - 1 + self.min_bytes - base_offsets,
        ]


def _fetch_fragments(rows: pa.RecordBatch, wanted: Batches) -> Iterator[list]:
    data = as_bytes(rows["text"])[0]
    for batch in wanted:
        for row_start, row_end in split_by_size(
            batch["length"].to_numpy(), CHUNK_BYTES // 8
        ):
            chunk = batch.slice(row_start, row_end - row_start)
            starts = chunk["start"].to_numpy()
            lengths = chunk["length"].to_numpy()
            texts = to_binary_array(
                data[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
            )
            yield [chunk["key"], chunk["anchor"], chunk["lead"], chunk["copies"], texts]


def _cut(rows: pa.RecordBatch, covered: Batches) -> Iterator[list]:
    data, offsets = as_bytes(rows["text"])
    is_removed = np.zeros(len(data), bool)
    for batch in map(pa.RecordBatch.drop_null, covered):
        for start, end in zip(
            batch["start"].to_numpy().tolist(), batch["end"].to_numpy().tolist()
        ):
            is_removed[start:end] = True
    for row_start, row_end in split_by_size(np.diff(offsets), CHUNK_BYTES):
        byte_range = slice(offsets[row_start], offsets[row_end])
        bounds = offsets[row_start : row_end + 1] - offsets[row_start]
        starts, ends = _find_marked_runs(is_removed[byte_range], bounds)
        span_offsets = starts.searchsorted(bounds)
        base_offsets = np.repeat(bounds[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - base_offsets, ends - base_offsets], ["start", "end"]
        )
        deduped = to_binary_array(
            data[byte_range][~is_removed[byte_range]],
            bounds - sizes_to_offsets(ends - starts)[span_offsets],
        )
        yield [
            rows["key"][row_start:row_end],
            np.diff(bounds),
            pa.ListArray.from_arrays(span_offsets, spans),
            deduped,
        ]


def _find_marked_runs(
    mask: np.ndarray, bounds: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of True values in `mask`, splitting runs at `bounds`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
