"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor points algorithm.

Anchors are the codewords of a covering code (Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, "Fuzzy joins
using MapReduce", 2012). Each fingerprint belongs to the bucket of its home anchor, the one within the covering
radius, and is replicated to every anchor within that radius plus the threshold. All of its near duplicates are
therefore replicated to its home anchor, so each anchor only compares its bucket members with its replicas.

The codes are Hamming codes (covering radius 1), applied to fingerprints XOR-folded to the code length. At a
threshold of two bits, the length-31 code has a replication factor of 156 and 67 million anchors. The length-63 code
has a replication factor of 652, but at most 128 members per bucket. It is used only for fingerprints near anchors
that are hot keys under the shorter code.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from velolake.llm.batches import Batches, map_batches, concat_ranges, split_by_size
from velolake.operators.joins import lookup
from velolake.sources.scratch import materialize

_ROWS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class HammingCode:
    """A perfect code with `checks` parity bits. A word's syndrome is the XOR of its set bits' 1-based positions."""

    checks: int
    radius = 1

    @property
    def length(self) -> int:
        return 2**self.checks - 1

    def homes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's home anchor, the unique anchor within the covering radius."""
        return self.anchors(fingerprints, 0)[1]

    def anchors(
        self, fingerprints: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprint indices and their anchors within the radius plus `threshold`."""
        words = self._fold(fingerprints)
        flip_masks, offsets = self._flips(self.radius + threshold)
        syndromes = self._syndromes(words)
        sizes = np.diff(offsets)[syndromes]
        indices = np.repeat(np.arange(len(words)), sizes)
        return (
            indices,
            words[indices] ^ flip_masks[concat_ranges(offsets[syndromes], sizes)],
        )

    def copies(self, threshold: int) -> int:
        """Return the maximum number of anchors that a fingerprint is replicated to."""
        return int(np.diff(self._flips(self.radius + threshold)[1]).max())

    def _fold(self, fingerprints: np.ndarray) -> np.ndarray:
        """XOR-fold fingerprints to the code length. Folding never increases the Hamming distance."""
        parts = (
            fingerprints.view(np.uint64) >> shift for shift in range(0, 64, self.length)
        )
        return (np.bitwise_xor.reduce(list(parts)) & (1 << self.length) - 1).view(
            np.int64
        )

    def _syndromes(self, words: np.ndarray) -> np.ndarray:
        masks = (
            sum(1 << bit for bit in range(self.length) if bit + 1 >> check & 1)
            for check in range(self.checks)
        )
        return sum(
            (np.bitwise_count(words & mask) & 1) << check
            for check, mask in enumerate(masks)
        )

    @cache
    def _flips(self, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all masks with up to `max_bits` set bits, grouped by syndrome, and the group offsets.

        XORing a word with a mask that has the same syndrome gives a codeword.
        """
        bits = [1 << bit for bit in range(self.length)]
        masks = np.fromiter(
            (
                sum(subset)
                for size in range(max_bits + 1)
                for subset in combinations(bits, size)
            ),
            np.int64,
        )
        masks = masks[np.argsort(self._syndromes(masks), kind="stable")]
        return masks, np.searchsorted(
            self._syndromes(masks), np.arange(self.length + 2)
        )


SHORT_CODE = HammingCode(5)
LONG_CODE = HammingCode(6)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, max_bucket_size: int = 2048
) -> DataFrame:
    """Return (`src`, `dst`) edges between distinct fingerprints that form near-duplicate clusters.

    The connected components match those of all pairs within `max_distance`, but a dense cluster yields a tree
    rather than every pair. A bucket has at most `max_bucket_size` members (128 under the long code) and receives
    replicas from a fixed number of such buckets, so every group is bounded in size.
    """

    def assign_home_anchors(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield [
                SHORT_CODE.homes(batch["fingerprint"].to_numpy()),
                batch["fingerprint"],
            ]

    bucketed_df = map_batches(
        fingerprints_df, assign_home_anchors, "anchor long, fingerprint long"
    )
    hot_keys_df = materialize(
        bucketed_df.groupBy("anchor")
        .count()
        .filter(f"count > {max_bucket_size}")
        .select("anchor")
    )
    if hot_keys_df.isEmpty():
        return _compare_within_anchors(
            _replicate_to_anchors(fingerprints_df, SHORT_CODE, max_distance),
            max_distance,
        )

    non_skewed_df = lookup(bucketed_df, hot_keys_df, ["anchor"], "left_anti")
    skewed_df = lookup(
        _replicate_to_anchors(fingerprints_df, SHORT_CODE, max_distance),
        hot_keys_df,
        ["anchor"],
        "left_semi",
    )
    skewed_df = skewed_df.select("fingerprint").distinct()
    return _compare_within_anchors(
        _replicate_to_anchors(non_skewed_df, SHORT_CODE, max_distance), max_distance
    ).union(
        _compare_within_anchors(
            _replicate_to_anchors(skewed_df, LONG_CODE, max_distance), max_distance
        )
    )


def _replicate_to_anchors(
    fingerprints_df: DataFrame, code: HammingCode, threshold: int
) -> DataFrame:
    def replicate(batches: Batches) -> Iterator[list]:
        chunk_size = max(_ROWS_PER_BATCH // code.copies(threshold), 1)
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                chunk = batch["fingerprint"].to_numpy()[offset : offset + chunk_size]
                indices, anchors = code.anchors(chunk, threshold)
                yield [anchors, anchors != code.homes(chunk)[indices], chunk[indices]]

    # Repartition explicitly: Spark sizes tasks by their input, which here is much smaller than their output.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = fingerprints_df.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    return map_batches(
        repartitioned_df, replicate, "anchor long, visiting boolean, fingerprint long"
    )


def _compare_within_anchors(replicas_df: DataFrame, max_distance: int) -> DataFrame:
    """Compare each anchor's replicas with its bucket members in a single pass. Members sort first."""

    def compare(batches: Batches) -> Iterator[list]:
        home_anchors = members = np.empty(0, np.int64)
        for batch in batches:
            sort_keys = batch["seat"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            anchors = sort_keys >> 1
            carryover_mask = home_anchors == sort_keys[0] >> 1
            home_anchors = np.append(
                home_anchors[carryover_mask], anchors[sort_keys & 1 == 0]
            )
            members = np.append(
                members[carryover_mask], fingerprints[sort_keys & 1 == 0]
            )
            offsets = home_anchors.searchsorted(anchors)
            sizes = home_anchors.searchsorted(anchors, side="right") - offsets
            matched_pairs = []
            for start, end in split_by_size(sizes, _ROWS_PER_BATCH):
                left = np.repeat(fingerprints[start:end], sizes[start:end])
                right = members[concat_ranges(offsets[start:end], sizes[start:end])]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                ) & (left < right)
                matched_pairs.append([left[is_match], right[is_match]])
            yield _star_edges(np.hstack(matched_pairs))

    # Pack the anchor and the `visiting` flag into one integer sort key so Spark can use radix sort.
    keyed_df = replicas_df.selectExpr(
        "shiftleft(anchor, 1) | int(visiting) AS seat", "fingerprint"
    )
    sorted_df = keyed_df.repartition(shiftright("seat", 1)).sortWithinPartitions("seat")
    return map_batches(sorted_df, compare, "src long, dst long")


def _star_edges(pairs: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_root_mask = roots != np.arange(len(nodes))
    return [nodes[non_root_mask], nodes[roots[non_root_mask]]]
