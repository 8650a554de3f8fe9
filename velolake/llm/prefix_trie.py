"""Prefix trie over conversations, used to find shared turns and measure potential prefix cache savings.

Each turn's depth, role and text are hashed to a 128-bit id, so text is never shuffled. A node's id is the XOR of
the turn ids on its path. Conversations are range-partitioned into shards by these ids, and each shard builds its
nodes from a padded matrix (`turn_matrices`). Only boundary nodes can span shards; these are merged in Spark.

To bound the matrix width, long conversations are split into *bands* of turns. Each band is a separate row,
prefixed with the id of its parent node.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from velolake.llm.batches import Batches, map_batches
from velolake.llm.corpus import repartition_small_input
from velolake.llm.ranks import with_ranks
from velolake.llm.turn_matrices import PARTIAL_NODE_SCHEMA, build_partial_nodes
from velolake.operators.frames import stack, summarize
from velolake.operators.joins import lookup
from velolake.sources.scratch import materialize

_NODE_COLUMNS = ("node", "parent", "depth", "n_words")
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_words")
_DESCENDANT_COLUMNS = ("children_below", "leaves_below", "saved_below")


class PrefixTrie(NamedTuple):
    """A conversation trie. `endings` maps each `conv_id` to its terminal `node`. `nodes` has one row per `node`:

    parent, depth    the parent node and the prefix length in turns; null and zero for the root
    conv_id          the minimum id with this prefix, whose turn at `depth` is the node's turn
    parent_conv_id   the parent node's `conv_id`
    n_words          the word count of the node's turn, split on spaces, tabs and line breaks
    n_convs          the number of conversations with this prefix
    n_children       the number of direct children
    n_leaves         the number of leaves in the subtree, including the node itself if it is a leaf
    saved_words      the number of words saved in the subtree by storing each node only once
    ends_sha256      the digest of the sorted, comma-separated ids of conversations that end at this node
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    band_turns: int = 64,
    shard_rows: int = 1 << 15,
) -> PrefixTrie:
    """Build a trie from rows with `conv_id`, `turn`, `role` and `text`. `conv_ids` can add conversations with no turns.

    Each conversation is sorted by `turn` (nulls first), then role, then the SHA-256 of the text. Duplicate rows count
    as separate turns. Null roles and texts are treated as empty, texts can be any length, and extra columns are
    ignored. Rows with a null `conv_id` are dropped. With no conversations, the trie is empty and has no root.

    Each matrix has about `shard_rows` rows of at most `band_turns` turns; neither setting affects the result.
    """
    if band_turns < 1 or shard_rows < 1:
        raise ValueError("band_turns and shard_rows must be positive")
    bands = materialize(
        _group_into_bands(_assign_node_ids(turns, conv_ids), band_turns)
    )
    rows = bands.selectExpr(
        "*",
        "array(0L, 0L) AS stem",
        "true AS is_last",
        *(f"0L AS {name}" for name in _DESCENDANT_COLUMNS),
    )
    if not bands.filter("band > 0").isEmpty():
        rows = _link_bands(bands, band_turns, shard_rows)
    shard_nodes = _build_shard_nodes(rows, band_turns, shard_rows)

    boundary_nodes = shard_nodes.filter("at_edge")
    merged_nodes = materialize(
        _merge_boundary_nodes(boundary_nodes).join(
            _ending_digests(boundary_nodes), "node"
        )
    )
    local_nodes = shard_nodes.filter("NOT at_edge").selectExpr(
        "*", "sha2(array_join(ended, ','), 256) AS ends_sha256"
    )
    band_ends = local_nodes.filter(
        f"depth % {band_turns} = {band_turns - 1} AND n_children > 0"
    )
    parents = stack(merged_nodes, band_ends).selectExpr(
        "node AS parent", "conv_id AS least_of_parent"
    )
    nodes = lookup(
        stack(local_nodes, merged_nodes).drop("ended"), parents, ["parent"]
    ).selectExpr(
        "node",
        "if(depth > 0, parent, NULL) AS parent",
        "depth",
        "conv_id",
        "coalesce(parent_conv_id, least_of_parent) AS parent_conv_id",
        "n_words",
        *_SUM_COLUMNS,
        "ends_sha256",
    )
    return PrefixTrie(
        nodes, shard_nodes.selectExpr("explode(ended) AS conv_id", "node")
    )


def _assign_node_ids(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Compute each turn's `depth`, `n_words` and the two halves of its id, adding a root row per conversation."""
    digests = repartition_small_input(turns.filter("conv_id IS NOT NULL")).selectExpr(
        "bigint(conv_id)",
        "turn",
        "coalesce(role, '') AS role",
        "unhex(sha2(coalesce(text, ''), 256)) AS digest",
        r"bigint(regexp_count(coalesce(text, ''), r'[^\x20\x09-\x0D]+')) AS n_words",
    )
    digests = materialize(digests)
    conv_id_dfs = (
        df.selectExpr("bigint(conv_id)") for df in (digests, conv_ids) if df is not None
    )
    with_roots = stack(
        digests, stack(*conv_id_dfs).filter("conv_id IS NOT NULL").distinct()
    )
    ranked = with_ranks(
        with_roots, "conv_id", ["digest IS NOT NULL", "turn", "role", "digest"]
    )
    turn_id = "sha2(concat_ws(' ', rank, hex(digest), role), 256) AS id"
    return ranked.selectExpr(
        "conv_id", "rank AS depth", "coalesce(n_words, 0) AS n_words", turn_id
    ).selectExpr(
        "* EXCEPT (id)",
        "xxhash64(left(id, 32)) AS high",
        "xxhash64(right(id, 32)) AS low",
    )


def _group_into_bands(hashed_turns: DataFrame, band_turns: int) -> DataFrame:
    bands = summarize(
        hashed_turns,
        ["conv_id", f"depth div {band_turns} AS band"],
        "sort_array(collect_list(struct(depth, array(high, low) AS id, n_words))) AS turns",
        "bit_xor(high) AS high",
        "bit_xor(low) AS low",
    )
    return bands.selectExpr(
        "* EXCEPT (turns)", "flatten(turns.id) AS ids", "turns.n_words AS words"
    )


def _link_bands(bands: DataFrame, band_turns: int, shard_rows: int) -> DataFrame:
    """Add each band's parent node id (`stem`) and the descendant totals attributed to it from later bands.

    Later bands are aggregated first. Each subtree's totals are attributed to its minimum `conv_id`. That conversation
    passes through every ancestor and so contributes the totals to their sums, making two passes enough for any depth.
    """
    join_keys = ["conv_id", "band"]
    window_spec = "PARTITION BY conv_id ORDER BY band"
    parent_id = ", ".join(
        f"bit_xor({id_half}) OVER ({window_spec}) ^ {id_half}"
        for id_half in ("high", "low")
    )
    links = bands.filter(f"band > 0 OR size(words) = {band_turns}").selectExpr(
        *join_keys,
        f"array({parent_id}) AS stem",
        f"lead(band) OVER ({window_spec}) IS NULL AS is_last",
    )
    links = materialize(links)

    later_bands = (
        bands.filter("band > 0")
        .join(links, join_keys)
        .selectExpr("*", *(f"0L AS {name}" for name in _DESCENDANT_COLUMNS))
    )
    nodes = _build_shard_nodes(later_bands, band_turns, shard_rows)
    band_roots = stack(
        nodes.filter("NOT at_edge"), _merge_boundary_nodes(nodes.filter("at_edge"))
    ).filter(f"depth % {band_turns} = 0")
    band_roots = band_roots.selectExpr(
        "conv_id", f"depth div {band_turns} - 1 AS band", "n_leaves", "saved_words"
    )
    totals = links.join(band_roots, join_keys, "left").selectExpr(
        *links.columns,
        "bigint(n_leaves IS NOT NULL) AS children_below",
        f"sum(n_leaves) OVER ({window_spec} DESC) AS leaves_below",
        f"sum(saved_words) OVER ({window_spec} DESC) AS saved_below",
    )
    linked_bands = lookup(bands, totals, join_keys).fillna(
        {"is_last": True, **dict.fromkeys(_DESCENDANT_COLUMNS, 0)}
    )
    return linked_bands.withColumn("stem", expr("coalesce(stem, array(0L, 0L))"))


def _build_shard_nodes(bands: DataFrame, band_turns: int, shard_rows: int) -> DataFrame:
    """Build the trie nodes of each `shard`. Duplicate conversations are distributed across shards by `conv_id`."""

    def process_shard(batches: Batches) -> Iterator[list]:
        if shard_batches := [batch for batch in batches if len(batch)]:
            yield from build_partial_nodes(
                pa.Table.from_batches(shard_batches), band_turns
            )

    paths = bands.selectExpr(
        "conv_id",
        "band",
        "concat(stem, ids) AS path",
        "words",
        "is_last",
        *_DESCENDANT_COLUMNS,
    )
    n_shards = max(
        -(-bands.count() // shard_rows),
        bands.sparkSession.sparkContext.defaultParallelism,
    )
    shards = paths.repartitionByRange(n_shards, desc("path"), "is_last", "conv_id")
    return materialize(
        map_batches(shards, process_shard, PARTIAL_NODE_SCHEMA).selectExpr(
            "*", "spark_partition_id() AS shard"
        )
    )


def _merge_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Merge the partial nodes at shard boundaries. Each shard has at most two per matrix column.

    A shard assumes that every node in its first row is new. If an earlier shard already contains the node, the
    counts are corrected: that row's words count as saved, and it does not add a new child or leaf.
    """
    flagged = boundary_nodes.selectExpr(
        "* EXCEPT (ended)",
        "size(ended) = n_convs AS all_end_here",
        "shard > min(shard) OVER (PARTITION BY node) AS is_resumed",
    )
    suffix_window = "OVER (PARTITION BY shard, is_resumed ORDER BY depth DESC)"
    corrected = flagged.selectExpr(
        *_NODE_COLUMNS,
        "conv_id",
        "n_convs",
        f"n_children - int(is_resumed AND count(*) {suffix_window} > 1) AS n_children",
        f"n_leaves - int(is_resumed AND bool_or(all_end_here) {suffix_window}) AS n_leaves",
        f"saved_words + if(is_resumed, sum(n_words) {suffix_window}, 0) AS saved_words",
    )
    return summarize(
        corrected,
        _NODE_COLUMNS,
        "min(conv_id) AS conv_id",
        *(f"sum({name}) AS {name}" for name in _SUM_COLUMNS),
    )


def _ending_digests(boundary_nodes: DataFrame) -> DataFrame:
    """Hash the conversation ids ending at each node in shard order, since partial SHA-256 digests cannot be merged."""

    def compute_digests(batches: Batches) -> Iterator[list]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_rows in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256()
            for i, ids in enumerate(ids for _, ids in node_rows if ids):
                digest.update(b"," + ids if i else ids)
            yield [[node], [digest.hexdigest()]]

    id_lists = boundary_nodes.selectExpr(
        "node", "shard", "binary(array_join(ended, ',')) AS ids"
    )
    sorted_id_lists = id_lists.repartition("node").sortWithinPartitions("node", "shard")
    return map_batches(
        sorted_id_lists, compute_digests, "node binary, ends_sha256 string"
    )
