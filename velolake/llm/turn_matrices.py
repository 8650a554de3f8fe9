"""Build the prefix trie nodes for one shard of conversations from a padded matrix of their turn ids.

After sorting, a node is a run of rows that share a prefix up to its column. A row starts a new run if it differs
from the previous row in that column or an earlier one. Every node metric is a sum or a minimum over its run, so a
single `reduceat` computes it for all nodes at a given depth.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from velolake.llm.batches import to_binary_array, sizes_to_offsets

PARTIAL_NODE_SCHEMA = """node binary, parent binary, depth long, n_words long, conv_id long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_words long, ended array<long>, at_edge boolean"""

# Pad with the minimum value so that a path compares less than its extensions, matching Spark's array ordering.
_PADDING = np.iinfo(np.int64).min
_ID_BYTES = 16


def build_partial_nodes(shard: pa.Table, turns_per_band: int) -> Iterator[list]:
    """Yield the `PARTIAL_NODE_SCHEMA` columns for each depth, with nodes aggregated over this shard only.

    Each input row is one `band` of a conversation. Its `path` holds two integers for the node preceding the band and
    two per turn, and the `*_below` columns carry aggregates from later bands. Only `at_edge` nodes, which contain the
    first or last row, can have members in other shards; their children get a null `parent_conv_id`.
    """
    paths = _to_padded_matrix(shard["path"], _PADDING)
    # Sort descending so that a conversation follows its extensions: it is a leaf if it starts its final node's run.
    sort_idx = np.lexsort(
        [shard["conv_id"].to_numpy(), shard["is_last"].to_numpy(), *~paths.T[::-1]]
    )
    shard, ids = shard.drop_columns("path").take(sort_idx), paths[sort_idx].reshape(
        len(sort_idx), -1, 2
    )
    conv_ids, bands, is_last, children_below, leaves_below, saved_below = (
        shard[name].to_numpy()
        for name in (
            "conv_id",
            "band",
            "is_last",
            "children_below",
            "leaves_below",
            "saved_below",
        )
    )
    n_rows, width = ids.shape[:2]
    lengths = pc.list_value_length(shard["words"]).to_numpy()
    word_counts = _to_padded_matrix(shard["words"], 0)

    changed = np.ones((n_rows, width), bool)
    changed[1:] = (ids[1:] != ids[:-1]).any(axis=2)
    is_run_start = np.logical_or.accumulate(changed, axis=1)[:, 1:]
    keys = np.bitwise_xor.accumulate(ids, axis=1)

    starts_child = np.column_stack(
        [
            is_run_start[:, 1:] & (np.arange(1, width - 1) < lengths[:, None]),
            children_below > 0,
        ]
    )
    leaf_counts = leaves_below + (
        is_last & is_run_start[np.arange(n_rows), lengths - 1]
    )
    # Deduplication saves a node's words for every member except the first.
    savings = (
        saved_below[:, None]
        + np.cumsum((word_counts * ~is_run_start)[:, ::-1], axis=1)[:, ::-1]
    )

    parent_ids = conv_ids
    parent_unknown = np.ones(n_rows, bool)
    for column in range(width - 1):
        run_starts = np.flatnonzero(is_run_start[:, column])
        sizes = np.diff(run_starts, append=n_rows)
        min_conv_ids = np.minimum.reduceat(conv_ids, run_starts)
        at_edge, is_terminal = (run_starts == 0) | (
            run_starts + sizes == n_rows
        ), is_last & (lengths == column + 1)
        n_children, n_leaves, saved_words, n_ended = (
            np.add.reduceat(values, run_starts, dtype=np.int64)
            for values in (
                starts_child[:, column],
                leaf_counts,
                savings[:, column],
                is_terminal,
            )
        )
        node_columns = [
            _encode_keys(keys[run_starts, column + 1]),
            _encode_keys(keys[run_starts, column]),
            bands[run_starts] * turns_per_band + column,
            word_counts[run_starts, column],
            min_conv_ids,
            pa.array(parent_ids[run_starts], mask=parent_unknown[run_starts]),
            sizes,
            n_children,
            n_leaves,
            saved_words,
            pa.ListArray.from_arrays(sizes_to_offsets(n_ended), conv_ids[is_terminal]),
            at_edge,
        ]
        # Filter out runs of padding, which are not nodes.
        yield [
            pa.array(values).filter(lengths[run_starts] > column)
            for values in node_columns
        ]
        parent_ids = np.repeat(min_conv_ids, sizes)
        parent_unknown = np.repeat(at_edge, sizes)


def _to_padded_matrix(lists: pa.ChunkedArray, padding: int) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lengths), lengths.max()), padding, np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _encode_keys(pairs: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(
        pairs.astype(">i8").view(np.uint8).ravel(),
        _ID_BYTES * np.arange(len(pairs) + 1),
    )
