"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, values
from velolake.llm import prefix_trie

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_words",
    "ends_sha256",
)


def reference_trie(conversations):
    """Compute the expected `NODE_COLUMNS` of every node from each conversation's list of (role, text) turns."""
    conv_ids_by_node = defaultdict(list)
    children_by_node = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, conv_ids_by_node):
        children_by_node[node[:-1]].add(node)
    leaf_counts, saved_words, nodes = {}, {}, []
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, children = conv_ids_by_node[node], children_by_node[node]
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in children) or 1
        saved_words[node] = (len(conv_ids) - 1) * n_words + sum(
            saved_words[child] for child in children
        )
        ending_ids = ",".join(
            str(member_id)
            for member_id in conv_ids
            if len(conversations[member_id]) == len(node)
        )
        parent_conv_id = conv_ids_by_node[node[:-1]][0] if node else None
        ends_sha256 = hashlib.sha256(ending_ids.encode()).hexdigest()
        nodes.append(
            (
                conv_ids[0],
                len(node),
                parent_conv_id,
                len(conv_ids),
                len(children),
                leaf_counts[node],
                saved_words[node],
                ends_sha256,
            )
        )
    return sorted(nodes, key=lambda node: node[:2])


def build_test_trie(spark, conversations, **options):
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids_df = create_df(
        spark, "conv_id long", [(conv_id,) for conv_id in conversations]
    )
    return prefix_trie.build_trie(
        create_df(spark, TURNS_SCHEMA, random.Random(0).sample(rows, len(rows))),
        conv_ids_df,
        **options,
    )


def make_branching_conversations(seed, count, max_prefix_turns):
    """Generate conversations that copy, truncate and extend each other. A third are duplicates of one conversation."""
    rng = random.Random(seed)
    turn_pool = [
        ("user", "hi there"),
        ("assistant", "hi there"),
        ("user", "a\tb c\n"),
        ("", ""),
    ]
    conversations = [rng.choices(turn_pool, k=max_prefix_turns)]
    for _ in range(count):
        prefix = rng.choice(conversations)[: rng.randint(0, max_prefix_turns)]
        conversations.append(prefix + rng.choices(turn_pool, k=rng.randint(0, 3)))
    conversations += [conversations[0][:5]] * (count // 2)
    return dict(zip(rng.sample(range(-50, 5000), len(conversations)), conversations))


@pytest.mark.parametrize(
    "band_turns, shard_rows", [(64, 1 << 15), (64, 9), (3, 40), (1, 100)]
)
def test_nodes_match_reference_across_band_and_shard_sizes(
    spark, band_turns, shard_rows
):
    conversations = make_branching_conversations(band_turns, 150, 11)
    trie = build_test_trie(
        spark, conversations, band_turns=band_turns, shard_rows=shard_rows
    )
    assert values(trie.nodes, *NODE_COLUMNS) == reference_trie(conversations)
    end_depths = values(
        trie.endings.join(trie.nodes.select("node", "depth"), "node"),
        "conv_id",
        "depth",
    )
    assert end_depths == sorted(
        (conv_id, len(turns)) for conv_id, turns in conversations.items()
    )


def test_handles_conversations_with_long_shared_prefixes(spark):
    long_conversation = [("user", f"turn {n}") for n in range(1000)]
    conversations = {
        5: long_conversation,
        3: long_conversation[:640],
        4: [*long_conversation[:639], ("user", "other")],
        9: long_conversation[:63],
        1: long_conversation[:2],
    }
    nodes_df = build_test_trie(spark, conversations).nodes
    assert values(nodes_df, *NODE_COLUMNS) == reference_trie(conversations)
    assert values(
        nodes_df.join(nodes_df.selectExpr("node AS parent"), "parent", "left_anti"),
        "depth",
    ) == [0]


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, -1, "", ""),
        (2, 3, "user", long_text),
        (2, 3, "user", long_text),
    ]
    rows += [
        (3, 1, "b", "x y"),
        (3, 1, "a", "z"),
        (4, 1, "a", "z"),
        (4, 2, "b", "x y"),
        (None, 0, "a", "z"),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rows)
    ).withColumns(dict.fromkeys(("rank", "depth", "digest"), lit(1)))
    blank_turn = ("", "")
    tied_turns = [("a", "z"), ("b", "x y")]
    expected = {
        1: [blank_turn, ("user", long_text)],
        2: [blank_turn, ("user", long_text), ("user", long_text)],
        3: tied_turns,
        4: tied_turns,
    }
    assert values(
        prefix_trie.build_trie(turns_df).nodes, *NODE_COLUMNS
    ) == reference_trie(expected)


def test_handles_empty_input_and_empty_conversations(spark):
    assert build_test_trie(spark, {}).nodes.isEmpty()
    assert values(
        build_test_trie(spark, {2: [], 10: []}).nodes, *NODE_COLUMNS
    ) == reference_trie({2: [], 10: []})
