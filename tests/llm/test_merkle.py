import hashlib
import random
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import lit, lower

from tests.llm.corpora import edge_case_rows, explain_plan, with_conflicting_columns
from tests.support import create_df, values
from velolake.llm import merkle
from velolake.llm.ranks import with_ranks
from velolake.session import session_options

MERKLE_DOCS_SCHEMA = (
    "doc_id long, source string, lang string, n_chars long, text string"
)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def nulls_first(value):
    return (value is not None, value.encode() if isinstance(value, str) else value or 0)


def reference_tree(nodes, fan_out):
    """Return the Merkle root and, for each leaf, the sibling hashes on its path to the root."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // leaves_per_node, fan_out)
            proof += groups[group_idx][:offset] + groups[group_idx][offset + 1 :]
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def reference_manifest(rows, fan_out=16):
    """Return the expected id, leaf hash, subroot, root and sibling hashes for each row."""

    def hash_leaf(row):
        return digest(
            *(
                "-" if value is None else f"{len(str(value).encode())}:{value}"
                for value in row
            )
        )

    sorted_rows = sorted(
        rows, key=lambda row: (nulls_first(row[1]), nulls_first(row[0]), hash_leaf(row))
    )
    source_groups = [
        list(source_rows) for _, source_rows in groupby(sorted_rows, lambda row: row[1])
    ]
    subtrees = [
        reference_tree(list(map(hash_leaf, source_rows)), fan_out)
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (row[0], hash_leaf(row), subroot, root, "".join(leaf_proof + subroot_proof))
        for source_rows, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(source_rows, leaf_proofs)
    ]


def assert_matches_reference(manifest_df, rows, fan_out=16):
    verified_df = merkle.verified(manifest_df).withColumn("siblings", merkle.siblings())
    actual = values(
        verified_df, "doc_id", "leaf", "subroot", "root", "siblings", "verified"
    )
    assert sorted(actual, key=repr) == sorted(
        ((*row, True) for row in reference_manifest(rows, fan_out)), key=repr
    )


def make_source_rows(sizes):
    ids = random.Random(1).sample(range(-1000, 100_000), sum(sizes))
    return [
        (ids.pop(), f"s{source_idx}", "en", 1, "Text")
        for source_idx, size in enumerate(sizes)
        for _ in range(size)
    ]


def test_multi_tier_manifest_with_source_sizes_near_powers_of_fan_out(spark):
    rows = make_source_rows([1, 2, 3, 4, 8, 9, 10, 27, 28, 81, 82, 100])
    assert_matches_reference(
        merkle.build_manifest(
            create_df(spark, MERKLE_DOCS_SCHEMA, rows), fan_out=3, block_digits=2
        ),
        rows,
        fan_out=3,
    )


def test_builds_proofs_for_multi_block_source_without_join(spark):
    rows = make_source_rows([4097, 1, 16, 17])
    manifest_df = merkle.build_manifest(create_df(spark, MERKLE_DOCS_SCHEMA, rows))
    assert "Join" not in explain_plan(manifest_df) and "Python" not in explain_plan(
        manifest_df
    )
    assert_matches_reference(manifest_df, rows)


def test_handles_edge_case_rows_and_sorts_sources_in_byte_order(spark):
    rows = [
        (doc_id, source, lang, text and len(text) or None, text)
        for doc_id, text, lang, source in edge_case_rows()
    ]
    rows += [(20, source, "", 0, "-") for source in ("", "Z", "é", chr(0xFFFF), "😀")]
    docs_df = with_conflicting_columns(
        create_df(spark, MERKLE_DOCS_SCHEMA, rows)
    ).withColumns(dict.fromkeys(("tree", "hash", "rank"), lit(0)))
    assert_matches_reference(merkle.build_manifest(docs_df), rows)


def test_single_leaf_is_root_and_empty_input_yields_empty_manifest(spark):
    manifest_df = merkle.build_manifest(
        create_df(spark, MERKLE_DOCS_SCHEMA, [(7, "a", None, 1, "é")])
    )
    assert values(manifest_df, "leaf", "subroot", "root", "size(proof)") == [
        (*[digest("1:71:a-1:12:é")] * 3, 0)
    ]
    assert merkle.build_manifest(create_df(spark, MERKLE_DOCS_SCHEMA, [])).isEmpty()


def test_only_changed_rows_fail_verification(spark):
    docs_df = create_df(
        spark,
        MERKLE_DOCS_SCHEMA,
        [(n, "ab"[n % 2], "en", 1, "xX"[n < 2]) for n in range(5)],
    )
    lowercased_hash = merkle.leaf_hash([*merkle.LEAF_FIELDS[:-1], lower("text")])
    verified_df = merkle.verified(
        merkle.build_manifest(docs_df, carry={"copied": lowercased_hash}), "copied"
    )
    assert values(verified_df.filter("NOT verified"), "doc_id") == [0, 1]


def test_rejects_fan_out_of_one(spark):
    with pytest.raises(ValueError):
        merkle.build_manifest(create_df(spark, MERKLE_DOCS_SCHEMA, []), fan_out=1)


def test_ranks_are_correct_when_large_groups_span_multiple_tasks(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, None, "hot", "hot", f"g{n % 50}"]), rng.choice([None, 5, n]))
        for n in range(3000)
    ]
    sorted_rows = sorted(rows, key=lambda row: tuple(map(nulls_first, row)))
    expected = [
        (*row, rank)
        for _, group in groupby(sorted_rows, lambda row: row[0])
        for rank, row in enumerate(group)
    ]
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_ranks(
            create_df(spark, "kind string, size long", rows),
            "kind",
            ["size"],
            task_rows=100,
        )
    assert values(ranked_df) == expected
