"""A Merkle manifest of a corpus: one root hash, and for every row a proof that it belongs. Built-in functions only.

Each source has a tree over its rows, and a last tree joins the sources' subroots. A leaf's rank, written in base
`fan_out`, spells its way down the tree. So a level is built by grouping one digit column away, and each new node
nests its children as structs. A few digits make a *block*, which is one row of bounded size; the blocks' hashes
are the leaves of the next *tier*.

Proofs need no join. A block meets the proof of its own hash in a grouping, and is then taken apart again level by
level, each child getting its siblings on the way.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)

from velolake.llm.corpus import repartition_small_input
from velolake.llm.ranks import with_ranks
from velolake.operators.frames import stack, summarize
from velolake.sources.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HASH_CHARS = 64
_EMPTY_PROOF = "cast(array() AS array<struct<before: string, after: string>>)"


def leaf_hash(fields: Sequence[str | Column] = LEAF_FIELDS) -> Column:
    """SHA-256 of the fields end to end: `-` for a null, else the UTF-8 byte count of its text, `:` and that text."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    framed = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*framed), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str | Column] = LEAF_FIELDS,
    carry: Mapping[str, Column] | None = None,
    fan_out: int = 16,
    block_digits: int = 3,
) -> DataFrame:
    """For every row its `doc_id`, `source` and `leaf`, the columns in `carry`, `subroot`, `root` and `proof`.

    A source's leaves ascend by `doc_id`. While several nodes remain, each run of `fan_out`, and the rest however
    short, becomes the hash of its hexadecimal digests. Subroots, in the byte order of their sources, give the root
    likewise. A proof lists for each hashed run, from the leaf up, the siblings `before` and `after` the row's node.

    Null ids and sources come first. Rows with one id go by their leaves, and a repeated row is a leaf each time.
    Texts of any length are hashed where they lie and never shuffled; an empty one differs from a null one.
    Further columns play no part, whatever their names. No rows give no rows.
    """
    if fan_out < 2 or block_digits < 1:
        raise ValueError("fan_out must be at least 2, and block_digits at least 1")
    rollup = _MerkleRollup(fan_out, block_digits)
    item = struct(
        "doc_id",
        "source",
        *(column.alias(name) for name, column in (carry or {}).items()),
    )
    leaves = repartition_small_input(docs).select(
        col("source").cast("string").alias("tree"),
        leaf_hash(fields).alias("hash"),
        item.alias("item"),
    )
    within_sources = rollup.tiers(
        with_ranks(materialize(leaves), "tree", ["item.doc_id", "hash"])
    )
    subroots = _blocks_to_leaves(within_sources[-1]).selectExpr(
        "'' AS tree", "hash", "item"
    )
    across_sources = rollup.tiers(with_ranks(subroots, "tree", ["item.tree"]))

    top = across_sources[-1].selectExpr(
        "tree", "rank", "node.hash AS root", f"{_EMPTY_PROOF} AS proof"
    )
    sources = rollup.proofs(across_sources, top).withColumnRenamed("hash", "subroot")
    rows = rollup.proofs(within_sources, sources).withColumnRenamed("hash", "leaf")
    return rows.select(
        "doc_id", "source", "leaf", *carry or (), "subroot", "root", "proof"
    )


def verified(rows: DataFrame, leaf: str | Column = "leaf") -> DataFrame:
    """Add the `folded_root` that `leaf` gives with each row's `proof`, and whether it is `verified` by `root`."""
    folded = aggregate(
        "proof",
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )
    return rows.withColumn("folded_root", folded).withColumn(
        "verified", expr("folded_root <=> root")
    )


def siblings(proof: str | Column = "proof") -> Column:
    """All siblings of a proof end to end: level by level, and left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["before"], step["after"])), ""
    )


@dataclass(frozen=True)
class _MerkleRollup:
    """Leaves have a `tree`, `rank`, `hash` and any `item`. Blocks have a `tree`, `rank` and their top `node`."""

    fan_out: int
    digits: int

    def tiers(self, leaves: DataFrame) -> list[DataFrame]:
        """The stored blocks of each tier, up to that in which every tree is one block."""
        tiers = [materialize(self._nested(leaves))]
        while not tiers[-1].filter("rank > 0").isEmpty():
            tiers.append(materialize(self._nested(_blocks_to_leaves(tiers[-1]))))
        return tiers

    def proofs(self, tiers: list[DataFrame], above: DataFrame) -> DataFrame:
        """Each leaf's item, `hash` and `proof`, given the `proof` of each top block. Other columns are handed down."""
        inherited = [name for name in above.columns if name not in ("tree", "rank")]
        for blocks in reversed(tiers):
            both = stack(blocks, above.select("tree", "rank", *inherited))
            met = summarize(
                both,
                ["tree", "rank"],
                *(f"first({name}, true) AS {name}" for name in both.columns[2:]),
            )
            above = self._unnested(met.select("node", *inherited)).select(
                "node.item.*", "node.hash", *inherited
            )
        return above

    def _nested(self, leaves: DataFrame) -> DataFrame:
        """One shuffle brings a block together; all its levels are then grouped in place."""
        digits = [f"digit{place}" for place in range(self.digits)]
        nodes = leaves.selectExpr(
            "tree",
            f"rank div {self.fan_out**self.digits} AS rank",
            *(
                f"rank div {self.fan_out**place} % {self.fan_out} AS {digit}"
                for place, digit in enumerate(digits)
            ),
            "struct(hash, item) AS node",
        ).repartition("tree", "rank")
        while digits:
            lowest, *digits = digits
            keys = ["tree", "rank", *digits]
            runs = summarize(
                nodes,
                keys,
                f"sort_array(collect_list(struct({lowest}, node))).node AS children",
            )
            # If the first run of a level has one node, that is all that remains, and it is not hashed again.
            is_alone = f"size(children) = 1 AND {' + '.join(keys[1:])} = 0"
            parent = f"if({is_alone}, children[0].hash, sha2(array_join(children.hash, ''), 256))"
            nodes = runs.selectExpr(
                *keys, f"struct({parent} AS hash, children) AS node"
            )
        return nodes

    def _unnested(self, nodes: DataFrame) -> DataFrame:
        step = f"struct(left(run, {_HASH_CHARS} * at) AS before, substring(run, {_HASH_CHARS} * (at + 1) + 1) AS after)"
        proof = f"if(child.hash = node.hash, proof, array_prepend(proof, {step}))"
        children = f"inline(transform(node.children, (child, at) -> struct(child AS node, {proof} AS proof)))"
        for _ in range(self.digits):
            runs = nodes.selectExpr("*", "array_join(node.children.hash, '') AS run")
            nodes = runs.selectExpr("* EXCEPT (node, proof, run)", children)
        return nodes


def _blocks_to_leaves(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr("tree", "rank", "node.hash", "struct(tree, rank) AS item")
