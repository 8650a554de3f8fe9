"""Graph algorithms built on iterative joins. Nodes have an `id`; edges are directed and unique by (`src`, `dst`).

Edges are read more than once, so callers should materialize them first. Each pass is written to the shared scratch
directory to truncate lineage, so a lost executor costs at most one pass. Only the final result is retained there.
"""

import json
from collections import Counter, defaultdict
from itertools import count
from math import sqrt

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, from_json, inline, lit
from pyspark.sql.types import ArrayType

from velolake.operators.frames import stack, summarize
from velolake.operators.joins import lookup, lookup_all
from velolake.sources.scratch import materialize, materialized

# A node's outgoing edges are salted into slices of about this size to avoid skew from high-degree nodes.
SLICE_EDGES = 100_000

_RANK_STEPS_PER_PASS = 8
_RANK_MOMENTUM = 0.25
_PATH_STEPS_PER_PASS = 4

# Limits on what the lookahead collects to the driver. They affect how many passes it saves, never the result.
_AHEAD_GROUPS = 8
_AHEAD_PARTNERS = 1000
_MAX_LOOKAHEAD_EDGES = 20_000


@materialized
def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each node's PageRank `score`, weighted by edge `weight`, to within a relative `tolerance`.

    Scores are the solution of x = 1 + damping * P'x, normalized to sum to 1; the normalization accounts
    for dangling nodes. If no node's residual exceeds e, every x has a relative error of at most e.
    Momentum roughly halves the number of iterations, and is disabled on graphs where it does not help.
    """
    salted_edges = _build_salted_edges(nodes, edges)
    ranks = _start(
        salted_edges, f"{1 / (1 - damping)}D AS x", f"{1 / (1 - damping)}D AS previous"
    )
    momentum = _RANK_MOMENTUM
    previous_residual = float("inf")
    while True:
        for _ in range(_RANK_STEPS_PER_PASS):
            ranks = _aggregate_messages(
                _send_messages(
                    ranks.select("id", "slices", "x", "previous"), salted_edges
                ),
                f"1 + {damping}D * sum(coalesce(x * weight / weight_out, 0)) AS target",
                "max(if(weight IS NULL, x, NULL)) AS previous",
                "max(if(weight IS NULL, x - previous, NULL)) AS trend",
            ).selectExpr("*", f"target + {momentum}D * trend AS x")
        ranks = materialize(ranks)
        max_residual, residual, rank_sum = ranks.selectExpr(
            "max(abs(target - previous))", "sum(abs(target - previous))", "sum(target)"
        ).first()
        if max_residual is None or max_residual <= tolerance / (2 + tolerance):
            return ranks.selectExpr("id", f"target / {rank_sum or 1}D AS score")
        if residual > previous_residual * damping**_RANK_STEPS_PER_PASS:
            momentum = 0
        previous_residual = residual


@materialized
def shortest_paths(nodes: DataFrame, edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute each node's minimum path `cost` from any origin, and the fewest `hops` at that cost.

    Edge weights must be positive. Both columns are null for unreachable nodes. At step k, only the frontier (nodes
    whose best path has k hops) propagates updates.
    """
    salted_edges = _build_salted_edges(nodes, edges)
    best_paths = _start(salted_edges).join(
        origins.selectExpr("id", "0L AS cost", "0 AS hops"), "id", "left"
    )
    path_expr = "struct(cost + coalesce(weight, 0) AS cost, if(weight IS NULL, hops, hops + 1) AS hops)"
    for step in count():
        messages = _send_messages(best_paths, salted_edges).filter(
            f"weight IS NULL OR hops = {step}"
        )
        best_paths = _aggregate_messages(
            messages, f"min(if(cost IS NULL, NULL, {path_expr})) AS path"
        ).select("id", "slices", "path.*")
        if (step + 1) % _PATH_STEPS_PER_PASS == 0:
            best_paths = materialize(best_paths)
            if best_paths.filter(f"hops > {step}").isEmpty():
                return best_paths.drop("slices")


@materialized
def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `label` that identifies each node's weakly connected component.

    In each pass, a node is contracted into whichever of itself and its neighbours has the lowest reseeded hash.
    The graph shrinks by a constant factor, so even a long chain takes few passes (Boegeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    merges = []
    edges = materialize(
        _symmetrize_edges(edges.select("src", "dst")).filter("src <> dst").distinct()
    )
    while not edges.isEmpty():
        rank_exprs = [
            f"struct(xxhash64({endpoint}, {len(merges)}) AS rank, {endpoint} AS id)"
            for endpoint in ("src", "dst")
        ]
        targets = summarize(
            edges, ["src AS id"], f"min(least({', '.join(rank_exprs)})).id AS target"
        )
        merges.append(materialize(targets.filter("target <> id")))
        edges = materialize(
            _remap_nodes(edges, merges[-1], "src", "dst")
            .filter("src <> dst")
            .distinct()
        )
    return _labelled(nodes, merges)


@materialized
def communities(
    nodes: DataFrame, edges: DataFrame, min_affinity: float = 0.1
) -> DataFrame:
    """Add a community `label` such that at least half of every community's edge `weight` is internal.

    The affinity of two communities is the weight between them divided by the geometric mean of their total weights,
    which prevents a hub from absorbing all its neighbours. Every node starts as its own community. A community
    merges with its highest-affinity neighbour while under half of its weight is internal or their affinity is at
    least `min_affinity`. Unlike modularity, this criterion is local, so a city is clustered the same way regardless
    of how many other cities the graph contains.
    """

    def sum_edge_weights(rows: DataFrame) -> DataFrame:
        return materialize(summarize(rows, ["src", "dst"], "sum(weight) AS weight"))

    merges = []
    edges = sum_edge_weights(_symmetrize_edges(edges))
    # Edge ranking is symmetric, so the merge choices form trees rooted at pairs that choose each other.
    rank_expr = "struct(weight / sqrt(src_total * dst_total) AS affinity, xxhash64(src) ^ xxhash64(dst) AS draw, dst)"
    while True:
        totals = summarize(edges, ["src"], "double(sum(weight))")
        community_stats = summarize(
            lookup_all(
                edges,
                [
                    (totals.toDF(endpoint, f"{endpoint}_total"), [endpoint])
                    for endpoint in ("src", "dst")
                ],
            ),
            ["src AS id"],
            "sum(if(src = dst, weight, 0)) / sum(weight) AS share_inside",
            f"max(if(src = dst, NULL, {rank_expr})) AS partner",
        )
        merge_candidates = community_stats.filter(
            f"share_inside < 0.5 OR partner.affinity >= {min_affinity}D"
        )
        choices = materialize(
            merge_candidates.selectExpr(
                "id", "partner.dst AS target", "partner.affinity"
            )
        )
        if not (sample := choices.take(_AHEAD_GROUPS + 1)):
            return _labelled(nodes, merges)
        choices = choices.drop("affinity")
        only_hubs = len(sample) <= _AHEAD_GROUPS and all(
            choice.affinity < min_affinity for choice in sample
        )
        lookahead_merges = (
            _find_lookahead_merges(edges, choices, min_affinity) if only_hubs else None
        )
        merges.append(
            materialize(
                _find_nearby_roots(choices)
                if lookahead_merges is None
                else lookahead_merges
            )
        )
        edges = sum_edge_weights(_remap_nodes(edges, merges[-1], "src", "dst"))


def _build_salted_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Salt the edges into slices and add a null-weight self-loop that carries each node's state between steps."""
    edges = edges.select("src", "dst", "weight")
    sources = summarize(
        stack(edges, nodes.selectExpr("id AS src")),
        ["src"],
        "sum(weight) AS weight_out",
        f"1 + count(dst) div {SLICE_EDGES} AS slices",
    )
    salted_edges = lookup(edges, sources, ["src"], "inner").selectExpr(
        "* EXCEPT (slices)", "pmod(xxhash64(dst), slices) AS slice"
    )
    return materialize(
        stack(
            salted_edges,
            sources.selectExpr("src", "src AS dst", "0L AS slice", "slices"),
        )
    )


def _start(salted_edges: DataFrame, *initial_values: str) -> DataFrame:
    return salted_edges.filter("weight IS NULL").selectExpr(
        "src AS id", "slices", *initial_values
    )


def _send_messages(node_state: DataFrame, salted_edges: DataFrame) -> DataFrame:
    """Join each edge with the state of its source node.

    Uses a shuffle hash join because a broadcast would route all nodes through the driver at every step.
    """
    replicated = node_state.selectExpr(
        "id AS src",
        "* EXCEPT (id, slices)",
        "explode(sequence(0L, slices - 1)) AS slice",
    )
    return replicated.hint("shuffle_hash").join(salted_edges, ["src", "slice"])


def _aggregate_messages(messages: DataFrame, *aggregates: str) -> DataFrame:
    return summarize(messages, ["dst AS id"], "max(slices) AS slices", *aggregates)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "* EXCEPT (src, dst)"
    )


def _remap_nodes(
    rows: DataFrame, mapping: DataFrame, *columns: str, costly: bool = False
) -> DataFrame:
    """Replace the node ID in each column with its `target` in `mapping`, leaving unmapped IDs unchanged."""
    lookups = [
        (mapping.selectExpr(f"id AS {column}", f"target AS _new_{column}"), [column])
        for column in columns
    ]
    select_exprs = (
        f"coalesce(_new_{name}, {name}) AS {name}" if name in columns else name
        for name in rows.columns
    )
    return lookup_all(rows, lookups, costly=costly).selectExpr(*select_exprs)


def _find_nearby_roots(choices: DataFrame) -> DataFrame:
    """Resolve each merge choice to its root: a node that is not merging, or a pair that choose each other.

    Nodes too far from a root are deferred to a later pass.
    """
    paths = _remap_nodes(choices, choices, "target").selectExpr("*", "target AS next")
    paths = _remap_nodes(paths, choices, "next", costly=True).selectExpr(
        "*", "next AS after_next"
    )
    resolved = _remap_nodes(paths, choices, "after_next", costly=True).filter(
        "after_next IN (target, next)"
    )
    return resolved.selectExpr("id", "least(next, after_next) AS target")


def _find_lookahead_merges(
    edges: DataFrame, choices: DataFrame, min_affinity: float
) -> DataFrame | None:
    """Precompute upcoming merges while only a few hubs are still growing. Return None if none can be determined.

    A hub merges with one partner per pass, and needs more merges on larger graphs. These can be derived from its
    top-ranked neighbours and their edges, as long as each chosen partner outranks the last of those neighbours.
    """
    hubs = broadcast(choices.selectExpr("id AS src"))
    node_stats = summarize(
        edges, ["src AS dst"], "double(sum(weight)) AS total", "count(*) AS degree"
    )
    scored_edges = lookup(edges, node_stats, ["dst"]).selectExpr(
        "* EXCEPT (weight)",
        "double(weight) AS weight",
        "xxhash64(dst) AS draw",
        "weight / sqrt(total) AS pull",
    )
    hub_edges = materialize(scored_edges.join(hubs, "src", "left_semi"))
    rank_expr = "row_number() OVER (PARTITION BY src ORDER BY pull DESC, dst) AS place"
    top_edges = materialize(
        hub_edges.filter("src <> dst")
        .selectExpr("*", rank_expr)
        .filter(f"place <= {_AHEAD_PARTNERS}")
    )
    partners = top_edges.selectExpr("dst AS src", "place", "degree").join(
        hubs, "src", "left_anti"
    )
    partners = partners.selectExpr(
        "src", f"sum(degree) OVER (ORDER BY place) <= {_MAX_LOOKAHEAD_EDGES} AS fits"
    ).filter("fits")
    partner_edges = materialize(
        scored_edges.join(broadcast(partners), "src", "left_semi")
    )
    subgraph_nodes = broadcast(
        stack(top_edges, partner_edges, choices.selectExpr("id AS dst")).select("dst")
    )
    cutoffs = summarize(
        top_edges, ["src"], f"max(if(place = {_AHEAD_PARTNERS}, pull, 0))"
    ).collect()
    targets = _simulate_hub_merges(
        stack(
            partner_edges, hub_edges.join(subgraph_nodes, "dst", "left_semi")
        ).collect(),
        dict(cutoffs),
        min_affinity,
    )
    if not targets:
        return None
    merges_json = lit(
        json.dumps([{"id": node, "target": target} for node, target in targets.items()])
    )
    return edges.sparkSession.range(0, 1, 1, 1).select(
        inline(from_json(merges_json, ArrayType(choices.schema)))
    )


def _simulate_hub_merges(
    subgraph_edges: list[Row], cutoffs: dict, min_affinity: float
) -> dict:
    """Simulate passes on the driver while every hub merges with a distinct partner, and return each node's target.

    A hub's cutoff is an upper bound on the `pull` score of any neighbour that was not collected.
    """
    weights = defaultdict(Counter)
    totals = {}
    hashes = {}
    merged_nodes = {}
    for edge in subgraph_edges:
        weights[edge.src][edge.dst], totals[edge.dst], hashes[edge.dst] = (
            edge.weight,
            edge.total,
            edge.draw,
        )

    def find_guaranteed_partner(hub: object) -> object | None:
        candidates = [
            (
                weight / sqrt(totals[hub] * totals[node]),
                hashes[hub] ^ hashes[node],
                node,
            )
            for node, weight in weights[hub].items()
            if node != hub
        ]
        if not candidates or weights[hub][hub] / totals[hub] >= 0.5:
            return None
        affinity, _, node = max(candidates)
        exceeds_cutoff = weights[hub][node] / sqrt(totals[node]) > cutoffs[hub] * (
            1 + 1e-9
        )
        return (
            node
            if exceeds_cutoff
            and affinity < min_affinity
            and node in weights
            and node not in cutoffs
            else None
        )

    while True:
        partners = {hub: find_guaranteed_partner(hub) for hub in cutoffs}
        if len(set(partners.values()) - {None}) < len(partners):
            return {
                node: target for target, nodes in merged_nodes.items() for node in nodes
            }
        for hub, partner in partners.items():
            weights[partner].update(weights.pop(hub))
            for neighbours in weights.values():
                if hub in neighbours:
                    neighbours[partner] += neighbours.pop(hub)
            totals[partner] += totals[hub]
            cutoffs[partner], merged_nodes[partner] = cutoffs.pop(hub), [
                *merged_nodes.pop(hub, ()),
                hub,
            ]


def _labelled(nodes: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Apply the merges in order and label each node with its final target."""
    labelled = nodes.selectExpr("*", "id AS label")
    for mapping in merges:
        labelled = _remap_nodes(labelled, mapping, "label", costly=True)
    return labelled
