"""Graph algorithms built on iterative joins. Each iteration is written to scratch space to avoid recomputation."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from tidevault.operators.rows import first_per_key
from tidevault.storage.scratch import leaves_only_its_result, materialize


@leaves_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` and its component's `leader`, given undirected edges between bigints `a` and `b`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each iteration maps every node to the
    lowest-hash node among itself and its neighbours. The graph shrinks by a constant factor regardless of topology,
    so a chain of n nodes takes about log n iterations, and no step collects a node's adjacency list.
    """
    leader_maps = []
    edges = _normalize_edges(edges)
    while not leader_maps or not edges.isEmpty():
        leader_map = _choose_leaders(edges, seed=len(leader_maps))
        leader_maps.append(leader_map)
        for side in ("a", "b"):
            edges = (
                edges.join(leader_map.toDF(side, "leader"), side)
                .drop(side)
                .withColumnRenamed("leader", side)
            )
        edges = _normalize_edges(edges)
    leaders = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        joined = leader_map.join(leaders.toDF("leader", "final"), "leader", "left")
        leaders = joined.select("node", coalesce("final", "leader").alias("leader"))
    return leaders


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's leader. Seed 0 ranks by ID, so the common star around a lowest ID contracts in one iteration."""

    def rank_sql(node_col: str) -> str:
        return f"xxhash64({seed}, {node_col})" if seed else node_col

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF({rank_sql('a')} < {rank_sql('b')}, a, b) AS offer",
    )
    return materialize(
        candidates.groupBy("node").agg(
            expr(f"min_by(offer, {rank_sql('offer')}) AS leader")
        )
    )


@leaves_only_its_result
def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum `cost` from each `origin` to every other reachable `node`, breaking ties by fewest `legs`.

    Edges are directed from `start` to `end` and must have a non-negative `cost`. All origins are processed
    together, and each iteration extends only the paths improved by the previous one.
    """
    edges = materialize(
        edges.selectExpr("start AS node", "end AS next_node", "cost AS leg_cost")
    )
    best_paths = origins.selectExpr(
        "origin", "origin AS node", "0L AS cost", "0 AS legs"
    )
    for hop_count in count():
        frontier = best_paths.where(col("legs") == hop_count)
        if frontier.isEmpty():
            break
        new_paths = frontier.join(edges, "node").selectExpr(
            "origin", "next_node AS node", "cost + leg_cost AS cost", "legs + 1 AS legs"
        )
        best_paths = materialize(
            first_per_key(
                best_paths.unionByName(new_paths), ["origin", "node"], ["cost", "legs"]
            )
        )
    return best_paths.where("node != origin")
