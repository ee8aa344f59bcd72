"""Weighted PageRank with a proven error bound for every node.

Dangling nodes use the same teleport distribution as all other nodes, so the scores are proportional to
the solution of ``mass = 1 + damping * (incoming mass)``. If one more iteration changes each node's mass
by a relative amount of at most e, each mass has a relative error of at most e * m, where m bounds the mean
number of steps since the last teleport at any node. The error bound for the scores is about twice that.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import join_skewed
from playledger.operators.sizes import broadcast_if_small
from playledger.session import (
    IterationMaterializer,
    materialize,
    materialize_with_metrics,
)

# Iterations within one Spark job reuse a single shuffle of the edges.
STEPS_PER_JOB = 5
_BYTES_PER_MASS = 24


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return ``node``, ``score``, ``weight_in`` and ``weight_out`` for every node. The scores sum to 1.

    Args:
        edges: Rows of ``source``, ``target`` and a positive ``weight``. A row with a null target
            only declares its source as a node. This DataFrame is read twice.
        tolerance: The maximum relative error of any score.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, nvl2(target, weight, 0L), target, weight, 0L) AS (node, into, out)"
    )
    degrees = (
        endpoints.dropna()
        .groupBy("node")
        .agg(F.sum("into").alias("weight_in"), F.sum("out").alias("weight_out"))
    )
    teleport_prob = F.expr(f"IF(weight_out > 0, {1 - damping}D, 1D)")
    nodes, graph_metrics = materialize_with_metrics(
        degrees.withColumns(
            {"number": F.monotonically_increasing_id(), "jump_chance": teleport_prob}
        ),
        n_nodes=F.count("*"),
        staying=F.expr("sum(1 - jump_chance)"),
        jumping_weight=F.expr("sum(weight_in * jump_chance)"),
    )
    n_nodes = graph_metrics["n_nodes"]
    if not graph_metrics["jumping_weight"]:
        return nodes.select(
            "node", F.lit(1 / max(n_nodes, 1)).alias("score"), "weight_in", "weight_out"
        )

    # Walks longer than this together contribute less than each node's base mass of 1.
    walk_length_bound = 2 + log(n_nodes / (1 - damping) ** 2, 1 / damping)
    transitions = materialize(_build_transitions(edges, nodes, damping))
    # At convergence, the teleported mass equals the total base mass. Initializing to that balance, and
    # renormalizing after each job, removes the slowest-decaying error component.
    masses = nodes.withColumn(
        "mass",
        1
        + graph_metrics["staying"]
        / graph_metrics["jumping_weight"]
        * F.col("weight_in"),
    )
    materializer = IterationMaterializer()
    while True:
        for _ in range(STEPS_PER_JOB):
            masses = _power_iteration_step(transitions, masses, n_nodes)
        masses, metrics = materializer.store(
            masses,
            change=F.expr("max(abs(mass - previous) / mass)"),
            mass=F.sum("mass"),
            jumping=F.expr("sum(mass * jump_chance)"),
        )
        if metrics["change"] * walk_length_bound <= tolerance / (2 + 2 * tolerance):
            score = (F.col("mass") / metrics["mass"]).alias("score")
            return nodes.join(masses, "number").select(
                "node", score, "weight_in", "weight_out"
            )
        masses = masses.withColumn(
            "mass", F.col("mass") * (n_nodes / metrics["jumping"])
        )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability of each edge, keyed by numeric node ids.

    Each node also gets a zero-weight self-loop, which keeps it in every iteration and stores its teleport probability.
    """
    sources = nodes.selectExpr("node AS source", "number AS origin", "weight_out")
    indexed_edges = edges.join(sources, "source").join(
        nodes.selectExpr("node AS target", "number"), "target"
    )
    transitions = indexed_edges.select(
        "origin",
        "number",
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    self_loops = nodes.selectExpr(
        "number AS origin", "number", "0D AS share", "jump_chance"
    )
    return self_loops.unionByName(transitions, allowMissingColumns=True)


def _power_iteration_step(
    transitions: DataFrame, masses: DataFrame, n_nodes: int
) -> DataFrame:
    source_masses = broadcast_if_small(
        masses.selectExpr("number AS origin", "mass"), n_nodes * _BYTES_PER_MASS
    )
    return (
        join_skewed(transitions, source_masses, ["origin"])
        .groupBy("number")
        .agg(
            F.expr("max(mass) FILTER (WHERE jump_chance IS NOT NULL) AS previous"),
            F.expr("1 + sum(share * mass) AS mass"),
            F.expr("max(jump_chance) AS jump_chance"),
        )
    )
