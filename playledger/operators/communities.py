"""Community detection in a bipartite graph using modularity-maximizing label propagation.

See Barber and Clark, "Detecting network communities by propagating labels under constraints"
(Physical Review E 80, 2009). The two sides are updated alternately, so modularity never decreases and
labels cannot oscillate. No item pairs are generated, and the number of communities is inferred.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import join_skewed
from playledger.operators.ranking import first_per_group
from playledger.operators.sizes import broadcast_if_small
from playledger.session import (
    IterationMaterializer,
    materialize,
    materialize_with_metrics,
)

_BYTES_PER_NODE = 24


def detect_item_communities(edges: DataFrame, max_passes: int = 200) -> DataFrame:
    """Return each ``item`` with its community ``label`` and weighted ``degree``.

    Args:
        edges: One row per linked ``member`` and ``item``, with a positive integer ``weight``.
            This DataFrame is scanned three times.
        max_passes: Maximum number of iterations. Raises an error if the labels have not converged by then.
    """
    endpoints = edges.selectExpr(
        "stack(2, member, NULL, NULL, item) AS (member, item)", "weight"
    )
    degrees = endpoints.groupBy("member", "item").agg(F.sum("weight").alias("degree"))
    # Numeric node ids only speed up the joins. Ties are broken by labels, which depend only on the items.
    nodes, graph_metrics = materialize_with_metrics(
        degrees.withColumns(
            {"node": F.monotonically_increasing_id(), "label": F.xxhash64("item")}
        ),
        n_nodes=F.count("*"),
        weight=F.expr("sum(degree) div 2"),
    )
    items = nodes.dropna(subset="item")
    if not graph_metrics["weight"]:
        return items.select("item", "degree", "label")
    for side in ("member", "item"):
        edges = edges.join(
            nodes.selectExpr(side, f"node AS {side}_node", f"degree AS {side}_degree"),
            side,
        ).drop(side)
    propagate = partial(
        _propagate_labels,
        materialize(edges),
        graph_metrics["weight"],
        graph_metrics["n_nodes"] * _BYTES_PER_NODE,
    )

    labels = items
    checksum = None
    materializer = IterationMaterializer()
    for _ in range(max_passes):
        relabelled = propagate("item", "member", propagate("member", "item", labels))
        labels, metrics = materializer.store(
            relabelled, checksum=F.bit_xor(F.xxhash64("node", "label"))
        )
        if metrics["checksum"] == checksum:
            return (
                items.select("item", "node")
                .join(labels, "node")
                .select("item", "degree", "label")
            )
        checksum = metrics["checksum"]
    raise RuntimeError(f"The communities still changed after {max_passes} passes.")


def _propagate_labels(
    edges: DataFrame,
    total_weight: int,
    node_bytes: int,
    side: str,
    other_side: str,
    labelled: DataFrame,
) -> DataFrame:
    """Assign each node on ``side`` the neighbouring label with the highest observed minus expected edge weight."""
    neighbours = broadcast_if_small(
        labelled.selectExpr(f"node AS {other_side}_node", "label"), node_bytes
    )
    votes = (
        join_skewed(edges, neighbours, [f"{other_side}_node"])
        .groupBy(
            F.expr(f"{side}_node AS node"), F.expr(f"{side}_degree AS degree"), "label"
        )
        .agg(F.expr("sum(weight) AS votes"))
    )
    label_shares = labelled.groupBy("label").agg(
        F.expr(f"sum(degree) / {total_weight} AS share")
    )
    candidates = join_skewed(
        votes, broadcast_if_small(label_shares, node_bytes), ["label"]
    )
    scored = candidates.selectExpr(
        "node", "degree", "label", "votes - degree * share AS surplus"
    )
    return first_per_group(scored, ["node"], [F.desc("surplus"), "label"])
