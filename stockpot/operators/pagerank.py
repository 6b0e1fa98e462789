"""PageRank of an undirected, weighted graph."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.operators.joins import lookup_join
from stockpot.operators.sizing import (
    checkpoint_with_totals,
    measure,
    checkpoint_to_parquet,
)

DAMPING = 0.85

_STEPS_PER_CHECKPOINT = 5
_MAX_STEPS = 1000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return each ``node`` with its neighbor count (``partners``) and PageRank (``centrality``).

    ``edges`` lists each pair once: ``first``, ``second`` and the weight ``count``. Iteration stops
    when no node's relative change exceeds ``tolerance``. The centralities sum to 1.

    Each node's mass is a teleport term of 1 plus ``damping`` times its inflow. Normalizing the
    masses at the end accounts for dangling nodes, from which the random walk always teleports.
    """
    node_ids = measure(
        nodes.select("node", F.monotonically_increasing_id().alias("number"))
    )
    for endpoint in ("first", "second"):
        edges = lookup_join(
            edges, node_ids.renamed(endpoint, f"{endpoint}_number"), endpoint
        )
    directed_edges = edges.select(
        F.inline(
            F.array(
                _directed_edge("first", "second"), _directed_edge("second", "first")
            )
        )
    )
    # A self-loop with a null weight carries each node's state into the next iteration.
    all_edges = checkpoint_to_parquet(
        directed_edges.union(node_ids.frame.select("number", "number", F.lit(None)))
    )
    initial_state = measure(
        all_edges.groupBy("number")
        .agg(F.count("weight").alias("partners"), F.sum("weight").alias("degree"))
        .withColumns({"mass": F.lit(1.0), "earlier": F.lit(1.0)})
    )
    target_id = F.col("target").alias("number")
    agg_exprs = _iteration_aggregates(damping)
    state = initial_state.frame
    for _ in range(0, _MAX_STEPS, _STEPS_PER_CHECKPOINT):
        for _ in range(_STEPS_PER_CHECKPOINT):
            # The state always has one row per node, so the initial size measurement stays valid.
            messages = lookup_join(
                all_edges, replace(initial_state, frame=state), "number"
            )
            state = messages.groupBy(target_id).agg(*agg_exprs)
        change = F.abs(F.col("mass") - F.col("earlier")) / F.greatest("mass", F.lit(1))
        state, (max_change, total_mass) = checkpoint_with_totals(
            state, F.max(change), F.sum("mass")
        )
        if (max_change or 0) <= tolerance:
            centrality = (F.col("mass") / F.lit(total_mass)).alias("centrality")
            return node_ids.frame.join(state, "number").select(
                "node", "partners", centrality
            )
    raise RuntimeError(f"PageRank has not settled after {_MAX_STEPS} steps")


def _directed_edge(source: str, target: str) -> Column:
    return F.struct(
        F.col(f"{source}_number").alias("number"),
        F.col(f"{target}_number").alias("target"),
        F.col("count").alias("weight"),
    )


def _iteration_aggregates(damping: float) -> list[Column]:
    """Build the aggregates for a node's next state from its incoming edges and their source states.

    Uses over-relaxation with the factor that converges fastest on any undirected graph. At the
    default damping, each iteration scales the error by 0.56, versus 0.85 for power iteration.
    """
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))

    def get_self_loop_value(column: str) -> Column:
        return F.max(F.when(F.col("weight").isNull(), F.col(column)))

    inflow = F.zeroifnull(F.sum(F.col("mass") * F.col("weight") / F.col("degree")))
    mass = relaxation * (1 + damping * inflow) + (1 - relaxation) * get_self_loop_value(
        "earlier"
    )
    return [
        get_self_loop_value("partners").alias("partners"),
        get_self_loop_value("degree").alias("degree"),
        mass.alias("mass"),
        get_self_loop_value("mass").alias("earlier"),
    ]
