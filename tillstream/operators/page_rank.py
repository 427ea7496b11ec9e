"""PageRank of a graph given as an edge list, computed by iterative joins and aggregations.

The random walk's stationary distribution is proportional to the solution of
`visits = 1 + damping * inflow(visits)`. This form needs no global sum, so several steps can run in
one query plan. Each such pass is materialized, so a lost executor costs at most one pass.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, when

from tillstream.operators.joins import join_summary
from tillstream.session import get_max_group_rows, overridden
from tillstream.storage import materialize

_STEPS_PER_PASS = 8
# The steps of a pass are identical and can reuse generated code if the class names match.
_CODEGEN_REUSE_SETTINGS = {"spark.sql.codegen.useIdInClassName": "false"}


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `node` with a `score` guaranteed within a relative `tolerance` of its PageRank.

    Each edge has a `weight` and points from `source` to a different `target`. The walk teleports
    to a random node with probability 1 - `damping`, and always does so from a dangling node.
    """
    outgoing_totals = edges.groupBy("source").agg(
        F.sum("weight").alias("leaving"), count("*").alias("edges")
    )
    has_hubs = not outgoing_totals.filter(
        col("edges") > get_max_group_rows(edges.sparkSession)
    ).isEmpty()
    transitions = materialize(
        _build_transitions(
            nodes, join_summary(edges, outgoing_totals, "source"), damping
        )
    )
    propagate = _build_propagation_step(transitions, has_hubs)

    visits = nodes.select("node", lit(1.0).alias("visits"))
    while True:
        for _ in range(_STEPS_PER_PASS):
            visits = propagate(visits)
        with overridden(edges.sparkSession, _CODEGEN_REUSE_SETTINGS):
            visits = materialize(visits)
        total_visits, mean_change, min_change, max_change = visits.agg(
            F.sum("visits"),
            avg("change"),
            least(F.min("change"), lit(0.0)),
            greatest(F.max("change"), lit(0.0)),
        ).first()
        # The range of the last step's changes bounds the relative error of every node.
        if max_change - min_change <= tolerance * (1 - max_change):
            return visits.select("node", (col("visits") / total_visits).alias("score"))
        # Most of the remaining error is a common scale factor, estimated from the mean change.
        visits = visits.withColumn("visits", col("visits") / (1 - mean_change))


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return edges with their damped transition probability (`share`), plus zero-weight self-loops."""
    share = damping * col("weight") / col("leaving")
    self_loops = nodes.select(col("node").alias("source"), col("node").alias("target"))
    return edges.select("source", "target", share.alias("share")).unionByName(
        self_loops.withColumn("share", lit(0.0))
    )


def _build_propagation_step(
    transitions: DataFrame, has_hubs: bool
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that advances each node's `visits` by one step and records the `change`.

    Without hubs, each step's output is already partitioned for the next join, so a step takes one
    shuffle. With hubs, a second shuffle is needed to spread their edges across tasks.
    """
    source_columns = (col("node").alias("source"), col("visits"))
    target = col("target").alias("node")
    new_visits = 1 + F.sum(col("share") * col("visits"))
    # The self-loop keeps each node in the result and provides its previous value.
    previous_visits = F.sum(when(col("source") == col("target"), col("visits")))
    aggregations = (
        new_visits.alias("visits"),
        (new_visits - previous_visits).alias("change"),
    )

    def propagate(visits: DataFrame) -> DataFrame:
        sources = visits.select(*source_columns)
        if has_hubs:
            contributions = join_summary(transitions, sources, "source")
        else:
            contributions = transitions.join(sources.hint("shuffle_hash"), "source")
        return contributions.groupBy(target).agg(*aggregations)

    return propagate
