"""Connected components in pure Spark SQL, for graphs that are already mostly stars.

Each node hooks to its smallest neighbour, the resulting trees are flattened by pointer jumping, and
the edges are contracted onto their roots. Two iterations at least halve the node count, and one
usually removes almost all edges. No step collects adjacency lists, so high-degree nodes are safe.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from tillstream.llm.frames import Store

_ROWS_PER_FILE = 250_000


def find_connected_components(
    edges: DataFrame, store: Store, known: DataFrame | None = None
) -> DataFrame:
    """Map each `node` to its `component`, the smallest node connected to it. Roots are omitted.

    `edges` has `source` and `target` columns and should already be materialized. The edges are
    merged into the `known` components, if given.
    """
    components = edges.limit(0).toDF("node", "component") if known is None else known
    num_files = math.ceil((edges.count() + components.count() + 1) / _ROWS_PER_FILE)

    def coalesce_and_store(df: DataFrame) -> DataFrame:
        return store(df.coalesce(num_files))

    roots = components
    while not (edges := coalesce_and_store(_contract_edges(edges, roots))).isEmpty():
        roots = _compress_paths(
            edges.groupBy("target").min("source").toDF("node", "component"),
            coalesce_and_store,
        )
        components = coalesce_and_store(
            _advance_pointers(components, roots).drop("moved").union(roots)
        )
    return components


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node itself if unmatched."""
    joined = df.join(components, "node", "left")
    return joined.select(*df.columns, coalesce("component", "node").alias("component"))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the edges between different trees, directed from the smaller root to the larger."""
    for endpoint in ("source", "target"):
        labelled = with_components(edges.withColumnRenamed(endpoint, "node"), roots)
        edges = labelled.drop("node").withColumnRenamed("component", endpoint)
    ordered = edges.select(least(*edges.columns), greatest(*edges.columns))
    return ordered.toDF("source", "target").filter(col("source") < col("target"))


def _compress_paths(parents: DataFrame, store: Store) -> DataFrame:
    parents = store(parents)
    while (
        not (grandparents := store(_advance_pointers(parents, parents)))
        .filter("moved")
        .isEmpty()
    ):
        parents = grandparents.drop("moved")
    return parents


def _advance_pointers(pointers: DataFrame, parents: DataFrame) -> DataFrame:
    """Advance each pointer one step through `parents`, setting `moved` where a parent exists."""
    joined = pointers.join(parents.toDF("component", "next"), "component", "left")
    return joined.select(
        "node",
        coalesce("next", "component").alias("component"),
        isnotnull("next").alias("moved"),
    )
