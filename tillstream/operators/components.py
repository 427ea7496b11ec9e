"""Connected components of a graph given as an edge list.

Edges are redirected towards smaller nodes until each component is a star (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). No step collects a node's neighbours, so
high-degree nodes are safe. Each pass is materialized, so a lost executor costs at most one pass.

Internally, an edge always points from `node` to a smaller `other`.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from tillstream.operators.joins import join_summary
from tillstream.storage import materialize

# Limits the number of edges a task holds in memory at once.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` found in `source` or `target`, ignoring self-loops.

    A component's ID is its smallest node.
    """
    links = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("other"),
    )
    while not _is_star_forest(
        links := materialize(links.mapInArrow(_contract_local_components, links.schema))
    ):
        links = _apply_small_star(_apply_large_star(links))
    roots = links.select(col("other").alias("node"), "other").distinct()
    return links.unionByName(roots).toDF("node", "component")


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract the components within each chunk into stars to reduce the number of passes."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        node_ids = (
            pa.chunked_array(edges["node"].chunks + edges["other"].chunks)
            .unique()
            .sort()
        )
        endpoints = np.array(
            [pc.index_in(column, node_ids) for column in edges.columns]
        )
        roots = _find_component_roots(endpoints, len(node_ids))
        non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(non_roots), "other": node_ids.take(roots[non_roots])}
        )


def _find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's component. Each column of `endpoints` is an edge."""
    roots = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    both_directions = stack(lit(2), "node", "other", "other", "node").alias(
        "node", "other"
    )
    return (
        edges.select(both_directions)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("links"))
        .filter((col("least") < col("node")) & (col("links") > 1))
        .isEmpty()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    return join_summary(edges, min_neighbours, "other", "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        join_summary(edges, _find_min_neighbours(edges), "node")
        .select(new_source.alias("node"), col("least").alias("other"))
        .distinct()
    )
