"""Tests for connected components with long chains, a hub and incrementally added edges."""

import random
from itertools import pairwise
from pathlib import Path

from tests.build import make_df
from tests.compare import assert_rows_equal
from tillstream.llm.components import find_connected_components
from tillstream.llm.frames import scratch_tables
from tillstream.schemas import LONG, build_schema

EDGE_SCHEMA = build_schema(source=LONG, target=LONG)


def test_maps_nodes_to_component_minimum_and_cleans_up_scratch_tables(spark):
    def build_expected_rows(*groups):
        return [
            (node, min(group))
            for group in groups
            for node in group
            if node != min(group)
        ]

    nodes = random.Random(1).sample(range(-500, 500), 500)
    chain, (hub, *spokes), ascending = nodes[:300], nodes[300:], list(range(500, 540))
    edges = [
        *pairwise(chain),
        *pairwise(ascending),
        *((hub, spoke) for spoke in spokes),
        (9, 9),
    ]
    with scratch_tables(spark) as store:
        components = find_connected_components(
            make_df(spark, edges * 2, EDGE_SCHEMA), store
        )
        assert_rows_equal(
            components, build_expected_rows(chain, [hub, *spokes], ascending)
        )
        new_edges = make_df(spark, [(chain[7], spokes[7]), (-999, 520)], EDGE_SCHEMA)
        assert_rows_equal(
            find_connected_components(new_edges, store, components),
            build_expected_rows(nodes, [-999, *ascending]),
        )
        files = components.inputFiles()
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
