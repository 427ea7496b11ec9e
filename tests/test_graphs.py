"""Test connected components, PageRank and co-purchases against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.build import time_at, make_df, make_history_df, make_purchase
from tests.compare import assert_rows_equal, rows_of
from tillstream.analytics.baskets import find_co_purchases
from tillstream.analytics.journeys import compute_product_page_rank
from tillstream.operators.components import connected_components
from tillstream.operators.page_rank import page_rank
from tillstream.schemas import LONG, STRING, build_schema
from tillstream.session import overridden

EDGE_SCHEMA = build_schema(source=STRING, target=STRING, weight=LONG)


def exact_page_rank(nodes: list[str], edges: list[tuple]) -> dict[str, float]:
    """Compute PageRank as the stationary distribution of the dense transition matrix."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0], strict=True))


def test_connected_components_merges_chains_across_partitions(spark):
    nodes = [f"n{i}" for i in range(900)]
    random.Random(1).shuffle(nodes)
    chain, (hub, *spokes), pair = nodes[:700], nodes[700:], ["～", "😀"]
    edges = [
        *pairwise(chain),
        *((hub, spoke) for spoke in spokes),
        pair,
        pair[::-1],
        ("x", "x"),
    ]
    edges_df = make_df(spark, [(*edge, 1) for edge in edges], EDGE_SCHEMA).repartition(
        4
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        components_df = connected_components(edges_df)
    groups = (chain, [hub, *spokes], pair)
    assert_rows_equal(
        components_df, [(node, min(group)) for group in groups for node in group]
    )


def test_graph_without_edges_has_no_components(spark):
    assert_rows_equal(connected_components(make_df(spark, [], EDGE_SCHEMA)), [])


@pytest.mark.usefixtures("thin_slices")
def test_page_rank_handles_hub_spider_trap_and_dangling_nodes(spark):
    nodes = [f"n{i}" for i in range(30)]
    edges = [("n0", node, weight) for weight, node in enumerate(nodes[1:25], 1)]
    edges += [
        ("n1", "n2", 1),
        ("n2", "n1", 1),
        ("n3", "n0", 1),
        ("n4", "n0", 2),
        ("n4", "n3", 1),
    ]
    nodes_df = make_df(spark, [(node,) for node in nodes], build_schema(node=STRING))
    scores = dict(rows_of(page_rank(nodes_df, make_df(spark, edges, EDGE_SCHEMA))))
    assert scores == pytest.approx(exact_page_rank(nodes, edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_product_page_rank_only_counts_transitions_within_30_minutes(spark):
    purchases = [
        *[
            ("c1", "a", 0),
            ("c1", "b", 30),
            ("c1", "b", 31),
            ("c1", "c", 62),
            ("c1", "a", 62),
        ],
        *[("c2", "a", 0), ("c2", None, 1), ("c2", "b", 2), ("c3", "alone", 0)],
        *[(None, "a", 0), (None, "unknown", 1)],
    ]
    rows = [
        make_purchase(
            f"t{n:02}",
            customer_id=customer,
            product_id=product,
            transaction_date=time_at(minutes=minute),
        )
        for n, (customer, product, minute) in enumerate(purchases)
    ]
    rows.append(make_purchase("undated", product_id="never", transaction_date=None))
    ranked = rows_of(compute_product_page_rank(make_history_df(spark, rows)))
    expected = exact_page_rank(["a", "b", "c", "alone"], [("a", "b", 2), ("c", "a", 1)])
    assert {product: score for product, score, _ in ranked} == pytest.approx(
        expected, rel=1e-3
    )
    assert {product: in_weight for product, _, in_weight in ranked} == {
        "a": 1,
        "b": 2,
        "c": 0,
        "alone": 0,
    }


@pytest.mark.parametrize("min_customers", [1, 3])
def test_co_purchase_counts_are_exact_despite_skipping_largest_baskets(
    spark, min_customers
):
    rng = random.Random(1)
    basket_sizes = {
        "trade1": 330,
        "trade2": 310,
        "trade3": 290,
        **{f"c{n}": 4 for n in range(30)},
    }
    baskets = {
        (customer, day): rng.sample(range(size + 12), size // (1 + 9 * day) or 2)
        for customer, size in basket_sizes.items()
        for day in range(2)
    }
    product_buyers = defaultdict(set)
    pair_buyers = defaultdict(set)
    rows = []
    for (customer, day), product_numbers in baskets.items():
        products = sorted(f"p{number}" for number in product_numbers)
        for product in products:
            product_buyers[product].add(customer)
            fields = {"customer_id": customer, "product_id": product}
            rows.append(make_purchase(**fields, transaction_date=time_at(days=day)))
        for pair in combinations(products, 2):
            pair_buyers[pair].add(customer)
    expected = [
        (
            a,
            b,
            len(buyers),
            len(buyers) / len(product_buyers[a]),
            len(buyers) / len(product_buyers[b]),
        )
        for (a, b), buyers in pair_buyers.items()
        if len(buyers) >= min_customers
    ]
    assert_rows_equal(
        find_co_purchases(make_history_df(spark, rows + rows[:50]), min_customers),
        expected,
    )
