"""Compare the shared operators with brute-force results on skewed inputs with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, to_tuples
from tillbook.operators import graph, joins
from tillbook.operators.baskets import Baskets
from tillbook.operators.graph import connected_components, page_rank
from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.ordered import (
    nearest_rank,
    order_statistics,
    with_running_values,
)
from tillbook.operators.pairs import item_pairs

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_values_across_partitions_match_sequential_scan(spark, groups):
    rng = random.Random(0)
    keys = ["hot"] * 20 + [None] * 6 + list("abcdefghijklmnop")
    rows = [
        (rng.choice(keys), position, rng.randint(-5, 9)) for position in range(2000)
    ]
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[: len(groups)]].append(row)
    expected = []
    for group_rows in rows_by_key.values():
        values = [value for _, _, value in group_rows]
        for row, running_total, next_value in zip(
            group_rows, accumulate(values), [*values[1:], None]
        ):
            expected.append((*row, running_total, sum(values), next_value))

    df = make_df(spark, rng.sample(rows, len(rows)), "key string, place int, value int")
    assert_same_rows(
        with_running_values(df, groups, ["place"], ["value"], ["value"]), expected
    )


def test_order_statistics_include_duplicate_values(spark):
    rng = random.Random(1)
    values = {
        "hot": [rng.choice([5, rng.randrange(900)]) for _ in range(3001)],
        None: [7, 3],
    }
    values |= {str(size): list(range(size)) for size in (1, 19, 20, 21, 100)}
    df = make_df(
        spark, [(key, n) for key in values for n in values[key]], "key string, n int"
    )
    positions = {"median": nearest_rank(50), "p95": nearest_rank(95)}
    assert_same_rows(
        order_statistics(df, ["key"], "n", positions),
        [
            (
                key,
                len(group),
                *(sorted(group)[(len(group) * p - 1) // 100] for p in (50, 95)),
            )
            for key, group in values.items()
        ],
    )


def test_baskets_preserve_all_items_across_lists_and_overflow(spark):
    items_by_basket = {1: [7], 2: [9, 7, 9], 3: [7] * 500, 4: [4, 3, 2, 1]}
    rows = [
        (basket, item) for basket, items in items_by_basket.items() for item in items
    ]
    baskets = Baskets(
        make_df(spark, rows, "basket int, item int").repartition(5), list_limit=3
    )
    assert_same_rows(baskets.lists, [(1, [7]), (2, [7, 9]), (3, []), (4, [])])
    assert_same_rows(baskets.overflow, [(3, 7), (4, 1), (4, 2), (4, 3), (4, 4)])
    assert_same_rows(
        baskets.item_counts(), list(Counter(item for _, item in set(rows)).items())
    )
    assert baskets.count() == 4


@pytest.mark.parametrize("list_limit", [1, 4, 100])
@pytest.mark.parametrize(
    "required", [lambda count: count / 2, lambda count: count * 0 + 3]
)
def test_item_pairs_are_independent_of_list_limit(spark, list_limit, required):
    rng = random.Random(2)
    item_baskets = {
        n: {0, *rng.sample(range(150), rng.choice([0, 1, 3, 20]))} for n in range(40)
    }
    item_baskets |= {n: {0, *range(140, 160), n * 10} for n in range(40, 50)}
    df = make_df(
        spark,
        [(n, b) for n in item_baskets for b in item_baskets[n]],
        "item int, basket int",
    )
    pairs = [
        (
            a,
            b,
            len(item_baskets[a]),
            len(item_baskets[b]),
            len(item_baskets[a] & item_baskets[b]),
        )
        for a, b in combinations(item_baskets, 2)
    ]
    expected = [pair for pair in pairs if pair[4] >= required(min(pair[2:4]))]
    assert_same_rows(item_pairs(Baskets(df, list_limit), required), expected)


def test_basket_with_every_item_does_not_generate_all_pairs(spark):
    df = spark.range(200_000).selectExpr(
        "id AS item", "explode(array(-1, -2, if(id = 7, 8, id))) AS basket"
    )
    assert to_tuples(item_pairs(Baskets(df), lambda count: F.lit(3))) == [
        (7, 8, 3, 3, 3)
    ]


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_finds_frequent_itemsets_of_any_size_with_oversized_basket(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    baskets = [rng.sample(range(25), rng.randint(1, 5)) for _ in range(150)]
    baskets += [list(range(30, 37))] * 2
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    baskets.append(range(50_000))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_same_rows(
        frequent_itemsets(Baskets(make_df(spark, rows, "basket int, item int")), 3),
        [
            (list(itemset), count + 1)
            for itemset, count in support_counts.items()
            if count + 1 >= 3
        ],
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(4).sample(range(5000), 700)
    chain = nodes[:400]
    star = nodes[400:650]
    cycle = nodes[650:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), *zip(cycle[1:], cycle)]
    assert_same_rows(
        connected_components(make_df(spark, edges, "node_a int, node_b int")),
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )


@pytest.mark.parametrize("links_per_lane", [graph.LINKS_PER_LANE, 2])
def test_pagerank_matches_exact_solution_with_cycles_and_dangling_and_isolated_nodes(
    spark, monkeypatch, links_per_lane
):
    monkeypatch.setattr(graph, "LINKS_PER_LANE", links_per_lane)
    rng, num_nodes = random.Random(5), 40
    edges = [
        (rng.randrange(20), rng.randrange(30), rng.randint(1, 9)) for _ in range(70)
    ]
    edges += [(35, 36, 1), (36, 35, 1), (0, 35, 2)]
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    scores = page_rank(
        spark.range(num_nodes),
        make_df(spark, edges, "source int, target int, weight int"),
    )
    assert_same_rows(scores, list(enumerate(expected.tolist())), tolerance=1e-9)


@pytest.mark.parametrize(
    "limits, strategy",
    [
        ({}, "BroadcastHashJoin"),
        ({"BROADCAST_ROWS": 9}, "SortMergeJoin"),
        ({"BROADCAST_BYTES": 9}, "SortMergeJoin"),
    ],
)
def test_broadcasts_only_within_row_and_byte_limits(
    spark, monkeypatch, capsys, limits, strategy
):
    for name, limit in limits.items():
        monkeypatch.setattr(joins, name, limit)
    joined_df = spark.range(100).join(joins.broadcast_if_small(spark.range(10)), "id")
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert joined_df.count() == 10
