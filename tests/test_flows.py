"""Compare edges between consecutive purchases and product PageRank with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from tests.support import assert_same_rows, make_cleaned_df, make_record, to_tuples
from tillbook.baskets.checkouts import build_checkout_baskets
from tillbook.baskets.flows import compute_product_pagerank, build_purchase_edges


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    records = [
        make_record(
            customer_id=rng.choice(["reseller", f"c{rng.randrange(40)}"]),
            event_ts=f"2024-01-{rng.randint(1, 20):02d}T00:00:0{rng.randrange(2)}",
            product_id=f"p{rng.randrange(25)}",
        )
        for _ in range(700)
    ]
    return [
        *records,
        make_record(customer_id="once", product_id="lone"),
        make_record(product_id=None),
    ]


@pytest.fixture(scope="module")
def links(rows):
    baskets = defaultdict(set)
    for row in rows:
        if row["product_id"]:
            baskets[row["customer_id"], row["event_ts"]].add(row["product_id"])
    return Counter(
        (source, target)
        for prev_key, next_key in pairwise(sorted(baskets))
        for source, target in product(baskets[prev_key], baskets[next_key])
        if prev_key[0] == next_key[0] and source != target
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("list_limit", [2, 100])
def test_edges_connect_consecutive_checkouts_per_customer(
    spark, rows, links, list_limit
):
    edges = build_purchase_edges(
        build_checkout_baskets(make_cleaned_df(spark, rows), list_limit)
    )
    assert_same_rows(edges, [(*edge, weight) for edge, weight in links.items()])


def test_scores_satisfy_pagerank_equation(spark, rows, links):
    pagerank_rows = to_tuples(
        compute_product_pagerank(build_checkout_baskets(make_cleaned_df(spark, rows)))
    )
    scores = {node: score for node, _, score in pagerank_rows}
    assert len(pagerank_rows) == len(scores) == 26
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)

    out_weights = {
        node: sum(links[node, target] for target in scores) for node in scores
    }
    dangling_mass = sum(scores[node] for node in scores if not out_weights[node])
    for node, in_weight, score in pagerank_rows:
        sources = [source for source in scores if links[source, node]]
        inflow = sum(
            scores[source] * links[source, node] / out_weights[source]
            for source in sources
        )
        assert in_weight == sum(links[source, node] for source in sources)
        assert score == pytest.approx(
            0.15 / 26 + 0.85 * (inflow + dangling_mass / 26), abs=1e-10
        )
