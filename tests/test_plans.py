"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest

from tillbook.catalog import discover_queries


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name):
        discover_queries()[query_name](spark, f"{data_dir}/sf0.001").explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return plan.count(") Exchange")


@pytest.mark.parametrize(
    "name",
    ["clean_transactions", "generate_transactions", "recover_near_miss_timestamps"],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("summarize_transactions")
    assert "GreaterThan(quantity,0)" in plan
    assert "payment_method" not in plan


def test_summary_includes_customer_id_in_first_shuffle_key(plan_of):
    plan = plan_of("summarize_transactions")
    first_shuffle = next(
        line for line in plan.splitlines() if "hashpartitioning" in line
    )
    assert "customer_id" in first_shuffle


@pytest.mark.parametrize(
    "name", ["approx_daily_summary", "latest_transactions", "payment_method_mix"]
)
def test_uses_partial_aggregation_with_single_shuffle(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 1
    assert "partial_" in plan


@pytest.mark.parametrize("name", ["top_products", "audit_sample"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert ", Partial" in plan_of(name)


def test_monthly_report_prunes_date_partitions(plan_of):
    lines = plan_of("monthly_report_from_summary").splitlines()
    partition_filters = next(
        line for line in lines if line.startswith("PartitionFilters")
    )
    assert ">= 2024-01-01" in partition_filters and "<= 2024-03-31" in partition_filters
