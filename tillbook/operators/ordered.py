"""Running totals, lead values and exact order statistics within groups of any size.

A standard window sorts each group in a single task. These operators range-partition the rows into
roughly equal partitions, regardless of group size. Each partition is scanned independently, and
one summary row per partition and group propagates results across partition boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.workspace import checkpoint


def with_running_values(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    summed: Sequence[str] = (),
    followed: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and lead values within each group, sorted ascending by `order_by`.

    Each column `c` in `summed` gets `running_c`, its cumulative sum including the current row, and
    `total_c`, its group total. Each column in `followed` gets `next_c`, its value in the group's
    next row. These columns must be non-null, and `order_by` must be unique within each group. If
    `group_by` is empty, all rows form one group.
    """
    # Range boundaries are sampled, so checkpoint to give both reads below the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).select(
            "*",
            F.spark_partition_id().alias("_slice"),
            (F.struct(*group_by) if group_by else F.lit(0)).alias("_group"),
        )
    )
    summaries = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(f"_sum_{name}") for name in summed),
        *(
            F.min_by(name, F.struct(*order_by)).alias(f"_first_{name}")
            for name in followed
        ),
    )

    group_window = Window.partitionBy("_group")
    summary_window = group_window.orderBy("_slice")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    local_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    carry_cols, outputs = {}, {}
    for name in summed:
        carry_cols[f"_before_{name}"] = F.zeroifnull(
            F.sum(f"_sum_{name}").over(preceding_window)
        )
        carry_cols[f"_total_{name}"] = F.sum(f"_sum_{name}").over(group_window)
        outputs[f"running_{name}"] = F.col(f"_before_{name}") + F.sum(name).over(
            running_window
        )
        outputs[f"total_{name}"] = F.col(f"_total_{name}")
    for name in followed:
        carry_cols[f"_after_{name}"] = F.lead(f"_first_{name}").over(summary_window)
        outputs[f"next_{name}"] = F.coalesce(
            F.lead(name).over(local_window), f"_after_{name}"
        )

    # Partition by ID to give each range its own task; hashing would assign several to one task.
    num_partitions = 1 + sum(
        last_id for (last_id,) in partitioned.select("_slice").tail(1)
    )
    joined = partitioned.repartitionById(num_partitions, "_slice").join(
        summaries.withColumns(carry_cols).repartitionById(num_partitions, "_slice"),
        ["_group", "_slice"],
    )
    return joined.withColumns(outputs).select(*df.columns, *outputs)


def number_in_order(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group as `output_col`, sorted ascending by `order_by`."""
    numbered = with_running_values(
        df.withColumn("row", F.lit(1)), group_by, order_by, summed=["row"]
    )
    return numbered.select(*df.columns, F.col("running_row").alias(output_col))


def order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    rank_fns: dict[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's `row_count` and its exact values at the given ranks in ascending order.

    `rank_fns` maps each output column name to a function that computes a 1-based rank from the
    group's row count. `value_col` must not contain nulls.
    """
    value_counts = df.groupBy(*group_by, value_col).agg(F.count("*").alias("copies"))
    cumulative = with_running_values(
        value_counts, group_by, [value_col], summed=["copies"]
    )
    running_count = F.col("running_copies")
    group_size = F.col("total_copies")
    return cumulative.groupBy(*group_by).agg(
        F.sum("copies").alias("row_count"),
        *(
            F.min(F.when(running_count >= rank_fn(group_size), F.col(value_col))).alias(
                name
            )
            for name, rank_fn in rank_fns.items()
        ),
    )


def nearest_rank(percentile: int) -> Callable[[Column], Column]:
    """Return a function mapping a row count to the nearest rank for `percentile` (0-100)."""
    return lambda row_count: F.ceil(row_count * percentile / 100)
