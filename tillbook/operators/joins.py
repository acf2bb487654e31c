"""Skew-aware joins between large tables and lookup tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.workspace import checkpoint

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 * 2**20

MAX_SKEWED_KEYS = 2_000
MIN_SKEWED_KEY_ROWS = 100
MAX_SKEWED_MATCH_BYTES = 256 * 2**20


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, handling skewed join keys.

    The lookup table is checkpointed and broadcast if small. Otherwise only its entries for skewed
    keys are broadcast, size permitting, and the remaining keys use a sort-merge join. In that case
    `rows` is read three times, so materialize it first if it is expensive or nondeterministic.
    `how` is "inner", "left", "left_semi" or "left_anti".
    """
    return lookup_materialized(rows, checkpoint(lookup_df), keys, how, nulls_match)


def lookup_materialized(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Like `lookup`, for a lookup table that is already materialized and cheap to reread."""
    return prepare_lookup(rows, lookup_df, keys, how, nulls_match)(lookup_df)


def prepare_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `lookup_materialized` join as a function of the lookup table.

    Each table passed to it must have the same keys and size as `lookup_df`. Loops that change only
    the values then need to measure the table and detect skewed keys just once.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        if nulls_match:
            return join_null_safe(left, right, keys, how)
        return left.join(right, list(keys), how)

    if choose_join_strategy(lookup_df) == "broadcast":
        return lambda right: join(rows, right.hint("broadcast"))
    is_skewed = _build_skewed_key_filter(rows, keys)
    _, match_bytes = _measure_size(lookup_df.filter(is_skewed))
    strategy = "broadcast" if match_bytes <= MAX_SKEWED_MATCH_BYTES else "merge"

    def join_with_skew_handling(right: DataFrame) -> DataFrame:
        non_skewed = join(
            rows.filter(~is_skewed), right.filter(~is_skewed).hint("merge")
        )
        skewed = join(rows.filter(is_skewed), right.filter(is_skewed).hint(strategy))
        return non_skewed.unionByName(skewed)

    return join_with_skew_handling


def join_many_to_many(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized tables, either of which may have skewed keys."""
    if choose_join_strategy(right) == "broadcast":
        return rows.join(right.hint("broadcast"), list(keys))
    is_skewed = _build_skewed_key_filter(right, keys)
    non_skewed = lookup_materialized(
        rows.filter(~is_skewed), right.filter(~is_skewed), keys
    )
    return non_skewed.unionByName(
        lookup_materialized(right.filter(is_skewed), rows.filter(is_skewed), keys)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and add a broadcast hint if the measured size is small enough.

    Spark learns the size of an aggregate only after it has also shuffled the other side of the
    join. Measuring first avoids shuffling the large side. Larger inputs use a sort-merge join;
    if the other side may have skewed keys, use `lookup` instead.
    """
    return hint_by_size(checkpoint(rows))


def hint_by_size(df: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, for input that is already materialized and cheap to reread."""
    return df.hint(choose_join_strategy(df))


def choose_join_strategy(df: DataFrame) -> str:
    """Return the "broadcast" or "merge" join hint based on a materialized DataFrame's size."""
    num_rows, num_bytes = _measure_size(df)
    return (
        "broadcast"
        if num_rows <= BROADCAST_ROWS and num_bytes <= BROADCAST_BYTES
        else "merge"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task."""
    materialized = checkpoint(rows)
    return lookup(
        materialized,
        materialized.groupBy(*keys).agg(*agg_exprs),
        keys,
        nulls_match=True,
    )


def _build_skewed_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches the most frequent keys.

    Every other key has either few rows or less than 1/`MAX_SKEWED_KEYS` of all rows.
    """
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    counts = rows.groupBy(F.expr(hash_expr).alias("digest")).count()
    skewed_keys = counts.filter(F.col("count") >= MIN_SKEWED_KEY_ROWS).orderBy(
        F.desc("count")
    )
    hash_literals = ", ".join(
        f"{row.digest}L" for row in skewed_keys.take(MAX_SKEWED_KEYS)
    )
    return (
        F.expr(f"{hash_expr} IN ({hash_literals})") if hash_literals else F.lit(False)
    )


def _measure_size(df: DataFrame) -> tuple[int, int]:
    row_bytes = " + ".join(_value_size_expr(name, dtype) for name, dtype in df.dtypes)
    return tuple(df.selectExpr("count(*)", f"nvl(sum({row_bytes}), 0)").first())


def _value_size_expr(column: str, kind: str) -> str:
    if kind.startswith(("array", "map", "struct")):
        return f"8 + nvl(octet_length(to_json(`{column}`)), 0)"
    return (
        f"8 + nvl(octet_length(`{column}`), 0)" if kind in ("string", "binary") else "8"
    )
