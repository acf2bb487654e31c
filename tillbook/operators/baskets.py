"""Group items into baskets, handling skew where one basket holds a large share of the rows."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.operators.selection import top_n_per_key
from tillbook.workspace import checkpoint

MAX_ARRAY_SIZE = 32


class Baskets:
    """The distinct items in each basket, built from non-null (`basket`, `item`) rows.

    Baskets with up to `list_limit` rows are stored as arrays. Larger ones are stored as one row per
    item in `overflow`. The limit affects only the execution strategy, not the result. Each
    representation is computed on first use and checkpointed.
    """

    def __init__(
        self, basket_items: DataFrame, list_limit: int = MAX_ARRAY_SIZE
    ) -> None:
        self._contents = basket_items.select("basket", "item")
        self.list_limit = list_limit

    @cached_property
    def lists(self) -> DataFrame:
        """Each `basket` with its sorted `items` array, which is empty for large baskets.

        Tasks shuffle at most `list_limit` + 1 rows per basket, enough to detect a large one.
        """
        # Sorting is fastest when the leading key is numeric and nearly unique per basket.
        keys = ["digest", "basket"]
        hashed = self._contents.withColumn("digest", F.hash("basket"))
        top_rows = top_n_per_key(hashed, keys, ["item"], self.list_limit + 1, "place")
        window = Window.partitionBy(*keys)
        is_small = F.count("*").over(window) <= self.list_limit
        items = F.when(is_small, F.array_distinct(F.collect_list("item").over(window)))
        with_items = top_rows.withColumn(
            "items", F.sort_array(items.otherwise(F.array()))
        )
        return checkpoint(with_items.filter("place = 1").select("basket", "items"))

    @cached_property
    def bundles(self) -> DataFrame:
        """Each distinct `items` array, including the empty one, with its count in `baskets`."""
        return checkpoint(
            self.lists.groupBy("items").agg(F.count("*").alias("baskets"))
        )

    @cached_property
    def overflow(self) -> DataFrame | None:
        """The distinct (`basket`, `item`) rows of the large baskets, or None if there are none."""
        large_baskets = self.lists.filter("size(items) = 0").select("basket")
        if not large_baskets.count():
            return None
        return checkpoint(
            lookup(self._contents, large_baskets, ["basket"], "left_semi").distinct()
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self.bundles.selectExpr("nvl(sum(baskets), 0)").first()[0]

    def item_counts(self) -> DataFrame:
        """Return each `item` with the number of `baskets` that contain it."""
        counts = self.bundles.select(F.explode("items").alias("item"), "baskets")
        if self.overflow is not None:
            counts = counts.unionByName(
                self.overflow.selectExpr("item", "1L AS baskets")
            )
        return counts.groupBy("item").agg(F.sum("baskets").alias("baskets"))
