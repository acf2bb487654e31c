"""Sales star schema with stable surrogate keys for its dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import utc_date
from tillbook.operators.cleaning import clean_transactions
from tillbook.operators.joins import lookup_materialized
from tillbook.operators.ordered import number_in_order
from tillbook.schema import CLEAN_TYPES
from tillbook.sources.generations import GenerationStore
from tillbook.workspace import checkpoint

# Maps each dimension's surrogate key to its natural key, followed by its attribute columns.
DIMENSIONS = {
    "customer_key": ("customer_id",),
    "product_key": ("product_id", "product_category"),
    "market_key": ("country", "region"),
}
NULL_KEY = 0

_FACT_KEYS = ("transaction_id", "event_date")
_MEASURES = ("status", "quantity", "gross_amount", "net_amount")


class SalesMart:
    """A fact table and three dimensions, loaded in monthly batches.

    Each batch (`delivery`) covers one calendar month of `received_at`. Its new natural keys are
    assigned the next surrogate keys in sorted order. Dimensions are committed before the facts
    that reference them, and a batch counts as loaded only once its facts are committed, so an
    interrupted load can safely be rerun.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        def create_store(name: str, column_types: dict[str, str]) -> GenerationStore:
            column_types = column_types | {"delivery": "date"}
            return GenerationStore(spark, f"{path}/{name}", column_types, "delivery")

        fact_types = {name: CLEAN_TYPES[name] for name in (*_FACT_KEYS, *_MEASURES)}
        self.facts = create_store(
            "facts", fact_types | dict.fromkeys(DIMENSIONS, "bigint")
        )
        self.dimensions = {
            key: create_store(
                key.replace("_key", "s"),
                {key: "bigint"} | dict.fromkeys(columns, "string"),
            )
            for key, columns in DIMENSIONS.items()
        }

    def load(
        self, raw_df: DataFrame, catalog_df: DataFrame, markets_df: DataFrame
    ) -> list[date]:
        """Load the batches in `raw_df` that have not been loaded yet and return their months.

        Pending batches are processed together to avoid scanning the input for each one. Surrogate
        keys are the same as if the batches were loaded one at a time, oldest first.
        """
        loaded_months = sorted({folder.partition for folder in self.facts.current()})
        batch_month = F.trunc(utc_date("received_at"), "month")
        pending_df = raw_df.filter(~batch_month.cast("string").isin(loaded_months))
        sales_df = clean_transactions(pending_df).withColumn("delivery", batch_month)

        stack_args = ", ".join(
            f"'{key}', {columns[0]}" for key, columns in DIMENSIONS.items()
        )
        first_seen_df = checkpoint(
            sales_df.selectExpr(
                "delivery", f"stack({len(DIMENSIONS)}, {stack_args}) AS (key, value)"
            )
            .groupBy("key", "value")
            .agg(F.min("delivery").alias("delivery"))
        )
        if first_seen_df.isEmpty():
            return []
        for (key, (natural_key, *_)), attributes_df in zip(
            DIMENSIONS.items(), (None, catalog_df, markets_df)
        ):
            incoming_df = first_seen_df.filter(F.col("key") == key).selectExpr(
                f"value {natural_key}", "delivery"
            )
            members_df = self._add_members(key, incoming_df, attributes_df).select(
                key, natural_key
            )
            sales_df = lookup_materialized(
                sales_df, members_df, [natural_key], "left", nulls_match=True
            )

        staged_folders = self.facts.stage(sales_df, "load")
        self.check_keys(self.facts.read(staged_folders))
        self.facts.commit(staged_folders)
        return sorted(date.fromisoformat(folder.partition) for folder in staged_folders)

    def check_keys(self, facts_df: DataFrame) -> None:
        """Raise `RuntimeError` unless every foreign key matches exactly one dimension row."""
        stack_args = ", ".join(f"'{key}', {key}" for key in DIMENSIONS)
        keys_df = facts_df.selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (name, key)", "0 AS member"
        )
        for key, dimension in self.dimensions.items():
            keys_df = keys_df.union(dimension.read().selectExpr(f"'{key}'", key, "1"))
        counts_df = keys_df.groupBy("name", "key").agg(F.sum("member").alias("rows"))
        if violation := counts_df.filter("rows != 1").first():
            raise RuntimeError(
                f"{violation.name} {violation.key} has {violation.rows} rows in its dimension"
            )

    def read(self) -> DataFrame:
        """Return the facts joined with each dimension's natural key and attributes."""
        facts_df = self.facts.read()
        for key, dimension in self.dimensions.items():
            facts_df = lookup_materialized(
                facts_df, dimension.read().drop("delivery"), [key]
            )
        dimension_cols = (
            name for key, columns in DIMENSIONS.items() for name in (key, *columns)
        )
        return facts_df.select(*_FACT_KEYS, *dimension_cols, *_MEASURES)

    def _add_members(
        self, key: str, incoming_df: DataFrame, attributes_df: DataFrame | None
    ) -> DataFrame:
        """Insert new members with generated surrogate keys and return the full dimension."""
        dimension = self.dimensions[key]
        natural_key = DIMENSIONS[key][0]
        existing_df = dimension.read()
        max_key = existing_df.agg(F.max(key)).first()[0] or NULL_KEY
        new_df = lookup_materialized(
            incoming_df,
            existing_df.select(natural_key),
            [natural_key],
            "left_anti",
            nulls_match=True,
        )

        numbered_df = number_in_order(
            new_df.dropna(), [], ["delivery", natural_key], key
        )
        members_df = numbered_df.withColumn(key, F.col(key) + max_key).unionByName(
            new_df.filter(F.isnull(natural_key)).withColumn(key, F.lit(NULL_KEY))
        )
        if attributes_df is not None:
            members_df = members_df.join(
                attributes_df.select(*DIMENSIONS[key]), natural_key, "left"
            )
        dimension.commit(
            dimension.stage(members_df.hint("rebalance", "delivery"), "load")
        )
        return dimension.read()
