"""Row selection helpers for sampling training data and applying deduplication results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_materialized
from tillbook.workspace import checkpoint

ROW_KEY = ["doc_id", "text_hash"]

_SAMPLING_BUCKETS = 2**40


def text_hash() -> Column:
    """Hash `text` to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def count_labels(df: DataFrame, label_col: str, max_labels: int) -> dict:
    """The number of rows of each non-null label, the most frequent first."""
    counts = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .count()
        .take(max_labels + 1)
    )
    if len(counts) > max_labels:
        raise ValueError(f"{label_col} has more than {max_labels} values")
    return dict(sorted(counts, key=lambda pair: (-pair[1], pair[0])))


def sample_per_label(
    df: DataFrame, label_col: str, counts: dict, size: int
) -> DataFrame:
    """Sample about `size` rows per label in `counts`, or all rows if a label has fewer.

    Sampling uses a hash of `doc_id`, so it is deterministic across partitionings and retries.
    """
    if not counts:
        return df.limit(0)
    thresholds = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([_SAMPLING_BUCKETS * size / count for count in counts.values()]),
    )
    return df.filter(
        F.pmod(F.xxhash64("doc_id"), _SAMPLING_BUCKETS) < thresholds[F.col(label_col)]
    )


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked `kept` in `decisions`, which has a `ROW_KEY` row per document.

    Duplicate rows are kept once. Only keys that need dropping or deduplicating are joined to the
    documents, so no text is shuffled as long as those keys are few enough to broadcast.
    """
    kept_counts = decisions.groupBy(*ROW_KEY).agg(
        F.count_if("kept").alias("kept_copies")
    )
    excluded_keys = checkpoint(kept_counts.filter("kept_copies != 1"))
    keyed = documents.select("doc_id", text_hash(), F.struct("*").alias("document"))

    def join_on_keys(keys: DataFrame, how: str) -> DataFrame:
        return lookup_materialized(
            keyed, keys.select(*ROW_KEY), ROW_KEY, how, nulls_match=True
        )

    result = join_on_keys(excluded_keys, "left_anti")
    if not (duplicates := excluded_keys.filter("kept_copies > 1")).isEmpty():
        result = result.unionByName(
            join_on_keys(duplicates, "left_semi").dropDuplicates(ROW_KEY)
        )
    return result.select("document.*")
