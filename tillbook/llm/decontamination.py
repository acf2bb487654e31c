"""Detect training documents contaminated with benchmark items.

Each document is run as a BM25 query against an index of the items to retrieve all candidate leaks.
Candidates are then verified by the document's overlap with their question and answer. Matching
ignores case, punctuation and whitespace, and tolerates a few changed words.

The index is shipped to the executors, so the documents are never shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.benchmark_index import LEAK_TYPE, BenchmarkIndex, LeakThresholds
from tillbook.llm.words import map_texts, to_list_array, split_words
from tillbook.operators.ordered import with_running_values
from tillbook.workspace import checkpoint

MIN_ITEM_WORDS = 5
SHARD_BYTES = 8 * 2**20

_LAST_SENTENCE = r"(?s)^(.*(?:[.?!:]\s|\n))(.*[\p{L}\p{N}].*)$"


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer` (its last sentence or line, if any)."""
    question, answer = (
        F.regexp_extract("text", _LAST_SENTENCE, group) for group in (1, 2)
    )
    return benchmark.select(
        "item_id",
        F.when(answer == "", F.col("text")).otherwise(question).alias("question"),
        answer.alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a `leaks` column listing the items (`item_id`, `question`, `answer`) found in `text`.

    Each leak has `item_id` (the sort key), `bm25_share`, `question_overlap` and `answer_overlap`;
    see `LeakThresholds`. Each index shard holds at most `shard_bytes` of items. A larger benchmark
    takes one pass over the documents per shard and produces the same result.

    Null texts, questions and answers are treated as empty, and an empty question or answer has a
    null overlap. Items with fewer than `MIN_ITEM_WORDS` words are ignored because they match by
    chance. Texts and items are never truncated. Items are deduplicated, and each document row is
    evaluated independently. An empty benchmark yields empty lists, and empty `documents` yields no
    rows. An existing `leaks` column is overwritten.
    """
    result_df = documents.withColumn("leaks", F.array().cast(f"array<{LEAK_TYPE}>"))
    for shard, index in enumerate(_build_index_shards(items, thresholds, shard_bytes)):
        if shard:
            result_df = checkpoint(result_df)
        shard_leaks = map_texts(index.find_leaks, "text", f"array<{LEAK_TYPE}>")
        result_df = result_df.withColumn(
            "leaks", F.sort_array(F.concat("leaks", shard_leaks))
        )
    return result_df


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Drop rows in which `find_leaks` detects a leak, preserving all columns."""
    nested_df = documents.select("text", F.struct("*").alias("document"))
    return (
        find_leaks(nested_df, items, thresholds)
        .filter("size(leaks) = 0")
        .select("document.*")
    )


def _build_index_shards(
    items: DataFrame, thresholds: LeakThresholds, shard_bytes: int
) -> Iterator[BenchmarkIndex]:
    """Yield disjoint index shards, all weighted by the BM25 statistics of the full benchmark."""
    text_cols = ["question", "answer"]
    tokenized_df = (
        items.select(
            "item_id",
            *(map_texts(_words, c, "array<string>").alias(c) for c in text_cols),
        )
        .distinct()
        .withColumn("words", F.concat(*text_cols))
        .withColumn("bytes", F.octet_length(F.concat_ws(" ", "words")))
    )
    eligible_df = checkpoint(tokenized_df).filter(F.size("words") >= MIN_ITEM_WORDS)
    cumulative_df = with_running_values(
        eligible_df, [], ["item_id", *text_cols], summed=["bytes"]
    )
    sharded_df = checkpoint(
        cumulative_df.withColumn(
            "shard", F.expr(f"(running_bytes - bytes) div {shard_bytes}")
        )
    )
    item_count, mean_words, shards = sharded_df.selectExpr(
        "count(*)", "avg(size(words))", "sort_array(collect_set(shard))"
    ).first()

    postings_df = sharded_df.select(
        "shard", F.explode(F.array_distinct("words")).alias("term")
    )
    idf = F.log1p((item_count - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias("idf")
    idf_df = checkpoint(
        postings_df.groupBy("term").agg(idf, F.collect_set("shard").alias("shards"))
    )
    for shard in shards:
        yield BenchmarkIndex(
            sharded_df.filter(F.col("shard") == shard)
            .select("item_id", *text_cols)
            .toArrow(),
            idf_df.filter(F.array_contains("shards", shard))
            .select("term", "idf")
            .toArrow(),
            mean_words,
            thresholds,
        )


def _words(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    return to_list_array(words.vocabulary.take(words.ids), words.rows, len(texts))
