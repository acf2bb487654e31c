"""Tests for chunk-based exact deduplication, checked against direct text comparison."""

import hashlib
from collections import defaultdict

import pytest

from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, assert_same_table, run_sql
from tillbook.llm import exact_dedup, queries
from tillbook.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    with_content_chunks,
)
from tillbook.plain_sql import load_statements

LONG = generate_text(1, 3000)
TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        "Été",
        "été",
        "ÉTÉ",
        "ÉTé",
        "K",
        "K",
        "😀" * 3000,
        "x" * 5000,
    ),
    *("a. b.", "b. a.", " b.a.", "a. b. b.", "A. B."),
    *(LONG, LONG.upper(), LONG + " ", LONG[:-1] + "?", LONG.replace(".", ",", 1)),
    *(generate_text(n % 40, 60) for n in range(60)),
]


def exact_duplicates_reference(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(load_statements()["exact_dedup"], sample_dir)
    assert_same_table(queries.exact_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize(("chunk_bytes", "hash_bits"), [(2048, 63), (1, 63), (64, 2)])
def test_groups_are_exact_regardless_of_chunk_size_and_hash_collisions(
    spark, chunk_bytes, hash_bits
):
    result = exact_duplicates(documents(spark, TEXTS), chunk_bytes, hash_bits)
    assert_same_rows(
        result.drop("text_hash"), exact_duplicates_reference(enumerate(TEXTS))
    )


def test_skewed_group_is_complete_with_shuffle_joins(spark, shuffled_joins):
    texts = ["the same"] * 300 + TEXTS
    result = exact_duplicates(documents(spark, texts))
    assert_same_rows(
        result.drop("text_hash"), exact_duplicates_reference(enumerate(texts))
    )


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [LONG, f"A new opening. {LONG}", "x" * 5000, ""]
    rows = (
        with_content_chunks(documents(spark, texts), "text", 256)
        .orderBy("doc_id")
        .collect()
    )
    assert ["".join(row.chunks) for row in rows] == texts
    assert len(rows[0].chunks) > 30
    assert len(set(rows[0].chunks) - set(rows[1].chunks)) <= 2


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (2, "a"), (3, "b"), (3, "c"), (4, "c")]
    rows += [(None, "d"), (None, "d"), (None, "a")]
    deduped_df = drop_exact_duplicates(documents(spark, rows)).selectExpr(
        "doc_id", "lower(text)"
    )
    assert_same_rows(deduped_df, [(2, "a"), (3, "b"), (4, "c"), (None, "d")])


def test_plans_have_no_python_udfs_and_chunk_once_per_pass(
    spark, monkeypatch, sample_dir
):
    plans = []
    original_checkpoint = exact_dedup.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(exact_dedup, "checkpoint", checkpoint_spy)
    queries.exact_dedup(spark, sample_dir)
    assert [plan.count("regexp_extract_all") for plan in plans] == [1, 1]
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )
