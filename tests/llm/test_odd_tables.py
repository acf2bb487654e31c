"""Edge-case tests for every operator: empty tables, nulls, duplicates and column name conflicts."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows
from tillbook.catalog import get_module_queries
from tillbook.llm import queries
from tillbook.llm.__main__ import main
from tillbook.llm.chats import format_chats
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.exact_dedup import exact_duplicates
from tillbook.llm.html_text import extract_main_text
from tillbook.llm.language import identify_languages, train_language_filters
from tillbook.llm.license_scan import scan_licenses, train_license_model
from tillbook.llm.packing import pack_documents
from tillbook.llm.secret_scan import scan_secrets
from tillbook.llm.simhash import near_duplicates
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model

# The credential in this text is fake.
TEXT = f"{generate_text(0, 30)} token=made-up-1. All rights reserved.".replace(
    "\n", " "
)
ROWS = [(1, TEXT), (1, TEXT), (None, TEXT), (2, None), (3, "")]


def build_expected_rows(value_if_text, value_if_empty):
    return [
        (doc_id, value_if_text if text else value_if_empty) for doc_id, text in ROWS
    ]


@pytest.fixture(scope="module")
def odd(spark):
    """Return ROWS with every operator's input columns, plus columns with conflicting names."""
    doc_id = F.col("doc_id")
    text = F.col("text")
    null_string = F.lit(None).cast("string")
    input_cols = {
        "lang": F.lit("ka"),
        "toxic": F.lit(1),
        "html": text,
        "question": text,
    }
    input_cols |= {
        "item_id": doc_id,
        "answer": null_string,
        "conv_id": doc_id,
        "turn": doc_id,
    }
    conflicting_cols = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    return (
        documents(spark, ROWS)
        .coalesce(2)
        .withColumns(input_cols | conflicting_cols | {"role": null_string})
    )


CASES = {
    "exact": (exact_duplicates, "keep_id", build_expected_rows(1, 3)),
    "near": (near_duplicates, "component_id", build_expected_rows(1, 2)),
    "language": (
        lambda df: identify_languages(df, train_language_filters(df)),
        "lang_pred",
        build_expected_rows("ka", "und"),
    ),
    "toxicity": (
        lambda df: score_toxicity(df, train_toxicity_model(df, df)),
        "predicted",
        build_expected_rows(1, 0),
    ),
    "licences": (
        lambda df: scan_licenses(df, train_license_model(df)),
        "notices.family",
        build_expected_rows(["proprietary"], []),
    ),
    "secrets": (scan_secrets, "secrets.kind", build_expected_rows(["assign"], [])),
    "html": (extract_main_text, "text", build_expected_rows(TEXT, "")),
    "leaks": (
        lambda df: find_leaks(df, df),
        "leaks.item_id",
        build_expected_rows([None, 1], []),
    ),
    "packing": (pack_documents, "length > 1", build_expected_rows(True, False)),
}


@pytest.mark.parametrize("case", CASES)
def test_operator_handles_edge_case_rows(odd, case):
    operator, output_expr, expected = CASES[case]
    assert_same_rows(operator(odd).selectExpr("doc_id", output_expr), expected)


def test_format_chats_deduplicates_edge_case_conversations(odd):
    formatted_df = format_chats(odd).select("conv_id", "n_turns", "copies")
    assert_same_rows(formatted_df, [(1, 1, 2), (2, 1, 2)])


@pytest.mark.parametrize("name", get_module_queries(queries))
def test_empty_tables_produce_empty_output(spark, tmp_path, name):
    main([name, write_corpus(tmp_path / "tables"), f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").isEmpty()
