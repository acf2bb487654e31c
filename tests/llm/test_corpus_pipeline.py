"""Pipeline tests on a synthetic corpus with rows for each filter stage to remove."""

from itertools import chain

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, generate_text, write_corpus
from tillbook.llm.tables import read_table

ITEM = generate_text(500, 40)
CLEAN_DOCS = [
    (n, generate_text(n, 200, lang), lang) for n, lang in enumerate(["ka", "bo"] * 15)
]
CLEAN_DOCS += [
    (30, generate_text(30, 60_000), None),
    (None, generate_text(31, 200), "ka"),
]
# Rows each stage should remove. Exact deduplication keeps the row with the highest id.
REMOVED_BY_STAGE = {
    "language_id": [
        (40, None, "ka"),
        (41, "", None),
        (42, "1 + 1", "bo"),
        (43, "ωψχ φυτ", None),
    ],
    "exact_dedup": [CLEAN_DOCS[0], (-1, CLEAN_DOCS[2][1].upper(), "ka")],
    "simhash_near_dedup": [
        (50, CLEAN_DOCS[4][1].replace(" ", "  "), "ka"),
        (51, CLEAN_DOCS[30][1] + " ka"),
    ],
    "benchmark_decontamination": [
        (60, f"{generate_text(60, 100)} {ITEM} {generate_text(61, 100)}", "ka")
    ],
}


def ids(rows):
    return sorted((row[0] for row in rows), key=str)


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory):
    rows = list(chain(CLEAN_DOCS, *REMOVED_BY_STAGE.values()))
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, benchmark=[(0, ITEM)]
    )


def test_each_stage_drops_only_expected_rows_and_preserves_columns(
    spark, tables_dir, tmp_path
):
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "with.dot"], F.lit("clash"))
    docs = read_table(spark, tables_dir, "documents").withColumns(extra_columns)
    input_dtypes = docs.dtypes
    input_rows = set(docs.collect())
    pending = dict(REMOVED_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tables_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        del pending[name]
        assert ids(docs.collect()) == ids(chain(CLEAN_DOCS, *pending.values()))
        assert docs.dtypes == input_dtypes and set(docs.collect()) <= input_rows


def test_run_packs_all_tokens_of_clean_documents(spark, tables_dir):
    packed_df = (
        corpus_pipeline.run(spark, tables_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    rows = packed_df.collect()
    assert ids(rows) == ids(CLEAN_DOCS)
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    corpus_pipeline.main([write_corpus(tmp_path / "tables"), f"{tmp_path}/sequences"])
    assert spark.read.parquet(f"{tmp_path}/sequences").isEmpty()
