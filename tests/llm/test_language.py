"""Tests for language identification on held-out documents and synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    collect_column_by_id,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support import make_df
from tillbook.llm import queries
from tillbook.llm.language import (
    identify_languages,
    keep_known_languages,
    train_language_filters,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    rows += [
        (100, generate_text(1, 200, "bo"), "ka"),
        (101, None, "ka"),
        (None, "ωψχ φυτ", None),
    ]
    return make_df(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def filters(labelled):
    return train_language_filters(labelled)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir, "documents")
    }
    rows = queries.language_id(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert len(rows) == len(labels) and all(0.5 < row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    texts = [None, "", " \n", "12 + 3 = 15!", "😀", "bolé", "ω"]
    rows = (
        identify_languages(documents(spark, texts), filters).orderBy("doc_id").collect()
    )
    assert [(row.lang_pred, row.score) for row in rows[:5]] == [("und", 0.0)] * 5
    # The last text matches no filter, so the tie resolves to the most common language.
    assert [(row.lang_pred, row.score) for row in rows[5:]] == [
        ("bo", 1.0),
        ("ka", 0.0),
    ]


def test_long_text_is_scored_without_truncation(spark, filters):
    text = f"{generate_text(1, 100_000, 'ka')} {generate_text(2, 150_000, 'zy')}"
    (row,) = identify_languages(documents(spark, [text]), filters).collect()
    assert (row.lang_pred, row.score) == ("zy", pytest.approx(0.6, abs=0.02))


def test_drops_unknown_languages_and_texts_without_letters(spark, filters):
    texts = [generate_text(500, 50, "zy"), "ωψχ φυτ σρπ", None, "1 2 3", "KATI!!"]
    filtered_df = keep_known_languages(documents(spark, texts), filters)
    assert collect_column_by_id(filtered_df, "doc_id") == [0, 4]


def test_scores_correct_for_false_positives_in_undersized_filters(spark, labelled):
    small_filters = train_language_filters(labelled, slot_count=4096)
    assert small_filters.false_positive_rates.min() > 0.2
    unknown_text = "".join(
        random.Random(0).choices("αβγδεζηθικλμνξοπρστυφχψω   ", k=20_000)
    )
    scored_df = identify_languages(
        documents(spark, [unknown_text, generate_text(999, 300, "bo")]), small_filters
    )
    unknown, known = scored_df.orderBy("doc_id").collect()
    assert unknown.score < 0.1
    assert (known.lang_pred, known.score) == ("bo", pytest.approx(1, abs=0.05))


def test_bitmasks_support_over_eight_languages_and_are_partition_invariant(spark):
    def make_text(language, seed):
        alphabet = [chr(0x4E00 + 8 * language + n) for n in range(8)] + [" "]
        return "".join(random.Random(seed).choices(alphabet, k=300))

    train_df = make_df(
        spark,
        [(n, make_text(n % 11, n), f"l{n % 11}") for n in range(220)],
        LABELLED_SCHEMA,
    )
    first, second = (
        train_language_filters(train_df.repartition(n), 10, 2**16) for n in (1, 3)
    )
    assert np.array_equal(first.slots, second.slots)
    scored_df = identify_languages(
        documents(spark, [make_text(n, -n) for n in range(11)]), first
    )
    assert collect_column_by_id(scored_df, "lang_pred") == [f"l{n}" for n in range(11)]


def test_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    unlabelled_df = make_df(
        spark, [(0, "kati", None), (1, "12", None)], LABELLED_SCHEMA
    )
    filters = train_language_filters(unlabelled_df)
    assert collect_column_by_id(
        identify_languages(unlabelled_df, filters), "lang_pred"
    ) == ["und", "und"]
    assert collect_column_by_id(
        keep_known_languages(unlabelled_df, filters), "doc_id"
    ) == [0]
