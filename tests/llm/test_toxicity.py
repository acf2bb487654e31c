"""Tests for toxicity scoring, using held-out labels and synthetic insults."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    collect_column_by_id,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support import make_df
from tillbook.llm import queries, toxicity
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model

INSULTS = ("glorpwhistle", "snozzfench")


def generate_toxic_text(seed, insults=INSULTS, num_words=150):
    rng = random.Random(seed)
    indexed_words = enumerate(generate_text(seed, num_words).split(" "))
    return " ".join(
        rng.choice(insults) if n % 30 == 7 else word for n, word in indexed_words
    )


def labels(spark, rows):
    return make_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 150)
        for n in range(300)
    ] + [None]
    label_rows = [(n, int(n % 5 == 0)) for n in range(301)]
    return documents(spark, texts), labels(
        spark, label_rows + [(0, 0), (1, None), (None, 1), (2, 7)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_predicts_held_out_labels(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_stored_rows(f"{data_dir}/sf0.1", "labels")
    }
    rows = queries.toxicity_scores(spark, f"{data_dir}/sf0.1").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    eval_pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert np.mean([predicted for toxic, predicted in eval_pairs if toxic]) >= 0.9
    assert np.mean([predicted for toxic, predicted in eval_pairs if not toxic]) <= 0.01


def test_generalizes_to_unseen_misspellings(spark, model):
    spellings = [
        "GLORPWHISTLE!!",
        "glorpwhistlle",
        "snozzfenchy",
        "ssnozzfench",
        "harmless",
    ]
    scored_df = score_toxicity(
        documents(spark, [generate_toxic_text(900, [s]) for s in spellings]), model
    )
    assert collect_column_by_id(scored_df, "predicted") == [1, 1, 1, 1, 0]


def test_texts_without_words_score_zero_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text(1, 200_000)
    texts = [None, "", "?!", long_text, f"{long_text} {' '.join(INSULTS * 4000)}"]
    scores = collect_column_by_id(
        score_toxicity(documents(spark, texts), model), "score"
    )
    assert scores[:3] == [0, 0, 0]
    assert scores[3] < 0.5 < scores[4]


def test_training_respects_max_bag_entries(spark, training, monkeypatch):
    entry_counts, original_fit = [], toxicity._fit

    def fit_spy(bags, *args):
        entry_counts.append(len(bags.rows))
        return original_fit(bags, *args)

    monkeypatch.setattr(toxicity, "_fit", fit_spy)
    model = train_toxicity_model(
        *training, documents_per_class=50, max_bag_entries=1500
    )
    assert 0 < entry_counts[0] <= 1500
    scored_df = score_toxicity(
        documents(spark, [generate_toxic_text(901), generate_text(901, 150)]), model
    )
    assert collect_column_by_id(scored_df, "predicted") == [1, 0]


@pytest.mark.parametrize(
    ("marks", "predicted"),
    [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(0, 1), (1, 0)], 0)],
)
def test_predicts_constant_class_with_too_few_labels(spark, marks, predicted):
    docs_df = documents(spark, ["kati", "runa", "other"])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels(spark, marks))
    )
    assert collect_column_by_id(scored_df, "predicted") == [predicted] * 3
