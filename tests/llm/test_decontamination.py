"""Tests for retrieval against brute-force scoring and for leak detection on synthetic items."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    collect_column_by_id,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support import make_df, to_tuples
from tillbook.llm import queries
from tillbook.llm.benchmark_index import LeakThresholds
from tillbook.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from tillbook.llm.wand import BlockMaxIndex

QUESTIONS = [generate_text(1000 + n, 30) for n in range(60)]
ANSWERS = [generate_text(2000 + n, 20) for n in range(60)]
ESSAY = generate_text(3000, 700)


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id bigint, question string, answer string")


@pytest.fixture(scope="module")
def items(spark):
    rows = list(zip(range(60), QUESTIONS, ANSWERS))
    rows += [
        rows[0],
        (60, ESSAY, None),
        (61, "Which river flows through Zorn?", "Blue"),
    ]
    rows += [
        (62, "ka ki", "ku"),
        (63, None, None),
        (None, None, "only an answer is left here"),
    ]
    return benchmark(spark, rows)


def within_prose(passage, seed=0):
    return (
        f"{generate_text(seed, 100 + seed)} {passage} {generate_text(-seed - 1, 300)}"
    )


def collect_leaked_ids(df):
    return [
        [leak.item_id for leak in leaks] for leaks in collect_column_by_id(df, "leaks")
    ]


def extract_words(text):
    return re.findall(r"\w+", text)


def is_leaked_reference(text, parts, thresholds):
    matched_words = 0
    for part in filter(None, parts):
        ngram_size = min(len(part), 4)
        spans = [range(i, i + ngram_size) for i in range(len(part) - ngram_size + 1)]
        matches = [
            span
            for span in spans
            if f" {' '.join(part[span.start : span.stop])} " in f" {text} "
        ]
        covered = len(set().union(*matches))
        matched_words += covered * (covered / len(part) >= thresholds.overlap)
    return matched_words >= min(thresholds.words, 0.8 * sum(map(len, parts)))


@pytest.mark.parametrize("threshold", [1, 150, 400, 10**6])
@pytest.mark.parametrize("seed", range(3))
def test_block_max_wand_matches_brute_force_scoring(seed, threshold):
    rng = np.random.default_rng(seed)
    term_probs = rng.random((80, 1)) ** 4
    weights = rng.integers(1, 100, (80, 300)) * (rng.random((80, 300)) < term_probs)
    query_terms = rng.random((120, 80)) < rng.random((120, 1)) / 3

    index = BlockMaxIndex(*weights.nonzero(), weights[weights > 0], term_count=80)
    scores = query_terms @ weights
    expected = [
        [q, item, scores[q, item]] for q, item in np.argwhere(scores >= threshold)
    ]
    assert sorted(index.search(*query_terms.nonzero(), threshold).tolist()) == expected


def test_query_flags_exactly_the_contaminated_documents(spark, sample_dir):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    item_texts = [
        (row["item_id"], normalize(row["text"]))
        for row in read_stored_rows(sample_dir, "benchmark")
    ]
    texts = [
        normalize(row["text"]) for row in read_stored_rows(sample_dir, "documents")
    ]
    expected = [
        [item_id for item_id, item_text in item_texts if item_text in text]
        for text in texts
    ]
    rows = (
        queries.benchmark_decontamination(spark, sample_dir).orderBy("doc_id").collect()
    )
    assert any(expected)
    assert [(row.contaminated, row.item_ids) for row in rows] == [
        (bool(e), e) for e in expected
    ]


def test_questions_and_answers_are_verified_separately(spark, items):
    passages = [
        f"Q: {QUESTIONS[0]}\nAnswer: {ANSWERS[0]}",
        QUESTIONS[1],
        ANSWERS[2],
        ESSAY,
    ]
    passages += [
        "Which river flows through Zorn? It is the Blue.",
        "Only an answer is left here",
    ]
    actual = collect_column_by_id(
        find_leaks(documents(spark, map(within_prose, passages)), items), "leaks"
    )
    assert [[tuple(leak) for leak in leaks] for leaks in actual] == [
        [(0, 1.0, 1.0, 1.0)],
        [(1, 1.0, 1.0, 0.0)],
        [(2, 1.0, 0.0, 1.0)],
        [(60, 1.0, 1.0, None)],
        [(61, 1.0, 1.0, 1.0)],
        [(None, 1.0, None, 1.0)],
    ]


def test_detects_modified_items_and_ignores_superficial_overlap(spark, items):
    words = QUESTIONS[3].split()
    modified = [
        " | ".join(words).upper(),
        " ".join("changed" if n % 9 == 4 else word for n, word in enumerate(words)),
        " ".join(words[:20]),
    ]
    non_leaks = [" ".join(sorted(words)), " ".join(words[:7]), "ka ki ku", "Blue"]
    docs = documents(spark, [*map(within_prose, modified + non_leaks), None, ""])
    assert collect_column_by_id(drop_contaminated(docs, items), "doc_id") == [
        3,
        4,
        5,
        6,
        7,
        8,
    ]


def test_partial_copy_scores_match_brute_force_bm25(spark):
    questions = [extract_words(question) for question in QUESTIONS]
    doc_freq = Counter(word for question in questions for word in set(question))
    idf = {word: math.log1p((60 - n + 0.5) / (n + 0.5)) for word, n in doc_freq.items()}

    def compute_bm25_share(copy, question):
        # All questions have the mean length, so length normalization drops out, leaving only K1.
        weights = {
            word: idf[word] * n * 2.2 / (n + 1.2)
            for word, n in Counter(question).items()
        }
        return sum(weights[word] for word in set(copy)) / sum(weights.values())

    copies = [
        (n, words[i : i + 15]) for n, words in enumerate(questions) for i in range(16)
    ]
    shares = {
        (doc_id, n): compute_bm25_share(copy, questions[n])
        for doc_id, (n, copy) in enumerate(copies)
    }
    expected = {pair: value for pair, value in shares.items() if value >= 0.4}

    docs = documents(spark, [" ".join(copy) for _, copy in copies])
    benchmark_df = benchmark(
        spark, [(n, question, None) for n, question in enumerate(QUESTIONS)]
    )
    rows = enumerate(collect_column_by_id(find_leaks(docs, benchmark_df), "leaks"))
    actual = {
        (doc_id, leak.item_id): leak.bm25_share
        for doc_id, leaks in rows
        for leak in leaks
    }
    assert len(expected) > len(copies) / 2
    assert {pair: actual.get(pair, 0) for pair in expected} == pytest.approx(
        expected, abs=1e-4
    )


def test_detects_leak_of_only_the_shorter_item_part(spark):
    short, long = (
        [generate_text(4000 + size + n, size + n % 3) for n in range(6)]
        for size in (10, 50)
    )
    rows = [
        (n, short[n], long[n]) if n < 3 else (n, long[n], short[n]) for n in range(6)
    ]
    leaks_df = find_leaks(
        documents(spark, map(within_prose, short)), benchmark(spark, rows)
    )
    assert collect_leaked_ids(leaks_df) == [[n] for n in range(6)]


@pytest.mark.parametrize(
    "thresholds",
    [
        LeakThresholds(),
        LeakThresholds(overlap=0.3, words=6),
        LeakThresholds(overlap=1, words=20),
    ],
)
def test_retrieval_matches_brute_force_verification(spark, thresholds):
    sizes = [(q, a) for q in (5, 9, 10, 12, 30, 150) for a in (0, 1, 3, 9, 11, 50)]
    qa_pairs = [
        (generate_text(5000 + n, q), generate_text(6000 + n, a))
        for n, (q, a) in enumerate(sizes)
    ]
    parts = [
        (extract_words(question), extract_words(answer))
        for question, answer in qa_pairs
    ]
    texts = []
    for question, answer in parts:
        half = len(question) // 2
        fragments = [question[i : i + 5] for i in range(0, half + 1, 5)] + [answer]
        scattered = [word for fragment in fragments for word in fragment + ["x"] * 130]
        texts += map(
            " ".join, [question, answer, question[half:], answer + question, scattered]
        )

    expected = [
        [
            n
            for n, item in enumerate(parts)
            if is_leaked_reference(text, item, thresholds)
        ]
        for text in texts
    ]
    benchmark_df = benchmark(
        spark, [(n, *qa_pair) for n, qa_pair in enumerate(qa_pairs)]
    )
    assert any(expected) and not all(expected)
    assert (
        collect_leaked_ids(
            find_leaks(documents(spark, texts), benchmark_df, thresholds)
        )
        == expected
    )


def test_detects_items_at_any_offset_with_or_without_index_sharding(spark, items):
    texts = [
        f"{generate_text(n, n)} {QUESTIONS[n % 60]} {generate_text(n, n % 3 * 40)}"
        for n in range(200)
    ]
    texts.append(f"{QUESTIONS[59]} {generate_text(7, 400_000)} {QUESTIONS[4]}")
    unsharded_df, sharded_df = (
        find_leaks(documents(spark, texts), items, shard_bytes=size)
        for size in (10**6, 12_000)
    )
    unsharded_leaks = collect_column_by_id(unsharded_df, "leaks")
    assert collect_leaked_ids(unsharded_df) == [[n % 60] for n in range(200)] + [
        [4, 59]
    ]
    assert all(leak.bm25_share == 1 for leaks in unsharded_leaks for leak in leaks)
    assert collect_column_by_id(sharded_df, "leaks") == unsharded_leaks


def test_empty_benchmark_flags_nothing(spark):
    assert collect_leaked_ids(
        find_leaks(documents(spark, QUESTIONS[:2]), benchmark(spark, []))
    ) == [[], []]


def test_split_question_answer_uses_last_sentence_as_answer(spark):
    texts = [
        "One. Why two? Answer: three.",
        "Line\nlast line\n",
        "Just one sentence. ",
        None,
    ]
    items_df = make_df(spark, list(enumerate(texts)), "item_id bigint, text string")
    assert to_tuples(
        split_question_answer(items_df).orderBy("item_id").drop("item_id")
    ) == [
        ("One. Why two? Answer: ", "three."),
        ("Line\n", "last line\n"),
        ("Just one sentence. ", ""),
        (None, None),
    ]
