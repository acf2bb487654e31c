"""Detect license notices with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression on binary word n-gram features. It has one class
per license family, one for background text and one for notices of unknown licenses. It is trained
on perturbed copies of the templates and on paragraphs sampled from the corpus, and its
probabilities are calibrated on held-out examples.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.license_notices import (
    FAMILIES,
    GRANT_PHRASES,
    LABELS,
    UNKNOWN,
    templates,
)
from tillbook.llm.optimize import minimize, softmax
from tillbook.llm.words import map_texts, to_list_array, sorted_unique, split_words

CLASSES = (None, *FAMILIES)
NGRAM_WORDS = 3
MIN_PROBABILITY = 0.6
MIN_SIMILARITY = 0.85

# A paragraph continues until a line ends a sentence or the next line has no words, so line
# wrapping does not split a notice.
_PARAGRAPH = re.compile(
    r"[^\n]++(?:(?<![.!?])(?<![.!?][ \r])\n(?=[^\w\n]*+\w)[^\n]++)*"
)
_ARTICLES = ("a", "an", "the")
_SPELLINGS = {"licence": "license", "licenced": "licensed"}
_UNLISTED, _SKIPPED = 0, -1


class Notice(NamedTuple):
    """A paragraph span in code points (`end` exclusive) and its predicted license family."""

    family: str
    start: int
    end: int
    probability: float
    similarity: float
    confirmed: bool


class NgramFeatures:
    """Feature index of the words and word n-grams in the templates. Other n-grams are ignored."""

    def __init__(self, texts: Sequence[str]) -> None:
        words = set(split_words(pa.array(texts)).vocabulary.to_pylist()) - {
            "",
            *_ARTICLES,
        }
        term_ids = {word: term_id for term_id, word in enumerate(sorted(words), 1)}
        term_ids |= {variant: term_ids[word] for variant, word in _SPELLINGS.items()}
        term_ids |= dict.fromkeys(_ARTICLES, _SKIPPED)
        self.word_count = len(words)
        self._words = pa.array(term_ids)
        self._numbers = np.array([*term_ids.values(), _UNLISTED])
        self.codes = sorted_unique(self._ngrams(*self.terms(pa.array(texts)))[1])

    def terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and term id of each word, excluding articles."""
        words = split_words(texts)
        vocab_indices = (
            pc.index_in(words.vocabulary, self._words).fill_null(-1).to_numpy()
        )
        terms = self._numbers[vocab_indices][words.ids]
        return words.rows[terms != _SKIPPED], terms[terms != _SKIPPED]

    def term_lists(self, texts: Sequence[str]) -> list[list[int]]:
        """Return a list of term ids for each text."""
        rows, terms = self.terms(pa.array(texts, pa.string()))
        return to_list_array(pa.array(terms), rows, len(texts)).to_pylist()

    def present(
        self, rows: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row, feature) index pairs in sorted order."""
        rows, codes = self._ngrams(rows, terms)
        features = pc.index_in(codes, pa.array(self.codes)).fill_null(-1).to_numpy()
        return np.divmod(sorted_unique((rows << 32 | features)[features >= 0]), 2**32)

    def _ngrams(
        self, rows: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        has_next = np.append((rows[1:] == rows[:-1]) & (terms[1:] != _UNLISTED), False)
        ends = np.flatnonzero(terms != _UNLISTED)
        ngram_rows, codes = [rows[ends]], [terms[ends]]
        for _ in range(NGRAM_WORDS - 1):
            prefix_codes = codes[-1][has_next[ends]]
            ends = ends[has_next[ends]] + 1
            ngram_rows.append(rows[ends])
            codes.append(prefix_codes * (self.word_count + 1) + terms[ends])
        return np.concatenate(ngram_rows), np.concatenate(codes)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights by feature and class, with the bigrams of each family's templates."""

    features: NgramFeatures
    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, list[frozenset]]

    def scan(self, texts: pa.Array) -> list[list[Notice]]:
        """Return the notices in each text, in paragraph order."""
        matches = [
            (row, match)
            for row, text in enumerate(texts.to_pylist())
            for match in _PARAGRAPH.finditer(text)
        ]
        rows, terms = self.features.terms(
            pa.array([match[0] for _, match in matches], pa.string())
        )
        bounds = np.searchsorted(rows, np.arange(len(matches) + 1))

        notices: list[list[Notice]] = [[] for _ in range(len(texts))]
        for paragraph in np.flatnonzero(
            self._probabilities(rows, terms, len(matches))[:, 0] < 0.5
        ):
            row, match = matches[paragraph]
            notices[row] += self._notices(
                terms[bounds[paragraph] : bounds[paragraph + 1]], match
            )
        return notices

    def _probabilities(
        self, rows: np.ndarray, terms: np.ndarray, num_rows: int
    ) -> np.ndarray:
        active_features = self.features.present(rows, terms)
        return softmax(_sum_rows(*active_features, self.weights, num_rows) + self.bias)

    def _notices(self, terms: np.ndarray, paragraph: re.Match) -> Iterator[Notice]:
        """Yield a paragraph's notices, masking each confirmed one and reclassifying for more."""
        seen_families: set[str] = set()
        while (probs := self._probabilities(np.zeros_like(terms), terms, 1)[0])[
            0
        ] < 0.5:
            bigrams = list(pairwise(terms.tolist()))
            best_class = int(probs[1:].argmax()) + 1
            family = CLASSES[best_class]
            probability = float(probs[best_class])
            similarity, template = _find_best_template(
                self.templates[family], set(bigrams)
            )
            confirmed = similarity >= MIN_SIMILARITY
            if not confirmed and probability < MIN_PROBABILITY:
                family, probability = UNKNOWN, float(1 - probs[0])
            if not seen_families or (
                confirmed and family not in {*seen_families, UNKNOWN}
            ):
                yield Notice(
                    family, *paragraph.span(), probability, similarity, confirmed
                )
            if not confirmed:
                return
            seen_families.add(family)
            terms = _mask_template(terms, bigrams, template)


def train_license_model(
    documents: DataFrame,
    background_paragraphs: int = 2000,
    examples_per_family: int = 300,
) -> LicenseModel:
    """Train the classifier, sampling negative examples from the `text` column of `documents`.

    At most `background_paragraphs` lines of up to 1000 characters are collected to the driver.
    `documents` may be empty.
    """
    features = NgramFeatures(
        [text for family in FAMILIES.values() for text in templates(family)]
    )
    notices = {
        name: features.term_lists(templates(family))
        for name, family in FAMILIES.items()
    }
    bigrams = {
        name: [frozenset(pairwise(t)) for t in lists] for name, lists in notices.items()
    }

    all_bigrams = frozenset().union(*(t for family in bigrams.values() for t in family))
    lines = features.term_lists(_sample_lines(documents, background_paragraphs))
    negatives = [
        line
        for line in lines
        if not (shared := all_bigrams.intersection(pairwise(line)))
        or all(
            _find_best_template(f, shared)[0] < MIN_SIMILARITY for f in bigrams.values()
        )
    ]
    examples = list(
        _generate_training_examples(features, notices, negatives, examples_per_family)
    )
    random.Random(0).shuffle(examples)
    return LicenseModel(features, *_fit(features, examples), bigrams)


def scan_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Add a `notices` array column with one struct per `Notice` found in `text`.

    A notice is confirmed if its paragraph contains at least `MIN_SIMILARITY` of the bigrams of one
    of the family's templates. Unconfirmed notices below `MIN_PROBABILITY` get the unknown family.

    Null or empty text produces an empty array, and long texts are not truncated. Rows are scanned
    independently, and empty input produces empty output. An existing `notices` column is replaced.
    """
    types = (
        pa.string(),
        pa.int64(),
        pa.int64(),
        pa.float64(),
        pa.float64(),
        pa.bool_(),
    )
    arrow_type = pa.list_(pa.struct(zip(Notice._fields, types)))
    return_type = """array<struct<family: string, start: bigint, end: bigint,
        probability: double, similarity: double, confirmed: boolean>>"""
    notices = map_texts(
        lambda texts: pa.array(model.scan(texts), arrow_type), "text", return_type
    )
    return documents.withColumn("notices", notices)


def _find_best_template(
    family: list[frozenset], bigrams: set | frozenset
) -> tuple[float, frozenset]:
    """Return the highest fraction of any template's bigrams in `bigrams`, and that template."""
    best = max(family, key=lambda t: (len(t & bigrams) / len(t), len(t)))
    return len(best & bigrams) / len(best), best


def _mask_template(terms: np.ndarray, bigrams: list, template: frozenset) -> np.ndarray:
    """Return a copy of `terms` with the longest run of template bigrams masked, including ties."""
    matched = np.array([False, *(bigram in template for bigram in bigrams), False])
    starts, stops = np.flatnonzero(matched[1:] != matched[:-1]).reshape(-1, 2).T
    masked = terms.copy()
    for run in np.flatnonzero(stops - starts == (stops - starts).max()):
        masked[starts[run] : stops[run] + 1] = _UNLISTED
    return masked


def _sample_lines(documents: DataFrame, limit: int) -> list[str]:
    """Hash-sample up to `limit` distinct short lines from about `limit` hash-sampled documents."""
    num_buckets = max(documents.count() // max(limit, 1), 1)
    sampled = documents.filter(F.pmod(F.xxhash64("text"), num_buckets) == 0)
    lines = sampled.select(F.explode(F.split("text", "\n")).alias("line"))
    short_lines = lines.filter(F.length("line").between(1, 1000)).distinct()
    return [
        row.line for row in short_lines.orderBy(F.xxhash64("line"), "line").take(limit)
    ]


def _generate_training_examples(
    features: NgramFeatures,
    notices: dict[str, list],
    negatives: list[list[int]],
    per_family: int,
) -> Iterator[tuple[str | None, list[int]]]:
    """Yield (class label, term ids) training examples."""
    rng = random.Random(0)
    prefixes = [
        t
        for t in features.term_lists([*GRANT_PHRASES, *LABELS])
        if t not in notices[UNKNOWN]
    ]
    names = features.term_lists(
        [name for family in FAMILIES.values() for name in family.names]
    )
    suffixes = features.term_lists(
        ["", "license", "public license", "software license"]
    )

    def add_noise(terms: list[int]) -> list[int]:
        """Add random context so that isolated template words do not determine the class."""
        noise = rng.choices(
            range(1, features.word_count + 1), k=rng.choice((0, 0, 3, 10, 30))
        )
        line = rng.choice(negatives) if negatives and rng.random() < 0.3 else []
        return [
            *line,
            _UNLISTED,
            *terms,
            *(t for term in noise for t in (_UNLISTED, term)),
        ]

    for line in negatives:
        yield None, line
    for i in range(per_family):
        for family, family_notices in notices.items():
            terms = list(family_notices[i % len(family_notices)])
            if family == UNKNOWN:
                terms += [_UNLISTED, *rng.choice(suffixes)]
            elif len(terms) > 8:
                terms[rng.randrange(len(terms))] = _UNLISTED
            yield family, add_noise(terms)
        # Hard negatives: a license name or an introductory phrase alone is not a notice.
        for fragment in ([], rng.choice(prefixes), rng.choice(names)):
            yield None, add_noise(fragment)


def _sum_rows(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, count: int
) -> np.ndarray:
    """Multiply a sparse matrix of ones at (`rows`, `columns`) by `values`. Rows must be sorted."""
    sums = np.zeros((count, values.shape[1]))
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    sums[rows[starts]] = np.add.reduceat(values[columns], starts)
    return sums


def _fit(
    features: NgramFeatures, examples: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and bias on 80% of the examples, then temperature-scale them on the rest."""
    count = len(examples)
    labels = np.array([CLASSES.index(name) for name, _ in examples])
    rows, columns = features.present(
        np.repeat(np.arange(count), [len(terms) for _, terms in examples]),
        np.array([term for _, terms in examples for term in terms]),
    )
    column_order = np.argsort(columns, kind="stable")
    transposed = columns[column_order], rows[column_order]
    held_out = np.arange(count) % 5 == 0
    targets = np.eye(len(CLASSES))[labels]

    def compute_gradients(weights: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
        errors = softmax(_sum_rows(rows, columns, weights, count) + bias) - targets
        errors[held_out] = 0
        return [
            _sum_rows(*transposed, errors, len(weights)) + 0.1 * weights,
            errors.sum(axis=0),
        ]

    initial_params = [
        np.zeros((len(features.codes), len(CLASSES))),
        np.zeros(len(CLASSES)),
    ]
    weights, bias = minimize(
        compute_gradients, initial_params, 60, learning_rate=0.3, per_entry=True
    )

    logits = (_sum_rows(rows, columns, weights, count) + bias)[held_out]
    temperature = min(
        np.geomspace(0.5, 4, 25),
        key=lambda value: -np.log(
            (softmax(logits / value) * targets[held_out]).sum(axis=1)
        ).sum(),
    )
    return weights / temperature, bias / temperature
