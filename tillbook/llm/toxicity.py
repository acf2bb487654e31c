"""Toxicity scoring with averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each text is represented as a bag of its words' character n-grams. An unseen misspelling shares
most n-grams with the original word, and therefore most of its embeddings.

Spark selects discriminative subwords and converts the training texts to sparse bags. The
embeddings and softmax layer are then fitted jointly in NumPy on a bounded sample of bags.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.optimize import minimize, softmax
from tillbook.llm.selection import count_labels, sample_per_label
from tillbook.llm.words import (
    SLICE_BYTES,
    character_ngrams,
    expand_ranges,
    map_texts,
    to_list_array,
    split_words,
    iter_text_slices,
)
from tillbook.operators.joins import lookup
from tillbook.workspace import checkpoint

SUBWORD_LENGTHS = (3, 4, 5, 6, 7)
# Pad each bag with this many zero vectors so a single subword can't dominate a short text.
BAG_PADDING = 500
# G-test critical value for independence of subword and label at p = 0.001.
MIN_G_STATISTIC = 10.83

# Train on frequencies per thousand subwords to keep embedding values near 1.
_SHARE_SCALE = 1000


class SubwordBags(NamedTuple):
    """Row-sorted COO matrix: `subwords[i]` has relative frequency `shares[i]` in text `rows[i]`."""

    rows: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier that embeds hash `subwords[i]` as `embeddings[i]` and unknown hashes as zeros."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic, assuming equal class priors.

        Null texts and texts with no words score 0.
        """
        return map_texts(self._score_texts, text, "double")

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        word_ids, hashes = character_ngrams(words.vocabulary, SUBWORD_LENGTHS)
        subword_ids = _lookup_subword_indices(hashes, self.subwords)
        is_known = subword_ids >= 0

        def sum_per_text(
            word_indices: np.ndarray, values: np.ndarray | None
        ) -> np.ndarray:
            word_sums = np.bincount(word_indices, values, len(words.vocabulary))
            return np.bincount(words.rows, word_sums[words.ids], len(texts))

        # The linear layer commutes with averaging, so project each subword to two logits first.
        projected = (self.embeddings @ self.weights)[subword_ids[is_known]]
        sums = np.stack(
            [sum_per_text(word_ids[is_known], col) for col in projected.T], axis=1
        )
        bag_sizes = sum_per_text(word_ids, None)
        probabilities = softmax(sums / (bag_sizes + BAG_PADDING)[:, None] + self.bias)
        return pa.array(np.where(bag_sizes > 0, probabilities[:, 1], 0.0))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 10_000,
    max_subwords: int = 50_000,
    max_bag_entries: int = 4_000_000,
    dimensions: int = 8,
    weight_decay: float = 10.0,
) -> ToxicityModel:
    """Train on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Samples about `documents_per_class` IDs per class and weights the classes equally. Embeddings
    are learned for the top `max_subwords` subwords significantly associated with the label. At
    most `max_bag_entries` bag entries are collected to the driver.

    Null labels, IDs and texts are ignored. Texts are deduplicated, and conflicting labels for an
    ID or text resolve to toxic. With only one class present, the model always predicts that class;
    with no examples, it predicts non-toxic.
    """
    examples = checkpoint(
        _sample_training_examples(documents, labels, documents_per_class)
    )
    class_counts = count_labels(examples, "toxic", 2)
    if len(class_counts) < 2:
        bias = np.array([0.0, 10.0 if 1 in class_counts else -10.0])
        return ToxicityModel(
            np.zeros(0, np.uint64), np.zeros((0, 1)), np.zeros((1, 2)), bias
        )
    # Each task emits one count per distinct subword, so pre-aggregation needs large partitions.
    text_bytes = examples.selectExpr("sum(octet_length(text))").first()[0]
    examples = examples.coalesce(text_bytes // (2 * SLICE_BYTES) + 1)
    subwords = _select_subword_features(
        examples, class_counts[0], class_counts[1], max_subwords
    )
    bags, classes = _collect_bags(examples, subwords, max_bag_entries)
    return _fit(bags, classes, subwords, dimensions, weight_decay)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if `score >= threshold`, else 0).

    Each `text` is scored independently by `ToxicityModel.score`. Empty input yields empty output.
    """
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    valid = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    deduped = checkpoint(
        valid.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled = sample_per_label(
        deduped, "toxic", count_labels(deduped, "toxic", 2), per_class
    )
    texts = documents.select("doc_id", "text").filter("text IS NOT NULL")
    return (
        lookup(texts, sampled, ["doc_id"])
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _select_subword_features(
    examples: DataFrame, harmless: int, toxic: int, limit: int
) -> np.ndarray:
    """Return the hashes of up to `limit` subwords associated with the label, ranked by G-test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                bags, hashes = _build_bags(texts)
                is_toxic = batch["toxic"][rows].to_numpy()[bags.rows] == 1
                yield pa.record_batch(
                    {
                        "subword": hashes.view(np.int64),
                        "harmless": np.bincount(
                            bags.subwords[~is_toxic], minlength=len(hashes)
                        ),
                        "toxic": np.bincount(
                            bags.subwords[is_toxic], minlength=len(hashes)
                        ),
                    }
                )

    def log_likelihood(first: Column, second: Column) -> Column:
        x_log_x = [
            x * F.log(F.greatest(x, F.lit(1))) for x in (first, second, first + second)
        ]
        return x_log_x[0] + x_log_x[1] - x_log_x[2]

    harmless_freq = F.sum("harmless")
    toxic_freq = F.sum("toxic")
    g_statistic = 2 * (
        log_likelihood(harmless_freq, toxic_freq)
        + log_likelihood(harmless - harmless_freq, toxic - toxic_freq)
        - log_likelihood(F.lit(harmless), F.lit(toxic))
    )
    significant = (
        examples.mapInArrow(
            count_doc_frequencies, "subword bigint, harmless bigint, toxic bigint"
        )
        .groupBy("subword")
        .agg(g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "subword")
    )
    return np.array([row.subword for row in significant.take(limit)], np.int64).view(
        np.uint64
    )


def _lookup_subword_indices(hashes: np.ndarray, subwords: np.ndarray) -> np.ndarray:
    return pc.index_in(hashes, pa.array(subwords)).fill_null(-1).to_numpy()


def _build_bags(
    texts: pa.Array, subwords: np.ndarray | None = None
) -> tuple[SubwordBags, np.ndarray]:
    """Return the texts' bags and the subword hashes they index (by default, all in `texts`)."""
    words = split_words(texts)
    word_ids, hashes = character_ngrams(words.vocabulary, SUBWORD_LENGTHS)
    if subwords is None:
        subwords = pc.unique(hashes).to_numpy()
    ngrams_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    bag_sizes = (
        np.bincount(words.rows, ngrams_per_word[words.ids], len(texts)) + BAG_PADDING
    )

    subword_ids = _lookup_subword_indices(hashes, subwords)
    word_ids = word_ids[subword_ids >= 0]
    subword_ids = subword_ids[subword_ids >= 0]
    ids_by_word = subword_ids[np.argsort(word_ids, kind="stable")]
    lengths = np.bincount(word_ids, minlength=len(words.vocabulary))
    cols = ids_by_word[
        expand_ranges((np.cumsum(lengths) - lengths)[words.ids], lengths[words.ids])
    ]
    keys = np.repeat(words.rows, lengths[words.ids]) << 32 | cols
    keys, counts = np.unique(keys, return_counts=True)
    return (
        SubwordBags(keys >> 32, keys.astype(np.int32), counts / bag_sizes[keys >> 32]),
        subwords,
    )


def _build_bag_lists(texts: pa.Array, subwords: np.ndarray) -> pa.Array:
    bags, _ = _build_bags(texts, subwords)
    fields = [bags.subwords, bags.shares.astype(np.float32)]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["id", "share"]), bags.rows, len(texts)
    )


def _collect_bags(
    examples: DataFrame, subwords: np.ndarray, max_entries: int
) -> tuple[SubwordBags, np.ndarray]:
    """Collect bags and labels, downsampled to fit `max_entries`, in partition-independent order."""
    bag = map_texts(
        partial(_build_bag_lists, subwords=subwords),
        "text",
        "array<struct<id: int, share: float>>",
    )
    sample_key = (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53).alias("draw")
    featurized = checkpoint(examples.select(sample_key, "toxic", bag.alias("bag")))

    fraction = 1.0
    while True:
        sampled = featurized.filter(F.col("draw") < fraction)
        entry_count = sampled.selectExpr("nvl(sum(size(bag) + 1), 0)").first()[0]
        if entry_count <= max_entries:
            break
        fraction *= 0.9 * max_entries / entry_count

    table = sampled.toArrow().sort_by("draw")
    bags = table["bag"].combine_chunks()
    ids, freqs = (field.to_numpy() for field in bags.flatten().flatten())
    return (
        SubwordBags(pc.list_parent_indices(bags).to_numpy(), ids, freqs),
        table["toxic"].to_numpy(),
    )


def _fit(
    bags: SubwordBags,
    classes: np.ndarray,
    subwords: np.ndarray,
    dimensions: int,
    weight_decay: float,
) -> ToxicityModel:
    """Jointly fit embeddings, weights and bias by minimizing class-balanced cross-entropy."""
    freqs = bags.shares * _SHARE_SCALE
    example_count = len(classes)
    targets = np.eye(2)[classes]
    sample_weights = (0.5 / np.bincount(classes)[classes])[:, None]
    decay = weight_decay / max(example_count, 1)

    def compute_grads(
        embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray
    ) -> list:
        logits = [
            np.bincount(bags.rows, freqs * projected[bags.subwords], example_count)
            for projected in (embeddings @ weights).T
        ]
        errors = sample_weights * (softmax(np.stack(logits, axis=1) + bias) - targets)
        subword_grads = np.stack(
            [
                np.bincount(bags.subwords, freqs * e[bags.rows], len(subwords))
                for e in errors.T
            ],
            axis=1,
        )
        return [
            subword_grads @ weights.T + decay * embeddings,
            embeddings.T @ subword_grads + decay * weights,
            errors.sum(axis=0),
        ]

    rng = np.random.default_rng(0)
    init = [
        rng.normal(0, 0.01, (len(subwords), dimensions)),
        rng.normal(0, 0.3, (dimensions, 2)),
        np.zeros(2),
    ]
    embeddings, weights, bias = minimize(
        compute_grads, init, 200, learning_rate=0.08, per_entry=False
    )
    # Clamp the bias so a text with no selected subwords is not classified as toxic.
    bias[1] = min(bias[1], bias[0] - 0.1)
    return ToxicityModel(subwords, embeddings * _SHARE_SCALE, weights, bias)
