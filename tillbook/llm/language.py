"""Language identification with one Bloom filter of character n-grams per language.

The filters share their hash functions and are stored bit-sliced: each slot holds one bit per
language. ANDing an n-gram's slots therefore gives a bitmask of the languages that contain it. The
predicted language is the one with the highest hit rate after correcting for its filter's false
positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.selection import count_labels, sample_per_label
from tillbook.llm.words import (
    limit_arrow_batch_size,
    map_texts,
    ngrams_by_length,
    split_words,
    iter_text_slices,
)
from tillbook.workspace import checkpoint

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4, 5)
NUM_PROBES = 3
MAX_LANGUAGES = 256
MIN_SCORE = 0.25


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit `i % 8` of `slots[s, i // 8]` is slot `s` of the filter for `languages[i]`.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred` and `score`, that language's corrected n-gram hit rate.

        The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if no
        languages were trained. Texts are never truncated. Ties go to the more common language.
        """
        return map_texts(self._predict_texts, text, "lang_pred string, score double")

    def _predict_texts(self, texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            hit_rates = self._corrected_shares(texts)[has_letters]
            label_ids[has_letters], scores[has_letters] = hit_rates.argmax(
                axis=1
            ), hit_rates.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def _corrected_shares(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, digits=False)
        *hits, ngram_counts = (
            np.bincount(words.rows, counts_per_word[words.ids], len(texts))
            for counts_per_word in self._popcounts(words.vocabulary)
        )
        hit_rates = np.stack(hits, axis=1) / np.maximum(ngram_counts, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-12), 0, 1)

    def _popcounts(self, vocabulary: pa.Array) -> np.ndarray:
        """Count n-gram hits per language and word. The last row holds each word's n-gram total."""
        counts = np.zeros((len(self.languages) + 1, len(vocabulary)), np.int32)
        for word_ids, hashes in ngrams_by_length(vocabulary, NGRAM_LENGTHS):
            slot_masks = (
                self.slots.take(slot, axis=0)
                for slot in _probe_slots(hashes, len(self.slots))
            )
            language_masks = reduce(np.bitwise_and, slot_masks)
            for language_id in range(len(self.languages)):
                is_hit = (
                    language_masks[:, language_id // 8] & (1 << language_id % 8) > 0
                )
                counts[language_id] += np.bincount(
                    word_ids.compress(is_hit), minlength=len(vocabulary)
                )
            counts[-1] += np.bincount(word_ids, minlength=len(vocabulary))
        return counts


def train_language_filters(
    training_df: DataFrame,
    documents_per_language: int = 10_000,
    slot_count: int = 2**22,
    max_freq_ratio: float = 10.0,
) -> LanguageFilters:
    """Train the filters on (`doc_id`, `text`, `lang`) rows, ignoring those without a `lang`.

    About `documents_per_language` rows are sampled per language; `doc_id` is used only for
    sampling. An n-gram is excluded from a language's filter if it is more than `max_freq_ratio`
    times as frequent in another language, which removes noise from quotations and wrong labels.
    Counting is distributed, and only the filters are collected to the driver: `slot_count` bytes
    for every eight languages.
    """
    limit_arrow_batch_size(training_df.sparkSession)
    label_counts = count_labels(training_df, "lang", MAX_LANGUAGES)
    languages = tuple(label_counts)
    slot_bytes = -(-len(label_counts) // 8)
    sample_df = sample_per_label(
        training_df, "lang", label_counts, documents_per_language
    )
    counts_df = (
        sample_df.select("text", "lang")
        .mapInArrow(
            partial(_count_ngrams, languages), "language int, ngram bigint, uses double"
        )
        .groupBy("language", "ngram")
        .agg(F.sum("uses").alias("uses"))
    )
    slots = _build_bloom_filters(
        _select_characteristic_ngrams(counts_df, len(languages), max_freq_ratio),
        slot_count,
        slot_bytes,
    )
    bits_set = [
        np.count_nonzero(slots[:, i // 8] & (1 << i % 8)) for i in range(len(languages))
    ]
    return LanguageFilters(
        languages, slots, (np.array(bits_set) / slot_count) ** NUM_PROBES
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or overwrite the `lang_pred` and `score` columns based on each row's `text`.

    Rows are scored independently by `LanguageFilters.predict`. Empty input yields empty output.
    """
    prediction = filters.predict("text")
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def keep_known_languages(
    documents: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose `text` scores at least `min_score` in a trained language.

    All columns are preserved. If no languages were trained, unknown languages can't be detected,
    so only texts without letters are dropped.
    """
    if not filters.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = filters.predict("text")
    return documents.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _probe_slots(hashes: np.ndarray, slot_count: int) -> Iterator[np.ndarray]:
    """Compute each hash's slot indices using double hashing (Kirsch and Mitzenmacher, 2006)."""
    start = hashes.astype(np.uint32)
    stride = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    return ((start + probe * stride) % slot_count for probe in range(NUM_PROBES))


def _count_ngrams(
    languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for _, texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = split_words(texts, digits=False)
                yield from _ngram_frequencies(texts, languages.index(language))


def _ngram_frequencies(texts: pa.Array, language_id: int) -> Iterator[pa.RecordBatch]:
    words = split_words(texts, digits=False)
    word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
    for word_ids, hashes in ngrams_by_length(words.vocabulary, NGRAM_LENGTHS):
        ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
        counts = np.bincount(ngrams.indices, word_counts[word_ids]).astype(float)
        language_ids = np.full(len(counts), language_id, np.int32)
        yield pa.record_batch(
            {"language": language_ids, "ngram": ngrams.dictionary, "uses": counts}
        )


def _select_characteristic_ngrams(
    counts_df: DataFrame, language_count: int, max_freq_ratio: float
) -> DataFrame:
    checkpointed_df = checkpoint(counts_df)
    totals = dict(checkpointed_df.groupBy("language").sum("uses").collect())
    totals_col = F.lit([totals.get(i, 1.0) for i in range(language_count)]).cast(
        "array<double>"
    )
    freq = F.col("uses") / totals_col[F.col("language")]
    max_freq = F.max(freq).over(Window.partitionBy("ngram"))
    return checkpointed_df.withColumn("highest", max_freq).filter(
        freq * max_freq_ratio >= F.col("highest")
    )


def _build_bloom_filters(
    ngrams_df: DataFrame, slot_count: int, slot_bytes: int
) -> np.ndarray:
    """Build bit-sliced filters from (`language`, `ngram`), collecting only non-zero 64-bit words."""

    def to_bit_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slot in _probe_slots(
                batch["ngram"].to_numpy().view(np.uint64), slot_count
            ):
                bit_indices = (
                    slot.astype(np.int64) * slot_bytes * 8
                    + batch["language"].to_numpy()
                )
                yield pa.record_batch({"bit": bit_indices})

    nonzero_words = (
        ngrams_df.select("language", "ngram")
        .mapInArrow(to_bit_indices, "bit bigint")
        .groupBy(F.expr("bit div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(-(-slot_count * slot_bytes // 8), "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)[: slot_count * slot_bytes].reshape(
        slot_count, slot_bytes
    )
