"""A BM25 index of benchmark items, queried by document and passage to detect contamination."""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.wand import BlockMaxIndex
from tillbook.llm.words import (
    expand_ranges,
    extend_hash,
    to_list_array,
    sorted_unique,
    split_words,
)

# Passages are two strides long and overlap by one stride, so any section fits within some passage.
STRIDE_WORDS = 64
SHINGLE_WORDS = 4
SHORT_ITEM_SHARE = 0.8
K1, B = 1.2, 0.75

LEAK_TYPE = "struct<item_id: bigint, bm25_share: double, question_overlap: double, answer_overlap: double>"

_FULL_SCORE = 2**20


class LeakThresholds(NamedTuple):
    """Thresholds for flagging an item as leaked and for including a passage in the leak's score.

    A question or answer matches if `SHINGLE_WORDS`-word shingles shared with the document cover at
    least the fraction `overlap` of its words. An item is leaked if its matching parts have at least
    `words` covered words or, for a short item, 80% of all its words.

    A passage retrieves an item if it scores at least `bm25_share` of an item section's self-match
    score. Copies that are fragmented or consist of common words can score lower, so whole documents
    are searched using the lower bound on a leak's score as the cutoff, regardless of `bm25_share`.
    """

    bm25_share: float = 0.4
    overlap: float = 0.5
    words: int = 10


class BenchmarkIndex:
    """Index built from tokenized items (`item_id`, `question`, `answer`) and terms (`term`, `idf`)."""

    def __init__(
        self,
        items: pa.Table,
        terms: pa.Table,
        avg_length: float,
        thresholds: LeakThresholds,
    ) -> None:
        self._thresholds = thresholds
        self._item_ids = items["item_id"].combine_chunks()
        self._terms = terms["term"].combine_chunks()
        questions, answers = (
            self._numbered(items[part]) for part in ("question", "answer")
        )

        idf = terms["idf"].to_pylist()
        avg_length = min(avg_length, STRIDE_WORDS)
        postings = []
        section_items = []
        min_scores = []
        indexed_parts = []
        for item_idx, parts in enumerate(zip(questions, answers)):
            for group in _select_indexed_parts(parts, thresholds.words):
                indexed_parts += group
                for section in _split_sections(np.concatenate(group)):
                    weights = _term_weights(section, idf, avg_length)
                    postings.append(
                        np.array([(t, len(section_items), w) for t, w in weights])
                    )
                    section_items.append(item_idx)
                    min_scores.append(
                        _score_lower_bound(section, dict(weights), thresholds.overlap)
                    )
        self._section_items = np.array(section_items)
        self._least_scores = np.array(min_scores)
        self._index = BlockMaxIndex(*np.concatenate(postings).T, len(self._terms))
        self._shingles = dict(_shingles_by_width(indexed_parts))

        # Part 2i is the question of item i, and part 2i + 1 is its answer.
        parts = [part for pair in zip(questions, answers) for part in pair]
        self._words = np.concatenate(parts)
        self._part_lengths = np.array([len(part) for part in parts])
        self._part_starts = np.cumsum(self._part_lengths) - self._part_lengths

    def find_leaks(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items leaked in each text, as a list of `LEAK_TYPE` structs."""
        words = split_words(texts)
        thresholds = self._thresholds
        terms = (
            pc.index_in(words.vocabulary, self._terms)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        rows, items, bm25_shares = self._retrieve(words.rows, terms)

        parts = np.stack([2 * items, 2 * items + 1], axis=1)
        lengths = self._part_lengths[parts]
        covered_counts = self._covered_words(
            words.rows, terms, np.repeat(rows, 2), parts.ravel()
        )
        covered_counts = covered_counts.reshape(-1, 2)
        overlaps = covered_counts / np.maximum(lengths, 1)
        num_matched = (covered_counts * (overlaps >= thresholds.overlap)).sum(axis=1)
        leaked = num_matched >= np.minimum(
            thresholds.words, SHORT_ITEM_SHARE * lengths.sum(axis=1)
        )

        fields = {
            "item_id": self._item_ids.take(items[leaked]),
            "bm25_share": pa.array(bm25_shares[leaked]),
            "question_overlap": pa.array(
                overlaps[leaked, 0], mask=lengths[leaked, 0] == 0
            ),
            "answer_overlap": pa.array(
                overlaps[leaked, 1], mask=lengths[leaked, 1] == 0
            ),
        }
        return to_list_array(
            pa.record_batch(fields).to_struct_array(), rows[leaked], len(texts)
        )

    def _numbered(self, word_lists: pa.ChunkedArray) -> list[np.ndarray]:
        term_ids = pc.index_in(pc.list_flatten(word_lists), self._terms).to_numpy()
        return np.split(
            term_ids, np.cumsum(pc.list_value_length(word_lists).to_numpy())[:-1]
        )

    def _retrieve(
        self, rows: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (row, item) candidate pairs and the highest normalized score of each."""
        text_hits = self._search_texts(rows, terms)
        # A text with no document-level hits has no leaks, so skip scoring its passages.
        is_candidate = np.isin(rows, text_hits[:, 0])
        passage_hits = self._search_passages(rows[is_candidate], terms[is_candidate])

        hit_rows, sections, scores = np.concatenate([text_hits, passage_hits]).T
        hits, inverse = np.unique(
            hit_rows << 32 | self._section_items[sections], return_inverse=True
        )
        max_scores = np.zeros(len(hits))
        np.maximum.at(max_scores, inverse, np.minimum(scores / _FULL_SCORE, 1))
        return hits >> 32, hits % 2**32, max_scores

    def _search_texts(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return (row, section, score) hits, with at least one section for every item a text leaks.

        Each query uses only words in shingles shared with some item, as no others affect overlap.
        """
        known_positions = np.flatnonzero(terms >= 0)
        is_shared = np.zeros(len(terms), bool)
        for width, shingles in self._shingles.items():
            starts = _shingle_starts(known_positions, rows, width)
            hashes = _shingle_hashes(np.zeros_like(starts), terms, starts, width)
            starts = starts[pc.is_in(hashes, shingles).to_numpy(zero_copy_only=False)]
            is_shared[starts[:, None] + np.arange(width)] = True
        pairs = sorted_unique(rows[is_shared] << 32 | terms[is_shared])
        hits = self._index.search(pairs >> 32, pairs % 2**32, self._least_scores.min())
        return hits[hits[:, 2] >= self._least_scores[hits[:, 1]]]

    def _search_passages(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return (row, section, score) hits for passages that meet the `bm25_share` threshold."""
        # At each stride boundary of a text, one passage ends and another starts.
        word_counts = np.bincount(rows)
        passage_ends = np.cumsum(word_counts // STRIDE_WORDS + 2)
        text_offsets = np.cumsum(word_counts) - word_counts
        positions = np.flatnonzero(np.append(self._index.has_postings(), False)[terms])
        strides = (positions - text_offsets[rows[positions]]) // STRIDE_WORDS
        pairs = (np.append(0, passage_ends)[rows[positions]] + strides) << 32 | terms[
            positions
        ]
        # Skip the half-length passages at either end; adjacent passages already contain them.
        in_next_passage = (strides == 0) | (
            strides < (word_counts[rows[positions]] - 1) // STRIDE_WORDS
        )
        pairs = sorted_unique(
            np.concatenate([pairs[strides > 0], pairs[in_next_passage] + (1 << 32)])
        )

        threshold = max(math.ceil(self._thresholds.bm25_share * _FULL_SCORE), 1)
        passages, sections, scores = self._index.search(
            pairs >> 32, pairs % 2**32, threshold
        ).T
        return np.column_stack(
            [np.searchsorted(passage_ends, passages, "right"), sections, scores]
        )

    def _covered_words(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        candidate_rows: np.ndarray,
        parts: np.ndarray,
    ) -> np.ndarray:
        """Count the words of each part covered by shingles shared with its candidate row's text."""
        lengths = self._part_lengths[parts]
        widths = np.minimum(lengths, SHINGLE_WORDS)
        words = self._words[expand_ranges(self._part_starts[parts], lengths)]
        part_idx = np.repeat(np.arange(len(parts)), lengths)
        text_positions = np.flatnonzero((terms >= 0) & np.isin(rows, candidate_rows))

        is_covered = np.zeros(len(words), bool)
        for width in set(widths.tolist()) - {0}:
            item_starts = _shingle_starts(
                np.flatnonzero(widths[part_idx] == width), part_idx, width
            )
            text_starts = _shingle_starts(text_positions, rows, width)
            is_shared = pc.is_in(
                _shingle_hashes(
                    candidate_rows[part_idx[item_starts]], words, item_starts, width
                ),
                pa.array(_shingle_hashes(rows[text_starts], terms, text_starts, width)),
            )
            for offset in range(width):
                is_covered[
                    item_starts[is_shared.to_numpy(zero_copy_only=False)] + offset
                ] = True
        return np.bincount(part_idx[is_covered], minlength=len(parts))


def _select_indexed_parts(
    parts: tuple[np.ndarray, ...], min_words: int
) -> list[list[np.ndarray]]:
    """Return one group per part with at least `min_words` words, or else one combined group.

    When a long part exists, the short one alone can't be a leak, so every leak matches some group.
    """
    parts = [part for part in parts if len(part)]
    return [[part] for part in parts if len(part) >= min_words] or [parts]


def _split_sections(words: np.ndarray) -> list[list[int]]:
    return [
        chunk.tolist()
        for chunk in np.array_split(words, math.ceil(len(words) / STRIDE_WORDS))
    ]


def _term_weights(
    section: list[int], idf: list[float], avg_length: float
) -> list[tuple[int, int]]:
    """Compute a section's BM25 term weights, normalized to sum to `_FULL_SCORE`."""
    length_norm = K1 * (1 - B + B * len(section) / avg_length)
    weights = {
        t: idf[t] * tf * (K1 + 1) / (tf + length_norm)
        for t, tf in Counter(section).items()
    }
    total = sum(weights.values())
    return [(t, math.ceil(w / total * _FULL_SCORE)) for t, w in weights.items()]


def _score_lower_bound(
    section: list[int], weights: dict[int, int], min_overlap: float
) -> int:
    """Return a lower bound on the score of a leak whose best-covered section is this one.

    The worst case covers the lowest-weight words. A term's weight is split across its occurrences.
    """
    term_counts = Counter(section)
    min_covered = max(int(min(min_overlap, SHORT_ITEM_SHARE) * len(section)), 1)
    return max(
        sum(sorted(weights[t] // term_counts[t] for t in section)[:min_covered]), 1
    )


def _shingles_by_width(parts: list[np.ndarray]) -> Iterator[tuple[int, pa.Array]]:
    """Yield distinct shingle hashes by width. A part under `SHINGLE_WORDS` words is one shingle."""
    lengths = np.array([len(part) for part in parts])
    widths = np.minimum(lengths, SHINGLE_WORDS)
    words = np.concatenate(parts)
    part_idx = np.repeat(np.arange(len(parts)), lengths)
    for width in set(widths.tolist()):
        starts = _shingle_starts(
            np.flatnonzero(widths[part_idx] == width), part_idx, width
        )
        hashes = _shingle_hashes(np.zeros_like(starts), words, starts, width)
        yield width, pa.array(sorted_unique(hashes))


def _shingle_starts(
    positions: np.ndarray, segment_ids: np.ndarray, width: int
) -> np.ndarray:
    positions = positions[positions + width <= len(segment_ids)]
    return positions[segment_ids[positions] == segment_ids[positions + width - 1]]


def _shingle_hashes(
    rows: np.ndarray, terms: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    hashes = rows.astype(np.uint64) << np.uint64(32)
    for offset in range(width):
        hashes = extend_hash(hashes, terms[starts + offset].astype(np.uint32))
    return hashes
