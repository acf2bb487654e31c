"""Word tokenization and n-gram hashing of Arrow text columns, for use inside Spark tasks.

Texts are processed in bounded slices, and per-word work runs once per distinct word in a slice.
Task memory therefore scales with the longest text rather than the row count.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_PUNCTUATION = r"[^\p{L}\p{M}\p{N} \n]+"
_PUNCTUATION_AND_DIGITS = r"[^\p{L}\p{M} \n]+"
# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words in text order: `vocabulary[ids[i]]` occurs in text `rows[i]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `SLICE_BYTES`, unless the session already sets a byte limit.

    Spark's default 10,000-row batches hold tens of megabytes of text. Each task buffers several
    copies off-heap, where executor memory is limited.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) pairs of about `SLICE_BYTES`, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_count = max(round(end_offsets.max(initial=0) / SLICE_BYTES), 1)
    splits = (
        np.flatnonzero(np.diff(np.minimum(end_offsets // SLICE_BYTES, slice_count - 1)))
        + 1
    )
    for start, stop in pairwise([0, *splits.tolist(), len(texts)]):
        yield slice(start, stop), texts[start:stop]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, kind: str
) -> Column:
    """Apply `func` to null-filled slices of `text` in an Arrow UDF with return type `kind`."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, kind)(text)


def split_words(texts: pa.Array, digits: bool = True) -> Words:
    """Tokenize texts into lowercase words of letters, combining marks and, optionally, digits."""
    separators = _PUNCTUATION if digits else _PUNCTUATION_AND_DIGITS
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), separators, " ")
    word_lists = pc.ascii_split_whitespace(normalized)
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    rows = pc.list_parent_indices(word_lists).to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    is_nonempty = ids != encoded.dictionary.index("").as_py()
    return Words(encoded.dictionary, ids[is_nonempty], rows[is_nonempty])


def character_ngrams(
    vocabulary: pa.Array, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and 64-bit hash of every character n-gram in the vocabulary.

    Words are padded with a space on each side so prefixes and suffixes get distinct n-grams.
    """
    word_ids, hashes = zip(*ngrams_by_length(vocabulary, lengths))
    return np.concatenate(word_ids), np.concatenate(hashes)


def ngrams_by_length(
    vocabulary: pa.Array, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of `character_ngrams` one n-gram length at a time to limit memory use."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary.cast(pa.string())),
        " ",
    )
    code_points = np.frombuffer(f" {joined[0].as_py()} ".encode("utf-32-le"), np.uint32)
    is_word_char = code_points != ord(" ")
    word_ids = np.cumsum(~is_word_char, dtype=np.int32) - 1

    hashes = np.zeros(len(code_points), np.uint64)
    within_word = is_word_char
    for length in range(1, max(lengths) + 1):
        last_chars = code_points[length - 1 :]
        hashes = extend_hash(hashes[: len(last_chars)], last_chars)
        if length == 2:
            within_word = is_word_char[:-1] | is_word_char[1:]
        elif length > 2:
            within_word = within_word[:-1] & is_word_char[length - 2 : -1]
        if length in lengths:
            yield word_ids[: len(last_chars)][within_word], hashes[within_word]


def extend_hash(hashes: np.ndarray, values: np.ndarray | np.uint64) -> np.ndarray:
    """Return the updated hashes after appending one unsigned value to each sequence."""
    mixed = (hashes ^ values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Much faster than `np.unique` on large integer arrays."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def to_list_array(values: pa.Array, rows: np.ndarray, row_count: int) -> pa.ListArray:
    """Group values into one list per row. The row indices in `rows` must be sorted ascending."""
    offsets = np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
