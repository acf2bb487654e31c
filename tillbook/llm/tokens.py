"""Encode texts as token IDs using a `tokenizers` JSON definition."""

import json
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 16 * 2**20

_FRAGMENT_BATCH_SIZE = 128
_SPACES, _STOPS = b" \n", b".,"


class TextEncoder:
    """A caching equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`.

    A byte-level tokenizer never merges a word with trailing whitespace or punctuation, so texts
    can be split at those boundaries and each distinct fragment encoded once and cached. This is
    several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_after_words = _respects_word_boundaries(json.loads(tokenizer_json))
        self._forget()

        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs as packed `ID_TYPE` bytes. Texts must not be null."""
        if not self._cuts_after_words:
            return [self._ids([text]).tobytes() for text in texts.to_pylist()]
        fragments = _split_at_word_boundaries(texts)
        dict_encoded = fragments.values.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        token_ids = self._known_ids.take(cache_indices[dict_encoded.indices])
        ids_by_text = pa.LargeListArray.from_arrays(fragments.offsets, token_ids)
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """Ensure the given distinct fragments are cached and return their cache indices."""
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._forget()
        # Build the hash table on the fragments, not the cache, to limit it to one slice's vocabulary.
        matches = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())

        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        new_ids = self._encode_fragments(misses.to_numpy(zero_copy_only=False).tolist())
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.array(new_ids, pa.large_binary())]
        )
        return cache_indices

    def _encode_fragments(self, fragments: list[str]) -> list[bytes]:
        """Encode fragments, batching whitespace-prefixed words (which never merge) to save calls."""
        words = [f for f in fragments if f[0] in " \n" and not f[-1].isspace()]
        ids = self._ids(
            ["".join(batch) for batch in batched(words, _FRAGMENT_BATCH_SIZE)]
        )
        byte_offsets = np.cumsum([0, *(len(word.encode()) for word in words)])
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, "right"
        )
        packed_ids = ids.tobytes()
        spans = pairwise((token_offsets * ID_TYPE.itemsize).tolist())
        encoded = {
            word: packed_ids[start:end] for word, (start, end) in zip(words, spans)
        }
        return [
            encoded.get(fragment) or self._ids([fragment]).tobytes()
            for fragment in fragments
        ]

    def _ids(self, texts: list[str]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        ids_by_text = (
            encode([text], add_special_tokens=False)[0].ids for text in texts
        )
        return np.fromiter(chain.from_iterable(ids_by_text), ID_TYPE)


def _respects_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and all(
            token["content"].isascii()
            and set(token["content"].encode()).isdisjoint(_SPACES + _STOPS)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _split_at_word_boundaries(texts: pa.Array) -> pa.LargeListArray:
    """Split where a space or newline follows a visible character, or `.` or `,` follows a letter."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]

    lead, prev, curr = data[:-2], data[1:-1], data[2:]
    # UTF-8 lead bytes 0xC3-0xDF cover U+00C0 to U+07FF, a range that contains no whitespace.
    after_visible = ((prev >= ord("!")) & (prev <= ord("~"))) | (
        (lead >= 0xC3) & (lead <= 0xDF)
    )
    after_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
    is_space, is_punct = (
        (curr == first) | (curr == second) for first, second in (_SPACES, _STOPS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (after_visible & is_space) | (after_letter & is_punct)
    is_boundary[offsets - offsets[0]] = True

    splits = np.flatnonzero(is_boundary) + offsets[0]
    fragments = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buffer
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(splits, offsets), fragments)
