"""Tests for sequence packing: exact token ids, sum-of-squares bin packing and round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, generate_text, read_stored_rows
from tillbook.llm import queries
from tillbook.llm.packing import (
    DEFAULT_TOKENIZER,
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tillbook.llm.tokens import ID_TYPE, TextEncoder

EDGE_CASE_FRAGMENTS = [
    *"aZs .,'\n\t1é×語😀\xa0\x85\x1c \x00",
    "  ",
    "\r\n",
    "'re",
    "<|endoftext|>",
    " the",
]


def load(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encode = Tokenizer.from_str(tokenizer_json).encode
    return (
        TextEncoder(tokenizer_json),
        lambda text: encode(text, add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module")
def encoders():
    return load(DEFAULT_TOKENIZER)


def unpacked(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


def document(doc_id, length):
    return Piece(doc_id, length, 0, bytes(ID_TYPE.itemsize * length))


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=6,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    sliced = pa.array(["before", *texts], pa.string())[1:]
    assert list(map(unpacked, encoder.encode(sliced))) == list(
        map(reference_encode, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    encoder, reference_encode = load("word_bpe_49k.json")
    texts = ["Hello,  World.\nAgain", ""]
    assert list(map(unpacked, encoder.encode(pa.array(texts)))) == list(
        map(reference_encode, texts)
    )


def test_each_placement_minimizes_sum_of_squares():
    capacity, rng, levels = 16, random.Random(0), Counter()
    packer = SumOfSquaresPacker(capacity)

    def simulate_placement(level, length):
        updated = levels - Counter([level]) + Counter([level + length])
        return Counter({fill: n for fill, n in updated.items() if fill < capacity})

    for doc_id in range(1000):
        length = rng.randint(1, capacity)
        candidates = [level for level in (0, *levels) if level + length <= capacity]
        best = min(
            candidates,
            key=lambda c: (
                sum(n * n for n in simulate_placement(c, length).values()),
                -c,
            ),
        )
        assert packer.best_level(length) == best
        assert len(list(packer.add(document(doc_id, length)))) == (
            best + length == capacity
        )
        levels = simulate_placement(best, length)


@given(
    lengths=st.lists(st.integers(1, 80), max_size=40),
    min_cut=st.sampled_from([1, 4, 32]),
)
def test_drain_preserves_all_tokens_and_limits_padding(lengths, min_cut):
    packer = SumOfSquaresPacker(32)
    windows = [
        w for n, length in enumerate(lengths) for w in packer.add(document(n, length))
    ]
    windows += packer.drain(min_cut)

    pieces = [piece for window in windows for piece in window]
    tokens = sorted((p.doc_id, p.start + i) for p in pieces for i in range(p.length))
    assert tokens == [(n, i) for n, length in enumerate(lengths) for i in range(length)]
    gaps = [32 - sum(piece.length for piece in window) for window in windows]
    assert min(gaps, default=0) >= 0 and sum(gap >= min_cut for gap in gaps) <= 1
    assert min_cut < 32 or len(pieces) == sum(-(-length // 32) for length in lengths)


def test_query_packs_every_token_once_with_little_padding(spark, sample_dir, encoders):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in queries.sequence_packing(spark, sample_dir).collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    for row in read_stored_rows(sample_dir, "documents"):
        ids = np.array([*encoders[1](row["text"]), 0], ID_TYPE)
        position = 0
        for piece in sorted(
            by_document.pop(row["doc_id"]), key=lambda piece: piece.start
        ):
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            position += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : position])
        assert position == len(ids)
    assert not by_document

    sizes = []
    for pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        sizes.append(sum(lengths))
    assert max(sizes) <= 1024 and np.mean(sizes) > 0.995 * 1024


def test_documents_round_trip_through_sequences(spark, encoders):
    texts = [
        None,
        "",
        generate_text(0, 30_000),
        *(generate_text(n, n) for n in range(60)),
    ]
    packed_df = pack_documents(
        documents(spark, texts).coalesce(2),
        sequence_tokens=64,
        end_id=50256,
        max_open_windows=5,
    ).cache()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, 7).collect()
    }

    restored = [[] for _ in texts]
    for piece in packed_df.orderBy("start").collect():
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets
        restored[piece.doc_id] += unpacked(sequence.ids)[piece.offset :][: piece.length]
    assert restored == [[*encoders[1](text or ""), 50256] for text in texts]
    for row in sequences.values():
        padding = 0 if row.tokens.bit_count() == 1 else 64 - row.tokens
        assert unpacked(row.ids)[row.tokens :] == [7] * padding
    packed_df.unpersist()
