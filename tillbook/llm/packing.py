"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the partially filled windows at each fill level. Each document is assigned to the
level that minimizes the sum of squared counts. This keeps gaps of many sizes available, so later
documents are likely to fill one exactly.

Each task tokenizes and packs its own partition as a stream, so no text or tokens are shuffled.
"""

import os
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tokens import ID_TYPE, TextEncoder
from tillbook.llm.words import limit_arrow_batch_size, iter_text_slices

SEQUENCE_TOKENS = 1024
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token `ids`, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class SumOfSquaresPacker:
    """Online bin packing into windows of `capacity` tokens. A window is a list of pieces."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        # A level's squared count grows by 2n + 1 when a window is added and shrinks by 2n - 1 when
        # one is removed. The sentinels 1/2 and -1/2 give empty and full windows zero cost.
        self._levels = np.zeros(capacity + 1)
        self._levels[[0, capacity]] = 0.5, -0.5
        self.open_windows = 0

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Add a document, splitting it only if it exceeds the capacity. Yield any full windows."""
        for start in range(0, document.length, self._capacity):
            piece = document.part(start, start + self._capacity)
            yield from self._place(piece, self.best_level(piece.length))

    def best_level(self, length: int) -> int:
        """Return the lowest-cost fill level for `length` tokens, or 0 for a new window.

        Ties go to the highest level.
        """
        source = self._levels[: self._capacity - length + 1]
        target = self._levels[length:]
        costs = np.where(source > 0, target - source, np.inf)
        return len(costs) - 1 - int(costs[::-1].argmin())

    def drain(self, min_cut: int) -> Iterator[list[Piece]]:
        """Flush all windows, splitting the emptiest to fill gaps of at least `min_cut` tokens."""
        pending: list[Piece] = []
        while self.open_windows or pending:
            occupied_levels = np.flatnonzero(self._levels[1:-1]) + 1
            max_level = int(occupied_levels[-1]) if len(occupied_levels) else 0
            gap = self._capacity - max_level
            if max_level and (
                gap < min_cut or (self.open_windows == 1 and not pending)
            ):
                yield self._take(max_level)
            elif not pending:
                pending = self._take(int(occupied_levels[0]))
            else:
                piece = pending.pop()
                if piece.length > gap:
                    pending.append(piece.part(gap, piece.length))
                yield from self._place(piece.part(0, gap), max_level)

    def _place(self, piece: Piece, level: int) -> Iterator[list[Piece]]:
        window = self._take(level) if level else []
        window.append(piece)
        if (level := level + piece.length) == self._capacity:
            yield window
        else:
            self._windows[level].append(window)
            self._levels[level] += 1
            self.open_windows += 1

    def _take(self, level: int) -> list[Piece]:
        self._levels[level] -= 1
        self.open_windows -= 1
        return self._windows[level].pop()


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    min_cut: int = 8,
    max_open_windows: int = 16_384,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, append `end_id` to each, and pack them into sequences.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (in the sequence, contiguous from 0) and `ids`
    (little-endian unsigned 32-bit integers). Every token belongs to exactly one piece.

    When a task exhausts its input or reaches `max_open_windows`, its emptiest windows are split to
    fill gaps of at least `min_cut` tokens in the others. Set `min_cut` to `sequence_tokens` to
    avoid splitting documents that fit in a sequence. `tokenizer_file` is read on the driver and
    sent with the tasks; it defaults to `DEFAULT_TOKENIZER` under `$TOKENIZER_DIR`.

    Null or empty text produces only `end_id`, and long texts are not truncated. Every row is
    packed, including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output. A retried task produces the same pieces if it reads the same rows in the
    same order, as it does when the documents are read from storage.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, so the tokenizer must not start its own threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        packer = SumOfSquaresPacker(sequence_tokens)
        next_id = 0
        for batch in filter(len, batches):
            if encoder is None:
                encoder = TextEncoder(tokenizer_json)
                next_id = batch["task"][0].as_py() << 33
            for rows, texts in iter_text_slices(batch["text"]):
                windows = []
                for doc_id, ids in zip(
                    batch["doc_id"][rows].to_pylist(), encoder.encode(texts)
                ):
                    ids += eos_bytes
                    windows += packer.add(
                        Piece(doc_id, len(ids) // ID_TYPE.itemsize, 0, ids)
                    )
                    if packer.open_windows >= max_open_windows:
                        windows += packer.drain(min_cut)
                yield _build_piece_batch(windows, next_id)
                next_id += len(windows)
        yield _build_piece_batch(list(packer.drain(min_cut)), next_id)

    limit_arrow_batch_size(documents.sparkSession)
    df = documents.select("doc_id", "text", F.spark_partition_id().alias("task"))
    return df.mapInArrow(
        pack_partition,
        "".join(f"{name} bigint, " for name in _INT_COLUMNS) + "ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per sequence for a data loader.

    Returns `sequence_id`, `tokens` (count before padding), `offsets` (where each piece starts, for
    attention masks) and `ids`. The ids are padded to `sequence_tokens` unless their count is a
    power of two, since those sequences can be batched by length. Materialize the pieces first
    unless the documents were read from storage, so a retried task can't pack them differently.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("pieces")
    )
    concat_expr = "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail))"
    size_expr = f"int({ID_TYPE.itemsize} * if(bit_count(tokens) = 1, tokens, {sequence_tokens}))"
    pad_hex = np.array([pad_id], ID_TYPE).tobytes().hex()
    return sequences.selectExpr(
        "sequence_id",
        "tokens",
        "pieces.offset AS offsets",
        f"rpad({concat_expr}, {size_expr}, X'{pad_hex}') AS ids",
    )


def _build_piece_batch(windows: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = [
        (
            piece.doc_id,
            piece.start,
            piece.length,
            piece.doc_tokens,
            sequence_id,
            offset,
            piece.ids,
        )
        for sequence_id, window in enumerate(windows, first_id)
        for piece, offset in zip(
            window, accumulate((p.length for p in window), initial=0)
        )
    ]
    columns = list(zip(*rows)) or [()] * len(_PIECE_SCHEMA)
    return pa.record_batch([list(column) for column in columns], schema=_PIECE_SCHEMA)
