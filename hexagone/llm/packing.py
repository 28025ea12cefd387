"""Pack token streams into training windows of several lengths.

A document longer than the longest window fills whole windows by itself; what
is left of it, and every shorter document, is routed to the shortest window
length that holds it.  Each window takes a piece of its own tier first; its gap
is filled with the longest waiting pieces that fit, from any shorter tier, and
the last gap by cutting one piece.  So all windows are exactly full but the
last of a partition, which alone needs padding.

Windows of one length are dealt into step groups of equal token counts: a group
holds 8 windows of 2048 tokens, 16 of 1024 or 32 of 512.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hexagone.llm.hashing import slices
from hexagone.llm.word_tokenizer import word_tokenizer

TIERS = (512, 1024, 2048)
END_OF_DOCUMENT = 1
GROUP_TOKENS = 16384
POOL_TOKENS = 1 << 18
"""Tokens that wait before windows are filled, so that fitting pieces can be found."""

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()), ("step_group", pa.int64()),
    ("token_ids", pa.binary()),
])
PIECES_DDL = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
              "window int, step_group long, token_ids binary")


class WindowPacker:
    """Fills windows from pieces; a piece is (doc_id, start, doc_tokens, ids)."""

    def __init__(self, first_id: int, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.first_id = first_id
        self.windows = dict.fromkeys(self.tiers, 0)
        self.groups: dict[int, int] = {}
        self.n_windows = self.n_groups = 0
        self.waiting: dict[int, list] = {}
        self.lengths: list[int] = []
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest = self.tiers[-1]
        whole = len(ids) // longest * longest
        for start in range(0, whole, longest):
            self._emit(longest, [(doc_id, start, len(ids), ids[start : start + longest])])
        if whole < len(ids):
            self._wait((doc_id, whole, len(ids), ids[whole:].copy()))

    def _wait(self, piece: tuple) -> None:
        size = len(piece[3])
        if size not in self.waiting:
            self.waiting[size] = []
            insort(self.lengths, size)
        self.waiting[size].append(piece)
        self.tokens += size

    def _take(self, index: int) -> tuple:
        size = self.lengths[index]
        piece = self.waiting[size].pop()
        if not self.waiting[size]:
            del self.waiting[size]
            self.lengths.pop(index)
        self.tokens -= size
        return piece

    def pack(self, leave: int = 0) -> None:
        """Fill windows until at most ``leave`` tokens, or less than the shortest window, wait."""
        while self.tokens > leave and self.tokens >= self.tiers[0]:
            window = next(t for t in self.tiers if t >= self.lengths[-1])
            while window > self.tokens:
                window = self.tiers[self.tiers.index(window) - 1]
            gap, pieces = window, []
            while gap:
                fits = bisect_right(self.lengths, gap)
                piece = self._take(fits - 1 if fits else 0)
                if not fits:
                    doc_id, start, total, ids = piece
                    piece = (doc_id, start, total, ids[:gap])
                    self._wait((doc_id, start + gap, total, ids[gap:]))
                pieces.append(piece)
                gap -= len(piece[3])
            self._emit(window, pieces)

    def finish(self) -> None:
        self.pack()
        if self.tokens:
            self._emit(self.tiers[-1], [self._take(len(self.lengths) - 1) for _ in range(sum(map(len, self.waiting.values())))])

    def _emit(self, window: int, pieces: list[tuple]) -> None:
        if self.windows[window] % (GROUP_TOKENS // window) == 0:
            self.groups[window] = self.n_groups
            self.n_groups += 1
        self.windows[window] += 1
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.first_id + self.n_windows, offset, window,
                              self.first_id + self.groups[window], ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.n_windows += 1

    def drain(self) -> Iterator[pa.RecordBatch]:
        rows, self.rows = self.rows, []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types)], schema=PIECES)


def pack_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Cut and pack all documents; one row per piece, with its ids as little-endian 32-bit numbers.

    A document is the ids of its text and one end id; NULL or empty text is the
    end id alone.  Rows that share a ``doc_id`` (or have none) are packed each.
    Windows are filled within the partitions in which the documents are read,
    so nothing is shuffled and every partition adds at most one padded window.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        packer = WindowPacker(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = tokenizer.encode(part["text"])
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    packer.add(doc_id, np.append(ids[a:b], np.uint32(END_OF_DOCUMENT)))
                if packer.tokens > POOL_TOKENS:
                    packer.pack(POOL_TOKENS // 2)
                yield from packer.drain()
        packer.finish()
        yield from packer.drain()

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES_DDL)
