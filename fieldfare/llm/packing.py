"""Packing documents into training sequences of fixed length.

Sum-of-squares packing: a document goes to the fill level that keeps the sum of the
squared numbers of partly filled sequences, over all levels, smallest.  That spreads
the open sequences over many levels, so some gap fits whatever comes next.  When the
documents end, what is still open is filled by cutting the emptiest sequences up.  Each
Spark task packs its own part of the documents, without a shuffle.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.llm.textbytes import slices
from fieldfare.llm.tokens import BytePairTokens
from fieldfare.sources.readers import table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
NAMES = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")

#: A part of a document: doc_id, ids before it, its packed ids, ids of the whole document.
Piece = tuple[int, int, bytes, int]


def _cut(piece: Piece, room: int) -> tuple[Piece, Piece | None]:
    """The first ``room`` ids of a piece, and the rest of it if there is any."""
    doc_id, start, ids, total = piece
    rest = (doc_id, start + room, ids[4 * room :], total) if len(ids) > 4 * room else None
    return (doc_id, start, ids[: 4 * room], total), rest


class SumOfSquares:
    """Packs pieces into sequences, tracked in an array of how many are filled to each level."""

    def __init__(self, size: int, first_id: int = 0):
        self.size, self.next_id = size, first_id
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.done: list[tuple] = []

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.done.append((doc_id, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        """Place one document: full sequences of its own first, then the rest by the level array."""
        total, step = len(ids) // 4, 4 * self.size
        whole = len(ids) - len(ids) % step
        for at in range(0, whole, step):
            self._close([(doc_id, at // 4, ids[at : at + step], total)])
        if whole < len(ids):
            self._place((doc_id, whole // 4, ids[whole:], total))

    def _place(self, piece: Piece) -> None:
        length = len(piece[2]) // 4
        levels = self.levels
        # Change of the sum of squares when a sequence leaves level i for level i + length; a new one leaves none.
        change = 2 * levels[length:] - 2 * levels[: len(levels) - length] + 2
        change[-1] -= 2 * levels[self.size] + 1
        change[0] += 2 * levels[0] - 1
        change[1:][levels[1 : len(change)] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        pieces = self.open[level].pop() if level else []
        pieces.append(piece)
        if level:
            levels[level] -= 1
        if level + length == self.size:
            self._close(pieces)
            return
        levels[level + length] += 1
        self.open[level + length].append(pieces)

    def refill(self) -> None:
        """Fill the gaps of all open sequences, the fullest first, with pieces cut from the emptiest.

        What is left of the last one is cut into lengths that are powers of two, which need no padding.
        """
        groups = deque((level, pieces) for level in range(self.size - 1, 0, -1) for pieces in self.open[level])
        self.open = [[] for _ in range(self.size)]
        self.levels[:] = 0
        while groups:
            level, pieces = groups.popleft()
            while level < self.size and groups:
                left, donor = groups.pop()
                piece, rest = _cut(donor.pop(), self.size - level)
                pieces.append(piece)
                level, left = level + len(piece[2]) // 4, left - len(piece[2]) // 4
                if rest:
                    donor.append(rest)
                if donor:
                    groups.append((left, donor))
            while level:
                room = 1 << (level.bit_length() - 1)  # all of it, if the sequence is full
                if level == self.size:
                    room = level
                closed, level = [], level - room
                while room:
                    piece, rest = _cut(pieces.pop(0), room)
                    closed.append(piece)
                    room -= len(piece[2]) // 4
                    if rest:
                        pieces.insert(0, rest)
                self._close(closed)

    def take(self) -> list[tuple]:
        """The rows of the sequences closed since the last call."""
        done, self.done = self.done, []
        return done


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in NAMES]
    types = [pa.binary() if name == "ids" else pa.int64() for name in NAMES]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(NAMES))


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token sequences of at most ``size`` ids that hold every document, as one row for each piece.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document is
    its ids and an end id; a null text is empty and has the end id alone.  Repeated
    rows are packed each on its own.  ``sequence_id`` and ``offset`` place a piece,
    ``start`` is the number of its document's ids before it, and ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = BytePairTokens(vocabulary.value)
        packer = SumOfSquares(size, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts)):
                    packer.add(doc_id, ids + end)
                yield _batch(packer.take())
        packer.refill()
        yield _batch(packer.take())

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def digest(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` packed into sequences of 1024 ids of a public byte-level BPE vocabulary."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return digest(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
