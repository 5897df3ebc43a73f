"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file is compiled to a transducer over normalised text.  Its arcs read a piece,
or one unknown character as its bytes, and its states remember the last piece written.
Encoding composes it with the text and takes the path of least weight, adding weights
along a path and keeping the least where paths meet (the tropical semiring).

For a unigram model an arc weighs minus the piece's score.  For a byte-pair model an arc
is free if the two pieces may stand side by side, that is if merging their characters
gives back these two pieces, and forbidden if not; one path is left, which is the model's
own encoding, so it is searched for depth first.

Models with user-defined pieces are refused with a ``ValueError``.
"""

from __future__ import annotations

import math
import os
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldfare.llm.textbytes import flat, slices
from fieldfare.llm.tokens import CACHE_WORDS, LONGEST_CACHED, WordTokens, packed
from fieldfare.sources.readers import table_path

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
#: How much worse than the worst piece an unknown character is in a unigram model.
UNKNOWN_PENALTY = 10.0
#: Arcs whose answer is remembered at most; beyond it they are tried anew.
MOST_ARCS = 2_000_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a serialised protocol buffer."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = varint() if kind == 2 else 8 if kind == 1 else 4
        yield key >> 3, data[at : at + size]
        at += size


class Rewriter:
    """The normaliser's rules for characters, such as full-width letters written as plain ones.

    Model files keep them as a trie over UTF-8 bytes in a double array, whose leaves point into a
    list of replacements.  At every place of a text the longest rule wins.
    """

    def __init__(self, rules: bytes):
        size = int.from_bytes(rules[:4], "little")
        written = rules[4 + size :]
        self.rules = {key.decode(): written[at : written.index(0, at)].decode()
                      for key, at in self._leaves(np.frombuffer(rules[4 : 4 + size], "<u4").astype(np.int64))}
        self.longest = max(map(len, self.rules), default=0)
        single, first, second = ("".join(sorted(some)) for some in (
            {key for key in self.rules if len(key) == 1}, {key[0] for key in self.rules if len(key) > 1},
            {key[1] for key in self.rules if len(key) > 1}))
        starts = [f"[{re.escape(single)}]"] * bool(single) + [f"[{re.escape(first)}](?=[{re.escape(second)}])"] * bool(first)
        #: Finds every place where a rule may begin.
        self.starts = re.compile("|".join(starts) or r"(?!)")

    @staticmethod
    def _leaves(units: np.ndarray) -> Iterator[tuple[bytes, int]]:
        """All keys of the trie with their values."""
        offsets = (units >> 10) << ((units & 512) >> 6)
        labels = units & 0x800000FF
        steps = np.arange(1, 256)
        nodes = [(b"", 0)]
        while nodes:
            key, at = nodes.pop()
            children = at ^ int(offsets[at])
            if units[at] & 256:
                yield key, int(units[children] & 0x7FFFFFFF)
            places = children ^ steps
            inside = places < len(units)
            for step in steps[inside][labels[places[inside]] == steps[inside]].tolist():
                nodes.append((key + bytes([step]), children ^ step))

    def __call__(self, text: str) -> str:
        parts = []
        at = 0
        while found := self.starts.search(text, at):
            start = found.start()
            parts.append(text[at:start])
            for at in range(min(len(text), start + self.longest), start, -1):
                new = self.rules.get(text[start:at])
                if new is not None:
                    break
            else:
                at, new = start + 1, text[start]
            parts.append(new)
        return "".join(parts) + text[at:]


class Transducer:
    """A compiled model: normaliser, pieces and byte fallback."""

    def __init__(self, model: bytes):
        self.pieces: list[str] = []
        self.scores: list[float] = []
        self.kinds: list[int] = []
        self.kind, self.byte_fallback = UNIGRAM, False
        self.dummy_prefix = self.trim = True
        self.rewrite: Rewriter | None = None
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append(piece.get(1, b"").decode())
                self.scores.append(struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0])
                self.kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(_fields(value))
                self.kind, self.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                self.dummy_prefix, self.trim = bool(rules.get(3, 1)), bool(rules.get(4, 1))
                if rules.get(2):
                    self.rewrite = Rewriter(rules[2])
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError(f"models of type {self.kind} are not supported")
        if USER_DEFINED in self.kinds:
            raise ValueError("models with user-defined pieces are not supported")
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == NORMAL}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i, kind in enumerate(self.kinds) if kind == BYTE}
        self.unknown = next((i for i, kind in enumerate(self.kinds) if kind == UNKNOWN), 0)
        self.longest = max(map(len, self.ids), default=1)
        self.worst = min((self.scores[i] for i in self.ids.values()), default=0.0) - UNKNOWN_PENALTY
        #: Pieces that merging can give, and the length of the longest of them by its first two characters.
        self.whole = {piece for piece in self.ids if self.kind == BPE and self._merged(piece) == [piece]}
        self.reach: dict[str, int] = {}
        for piece in self.whole:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))
        #: By state the arcs tried so far, and their number.
        self.states: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.tried = 0
        self.parts = self._borders() if self.kind == BPE else None
        self.known: dict[str, list[int]] = {}
        self._surface()

    def _borders(self) -> re.Pattern | None:
        """How to cut text into parts that no piece crosses: words and what stands between them.

        A letter that shares a piece with a sign counts as a sign; None if that leaves no way to cut.
        """
        signs = "_"
        for _ in range(4):
            parts = re.compile(rf"{SPACE}*[^\W{signs}]+|{SPACE}*(?:[^\w{SPACE}]|[{signs}])+|{SPACE}+")
            crossing = {c for piece in self.ids if not parts.fullmatch(piece) for c in piece if c.isalnum()}
            if not crossing:
                return parts
            if any(c.isascii() for c in crossing):
                return None
            signs += "".join(sorted(crossing))
        return None

    def normalise(self, text: str) -> str:
        """The text as the pieces spell it."""
        if not text:
            return ""
        if self.rewrite:
            text = self.rewrite(text)
        if self.trim:
            text = " ".join(word for word in text.split(" ") if word)
        text = (SPACE if self.dummy_prefix else "") + text.replace(" ", SPACE)
        return text.rstrip(SPACE) if self.trim else text

    def _merged(self, text: str) -> list[str]:
        """Byte-pair merges of a short string, best score first and leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            best, where = -math.inf, -1
            for i in range(len(parts) - 1):
                found = self.ids.get(parts[i] + parts[i + 1])
                if found is not None and self.scores[found] > best:
                    best, where = self.scores[found], i
            if where < 0:
                break
            parts[where : where + 2] = [parts[where] + parts[where + 1]]
        return parts

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether a byte-pair model can write the piece ``right`` just after ``left``, which is empty at the start."""
        self.tried += 1
        if self.tried > MOST_ARCS:
            self.states.clear()
            self.tried = 0
        return left not in self.ids or self._merged(left + right) == [left, right]

    def encode(self, text: str) -> list[int]:
        """Ids of normalised text: the best path through its composition with the transducer."""
        if self.kind == UNIGRAM or self.parts is None:
            return self._ids(self._least_path(text) if self.kind == UNIGRAM else self._only_path(text))
        found: list[int] = []
        for part in self.parts.findall(text):
            ids = self.known.get(part)
            if ids is None:
                ids = self._ids(self._only_path(part))
                if len(part) <= LONGEST_CACHED:
                    if len(self.known) > CACHE_WORDS:
                        self.known.clear()
                    self.known[part] = ids
            found += ids
        return found

    def _ids(self, best: list[str]) -> list[int]:
        found: list[int] = []
        for piece in best:
            known = self.ids.get(piece)
            if known is not None:
                found.append(known)
            elif self.byte_fallback:
                found += [self.bytes[b] for b in piece.encode()]
            elif not found or found[-1] != self.unknown:
                found.append(self.unknown)
        return found

    def _only_path(self, text: str) -> list[str]:
        """The path without forbidden arcs, longer pieces tried first.

        Each position can be reached by one piece only, so one found to lead nowhere is never entered again.
        """
        whole, reach, states = self.whole, self.reach, self.states
        path: list[str] = []
        dead: set[int] = set()
        at, size, last = 0, len(text), ""
        while at < size:
            tried = states[last]
            end = min(size, at + reach.get(text[at : at + 2], 1))
            while end > at:
                piece = text[at:end]
                if piece in whole and end not in dead:
                    ok = tried.get(piece)
                    if ok is None:
                        ok = tried[piece] = self._may_follow(last, piece)
                    if ok:
                        break
                end -= 1
            else:
                if text[at] in self.ids or at + 1 in dead:
                    if not path:
                        return self._merged(text)
                    dead.add(at)
                    at -= len(path.pop())
                    last = path[-1] if path else ""
                    continue
                piece, end = text[at], at + 1
            path.append(piece)
            at, last = end, piece
        return path

    def _least_path(self, text: str) -> list[str]:
        last = [""] * (len(text) + 1)
        weight = [0.0] + [math.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                found = self.ids.get(text[start:end])
                if found is None and start < end - 1:
                    continue
                total = weight[start] - (self.worst if found is None else self.scores[found])
                if total < weight[end]:
                    weight[end], last[end] = total, text[start:end]
        return self._back(last, len(text))

    @staticmethod
    def _back(last: list[str], end: int) -> list[str]:
        path = []
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _surface(self) -> None:
        """The bytes that each id stands for, end to end, with their places."""
        spelt = []
        for i, (piece, kind) in enumerate(zip(self.pieces, self.kinds)):
            if kind == BYTE:
                spelt.append(bytes([int(piece[3:5], 16)]))
            elif kind == CONTROL:
                spelt.append(b"")
            else:
                spelt.append(" ⁇ ".encode() if kind == UNKNOWN else piece.replace(SPACE, " ").encode())
        self.lengths = np.array([len(s) for s in spelt], np.int64)
        self.places = np.append(0, np.cumsum(self.lengths))[:-1]
        self.spelling = np.frombuffer(b"".join(spelt), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text that ids stand for."""
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        text = self.spelling[np.arange(lengths.sum()) + np.repeat(self.places[ids] - before, lengths)].tobytes()
        return text[1:] if self.dummy_prefix and text[:1] == b" " else text

    def splits_at_spaces(self) -> bool:
        """Whether no piece goes on past the start of a word, so that words can be encoded one by one."""
        if self.kind == BPE:
            return not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        return SPACE in self.ids and not any(SPACE in piece[1:] for piece in self.ids)


@lru_cache(maxsize=1)
def _compiled(model: bytes) -> tuple[Transducer, Callable[[list[str]], list[bytes]]]:
    """A model's transducer and its encoder of normalised texts, kept for the later tasks of a Python worker."""
    transducer = Transducer(model)

    def encode(texts: list[str]) -> list[list[int]]:
        return [transducer.encode(text) for text in texts]

    if transducer.splits_at_spaces():
        return transducer, WordTokens(encode, SPACE)
    return transducer, lambda texts: list(map(packed, encode(texts)))


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """The ids of every document, and whether decoding them gives back its text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has no ids.  ``restored`` is false only where the model's normaliser or its
    space character loses something of the text.  One narrow pass without a shuffle.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, encoder = _compiled(model.value)
        for batch in batches:
            for part in slices(batch):
                texts = [transducer.normalise(text or "") for text in part.column("text").to_pylist()]
                found = [np.frombuffer(ids, "<u4").astype(np.int32) for ids in encoder(texts)]
                data, offsets = flat(part.column("text"))
                data = data.tobytes()
                restored = [transducer.decode(ids) == data[a:b] for ids, a, b in zip(found, offsets[:-1], offsets[1:])]
                lengths = np.array([len(ids) for ids in found], np.int64)
                values = np.concatenate(found)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(lengths), pa.array(restored)],
                                                 ["doc_id", "ids", "n_ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, n_ids long, restored boolean")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` that the ``ids`` of every row stand for; null ids give an empty text."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, _ = _compiled(model.value)
        for batch in batches:
            texts = [transducer.decode(np.array(ids or [], np.int64)).decode(errors="replace")
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every row of ``documents`` under a public SentencePiece model with byte fallback."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
