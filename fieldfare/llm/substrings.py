"""Removing long passages that occurred before, down to the byte.

A byte is removed if it lies in a string of ``span`` bytes that also starts earlier, in a
document with a smaller id or further up in the same one.

Every window of ``span`` bytes belongs to an anchor: the place inside it whose next bytes
have the smallest hash.  Equal windows have equal anchors, so only windows whose
anchors share their bytes need comparing.  The windows of one anchor lie side by side
and are handled together:

1. Where all their text equals that of an earlier anchor they are all repeats.  This
   settles the inside of copies and of common passages without moving any text.
2. Where only the anchor's bytes recur, the surrounding text is fetched and cut into
   stretches of neighbouring windows.  All windows of a stretch hold the same bytes around the
   anchor, most of a window's length, and stretches are dealt out by these bytes.  So an
   anchor in very many documents is spread over as many tasks as it has surroundings.
3. Each task reads its stretches in document order into a logarithmic family of suffix
   arrays: a new batch gets its suffixes sorted, they are scanned against the existing
   levels for matches of ``span`` bytes, and levels of like size are merged.  Levels are
   given up as soon as no later stretch can match them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldfare.llm.storage import stored
from fieldfare.llm.textbytes import SLICE_BYTES, RangeHash, flat, mix, slices
from fieldfare.sources.readers import table_path

SPAN = 100
#: Bytes of an anchor.  Windows are at least so long.
ANCHOR = 32
POSITION_BITS = np.uint64(34)
#: Into how many stretches the windows of one anchor are cut at most.
STRETCHES = 3
#: Suffixes whose strings are held at once while two arrays are merged.
MERGED = 100_000


def anchors(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor.

    Returns the hash of the anchor, the hash of all their text, the text's number, the first window, the number of
    windows, and how far behind the first window's start the anchor lies.
    """
    hashed = RangeHash(data)
    grams = hashed.windows(ANCHOR)
    places = span - ANCHOR + 1
    if len(grams) < places:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64))
    least = (grams >> POSITION_BITS << POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= places:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if places > width:
        least = np.minimum(least[: width - places], least[places - width :])
    inside = np.ones(len(least), bool)
    for end in offsets[1:-1]:
        inside[max(0, end - span + 1) : end] = False
    windows = np.flatnonzero(inside)
    at = (least[windows] & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = (at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)
    first = np.flatnonzero(new)
    start, anchor = windows[first], at[first]
    n = np.diff(np.append(first, len(windows)))
    around = mix(hashed(start, start + n - 1 + span) + (anchor - start).astype(np.uint64))
    text = np.searchsorted(offsets, start, side="right") - 1
    return grams[anchor], around, text, start - offsets[text], n, anchor - start


def _earliest(keys: np.ndarray, around: np.ndarray, docs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings equal runs together, earliest first, and which runs in it are the first of their kind.

    Runs at the same place of the same document come from a repeated row and are one run.
    """
    order = np.lexsort((at, docs, around, keys))
    first = np.ones(len(order), bool)
    first[1:] = (keys[order][1:] != keys[order][:-1]) | (around[order][1:] != around[order][:-1])
    head = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    docs, at = docs[order], at[order]
    return order, (docs == docs[head]) & (at == at[head])


class SuffixArray:
    """Places in a text in the order of the ``span`` bytes that follow them; no two of these strings are equal."""

    def __init__(self, text: np.ndarray, places: np.ndarray, span: int):
        self.text, self.places, self.span = text, places, span

    def strings(self, which: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The strings at some ranks of the array."""
        return strings_at(self.text, self.places[which], self.span)

    def ranks(self, strings: np.ndarray) -> np.ndarray:
        """How many strings of the array come before each of the given ones."""
        low, high = np.zeros(len(strings), np.int64), np.full(len(strings), len(self.places))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            before = self.strings(middle) < strings[open_]
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        return low

    def holds(self, strings: np.ndarray) -> np.ndarray:
        """Which of the strings are in the array."""
        ranks = self.ranks(strings)
        found = ranks < len(self.places)
        found[found] = self.strings(ranks[found]) == strings[found]
        return found

    def merged(self, other: SuffixArray) -> SuffixArray:
        """Both arrays as one, if they have no string in common."""
        ranks = [self.ranks(other.strings(slice(i, i + MERGED))) for i in range(0, len(other.places), MERGED)]
        places = np.insert(self.places, np.concatenate(ranks), other.places + len(self.text))
        return SuffixArray(np.concatenate([self.text, other.text]), places, self.span)


def strings_at(text: np.ndarray, places: np.ndarray, span: int) -> np.ndarray:
    """The ``span`` bytes from each place on, as strings that numpy orders byte by byte."""
    if not len(places):
        return np.zeros(0, f"S{span}")
    return np.lib.stride_tricks.sliding_window_view(text, span)[places].view(f"S{span}")[:, 0]


class SuffixLevels:
    """A logarithmic family of suffix arrays over the text seen so far; each is over twice as long as the next."""

    def __init__(self, span: int) -> None:
        self.span = span
        self.levels: list[SuffixArray] = []

    def add(self, text: np.ndarray, places: np.ndarray, lasting: int = 0) -> np.ndarray:
        """Which of the strings at ``places`` occurred before, in this text or an earlier one.

        Strings from ``places[lasting]`` on are kept for later texts, and all earlier ones are given up if there are any.
        """
        strings = strings_at(text, places, self.span)
        order = np.argsort(strings, kind="stable")
        ordered = strings[order]
        repeated = np.zeros(len(places), bool)
        repeated[order[1:]] = ordered[1:] == ordered[:-1]
        fresh = order[~repeated[order]]
        for level in self.levels:
            known = level.holds(strings[fresh])
            repeated[fresh[known]] = True
            fresh = fresh[~known]
        if lasting:
            self.levels = []
            fresh = fresh[fresh >= lasting]
        if len(fresh):
            begin = places[lasting]
            array = SuffixArray(text[begin:].copy(), places[fresh] - begin, self.span)
            while self.levels and len(self.levels[-1].places) <= 2 * len(array.places):
                array = self.levels.pop().merged(array)
            self.levels.append(array)
        return repeated


def _runs(docs: DataFrame, span: int) -> DataFrame:
    """All runs of windows.  Those equal to an earlier one of the same slice are known repeats and have no key."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = flat(part.column("text"))
                # A long text is read piece by piece; a run of windows cut in two is two runs.
                for begin in range(0, max(1, len(data)), 2 * SLICE_BYTES):
                    end = min(len(data), begin + 2 * SLICE_BYTES + span - 1)
                    key, around, text, at, n, back = anchors(data[begin:end], np.clip(offsets - begin, 0, end - begin), span)
                    doc = part.column("doc_id").to_numpy()[text]
                    at = at + np.maximum(begin - offsets[text], 0)
                    order, first = _earliest(key, around, doc, at)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[order].view(np.int64), mask=~first), pa.array(around[order].view(np.int64)),
                         pa.array(doc[order]), pa.array(at[order]), pa.array(n[order]), pa.array(back[order].astype(np.int32))],
                        ["key", "around", "doc_id", "at", "n", "back"])

    return docs.select("doc_id", "text").mapInArrow(read, "key long, around long, doc_id long, at long, n long, back int")


def _settle(runs: DataFrame) -> DataFrame:
    """Repeats (no key) and runs to be compared by their text (with key); runs with a unique anchor are gone."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        sure = table.filter(table["key"].is_null()).select(["key", "doc_id", "at", "n", "back"])
        yield from sure.to_batches()
        table = table.filter(table["key"].is_valid())
        key, around, doc, at, n, back = (table[name].to_numpy() for name in ("key", "around", "doc_id", "at", "n", "back"))
        order, first = _earliest(key, around, doc, at)
        key, doc, at, n, back = key[order], doc[order], at[order], n[order], back[order]
        # An anchor with several surroundings is compared further, with the earliest run of each.
        around = around[order]
        fresh = np.append(True, key[1:] != key[:-1])[: len(key)]
        kinds = fresh | np.append(True, around[1:] != around[:-1])[: len(key)]
        group = np.cumsum(fresh) - 1
        several = np.bincount(group[kinds])[group] > 1 if len(key) else first
        kept = ~first | several
        yield from pa.table({"key": pa.array(key, mask=~first).filter(pa.array(kept)), "doc_id": doc[kept], "at": at[kept],
                             "n": n[kept], "back": back[kept]}).to_batches(max_chunksize=100_000)

    route = F.coalesce("key", F.xxhash64("doc_id"))
    return runs.repartition(route).mapInArrow(settle, "key long, doc_id long, at long, n long, back int")


def _stretches(data: np.ndarray, at: np.ndarray, n: np.ndarray, back: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Runs of windows cut into stretches: run, first window, windows, and the hash of the bytes all such windows share.

    The windows of one stretch start at a like distance before their anchor, so equal windows are in equal stretches.
    """
    distances = span - ANCHOR + 1
    width = -(-distances // STRETCHES)
    hashed = RangeHash(data)
    found = []
    for near in range(0, distances, width):
        far = min(near + width, distances) - 1
        first, last = np.maximum(0, back - far), np.minimum(n - 1, back - near)
        run = np.flatnonzero(first <= last)
        shared = (at + back)[run] - near
        order = np.argsort(shared, kind="stable")
        run, shared = run[order], shared[order]
        key = mix(hashed(shared, shared + near - far + span) + np.uint64(near))
        found.append((run, at[run] + first[run], (last - first + 1)[run], key))
    return tuple(map(np.concatenate, zip(*found)))


def _compare(open_runs: DataFrame, docs: DataFrame, span: int) -> DataFrame:
    """Repeated windows among the runs that share an anchor but not all their text, as runs."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = flat(part.column("text"))
                runs = part.column("runs").flatten()
                row = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("runs")).to_numpy())
                at, n, back = (runs.field(name).to_numpy().astype(np.int64) for name in ("at", "n", "back"))
                run, start, windows, key = _stretches(data, offsets[row] + at, n, back, span)
                doc = part.column("doc_id").to_numpy()[row[run]]
                for i in range(0, len(run), 50_000):
                    some = slice(i, i + 50_000)
                    texts = [data[a : a + size].tobytes() for a, size in zip(start[some], windows[some] - 1 + span)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[some].view(np.int64)), pa.array(doc[some]), pa.array((start - offsets[row[run]])[some]),
                         pa.array(windows[some]), pa.array(texts, pa.binary())], ["key", "doc_id", "at", "n", "text"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, last = SuffixLevels(span), None
        for batch in batches:
            for part in slices(batch):
                place = np.stack([part.column(name).to_numpy() for name in ("key", "doc_id", "at")], axis=1)
                before = np.concatenate([place[:1] - 1 if last is None else last, place[:-1]])
                fresh = (place != before).any(axis=1)  # a repeated row comes twice
                if place[0, 0] != before[0, 0]:
                    levels = SuffixLevels(span)
                last = place[-1:]
                part, place = part.filter(pa.array(fresh)), place[fresh]
                # A key with a single stretch has nothing to compare, unless it goes on before or after this part.
                new = np.append(True, place[1:, 0] != place[:-1, 0])[: len(part)]
                alone = new & np.append(new[1:], False)[: len(part)]
                alone[:1] = False
                part, place = part.filter(pa.array(~alone)), place[~alone]
                if not len(part):
                    continue
                data, offsets = flat(part.column("text"))
                n = part.column("n").to_numpy()
                total = np.cumsum(n)
                run = np.repeat(np.arange(len(n)), n)
                inner = np.arange(total[-1]) - np.repeat(total - n, n)
                ongoing = int(np.argmax(place[:, 0] == place[-1, 0]))  # only the last key can go on in the next part
                repeated = levels.add(data, offsets[run] + inner, int((total - n)[ongoing]))
                edge = np.append(True, (run[1:] != run[:-1]) | (repeated[1:] != repeated[:-1]))
                first = np.flatnonzero(edge)
                length = np.diff(np.append(first, len(run)))
                first, length = first[repeated[first]], length[repeated[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place[run[first], 1]), pa.array(place[run[first], 2] + inner[first]), pa.array(length)],
                    ["doc_id", "at", "n"])

    wanted = open_runs.groupBy("doc_id").agg(F.collect_set(F.struct("at", "n", "back")).alias("runs"))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        fetch, "key long, doc_id long, at long, n long, text binary")
    return (texts.repartition("key").sortWithinPartitions("key", "doc_id", "at")
            .mapInArrow(scan, "doc_id long, at long, n long"))


def _joined(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of rows with those that overlap or touch made one, in order."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return row[first], start[first], end[np.append(first[1:], len(row)) - 1] if len(row) else end


def _widened(data: np.ndarray, offsets: np.ndarray, row: np.ndarray, start: np.ndarray,
             end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with all bytes of the characters at their edges."""
    start, end = start.copy(), end.copy()
    for _ in range(3):  # a character has up to three bytes after its first
        inside = (start > offsets[row]) & (data[start] & 0xC0 == 0x80)
        start[inside] -= 1
        inside = end < offsets[row + 1]
        inside[inside] = data[end[inside]] & 0xC0 == 0x80
        end[inside] += 1
    return start, np.maximum(start, end)


def remove_repeats(docs: DataFrame, span: int = SPAN, carry: tuple[str, ...] = (),
                   whole_characters: bool = False) -> DataFrame:
    """What is left of every document without repeated strings of ``span`` bytes.

    ``docs`` has ``doc_id`` and ``text``; of its other columns, those named in ``carry`` are
    returned as they are.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs
    that do not touch) and ``kept`` (the bytes left, end to end; a removed run may end inside
    a character; with ``whole_characters``, what is left of such a character is not in ``kept``).  A null text is empty; a text shorter than ``span`` stays whole.  Repeated
    rows are one document and get the same result; rows without an id are left out.
    """
    docs = docs.filter("doc_id is not null")
    settled = stored(_settle(_runs(docs, span)), "repeated-runs")
    compared = stored(_compare(settled.filter("key is not null"), docs, span), "compared-runs")
    repeats = (settled.filter("key is null").select("doc_id", "at", "n").union(compared)
               .groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = flat(part.column("text"))
                lengths = pc.fill_null(pc.list_value_length(part.column("runs")), 0).to_numpy(zero_copy_only=False)
                values = part.column("runs").flatten()
                row = np.repeat(np.arange(len(part)), lengths)
                start = offsets[row] + values.field("at").to_numpy(zero_copy_only=False)
                row, start, end = _joined(row, start, start + values.field("n").to_numpy(zero_copy_only=False) - 1 + span)
                removed = np.bincount(row, weights=end - start, minlength=len(part)).astype(np.int64)
                spans = np.bincount(row, minlength=len(part))
                if whole_characters:
                    start, end = _widened(data, offsets, row, start, end)
                first = np.searchsorted(row, np.arange(len(part) + 1))
                kept = [b"".join(data[a:b].tobytes() for a, b in zip([offsets[i], *end[x:y]], [*start[x:y], offsets[i + 1]]))
                        for i, (x, y) in enumerate(zip(first, first[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in same), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans),
                     pa.array(kept, pa.binary())], [*same, "n_bytes", "n_removed", "n_spans", "kept"])

    same = ("doc_id", *carry)
    schema = docs.select(*same).schema
    for name, kind in (("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()), ("kept", T.BinaryType())):
        schema = schema.add(name, kind)
    return docs.select(*same, "text").join(repeats, "doc_id", "left").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every row of ``documents`` repeats earlier text, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
