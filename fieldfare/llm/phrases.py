"""Mining collocations: phrases of words that stand together far more often than apart.

Words get ids, so a phrase of up to four words is one packed number.  Phrases are counted in
counting quotient filters: an invertible permutation spreads the packed numbers evenly, the
leading bits (the quotient) say where an entry belongs, and only the remaining bits are stored,
in full, so no two phrases are ever mistaken for each other and counts are exact.  Sorted filters
of different tasks are merged range by range.

A phrase can only be frequent if the words and pairs in it are.  Words below the
threshold have no id, and longer phrases are counted only where a bitmap of fixed size
may know all their pairs.  The bitmap may let a rare pair pass, which costs time and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfare.llm.numbering import numbered
from fieldfare.llm.storage import stored
from fieldfare.llm.textbytes import LOWER, flat, mix, slices
from fieldfare.sources.readers import table_path

LEAST = 30
#: Percent of a phrase's occurrences that a longer phrase must reach to make it redundant.
COVERED = 80
KEPT = 2000
LONGEST = 4
UNKNOWN = "und"

#: Bytes between words, and bytes that no phrase crosses: .,;:!? and line ends.
GAPS = np.zeros(256, bool)
GAPS[[0x20, 0x09]] = True
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True

#: Phrases that a task gathers before it writes them as a filter.
GATHERED = 1 << 20
#: Words of the corpus for each range of the filters, about.
RANGE_WORDS = 1 << 20
BITMAP_BITS = 1 << 27
_KEYS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def permute(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread numbers of two halves with ``bits`` bits each evenly; different ones stay different."""
    mask = np.uint64((1 << bits) - 1)
    high = high ^ (mix(low ^ _KEYS[0]) & mask)
    low = low ^ (mix(high ^ _KEYS[1]) & mask)
    return high ^ (mix(low ^ _KEYS[2]) & mask), low


def restore(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`permute`."""
    mask = np.uint64((1 << bits) - 1)
    high = high ^ (mix(low ^ _KEYS[2]) & mask)
    low = low ^ (mix(high ^ _KEYS[1]) & mask)
    return high ^ (mix(low ^ _KEYS[0]) & mask), low


def _planes(values: np.ndarray) -> bytes:
    """Numbers as planes of bytes, without the leading planes that are zero throughout."""
    n = (int(values.max(initial=0)).bit_length() + 7) // 8
    return bytes([n]) + np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n].T).tobytes()


def _numbers(data: bytes, at: int, n: int) -> tuple[np.ndarray, int]:
    """``n`` numbers written by :func:`_planes` from ``at`` on, and where they end."""
    planes = data[at]
    found = np.zeros((n, 8), np.uint8)
    found[:, :planes] = np.frombuffer(data, np.uint8, planes * n, at + 1).reshape(planes, n).T
    return found.view("<u8").ravel().astype(np.uint64), at + 1 + planes * n


class QuotientFilter:
    """Exact counts of permuted numbers that share their leading bits, in order."""

    def __init__(self, high: np.ndarray, low: np.ndarray, counts: np.ndarray):
        self.high, self.low, self.counts = high, low, counts

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """Sort entries and add up the counts of equal ones."""
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        first = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[: len(high)])
        return cls(high[first], low[first], np.add.reduceat(counts[order], first) if len(first) else counts)

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.of(*(np.concatenate([getattr(f, name) for f in filters]) for name in ("high", "low", "counts")))

    def pack(self, bits: int) -> bytes:
        """Entries by quotient: how many each quotient has, then remainders and counts.  ``bits`` are left below the range."""
        slots = min(bits, max(0, len(self.high).bit_length() - 3))
        rest = np.uint64(bits - slots)
        own = self.high & np.uint64((1 << bits) - 1)
        filled = np.bincount((own >> rest).astype(np.int64), minlength=1 << slots)
        return b"".join([len(own).to_bytes(4, "little"), bytes([slots]), _planes(filled),
                         _planes(own & np.uint64((1 << int(rest)) - 1)), _planes(self.low), _planes(self.counts)])

    @classmethod
    def unpack(cls, data: bytes, part: int, bits: int) -> QuotientFilter:
        """The filter that :meth:`pack` wrote for the range ``part``."""
        n, slots = int.from_bytes(data[:4], "little"), data[4]
        filled, at = _numbers(data, 5, 1 << slots)
        rest, at = _numbers(data, at, n)
        low, at = _numbers(data, at, n)
        counts, _ = _numbers(data, at, n)
        quotient = np.repeat(np.arange(1 << slots, dtype=np.uint64), filled.astype(np.int64))
        return cls((np.uint64(part) << np.uint64(bits)) | (quotient << np.uint64(bits - slots)) | rest, low, counts.astype(np.int64))


def words_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, A-Z in lower case, and which of them begin a piece."""
    data, offsets = flat(column)
    breaks = BREAKS[data]
    ink = ~(GAPS[data] | breaks)
    edge = np.append(False, ink)
    edge[offsets] = False
    starts = np.flatnonzero(ink & ~edge[:-1])
    edge = np.append(ink, False)
    edge[offsets] = False
    lengths = np.flatnonzero(ink & ~edge[1:]) + 1 - starts
    ends = np.append(0, np.cumsum(lengths))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(LOWER[data[ink]]))])
    borders = np.union1d(np.flatnonzero(breaks), offsets)
    piece = np.searchsorted(borders, starts, side="right")
    return words, np.append(True, piece[1:] != piece[:-1])[: len(starts)]


def _coded(docs: DataFrame) -> DataFrame:
    """Runs of texts of one language: their distinct ``words`` with counts, and ``codes``, each word's place among them.

    A code is doubled, plus one where a piece begins.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                for part in slices(batch.filter(pc.equal(langs.indices, i)), limit=2 << 20):
                    words, begins = words_of(part.column("text"))
                    coded = words.dictionary_encode()
                    codes = coded.indices.to_numpy().astype(np.uint32)
                    counts = np.bincount(codes, minlength=len(coded.dictionary))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), pa.array([coded.dictionary.cast(pa.string()).to_pylist()], pa.list_(pa.string())),
                         pa.array([counts]), pa.array([(codes * np.uint32(2) + begins).astype("<u4").tobytes()], pa.binary())],
                        ["lang", "words", "counts", "codes"])

    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").mapInArrow(
        run, "lang string, words array<string>, counts array<long>, codes binary")


def _with_ids(coded: DataFrame, words: DataFrame) -> DataFrame:
    """``ids`` of every run of texts: each word's id doubled, 0 if it has none, plus one where a piece begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                codes = np.frombuffer(batch.column("codes")[row].as_py(), "<u4")
                known = batch.column("known")[row].values
                ids = np.zeros(int(codes.max(initial=0) >> 1) + 1, np.uint32)
                if known is not None:
                    ids[known.field("place").to_numpy()] = known.field("id").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(ids[codes >> 1] * np.uint32(2) | (codes & np.uint32(1))).astype("<u4").tobytes()], pa.binary())], ["ids"])

    places = coded.select("part", "lang", F.posexplode("words").alias("place", "word"))
    known = (places.join(words.select("lang", "word", "id"), ["lang", "word"])
             .groupBy("part").agg(F.collect_list(F.struct("place", "id")).alias("known")))
    return coded.select("part", "codes").join(known, "part").select("codes", "known").mapInArrow(run, "ids binary")


def _bit(high: np.ndarray) -> np.ndarray:
    return (mix(high) % np.uint64(BITMAP_BITS)).astype(np.int64)


def _count(coded: DataFrame, lengths: tuple[int, ...], bits: int, range_bits: int, least: int,
           pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases of ``lengths`` words with at least ``least`` occurrences, as ``ids`` and ``a``.

    A word's id has ``bits`` bits.  ``pairs`` is a bitmap that holds every frequent pair.
    """
    half = bits if lengths == (2,) else 2 * bits
    below = half - min(half, range_bits)
    bitmap = None if pairs is None else coded.sparkSession.sparkContext.broadcast(pairs)

    def packed(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word, begins = (ids >> np.uint32(1)).astype(np.uint64), (ids & np.uint32(1)).astype(bool)
        joined = (word[:-1] > 0) & (word[1:] > 0) & ~begins[1:]
        if bitmap is None:
            return word[:-1][joined], word[1:][joined]
        pair = (word[:-1] << np.uint64(bits)) | word[1:]
        place = _bit(pair)
        joined &= (bitmap.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
        high, low = [], []
        for n in lengths:
            at = np.flatnonzero(np.logical_and.reduce([joined[k : len(joined) - n + 2 + k] for k in range(n - 1)]))
            high.append(pair[at])
            low.append(pair[at + 2] if n == 4 else word[at + 2] << np.uint64(bits))
        return np.concatenate(high), np.concatenate(low)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[QuotientFilter] = []

        def write() -> Iterator[pa.RecordBatch]:
            if found:
                total = QuotientFilter.merged(found)
                found.clear()
                part = (total.high >> np.uint64(below)).astype(np.int64)
                edges = [*np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)]), len(part)]
                data = [QuotientFilter(total.high[a:b], total.low[a:b], total.counts[a:b]).pack(below) for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(part[edges[:-1]]), pa.array(data, pa.binary())], ["part", "filter"])

        for batch in batches:
            for row in batch.column("ids"):
                high, low = permute(*packed(np.frombuffer(row.as_py(), "<u4")), half)
                found.append(QuotientFilter.of(high, low, np.ones(len(high), np.int64)))
                if sum(len(f.high) for f in found) > GATHERED:
                    yield from write()
        yield from write()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, size = None, [], 0

        def frequent() -> Iterator[pa.RecordBatch]:
            total = QuotientFilter.merged(found)
            often = total.counts >= least
            high, low = restore(total.high[often], total.low[often], half)
            mask = np.uint64((1 << bits) - 1)
            ids = [high, low] if half == bits else [high >> np.uint64(bits), high & mask, low >> np.uint64(bits), low & mask]
            ids = np.stack([*ids, *[np.zeros(len(high), np.uint64)] * (4 - len(ids))], axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.ascontiguousarray(ids[:, i])) for i in range(4)), pa.array(total.counts[often])],
                ["w1", "w2", "w3", "w4", "a"])

        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("filter")):
                if part != current and found:
                    yield from frequent()
                    found, size = [], 0
                current = part
                found.append(QuotientFilter.unpack(data.as_py(), part, below))
                size += len(found[-1].high)
                if size > 2 * GATHERED and len(found) > 1:  # equal phrases are added up as they come
                    found = [QuotientFilter.merged(found)]
                    size = len(found[0].high) // 2
        if found:
            yield from frequent()

    filters = coded.mapInArrow(gather, "part long, filter binary")
    return filters.repartition("part").sortWithinPartitions("part").mapInArrow(
        merge, "w1 long, w2 long, w3 long, w4 long, a long")


def _bitmap(pairs: DataFrame, bits: int) -> np.ndarray:
    """One bit for each of ``pairs``, in a bitmap of fixed size."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(name).to_numpy().astype(np.uint64) for name in ("w1", "w2"))
            yield pa.RecordBatch.from_arrays([pa.array(_bit((first << np.uint64(bits)) | second))], ["bit"])

    found = pairs.select("w1", "w2").mapInArrow(places, "bit long").selectExpr("bit div 32768 as part", "bit % 32768 as bit")
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in found.groupBy("part").agg(F.call_function("bitmap_construct_agg", F.col("bit")).alias("bits")).collect():
        bitmap[row.part * 4096 : (row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _quotient(a: Column, b: Column) -> Column:
    """``floor(2000000 * a / b)``, exact for any counts."""
    return F.call_function("div", a.cast("decimal(19,0)") * F.lit(2_000_000).cast("decimal(7,0)"), b.cast("decimal(20,0)"))


def collocations(docs: DataFrame, least: int = LEAST, covered: int = COVERED, kept: int = KEPT) -> DataFrame:
    """The best phrases of 2 to 4 words of every language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored, null texts are empty and repeated rows count each.
    Phrases do not cross ``.,;:!?`` or line ends; a null language is ``und``.  Returned are ``lang``, ``rank``, ``phrase``, ``a``
    (its occurrences, at least ``least``), ``l`` and ``r`` (those of its two parts at the weakest place to cut), ``n`` (words of
    the language) and ``score``, which is ``2000000 * a / (l + r)`` rounded down.  A phrase is left out if a longer one that
    holds it has at least ``covered`` percent of its occurrences.  At most ``kept`` are returned for each language.
    """
    coded = stored(_coded(docs).withColumn("part", F.monotonically_increasing_id()), "coded-texts")
    counts = (coded.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("x"))
              .groupBy("lang", F.col("x.words").alias("word")).agg(F.sum("x.counts").alias("f")))
    totals = coded.groupBy("lang").agg(F.sum(F.expr("aggregate(counts, 0L, (s, x) -> s + x)")).alias("n"))
    words = stored(numbered(counts.filter(F.col("f") >= least), [], ["lang", "word"], "frequent-words")
                   .select("lang", "word", "f", (F.col("at") + 1).alias("id")), "word-ids")
    n_words, last = totals.agg(F.sum("n")).first()[0] or 0, words.agg(F.max("id")).first()[0] or 0
    bits, range_bits = max(1, last.bit_length()), max(6, (n_words // RANGE_WORDS).bit_length())
    if bits > 31:
        raise ValueError(f"{last} words occur {least} times or more; ids are bounded by 2**31")
    texts = stored(_with_ids(coded, words), "texts-as-ids")
    pairs = stored(_count(texts, (2,), bits, range_bits, least), "frequent-pairs")
    longer = _count(texts, tuple(range(3, LONGEST + 1)), bits, range_bits, least, _bitmap(pairs, bits))
    found = pairs.union(longer)
    for i in range(1, 5):
        names = words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), *([F.col("lang")] if i == 1 else []))
        found = found.join(names, f"w{i}", "left")
    phrases = stored(found.select("lang", F.array_compact(F.array(*(f"word{i}" for i in range(1, 5)))).alias("words"), "a")
                     .withColumn("phrase", F.array_join("words", " ")), "frequent-phrases")
    return _best(phrases, words, totals, covered, kept)


def _best(phrases: DataFrame, words: DataFrame, totals: DataFrame, covered: int, kept: int) -> DataFrame:
    """Score ``phrases`` by their weakest cut, leave out those inside longer ones, and rank the rest."""
    known = phrases.select("lang", "phrase", "a").union(words.select("lang", "word", "f"))
    inside = phrases.filter(F.size("words") > 2).select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        """flatten(transform(sequence(2, size(words) - 1), n ->
               transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))""")).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = phrases.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered))
    cuts = left.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, size(words) - k), ' ')").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    scored = cuts.withColumn("score", _quotient(F.col("a"), F.col("l").cast("decimal(19,0)") + F.col("r").cast("decimal(19,0)")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= kept).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language of ``documents``."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")))
