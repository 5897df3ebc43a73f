"""Exact join of documents whose word shingles overlap, with a token-group matrix.

Two documents link if their sets of shingles have a Jaccard similarity of ``percent`` or
more.  Shingles have one order for all documents, the rarest first, so two linked
documents share a shingle among the first few of both, and its place in each set
bounds how much they can overlap.

1. Documents with equal sets are one class, for which its smallest id stands.
2. Similar classes are gathered into groups: in the list of every shingle each class is
   compared with the one that has the most left after it, and links found join groups.
3. The matrix holds, for every shingle and group, the best that any member could reach.
   A class opens only those groups whose bound could make a link, and only their
   members under that shingle are compared with it.

So a large group of copies costs comparisons with few members, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.llm.components import connected_components
from fieldfare.llm.storage import stored
from fieldfare.llm.textbytes import LOWER, RangeHash, flat, mix, runs_hash, slices, word_spans
from fieldfare.sources.readers import table_path

#: Shingles are counted in so many buckets (a power of two) to put rare ones first.  Any order gives the same links.
COUNTERS_LOG2 = 18
#: Buckets of a set whose parities are kept.  Sets of a few thousand shingles are still told apart.
PARITIES = 1024
#: Bytes of text handled at once; hashing takes about a hundred times as much memory.
SLICE_BYTES = 1 << 20


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words by text, repeats included; a shorter text is one run."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, words = word_spans(data, offsets)
    hashed = RangeHash(data)(starts, ends)
    counts = np.diff(words)
    short = np.flatnonzero((counts > 0) & (counts < width))
    found, places = runs_hash(hashed, words, width)
    if len(short):
        alone = [mix(np.append(hashed[words[i] : words[i + 1]], np.uint64(counts[i])).cumsum(dtype=np.uint64))[-1:]
                 for i in short]
        found = np.insert(found, places[short], np.concatenate(alone))
        sizes = np.diff(places)
        sizes[short] = 1
        places = np.append(0, np.cumsum(sizes))
    return found, places


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTERS_LOG2)).astype(np.int64)


def _rarity(docs: DataFrame, width: int) -> np.ndarray:
    """For each bucket of shingles, its place in the order of how many the documents hold.

    At any size most of a bucket's count comes from rare shingles and differs little between buckets, so a
    shingle of many documents shows in the exact order of the counts, not in their magnitude.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTERS_LOG2, np.int64)
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                total += np.bincount(_counter(shingles(part.column("text"), width)[0]), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(1 << COUNTERS_LOG2, np.int64)
    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    places = np.empty(len(counts), np.int64)
    places[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    return (places >> (COUNTERS_LOG2 - 16)).astype(np.uint16)


def _sets(docs: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """Size, digest and bucket parities of every document's set, and the first of its shingles in the common order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                found, places = shingles(part.column("text"), width)
                sizes, digests, parities, firsts = [], ([], []), [], []
                for start, end in zip(places[:-1], places[1:]):
                    own = np.unique(found[start:end])
                    sizes.append(len(own))
                    digests[0].append(int(own.sum(dtype=np.uint64).view(np.int64)))
                    digests[1].append(int(np.bitwise_xor.reduce(mix(own)).view(np.int64)) if len(own) else 0)
                    held = np.bincount((own % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES)
                    parities.append(np.packbits((held & 1).astype(np.uint8)).view(np.int64))
                    first = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                    order = np.argsort(levels[_counter(own)], kind="stable")[:first]
                    firsts.append(own[order].view(np.int64))
                ends = np.append(0, np.cumsum([len(x) for x in firsts])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(firsts)))
                bits = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * (PARITIES // 64)),
                                                pa.array(np.concatenate(parities)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests[0], pa.int64()),
                     pa.array(digests[1], pa.int64()), bits, lists], ["doc_id", "n", "d1", "d2", "parity", "first"])

    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id long, n long, d1 long, d2 long, parity array<long>, first array<long>")


def _could_link(n: Column, reach: Column, other_n: Column, other_reach: Column, percent: int) -> Column:
    """Whether sets of these sizes with at most so many common shingles can be similar enough."""
    return (100 + percent) * F.least(reach, other_reach) >= percent * (n + other_n)


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs without those whose parities rule a link out.

    Every bucket of unequal parity holds a shingle that only one of the two sets has, and linked sets have few of those.
    """
    a, b = (sets.select(F.col("doc_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("parity").alias(f"parity_{end}"))
            for end in "ab")
    unequal = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                          lambda total, bits: total + bits)
    few = (100 + percent) * unequal <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(a, "a").join(b, "b").filter(few).select("a", "b").distinct()


def _linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                (left, lp), (right, rp) = (shingles(part.column(name), width) for name in ("text", "other"))
                good = []
                for i in range(len(part)):
                    x, y = np.unique(left[lp[i] : lp[i + 1]]), np.unique(right[rp[i] : rp[i + 1]])
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(good))

    # The texts needed are set apart first: few documents have a candidate, and pairs repeat them.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(docs.select("doc_id", "text").join(ends, "doc_id", "left_semi"), "candidate-texts")
    found = (pairs.join(texts.withColumnsRenamed({"doc_id": "a"}), "a")
            .join(texts.withColumnsRenamed({"doc_id": "b", "text": "other"}), "b")
            .select("a", "b", "text", "other").mapInArrow(compare, "a long, b long"))
    return stored(found, "document-links")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A component is named by
    the smallest id that can be reached over links.  Rows without an id are left out.  A text with fewer than
    ``width`` words is one shingle; a null text or one without words has none and links
    with nothing.  Equal texts always link if they have a word.
    """
    docs = docs.filter("doc_id is not null")
    sets = stored(_sets(docs, _rarity(docs, width), width, percent), "shingle-sets")
    classes = sets.filter("n > 0").groupBy("d1", "d2", "n").agg(F.min("doc_id").alias("class"))
    heads = sets.join(classes.select(F.col("class").alias("doc_id")), "doc_id")
    entries = heads.select("doc_id", "n", F.posexplode("first").alias("at", "shingle")).select(
        "shingle", "doc_id", "n", (F.col("n") - F.col("at")).alias("reach"))
    leaders = (entries.groupBy("shingle").agg(F.count("*").alias("held"), F.max(F.struct("reach", "n", "doc_id")).alias("top"))
               .filter("held > 1").select("shingle", "top"))
    shared = stored(entries.join(leaders, "shingle"), "shared-shingles")

    def pair(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    near_top = _could_link(F.col("n"), F.col("reach"), F.col("top.n"), F.col("top.reach"), percent)
    tried = shared.filter(near_top & (F.col("doc_id") != F.col("top.doc_id"))).select(*pair("doc_id", "top.doc_id"))
    tried = stored(_near(tried.distinct(), sets, percent), "candidate-pairs")
    links = _linked(tried, docs, width, percent)
    groups = connected_components(links)

    members = (shared.drop("top").join(groups, "doc_id", "left")
               .withColumn("group", F.coalesce("component_id", "doc_id")).drop("component_id"))
    matrix = members.groupBy("shingle", F.col("group").alias("other_group")).agg(
        F.max("reach").alias("best"), F.min("n").alias("least_n"))
    opened = members.join(matrix, "shingle").filter(
        (F.col("group") > F.col("other_group")) &
        _could_link(F.col("n"), F.col("reach"), F.col("least_n"), F.col("best"), percent))
    inside = members.select("shingle", F.col("group").alias("other_group"), F.col("doc_id").alias("other"),
                            F.col("n").alias("other_n"), F.col("reach").alias("other_reach"))
    more = (opened.join(inside, ["shingle", "other_group"])
            .filter(_could_link(F.col("n"), F.col("reach"), F.col("other_n"), F.col("other_reach"), percent))
            .select(*pair("doc_id", "other")).distinct().join(tried, ["a", "b"], "left_anti"))
    more = stored(_near(more, sets, percent), "candidate-pairs")
    found = connected_components(links.union(_linked(more, docs, width, percent)))

    return (sets.join(classes, ["d1", "d2", "n"], "left")
            .join(found.withColumnsRenamed({"doc_id": "class"}), "class", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "class", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of ``documents`` linked by an 85 % overlap of their four-word shingles."""
    return similar_documents(spark.read.parquet(table_path(tables_dir, "documents")), width=4, percent=85)
