"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector of hashed byte trigrams.  Every language has
several centroids, clustered from a bounded sample of its labelled documents, and a
text takes the language of the most similar one by cosine.  A text much further from
its centroid than the documents it was learned from is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.llm.textbytes import flat, gram_counts, per_text, slices
from fieldfare.sources.readers import table_path

DIMS = 8192
CENTROIDS = 4
#: Documents of a language that its centroids are learned from, about.
SAMPLE = 1000
#: A text is rejected below this share of the similarity that nearly all learned documents reach.
REJECT_SHARE = 0.5
#: Letters from which on that holds in full; a shorter text shows less of its language, so less is asked of it.
FULL_LETTERS = 400
UNKNOWN = "und"

#: Letters a-z in either case are 1 to 26, other ASCII is 0, and each byte of other characters keeps a class.
CLASSES = 27 + 128
LETTERS = np.zeros(256, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(1, 27)
LETTERS[128:] = np.arange(27, CLASSES)
ROWS = 512


@dataclass
class LanguageModel:
    """Centroids of unit length, the language and least accepted similarity of each, and the trigram weights."""

    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray
    idf: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language, similarity and rejection of every text."""
        vectors = _vectors(column, self.idf)
        similar = vectors @ self.centroids.T
        best = similar.argmax(axis=1)
        score = np.clip(similar[np.arange(len(best)), best].astype(float), 0.0, 1.0)
        data, offsets = flat(column)
        letters = per_text(LETTERS[data] > 0, offsets)
        floors = self.floors[best] * np.sqrt(np.minimum(letters / FULL_LETTERS, 1))
        lettered = _has_letters(column)
        found = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered)]
        score[~lettered] = 0.0
        return found, score, ~lettered | (score < floors)


def _has_letters(column: pa.Array) -> np.ndarray:
    data, offsets = flat(column)
    found = per_text((LETTERS[data] > 0) & (data < 128), offsets) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, column[int(i)].as_py()))
    return found


def _counts(column: pa.Array) -> np.ndarray:
    data, offsets = flat(column)
    return gram_counts(LETTERS[data], offsets, CLASSES, DIMS)


def _vectors(column: pa.Array, idf: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(_counts(column)) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from mutually distant first centres; centroids and the similarity of every vector to its own."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centres = vectors[chosen]
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres, (vectors @ centres.T).max(axis=1)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Centroids for every ``lang`` of ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``SAMPLE`` documents of each language are used, or all if it has fewer, chosen by a hash
    of ``doc_id``.  Repeated rows teach as often as they stand there.  Rows with a null
    language or a text without letters teach nothing.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    # One small row for each language goes to all tasks, so no text moves before it is chosen.
    shares = usable.groupBy("lang").agg((F.lit(SAMPLE) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = usable.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).drop("share").persist()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, present = 0, np.zeros(DIMS)
        for batch in batches:
            for part in slices(batch, rows=ROWS):
                n += len(part)
                present += (_counts(part.column("text")) > 0).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"n": [n], "present": [present.tobytes()]})

    rows = sample.mapInArrow(spread, "n long, present binary").collect()
    n = sum(row.n for row in rows)
    present = sum((np.frombuffer(row.present) for row in rows), np.zeros(DIMS))
    idf = (np.log((1 + n) / (1 + present)) + 0.1).astype(np.float32)

    def fit(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        vectors = np.concatenate([_vectors(part.column("text"), idf)
                                  for batch in table.to_batches() for part in slices(batch, rows=ROWS)])
        centres, similar = _cluster(vectors, CENTROIDS)
        floor = REJECT_SHARE * float(np.quantile(similar, 0.01))
        return pa.table({"lang": [table["lang"][0].as_py()] * len(centres), "floor": [floor] * len(centres),
                         "centre": [c.astype(np.float32).tobytes() for c in centres]})

    found = sample.groupBy("lang").applyInArrow(fit, "lang string, floor double, centre binary").collect()
    sample.unpersist()
    found.sort(key=lambda row: (row.lang, row.centre))
    return LanguageModel([row.lang for row in found],
                         np.array([np.frombuffer(row.centre, np.float32) for row in found]).reshape(-1, DIMS),
                         np.array([row.floor for row in found]), idf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The predicted language of every document, its similarity, and whether it is too far from all languages.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A text that is
    null or has no letter is ``und`` with score 0 and is rejected.  Repeated rows get equal results.  Ties go to the
    language that is first in order.  One narrow pass without a shuffle.
    """
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("rejected"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, rows=ROWS):
                found, score, rejected = model.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, pa.string()), pa.array(score), pa.array(rejected)],
                    ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is not rejected.  All stay if no language was learned."""
    if not model.languages:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, rows=ROWS):
                yield part.filter(pa.array(~model.predict(part.column("text"))[2]))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of them, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from those not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = identify_languages(docs, learn_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
