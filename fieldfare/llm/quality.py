"""A quality classifier of Naive Bayes support vectors.

The features of a text say which n-grams it holds: hashed trigrams of bytes, and runs of
words by which of them repeat the word before, whatever the word.  Each is scaled by how much likelier it is in good documents than in bad ones.  A linear model with hinge loss is
fitted to them by dual coordinate descent, and its margin is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.llm.language import ROWS, held_out
from fieldfare.llm.textbytes import RangeHash, flat, gram_counts, slices, word_spans
from fieldfare.sources.readers import table_path

TRIGRAMS = 16384
#: Words of a run; each is told only by whether it repeats the one before.
ECHO_WORDS = 4
DIMS = TRIGRAMS + (1 << ECHO_WORDS)
#: Labelled documents that the model is fitted to, at most.
SAMPLE = 6000
#: Bound of a document's weight in the dual problem.
PENALTY = 1.0
ACCEPTED = 0.7


@dataclass
class QualityModel:
    """Weight of each trigram, and slope and shift from margin to log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability of every text to be good."""
        features, ends = _features(column)
        total = np.append(0.0, np.cumsum(self.weights[features], dtype=float))
        margin = np.diff(total[ends]) / np.sqrt(np.maximum(np.diff(ends), 1)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of every text, end to end, and the n + 1 offsets of the texts."""
    data, offsets = flat(column)
    starts, ends, words = word_spans(data, offsets)
    hashes = RangeHash(data)(starts, ends)
    echo = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    echo[words[:-1][words[:-1] < len(echo)]] = False
    last = np.repeat(words[1:], np.diff(words)) - np.arange(len(hashes)) >= ECHO_WORDS
    runs = sum(np.roll(echo, -k).astype(np.int64) << k for k in range(ECHO_WORDS))[last]
    present = np.zeros((len(column), DIMS), bool)
    present[:, :TRIGRAMS] = gram_counts(data, offsets, 256, TRIGRAMS) > 0
    present[np.repeat(np.arange(len(column)), np.diff(words))[last], TRIGRAMS + runs] = True
    return np.nonzero(present)[1], np.append(0, np.cumsum(present.sum(axis=1)))


def _descend(features: list[np.ndarray], ratio: np.ndarray, good: np.ndarray,
             rounds: int = 20) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model, by coordinate descent over the documents' dual weights."""
    sign = np.where(good, 1.0, -1.0)
    most = PENALTY * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    weights, bias = np.zeros(len(ratio)), 0.0
    dual = np.zeros(len(features))
    values = [ratio[f] / np.sqrt(max(len(f), 1)) for f in features]
    squares = np.array([v @ v + 1.0 for v in values])
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(features)):
            slack = sign[i] * (weights[features[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / squares[i], 0.0), most[i])
            step, dual[i] = (new - dual[i]) * sign[i], new
            if step:
                weights[features[i]] += step * values[i]
                bias += step
    return weights * ratio, bias


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton steps on smoothed labels."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (line - [1.0, 0.0]))
    return float(line[0]), float(line[1])


def _fitted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The fitted model as one row.  Only the sample's features, not its texts, go to the one task that fits."""
    chosen = (labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, rows=ROWS):
                found, ends = _features(part.column("text"))
                grams = [found[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(grams, pa.binary())],
                                                 ["doc_id", "quality", "grams"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: (r["doc_id"], r["grams"]))
        if not rows:
            return
        good = np.array([row["quality"] == 1 for row in rows])
        found = [np.frombuffer(row["grams"], np.int32) for row in rows]
        counts = [1 + np.bincount(np.concatenate([f for f, g in zip(found, good) if g == side] or [found[0][:0]]),
                                  minlength=DIMS) for side in (True, False)]
        ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
        weights, bias = _descend(found, ratio, good)
        margin = np.array([weights[f].sum() / np.sqrt(max(len(f), 1)) + bias for f in found])
        slope, shift = _calibrate(margin, good)
        yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()], "bias": [float(bias)],
                                          "slope": [slope], "shift": [shift]})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # SAMPLE small rows at most
    return (sample.mapInArrow(features, "doc_id long, quality int, grams binary").repartition(1)
            .mapInArrow(fit, "weights binary, bias double, slope double, shift double"))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model to the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers.

    At most ``SAMPLE`` labels are used, chosen by a hash of ``doc_id``.  Null labels teach
    nothing, and a document with both labels counts as 0.  Features are made where the texts are; one task fits.
    """
    fitted = _fitted(docs, labels).collect()
    if not fitted:
        return QualityModel(np.zeros(DIMS, np.float32), 0.0, 1.0, 0.0)
    model = fitted[0]
    return QualityModel(np.frombuffer(model.weights, np.float32), model.bias, model.slope, model.shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The probability of every document to be good, and whether it reaches ``ACCEPTED``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null text is
    scored as an empty one, and repeated rows get equal scores.  One narrow pass without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, rows=ROWS):
                score = model.score(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(score), pa.array((score >= ACCEPTED).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``, learned from the labels of those not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality").filter(~held_out())
    found = score_quality(docs, learn_quality(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
