"""Approximate nearest neighbours with a small-world graph for each shard.

The vectors are dealt by hash into shards of bounded size.  Every shard gets a
hierarchical navigable small-world graph, stored as flat arrays of neighbours.  A
query walks the graph of every shard, and the results of all shards are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfare.session import cut_lineage
from fieldfare.sources.readers import table_path

SHARD_VECTORS = 4096
BLOCK_QUERIES = 4096
#: Neighbours kept of a vector, and candidates watched while linking and while searching.
LINKS = 24
BUILD_WIDTH = 48
SEARCH_WIDTH = 128
#: Each layer of the hierarchy holds one in so many vectors of the layer below.
THINNING = 16
STEP = 256


@dataclass
class SmallWorld:
    """Vectors and, for each layer from the top, the neighbours of its first vectors; -1 fills empty places."""

    points: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors found for every query, at most ``width``, with squared distances, nearest first."""
        return _descend(self.points, self.layers, queries, width)


def _distances(points: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    gaps = points[ids] - queries[:, None, :]
    return np.einsum("qnd,qnd->qn", gaps, gaps)


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for all queries at once, from their ``start`` vectors."""
    n, rows = len(links), np.arange(len(queries))
    width = max(width, start.shape[1])
    ids = np.full((len(queries), width), -1)
    near = np.full((len(queries), width), np.inf, np.float32)
    done = np.zeros(ids.shape, bool)
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, -1] = True
    ids[:, : start.shape[1]] = start
    near[:, : start.shape[1]] = np.where(start >= 0, _distances(points, queries, start), np.inf)
    seen[rows[:, None], start] = True
    while True:
        waiting = np.where(done, np.inf, near)
        pick = waiting.argmin(axis=1)
        rows = np.flatnonzero(waiting[np.arange(len(queries)), pick] < np.inf)
        if not len(rows):
            break
        done[rows, pick[rows]] = True
        met = links[ids[rows, pick[rows]]]
        known = seen[rows[:, None], met]
        seen[rows[:, None], met] = True
        row, place = np.nonzero(~known)  # no distance is computed twice
        gaps = points[met[row, place]] - queries[rows[row]]
        far = np.full(met.shape, np.inf, np.float32)
        far[row, place] = np.einsum("nd,nd->n", gaps, gaps)
        all_near = np.hstack([near[rows], far])
        order = np.argpartition(all_near, width - 1, axis=1)[:, :width]
        near[rows] = np.take_along_axis(all_near, order, 1)
        ids[rows] = np.take_along_axis(np.hstack([ids[rows], met]), order, 1)
        done[rows] = np.take_along_axis(np.hstack([done[rows], known]), order, 1)
    order = np.argsort(near, axis=1, kind="stable")
    near = np.take_along_axis(near, order, 1)
    return np.where(np.isinf(near), -1, np.take_along_axis(ids, order, 1)), near


def _descend(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray,
             width: int) -> tuple[np.ndarray, np.ndarray]:
    start = np.zeros((len(queries), 1), np.int64)
    near = np.zeros(start.shape, np.float32)
    for i, links in enumerate(layers):
        start, near = _walk(points, links, queries, start, width if i == len(layers) - 1 else 4)
    return start, near


def _choose(points: np.ndarray, centres: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """``LINKS`` candidates for every centre: nearest first, but those nearer to a chosen one only if places are left."""
    between = points[np.maximum(ids, 0)]
    squares = np.einsum("cnd,cnd->cn", between, between)
    gaps = squares[:, :, None] + squares[:, None, :] - 2 * between @ between.transpose(0, 2, 1)
    free = (ids >= 0) & (near < np.inf)
    chosen, shaded = np.zeros(ids.shape, bool), np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        take = free[:, i] & ~shaded[:, i] & (chosen.sum(axis=1) < LINKS)
        chosen[:, i] = take
        shaded |= take[:, None] & (gaps[:, i] < near)
    rank = np.where(chosen, 0, np.where(free, 1, 2)) * ids.shape[1] + np.arange(ids.shape[1])
    order = np.argsort(rank, axis=1)[:, :LINKS]
    kept = np.where(np.take_along_axis(free, order, 1), np.take_along_axis(ids, order, 1), -1)
    if kept.shape[1] < LINKS:
        kept = np.pad(kept, ((0, 0), (0, LINKS - kept.shape[1])), constant_values=-1)
    return kept


def _link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Enter every new vector in the lists of its own neighbours, which are chosen anew where they are full."""
    to, by = links[new].ravel(), np.repeat(new, LINKS)
    to, by = to[to >= 0], by[to >= 0]
    while len(to):
        _, first = np.unique(to, return_index=True)
        owners, guests = to[first], by[first]
        room = links[owners, -1] < 0
        place = (links[owners[room]] >= 0).sum(axis=1)
        links[owners[room], place] = guests[room]
        owners, guests = owners[~room], guests[~room]
        if len(owners):
            ids = np.hstack([links[owners], guests[:, None]])
            near = _distances(points, points[owners], ids)
            order = np.argsort(near, axis=1)
            links[owners] = _choose(points, owners, np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1))
        to, by = np.delete(to, first), np.delete(by, first)


def build(points: np.ndarray) -> SmallWorld:
    """The graph of a shard.  Layers are nested: each holds the first vectors of the one below."""
    sizes = [len(points)]
    while sizes[-1] > 4 * THINNING:
        sizes.append(-(-sizes[-1] // THINNING))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1)
        done = len(layers[-1]) if layers else 0
        links[:done] = layers[-1] if layers else -1
        while done < size:
            new = np.arange(done, min(size, done + min(STEP, max(done, 64))))
            if done:
                ids, near = _descend(points, [*layers, links[:done]], points[new], BUILD_WIDTH)
            else:
                ids = np.tile(new, (len(new), 1))
                near = _distances(points, points[new], ids)
                near[new, new] = np.inf
                order = np.argsort(near, axis=1)
                ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            links[new] = _choose(points, new, ids, near)
            if done:
                _link_back(points, links, new)
            done += len(new)
        layers.append(links)
    return SmallWorld(points, layers)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with a vector that has a length and a direction: no null, infinite or undefined part, not all zero."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter("vec_id is not null").filter(sound & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.array(rows, np.float32).reshape(len(rows), -1)


def _up_to(n: int) -> Column:
    """The long numbers from 0 up to, but not including, ``n``."""
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def build_index(vectors: DataFrame, k: int) -> tuple[DataFrame, int]:
    """One row for each shard with its graph, and the number of shards.

    Equal vectors are one point that carries its ``k + 1`` smallest ids, enough for any
    query.  Vectors of different lengths never share a shard.
    """
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    points = (_usable(vectors).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
              .withColumn("place", F.row_number().over(equal)).filter(F.col("place") <= k + 1)
              .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    points = cut_lineage(points)
    shards = max(1, -(-points.count() // SHARD_VECTORS))

    def graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")
        matrix = _matrix(table["embedding"])
        world = build(matrix)
        return pa.table({
            "dims": [matrix.shape[1]], "shard": [table["shard"][0].as_py()], "ids": [table["ids"].to_pylist()],
            "points": [matrix.tobytes()], "links": [[layer.astype(np.int32).tobytes() for layer in world.layers]]})

    index = (points.withColumn("dims", F.size("embedding").cast("long")).withColumn("first", F.xxhash64(F.col("ids")[0]))
             .withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("long"))
             .groupBy("dims", "shard")
             .applyInArrow(graph, "dims long, shard long, ids array<array<long>>, points binary, links array<binary>"))
    return cut_lineage(index), shards


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found of ``vectors`` for every query, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.  A row is
    never its own neighbour.  Vectors that are null, zero, or hold null or non-finite
    parts take no part, and only vectors of the same length are compared.  Ties go to the
    smaller ``vec_id``; repeated rows count once.  ``rank`` starts at 1, and ``score`` is the
    distance in double precision.  A query with fewer candidates gets them all.
    """
    index, shards = build_index(vectors, k)
    asked = _usable(queries).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).distinct()
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    asked = (asked.withColumn("dims", F.size("embedding").cast("long"))
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long"))
             .withColumn("shard", F.explode(_up_to(shards))))
    index = index.withColumn("block", F.explode(_up_to(blocks)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if len(shard) and len(block):
            row = shard.to_pylist()[0]
            points = np.frombuffer(row["points"], np.float32).reshape(len(row["ids"]), -1)
            world = SmallWorld(points, [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in row["links"]])
            names, wanted = block["vec_id"].to_pylist(), _matrix(block["embedding"])
            for at in range(0, len(wanted), STEP):
                found, _ = world.search(wanted[at : at + STEP], max(SEARCH_WIDTH, 2 * k))
                exact = np.sqrt(_distances(points.astype(float), wanted[at : at + STEP].astype(float), found))
                exact[found < 0] = np.inf
                for name, ids, scores in zip(names[at : at + STEP], found, exact):
                    near = sorted((score, other) for i, score in zip(ids, scores) if i >= 0
                                  for other in row["ids"][i] if other != name)[:k]
                    for score, other in near:
                        out[0].append(name)
                        out[1].append(other)
                        out[2].append(float(score))
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})

    keys = ("dims", "shard", "block")
    found = (index.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest rows of ``embeddings`` for every hundredth one."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest(vectors.filter("vec_id % 100 = 0"), vectors)
