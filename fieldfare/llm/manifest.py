"""A Merkle tree over a dataset, kept as an append log, with a proof for every document.

The documents of each source, in order of their ids, are the leaves of a tree whose nodes
have up to ``FAN`` children.  The sources' roots, in order, are the leaves of one more tree.

Nodes stand in a log in the order in which they are completed: a node follows its last
child (postorder).  Where a node stands follows from the sizes of the subtrees before it,
so a proof finds its siblings by their positions without following any links.

Builders work on aligned runs of ``FAN ** height`` nodes, which hold whole subtrees.  Their
top nodes are the leaves of the next round, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.llm.numbering import numbered
from fieldfare.llm.storage import stored
from fieldfare.sources.readers import table_path

FAN = 3
#: Levels that one builder completes.
HEIGHT = 6
#: The number of the tree over the sources; those below it count from 0.
TOP = -1
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

NODE = "tree long, size long, level int, at long, position long, digest string"
PATH = "array<struct<level:int,at:long,digest:string>>"


def digest(parts: list[str]) -> str:
    """The digest of a node from those of its children."""
    return sha256("".join(parts).encode()).hexdigest()


def width(size: int, level: int) -> int:
    """Nodes at ``level`` of a tree with ``size`` leaves."""
    return -(-size // FAN**level)


def top_level(size: int) -> int:
    """The level of the root."""
    level = 0
    while width(size, level) > 1:
        level += 1
    return level


def position(level: int, at: int, size: int) -> int:
    """Where node ``at`` of ``level`` stands in the log of a tree with ``size`` leaves, from 0."""
    top, leaves = top_level(size), (at + 1) * FAN**level
    if leaves >= size:  # the last node of every level is completed by the last leaf, from below
        return sum(width(size, k) for k in range(level + 1)) + sum(width(size, k) - 1 for k in range(level + 1, top + 1)) - 1
    return sum((leaves if k <= level else leaves - 1) // FAN**k for k in range(top + 1)) - 1


def siblings(at: int, nodes: int) -> tuple[range, range]:
    """The other nodes of the run that ``at`` belongs to, before and after it."""
    first = at - at % FAN
    return range(first, at), range(at + 1, min(first + FAN, nodes))


class AppendLog:
    """Appends nodes of one aligned run in order, each parent as soon as its last child is there."""

    def __init__(self, size: int, base: int, height: int):
        self.size, self.base, self.top = size, base, base + height
        self.open: list[list[str]] = [[] for _ in range(height)]
        self.rows: list[tuple[int, int, int, str]] = []

    def append(self, level: int, at: int, value: str) -> None:
        nodes = width(self.size, level)
        if level > self.base or self.base == 0:  # a later round finds its first nodes in the log
            self.rows.append((level, at, position(level, at, self.size), value))
        if nodes == 1 or level == self.top:
            return
        run = self.open[level - self.base]
        run.append(value)
        if at % FAN == FAN - 1 or at == nodes - 1:
            self.open[level - self.base] = []
            self.append(level + 1, at // FAN, digest(run))


def _builder(base: int, height: int) -> Callable[[pa.Table], pa.Table]:
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        tree, size = table["tree"][0].as_py(), table["size"][0].as_py()
        log = AppendLog(size, base, height)
        for at, value in zip(table["at"].to_pylist(), table["digest"].to_pylist()):
            log.append(base, at, value)
        level, at, place, value = zip(*log.rows)
        n = len(level)
        return pa.table({"tree": pa.array([tree] * n, pa.int64()), "size": pa.array([size] * n, pa.int64()),
                         "level": pa.array(level, pa.int32()), "at": pa.array(at, pa.int64()),
                         "position": pa.array(place, pa.int64()), "digest": pa.array(value, pa.string())})

    return build


def grow(leaves: DataFrame, height: int) -> DataFrame:
    """The log of every tree: ``leaves`` has ``tree``, ``size`` (its leaves), ``at`` (from 0) and ``digest``."""
    log, level, nodes = None, 0, leaves
    while True:
        run = F.floor(F.col("at") / FAN**height).alias("run")
        new = stored(nodes.select("tree", "size", "at", "digest").groupBy("tree", run).applyInArrow(_builder(level, height), NODE),
                     f"manifest-log-{level}")
        log = new if log is None else log.union(new)
        level += height
        nodes = new.filter((F.col("level") == level) & (F.col("size") > FAN**level))
        if nodes.isEmpty():
            return log


def _paths(nodes: DataFrame, log: DataFrame) -> DataFrame:
    """``tree``, ``at`` and ``path`` of every one of ``nodes``: the siblings on its way to the root, found by position."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, size, level, start in zip(*(batch.column(c).to_pylist() for c in ("tree", "size", "level", "at"))):
                at = start
                for k in range(level, top_level(size)):
                    rows += [(tree, start, k, i, position(k, i, size)) for side in siblings(at, width(size, k)) for i in side]
                    at //= FAN
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["tree", "start", "level", "at", "position"])

    asked = nodes.select("tree", "size", "level", "at").mapInArrow(
        ask, "tree long, start long, level int, at long, position long")
    found = asked.join(log.select("tree", "position", "digest"), ["tree", "position"])
    return found.groupBy("tree", F.col("start").alias("at")).agg(
        F.array_sort(F.collect_list(F.struct("level", "at", "digest"))).alias("path"))


@dataclass
class Manifest:
    """The log of all trees, what is known of each of them, where every document stands, and the root over all."""

    log: DataFrame
    trees: DataFrame
    leaves: DataFrame
    root: str | None
    height: int


def leaf(row_text: Column | str = "text") -> Column:
    """The digest of a document's columns, each preceded by its length in bytes."""
    text = F.col(row_text) if isinstance(row_text, str) else row_text
    values = [text if c == "text" else F.col(c).cast("string") for c in COVERED]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)).cast("binary"), 256)


def build_manifest(leaves: DataFrame, height: int = HEIGHT) -> Manifest:
    """The trees over ``leaves``: ``doc_id``, ``source``, ``leaf`` and, kept for later checks, ``claimed``.

    A null source is a source of its own and comes first.  Repeated rows are leaves of their
    own.  An empty table has no trees and no root.
    """
    leaves = stored(leaves, "manifest-digests")
    placed = numbered(leaves, ["source"], ["doc_id", "leaf"], "manifest-leaves")
    sources = numbered(placed.filter("at = 0").select("source", F.col("size").alias("n")), [], ["source"], "manifest-sources")
    sources = sources.select(F.col("source").alias("_source"), F.col("at").alias("tree"), F.col("size").alias("n_trees"))
    placed = stored(placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "manifest-places")
    log = grow(placed.withColumn("digest", F.col("leaf")), height)
    roots = log.filter(F.col("position") == _last_position()).select("tree", F.col("digest").alias("subroot"))
    trees = stored(sources.withColumnRenamed("_source", "source").join(roots, "tree"), "manifest-trees")
    top = grow(trees.select(F.lit(TOP).cast("long").alias("tree"), F.col("n_trees").alias("size"),
                            F.col("tree").alias("at"), F.col("subroot").alias("digest")), height)
    root = top.filter(F.col("position") == _last_position()).first()
    return Manifest(log.union(top), trees, placed, root and root.digest, height)


def _last_position() -> Column:
    """The position of the root: it is the last node of its tree's log."""
    return F.expr(f"""aggregate(sequence(0, 40), struct(size AS left, 0L AS nodes), (s, k) ->
        if(s.left = 0, s, struct(if(s.left = 1, 0L, (s.left + {FAN - 1}) div {FAN}) AS left, s.nodes + s.left AS nodes)),
        s -> s.nodes - 1)""")


def prove(manifest: Manifest) -> DataFrame:
    """For every leaf, the siblings that lead to the root, and the root that its ``claimed`` digest leads to.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of all siblings, from the leaf up
    and from left to right), ``folded_root`` and ``verified``.
    """
    log, trees, height = manifest.log, manifest.trees, manifest.height
    run = F.floor(F.col("at") / FAN**height).alias("run")
    over = _paths(trees.select(F.lit(TOP).cast("long").alias("tree"), F.col("n_trees").alias("size"),
                               F.lit(0).alias("level"), F.col("tree").alias("at")), log)
    over = trees.select("tree", "n_trees", "subroot").join(
        over.select(F.col("at").alias("tree"), F.col("path").alias("over")), "tree", "left")
    upper = log.filter(F.col("level") >= height)
    tops = upper.filter((F.col("level") == height) & (F.col("tree") != TOP))
    paths = _paths(tops, upper).withColumnRenamed("at", "run")
    runs = (manifest.leaves.filter(F.col("at") % FAN**height == 0).select("tree", run)
            .join(over, "tree").join(paths, ["tree", "run"], "left"))
    lower = log.filter((F.col("level") < height) & (F.col("tree") != TOP))
    nodes = lower.select("tree", F.floor(F.col("at") / F.pow(F.lit(FAN), height - F.col("level"))).alias("run"), "size",
                         "position", "digest", F.lit(None).cast("long").alias("at"), F.lit(None).cast("long").alias("doc_id"),
                         F.lit(None).cast("string").alias("claimed"))
    docs = manifest.leaves.select("tree", run, "size", F.lit(None).cast("long").alias("position"),
                                  F.col("leaf").alias("digest"), "at", "doc_id", "claimed")
    return (nodes.union(docs).groupBy("tree", "run").cogroup(runs.groupBy("tree", "run")).applyInArrow(_prover(manifest.root, height), """
        doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"""))


def _steps(path: list[dict] | None, at: int, level: int, size: int) -> list[tuple[str, str]]:
    """What stands left and right of a node and its ancestors below the root."""
    found = {(step["level"], step["at"]): step["digest"] for step in path or []}
    steps = []
    for k in range(level, top_level(size)):
        left, right = siblings(at, width(size, k))
        steps.append(("".join(found[k, i] for i in left), "".join(found[k, i] for i in right)))
        at //= FAN
    return steps


def _prover(root: str | None, height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def prove_run(table: pa.Table, about: pa.Table) -> pa.Table:
        about = about.to_pylist()[0]
        size, run, tree = table["size"][0].as_py(), about["run"], about["tree"]
        is_node = table["position"].is_valid()
        nodes = table.filter(is_node)
        log = dict(zip(nodes["position"].to_pylist(), nodes["digest"].to_pylist()))
        above = [*_steps(about["path"], run, height, size), *_steps(about["over"], tree, 0, about["n_trees"])]
        known: dict[tuple[int, int], list[tuple[str, str]]] = {}

        def steps(level: int, at: int) -> list[tuple[str, str]]:
            if level == height or width(size, level) == 1:
                return above
            if (level, at) not in known:
                sides = ["".join(log[position(level, i, size)] for i in side) for side in siblings(at, width(size, level))]
                known[level, at] = [(sides[0], sides[1]), *steps(level + 1, at // FAN)]
            return known[level, at]

        docs = table.filter(pc.invert(is_node))
        proofs, folded = [], []
        for at, claimed in zip(docs["at"].to_pylist(), docs["claimed"].to_pylist()):
            way = steps(0, at)
            proofs.append(digest([text for step in way for text in step]))
            for left, right in way:
                claimed = digest([left, claimed, right])
            folded.append(claimed)
        n = len(docs)
        return pa.table({"doc_id": docs["doc_id"], "leaf": docs["digest"], "subroot": pa.array([about["subroot"]] * n, pa.string()),
                         "root": pa.array([root] * n, pa.string()), "proof_sha256": pa.array(proofs, pa.string()),
                         "folded_root": pa.array(folded, pa.string()), "verified": pa.array([x == root for x in folded], pa.bool_())})

    return prove_run


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs for every row of ``documents``, checked on copies of which half have lost their line breaks."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    stripped = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    lost = F.when(stripped, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return prove(build_manifest(docs.select("doc_id", "source", leaf().alias("leaf"), leaf(lost).alias("claimed"))))
