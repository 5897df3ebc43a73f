"""Merkle proofs against trees built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fieldfare.llm import manifest
from fieldfare.llm.numbering import numbered

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string, at int"


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = (row[0], row[1], row[2], row[3], text)
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def _levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash(levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _way(levels, at):
    way = []
    for level in levels[:-1]:
        first = at - at % 3
        way.append((level[first:at], level[at + 1 : first + 3]))
        at //= 3
    return way


def _expected(rows):
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    inside = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: _levels([_leaf(r, r[4]) for r in inside[s]]) for s in sources}
    top = _levels([trees[s][-1][0] for s in sources])
    found = {}
    for n, source in enumerate(sources):
        for i, row in enumerate(inside[source]):
            way = _way(trees[source], i) + _way(top, n)
            folded = _leaf(row, row[4] and row[4].replace("\n", ""))
            for left, right in way:
                folded = _hash([*left, folded, *right])
            found[row[0]] = (trees[source][0][i], trees[source][-1][0], top[-1][0],
                             _hash(x for left, right in way for x in left + right), folded, folded == top[-1][0])
    return found


def _prove(spark, rows, height):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    lost = F.translate("text", "\n", "")
    leaves = docs.select("doc_id", "source", manifest.leaf().alias("leaf"), manifest.leaf(lost).alias("claimed"))
    return manifest.prove(manifest.build_manifest(leaves, height)).collect()


@pytest.mark.parametrize("height", [1, 6])
def test_proofs_equal_plain_python(spark, height):
    rng = random.Random(height)
    # Made-up rows: one source holds most of them, others one or two; nulls, empty texts, texts with line breaks.
    sources = ["big"] * (40 if height == 1 else 800) + ["é", "Z", None, None, "a", "", "big "]
    rows = [(7 * i - 30, source, rng.choice(["en", None]), rng.choice([None, i]), rng.choice([None, "", "a\nb", "é c", "\n"]), "x", 1)
            for i, source in enumerate(sources)]
    found = _prove(spark, rows, height)
    assert {row.doc_id: tuple(row)[1:] for row in found} == _expected(rows)
    assert {row.verified for row in found} == {True, False}


def test_a_lone_document_is_the_root_and_no_documents_have_none(spark):
    row = (5, None, None, None, "a", "x", 1)
    (found,) = _prove(spark, [row], 6)
    assert tuple(found)[1:] == _expected([row])[5] and found.leaf == found.root == found.subroot and found.verified
    assert _prove(spark, [], 6) == []


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    found = _prove(spark, [(1, "s", None, None, "a", "x", 1)] * 2 + [(None, "s", None, None, "b", "x", 1)], 6)
    assert len(found) == 3 and all(row.verified for row in found)


def test_positions_are_those_of_a_log_written_in_completion_order():
    for size in range(1, 100):
        log = manifest.AppendLog(size, 0, 9)
        for at in range(size):
            log.append(0, at, "")
        assert [place for _, _, place, _ in log.rows] == list(range(len(log.rows)))


def test_rows_are_numbered_within_their_group(spark):
    rows = [(i, None if i % 5 == 0 else "g" if i % 5 < 4 else "h") for i in range(500)]
    df = spark.createDataFrame(rows, "i int, kind string").repartition(6)
    found = {row.i: (row.at, row["size"]) for row in numbered(df, ["kind"], ["i"], "numbered-test").collect()}
    for kind in (None, "g", "h"):
        own = [i for i, k in rows if k == kind]
        assert [found[i] for i in own] == [(at, len(own)) for at in range(len(own))]
