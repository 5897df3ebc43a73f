"""Suffix arrays and their levels against plain Python, on small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from fieldfare.llm import substrings


def _bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def test_levels_find_every_string_that_occurred_before(monkeypatch):
    monkeypatch.setattr(substrings, "MERGED", 7)
    rng = random.Random(1)
    levels, seen = substrings.SuffixLevels(4), set()
    for _ in range(60):
        text = bytes(rng.choices([0, 1, 97, 255], k=rng.randrange(4, 40)))
        want = []
        for at in range(len(text) - 3):
            want.append(text[at : at + 4] in seen)
            seen.add(text[at : at + 4])
        assert levels.add(_bytes(text), np.arange(len(text) - 3)).tolist() == want
        sizes = [len(level.places) for level in levels.levels]
        assert all(a > 2 * b for a, b in zip(sizes, sizes[1:]))
        for level in levels.levels:
            kept = [level.text[at : at + 4].tobytes() for at in level.places]
            assert kept == sorted(set(kept))
    assert sum(len(level.places) for level in levels.levels) == len(seen)


def test_levels_give_up_what_no_later_text_can_match():
    levels = substrings.SuffixLevels(2)
    levels.add(_bytes(b"abcd"), np.arange(3))
    assert levels.add(_bytes(b"cdxy"), np.arange(3), lasting=2).tolist() == [True, False, False]
    assert levels.add(_bytes(b"abxy"), np.arange(3)).tolist() == [False, False, True]


def test_equal_windows_are_in_equal_stretches():
    # Made-up bytes: one passage in different surroundings.
    rng = random.Random(2)
    passage = rng.randbytes(130)
    text = b"".join(rng.randbytes(rng.randrange(90)) + passage for _ in range(4))
    data = _bytes(text)
    _, _, _, at, n, back = substrings.anchors(data, np.array([0, len(text)]), 100)
    run, start, windows, key = substrings._stretches(data, at, n, back, 100)
    assert sorted(place for a, k in zip(start, windows) for place in range(a, a + k)) == list(range(len(text) - 99))
    keys = {}
    for a, k, shared in zip(start, windows, key):
        for place in range(a, a + k):
            assert keys.setdefault(text[place : place + 100], shared) == shared
    assert len(set(keys.values())) > 4


def test_a_common_anchor_in_many_surroundings(spark, monkeypatch):
    # Made-up documents: 60 bytes shared by all, pairs of them with longer common passages, read a few rows at a time.
    monkeypatch.setattr(substrings, "slices", lambda batch: (batch.slice(i, 3) for i in range(0, len(batch), 3)))
    rng = random.Random(3)
    core = "".join(rng.choices("abcdefgh ", k=60))
    sides = ["".join(rng.choices("abcdefgh ", k=80)) for _ in range(12)]
    rows = [(i, rng.choice(sides) + core + rng.choice(sides)) for i in range(120)]
    seen, want = set(), {}
    for i, text in rows:
        gone = set()
        for at in range(len(text) - 99):
            if text[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(text[at : at + 100])
        want[i] = "".join(c for k, c in enumerate(text) if k not in gone)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id: bytes(row.kept).decode() for row in substrings.remove_repeats(docs).collect()} == want
