"""Collocations against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fieldfare.llm import phrases


def _expected(rows, least, covered=80, kept=2000):
    """Plain-Python collocations of (lang, text) rows."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = Counter()
    for (lang, *words), a in often.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, *words[i : i + n])
                inside[part] = max(inside[part], a)
    found = {}
    for (lang, *words), a in often.items():
        if 100 * inside[lang, *words] >= covered * a:
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, own in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:kept], 1)}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with phrases that recur, breaks of all kinds, odd signs, nulls and a long text."""
    rng = random.Random(4)
    words = ["The", "river", "runs", "past", "old", "mills", "é", "über", "#1", "a-b", "x\x01"]
    fixed = ["new york city hall", "in spite of", "past old mills", "Über é"]
    signs = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r", "\x0b", " ; ", "!?"]
    rows = [(rng.choice(["en", "de", None, "und"]),
             "".join(rng.choice(words + fixed) + rng.choice(signs) for _ in range(rng.randrange(60)))) for _ in range(300)]
    return rows + [("en", None), ("de", ""), ("en", " \n."), ("xx", "alone"), ("en", "the river runs " * 2000)]


def test_collocations_equal_plain_python(spark, texts):
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "lang string, text string, n int, word string").repartition(3)
    want = _expected(texts, 12)
    assert len(want) > 50 and {tuple(row) for row in phrases.collocations(docs, least=12).collect()} == want
    assert phrases.collocations(docs.filter("false")).count() == 0


def test_filters_lose_no_phrase_and_no_count(monkeypatch):
    rng = np.random.default_rng(1)
    for bits in (3, 17, 31, 62):
        high, low = (rng.integers(0, 1 << min(bits, 10), 3000, np.uint64) for _ in "ab")
        mixed = phrases.permute(high, low, bits)
        assert max(int(x.max()) for x in mixed) < 1 << bits
        assert all((a == b).all() for a, b in zip(phrases.restore(*mixed, bits), (high, low)))
        want = Counter(zip(high.tolist(), low.tolist()))
        halves = [phrases.QuotientFilter.of(*(x[part] for x in mixed), np.ones(1500, np.int64)) for part in (slice(1500), slice(1500, None))]
        copies = [phrases.QuotientFilter.unpack(f.pack(bits), 0, bits) for f in halves]
        total = phrases.QuotientFilter.merged(copies)
        back = phrases.restore(total.high, total.low, bits)
        assert dict(zip(zip(*(x.tolist() for x in back)), total.counts.tolist())) == want
