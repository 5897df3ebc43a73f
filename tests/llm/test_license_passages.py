"""Passages of full licences, on licence texts made up for the tests."""

from __future__ import annotations

import random

from fieldfare.llm import licenses


def _prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=3)) for _ in range(n)]


def _shingles(words: list[str]) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def test_every_long_quotation_is_found_as_a_plain_scan_finds_it(spark):
    rng = random.Random(1)
    common = _prose(rng, 400)
    texts = {"One": _prose(rng, 900) + common, "Two": common + _prose(rng, 700), "Short": _prose(rng, 40)}
    notices = licenses.passages({name: " ".join(words) for name, words in texts.items()})
    assert set(notices) == {"One passage", "Two passage", "One or Two passage", "Short passage"}

    docs, quoted = [], {}
    for i in range(60):
        name = rng.choice(["One", "Two", "Short", None])
        words = _prose(rng, rng.randrange(300))
        if name:
            start = rng.randrange(max(1, len(texts[name]) - 250))
            part = texts[name][start : start + rng.randrange(30, 600)]
            if len(part) >= 2 * licenses.PASSAGE or name == "Short":
                quoted[i] = name
            part[10] = "changed"
            words += part
        docs.append(words + _prose(rng, rng.randrange(300)))
    table = [(i, " ".join(words).upper()) for i, words in enumerate(docs)] + [(60, None), (61, "")]
    found = {(row.doc_id, row.license): (row.contained, row.first_word, row.n_windows)
             for row in licenses.find_licenses(spark.createDataFrame(table, "doc_id long, text string"), notices).collect()}

    want = {}
    for i, words in enumerate(docs):
        own = _shingles(words)
        for name, wordings in notices.items():
            shares = {}
            for template in map(set, map(_shingles, map(str.split, wordings))):
                step = 1 << (len(template) - 1).bit_length()
                for start in range(0, len(own), step):
                    share = len(template.intersection(own[start : start + 2 * step])) / len(template)
                    if share >= 0.8:
                        shares[start] = max(share, shares.get(start, 0))
            if shares:
                want[i, name] = (max(shares.values()), min(shares), len(shares))
    assert found == want
    assert all(any(i == doc and name in licence for doc, licence in found) for i, name in quoted.items())


def test_texts_are_read_from_a_folder(tmp_path):
    (tmp_path / "A-1").write_bytes(b"one {two} three four five six \xff")
    (tmp_path / "A").symlink_to(tmp_path / "A-1")
    (tmp_path / "empty").write_text("")
    texts = licenses.full_texts(str(tmp_path))
    assert list(texts) == ["A-1", "empty"]
    assert licenses.passages(texts) == {"A-1 passage": ("one two three four five six �",)}
    assert licenses.full_texts(str(tmp_path / "none")) == {}
