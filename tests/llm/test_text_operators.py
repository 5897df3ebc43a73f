"""Training-data operators against plain Python, on small tables made up for the tests."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from fieldfare.llm import html, jaccard, language, licenses, neighbours, packing, quality, repetition, sentencepiece, substrings
from fieldfare.llm.tokens import BytePairTokens

WORDS = "the river runs past old mills and quiet fields where nobody counts the grey birds of winter é über".split()


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: null, empty and blank texts, copies, near copies, a shared passage, a long text."""
    rng = random.Random(1)
    base, passage = _text(rng, 120), _text(rng, 30)
    texts = [None, "", " \n ", "one", "two words", base, base, base.replace("river", "brook", 2), base + " more",
             f"{_text(rng, 50)} {passage} {_text(rng, 40)}", f"{_text(rng, 20)} {passage} {_text(rng, 60)}",
             "  spaced   out \n text ", "#### $$$$ ||||", "é" * 300, _text(rng, 4000), "same line\n" * 60]
    rows = [(10 * i + 3, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, at int")


def _rows(df):
    return {row.doc_id: row for row in df.collect()}


def _shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_jaccard_components_match_all_pairs(odd_docs):
    docs = _rows(odd_docs)
    sets = {i: _shingles(row.text, 4) for i, row in docs.items()}
    want = {i: i for i in docs}
    for _ in docs:
        for a in docs:
            for b in docs:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    got = _rows(jaccard.similar_documents(odd_docs, width=4, percent=85))
    assert {i: (row.n_shingles, row.component_id) for i, row in got.items()} == {i: (len(sets[i]), want[i]) for i in docs}


def test_long_repeats_are_cut_to_the_byte(odd_docs):
    seen, want = set(), {}
    for i, row in sorted(_rows(odd_docs).items()):
        data = (row.text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone.update(range(at, at + 100))
            seen.add(window)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        want[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), kept)
    got = _rows(substrings.remove_repeats(odd_docs))
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for i, r in got.items()} == want
    twice = substrings.remove_repeats(odd_docs.union(odd_docs)).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in twice) == sorted((i, w[3]) for i, w in want.items() for _ in "ab")


def test_a_long_text_is_compared_in_pieces(spark):
    # Made-up random letters, longer than what is read at once, and a shifted copy.
    text = random.Random(9).randbytes(2_000_000).hex()
    rows = _rows(substrings.remove_repeats(spark.createDataFrame([(1, text), (2, "xyz" + text + "\u00e9")], "doc_id long, text string")))
    assert (rows[1].n_removed, rows[1].n_bytes) == (0, 4_000_000)
    assert (rows[2].n_removed, rows[2].n_spans, bytes(rows[2].kept)) == (4_000_000, 1, "xyz\u00e9".encode())


def test_pipeline_stages_take_clashing_columns(spark):
    rng = random.Random(11)
    passage = _text(rng, 40)
    rows = [(i, f"{_text(rng, 30)} {passage} {_text(rng, 30)}", i, "x", [i], "p", "aa") for i in range(3)]
    rows.append((None, None, 1, None, None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int, runs string, n_removed array<int>, _place string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "kept", "runs", "n_removed", "_place", "lang"]
    found = _rows(docs)
    assert {i: row.kept for i, row in found.items()} == {0: 0, 1: 1, 2: 2}
    assert passage in found[0].text and passage not in found[1].text
    assert {row.doc_id for row in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()} == {0, 1, 2}


def test_pipeline_keeps_one_row_for_each_id(spark):
    one, other = _text(random.Random(7), 60), _text(random.Random(8), 60)
    rows = [(1, one), (1, one), (2, one), (3, other), (None, other), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (3, other), (None, other), (None, one)], key=str)


def test_pipeline_cuts_only_what_repeats(spark):
    # Made-up texts with replacement characters, as in badly decoded pages; the passage begins and ends inside characters.
    passage = _text(random.Random(6), 40)
    rows = [(1, f"a\ufffdb é{passage}é", 0), (2, f"c\ufffdd ĩ{passage}ê end", 0), (3, "clean \ufffd text", 0), (None, "no \ufffd id", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {row.doc_id: row.text for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: rows[0][1], 2: "c\ufffdd  end", 3: rows[2][1], None: rows[3][1]}


def test_repetition_measures(odd_docs):
    for i, row in _rows(repetition.repetition_rules(odd_docs)).items():
        text = _rows(odd_docs)[i].text or ""
        words = text.encode().split()
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(inside), len(lines) - len(set(lines)))
        assert not (row.base_failed and row.kept)


def test_packing_holds_every_id_once(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(odd_docs.repartition(2), path, size=64).collect()
    for i, row in _rows(odd_docs).items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    sequences = {}
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert all(n <= 64 and (n == 64 or n & (n - 1) == 0) for n in sequences.values())
    digest = packing.digest(packing.pack(odd_docs.limit(1), path)).first()
    assert digest.ids_crc32 == zlib.crc32(b"\0\0\0\0")


def test_every_placement_has_the_smallest_sum_of_squares():
    rng = random.Random(12)
    size = 24
    packer = packing.SumOfSquares(size)
    for doc in range(400):
        length = rng.randrange(1, size)
        levels = packer.levels.tolist()
        choices = []
        for level in range(size + 1 - length):
            if level == 0 or levels[level]:
                after = levels[:]
                after[level] -= level > 0
                after[level + length] += level + length < size
                choices.append(sum(n * n for n in after[1:size]))
        packer.add(doc, b"\1\0\0\0" * length)
        assert sum(n * n for n in packer.levels.tolist()[1:size]) == min(choices)
    packer.refill()
    rows = packer.take()
    assert sum(row[2] for row in rows) == sum(row[4] for row in rows if row[1] == 0)
    lengths = Counter()
    for row in rows:
        lengths[row[5]] += row[2]
    assert all(n == size or n & (n - 1) == 0 for n in lengths.values()) and sum(n < size for n in lengths.values()) <= 5


def test_byte_pair_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    # Made-up texts: a special token, white space of all kinds and lengths, and unusual characters.
    texts = ["", " ", "a <|endoftext|> b", " " * 150_000 + "x", "\n\n  x \t y\u00a0 \u3000z", "it's we'll  DON'T", "中文²é😀\x00"]
    tokenizer = Tokenizer.from_str(content)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in BytePairTokens(content)(texts)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_sentencepiece_equals_the_public_library(spark, odd_docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=path)
    encoded = sentencepiece.encode_texts(odd_docs, path)
    texts = {i: row.text or "" for i, row in _rows(odd_docs).items()}
    assert {i: row.ids for i, row in _rows(encoded).items()} == {i: processor.encode(t) for i, t in texts.items()}
    assert {i: row.text for i, row in _rows(sentencepiece.decode_ids(encoded, path)).items()} == texts
    transducer = sentencepiece.Transducer(open(path, "rb").read())
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices("abtheionr  \n.,'éü漢😀1_²(){$", k=rng.randrange(40)))
        assert transducer.encode(transducer.normalise(text)) == processor.encode(text)


def test_neighbours_are_found_and_odd_vectors_left_out(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 8)).astype(np.float32)
    points[700:900] = points[5]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [1.0, None] + [0.0] * 6), (5004, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table.filter("vec_id % 50 = 0"), table).collect()
    hits = 0
    for query in range(0, 1500, 50):
        far = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(1500), far))[:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], far[[r.vec_id for r in own]])
        hits += len(set(best) & {r.vec_id for r in own})
    assert hits >= 0.9 * 300


def test_classifiers_on_held_out_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    found = language.document_languages(spark, small).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert np.mean([row.lang_pred == row.lang for row in found]) > 0.97
    labels = spark.read.parquet(os.path.join(small, "labels.parquet"))
    scored = quality.document_quality(spark, small).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in scored]) > 0.95


def test_classifiers_take_odd_and_empty_tables(spark, odd_docs):
    labelled = odd_docs.selectExpr("doc_id", "text", "if(at % 2 = 0, 'aa', null) as lang", "at % 2 as quality")
    model = language.learn_languages(labelled)
    found = _rows(language.identify_languages(odd_docs, model))
    assert {found[i].lang_pred for i in (3, 13, 23, 123)} == {"und"} and found[33].lang_pred == "aa"
    assert all(0 <= row.score <= 1 for row in _rows(quality.score_quality(odd_docs, quality.learn_quality(labelled, labelled))).values())
    none = labelled.filter("false")
    assert language.keep_identified(odd_docs, language.learn_languages(none)).count() == odd_docs.count()
    assert quality.score_quality(none, quality.learn_quality(none, none)).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert jaccard.similar_documents(none).count() == 0


def test_labelled_texts_without_letters_teach_nothing(spark):
    rng = random.Random(5)
    good = [(i, _text(rng, 60), "aa") for i in range(40)]
    empty = [(100 + i, text, "aa") for i, text in enumerate(["", "123 456", " \n", "7", "--", "2024"])]
    schema = "doc_id long, text string, lang string"
    want = language.learn_languages(spark.createDataFrame(good, schema))
    got = language.learn_languages(spark.createDataFrame(good + empty, schema))
    assert np.isfinite(got.centroids).all() and (got.floors > 0).all()
    assert np.allclose(got.centroids, want.centroids) and np.allclose(got.floors, want.floors)


def test_quality_features_are_made_before_rows_meet_in_one_task(odd_docs):
    fitted = quality._fitted(odd_docs, odd_docs.selectExpr("doc_id", "at % 2 as quality"))
    plan = fitted._jdf.queryExecution().optimizedPlan().toString()
    fit, features = (i for i, line in enumerate(plan.splitlines()) if "MapInArrow" in line)
    assert "Repartition 1, true" in "".join(plan.splitlines()[fit:features])


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><header>Site</header>
      <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
      <div id="main"><h1>A &amp; B</h1><p>First, long   enough <b>bo</b>ld line.<p>Second, with a <a href="#">link</a>, too.</div>
      <div class="sidebar"><p>Other, stories, here.</p></div><form><p>Name</p></form>
      <section id="comments"><p>Great, great, great post!</p></section><footer>End</footer></body></html>"""
    assert html.main_text(page) == "A & B First, long enough bold line. Second, with a link, too."
    assert [html.main_text(x) for x in (None, "", "<nav>menu</nav>", "plain < text")] == ["", "", "", "plain < text"]


#: Made-up article text for the pages below.
STORY = "The river runs past old mills, and quiet fields, where nobody counts the grey birds of winter. " * 5


def test_names_that_merely_contain_an_unwanted_word_stay():
    text = STORY.strip()
    slugs = f"""<article><h1>T</h1><p>{STORY}</p><h2 id="related-work">Related work</h2><p>One.</p>
      <section id="social-history"><p>Two.</p></section><section id="comments"><h3 id="search">Search</h3></section></article>"""
    assert html.main_text(slugs) == f"T {text} Related work One. Two. Search"
    side = '<div class="sidebar">Other, stories.</div>'
    for name in ("content has-sidebar", "sidebar", "widget"):
        assert html.main_text(f'<div class="{name}"><article><p>{STORY}</p></article></div>{side}') == text
        assert html.main_text(f'<form><div class="{name}"><p>{STORY}</p></div>{side}</form>') == text
    thread = f'<ol class="comment-list"><li><article class="comment"><p>{STORY * 5}</p></article></li></ol>'
    assert html.main_text(f'<div class="post"><h1>T</h1><p>{STORY}</p></div>{thread}') == f"T {text}"
    assert html.main_text(f'<article><p>{STORY}</p></article><div class="related-posts"><p>{STORY * 5}</p></div>') == text


def test_text_in_several_wrappers_is_taken_whole():
    text = STORY.strip()
    parts = f"""<p>Lead.</p><section><h2>A</h2><p>{STORY * 3}</p><p>{STORY}</p></section><h3>Between</h3><ul><li>one</li><li>two</li></ul>Loose.
      <ul><li><a href="/1">Other page</a></li><li><a href="/2">Next page</a></li></ul><blockquote>Quoted.</blockquote>
      <table><tr><td>cell</td></tr></table><section><h2>B</h2><p>Short end.</p></section>"""
    want = f"Lead. A {text} {text} {text} {text} Between one two Loose. Quoted. cell B Short end."
    around = '<nav><a href="/">Home</a></nav>{}<div class="sidebar"><p>Other, stories.</p></div><footer>End</footer>'
    assert html.main_text(around.format(parts)) == want
    assert html.main_text(around.format(f'<h1>T</h1><div id="page"><div class="text">{parts}</div></div>')) == f"T {want}"
    chapters = "".join(f'<div class="part"><div><h3>{i}</h3><p>{t}</p></div></div>' for i, t in enumerate((STORY, "Two.", "Three.")))
    assert html.main_text(around.format(f"<div>{chapters}</div>")) == f"0 {text} 1 Two. 2 Three."
    one = f'<div><section><p>{STORY}</p></section><h3>More</h3><ol><li>last</li></ol></div>'
    assert html.main_text(around.format(one)) == f"{text} More last"


def test_licence_notices(spark):
    apache = licenses.NOTICES["Apache-2.0 header"]
    filler = _text(random.Random(4), 300)
    rows = [(1, f"{filler} {apache.upper()} {filler}"), (2, "Released under the MIT License."), (3, None), (4, ""),
            (5, filler), (6, f"{filler} licensed under the Apache License, version 2.0. {filler}")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Apache-2.0"), (1, "Apache-2.0 header"), (2, "MIT"), (6, "Apache-2.0")}
    assert all(r.contained >= 0.8 for r in found)


def test_common_licences_are_known(spark):
    texts = {
        "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                          "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "LGPL-2.1": "It is licensed under the GNU Lesser General Public License, version 2.1.",
        "ISC": "Released under the ISC License.",
        "CC0-1.0": "The author has waived all copyright and related or neighboring rights to this work.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                   "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "GPL-3.0 text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. "
                        "<https://fsf.org/> Everyone is permitted to copy and distribute verbatim copies of this license document, "
                        "but changing it is not allowed. Preamble The GNU General Public License is a free, copyleft license for "
                        "software and other kinds of works."}
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))


def test_licences_of_one_family_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
              "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
              "option) any later version.")
    kinds = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
             ("AGPL-3.0", "Affero ", "3")]
    texts = [(f"{name} header", header.format(kind, version)) for name, kind, version in kinds]
    texts += [(name, f"It is licensed under the GNU {kind}General Public License{mark}{version}.")
              for name, kind, version in kinds for mark in (", version ", " v")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = licenses.find_licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_comments_and_banners_are_never_the_article():
    short, long = "A short story about birds, told in one line.", "Great, great, great post, thank you so much for it! " * 60
    assert html.main_text(f'<div id="post"><h1>T</h1><p>{short}</p></div><div id="comments"><p>{long}</p></div>') == f"T {short}"
    assert html.main_text(f'<div><p>{short}</p></div><div class="cookie-banner"><p>{long}</p></div>') == short


def test_stray_quotes_in_tags_do_not_reach_the_text():
    page = '<article><p>One <a href="x"">link</a> and <b class=5">bold</b> <i title="a > b">it</i>.</p></article>'
    assert html.main_text(page) == "One link and bold it."


def test_deeply_nested_pages_take_time_in_proportion():
    for tags in ("<div>x", "<p><div>y, z", "<section id=a>x", "</p><span>"):
        start = time.process_time()
        html.main_text(tags * 40_000)
        assert time.process_time() - start < 5
