"""Byte-pair encoding by forced boundaries against the tokenizers library."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest

from fieldfare.llm import wordpairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder(path):
    with open(path, encoding="utf-8") as file:
        return wordpairs.ForcedBoundaryEncoder(file.read())


def test_fragments_are_cut_only_where_no_token_can_cross(encoder, path):
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    for word in ("hello", "zxqj", "qxz12kk", "a", "jqjqjqthe"):
        pieces = encoder.fragments(word)
        assert "".join(pieces) == word
        for left, right in zip(pieces, pieces[1:]):
            assert not any(left[-1] + right[0] in token.removesuffix("</w>") for token in vocabulary)
    assert len(encoder.fragments("zxqj")) > 1


def test_ids_and_decoded_text_equal_the_public_library(spark, path, encoder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    # Made-up texts: special tokens, odd white space, characters that are rewritten, long runs, null and empty.
    rng = random.Random(3)
    signs = [*"abtheionrQ  \n.,'éÉ漢\U0001f6001_²(){$Σİẞ\x1c\x85 　​\x00\x0b", "<|endoftext|>",
             "<|startoftext|>", "'LL", "Å", "ﬁ", "한"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(20))) for _ in range(3000)]
    texts += [None, "", " \n ", "qx" * 20_000, "the river " * 3000, "x" * 65 + " " + "x" * 65]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    found = wordpairs.decode_ids(wordpairs.encode_texts(docs, path), path).collect()
    assert len(found) == len(texts)
    for row in found:
        want = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.text == tokenizer.decode(want, skip_special_tokens=False)


def test_empty_tables_and_repeated_rows(spark, path):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert wordpairs.encode_texts(docs, path).count() == 3
    none = wordpairs.encode_texts(docs.filter("false"), path)
    assert none.count() == 0 and wordpairs.decode_ids(none, path).count() == 0


def test_forgetting_words_changes_no_ids(encoder, monkeypatch):
    texts = ["one two three", "two four, five", "one six", "five one"]
    want = encoder(texts)
    monkeypatch.setattr(wordpairs, "REMEMBERED", 2)
    assert [encoder([text])[0] for text in texts] == want


def test_printable_text_is_split_as_the_file_says(encoder):
    assert encoder.usual
    rng = random.Random(5)
    signs = [*map(chr, range(33, 127)), *"'''", "'s", "'LL", "'Re", "the", "THE"]
    for _ in range(3000):
        chunk = "".join(rng.choices(signs, k=rng.randrange(1, 12)))
        words = encoder.splitter.pre_tokenize_str(encoder.normalizer.normalize_str(chunk))
        assert encoder._split(chunk) == [word for word, _ in words]


def test_common_words_stay_known_when_others_are_forgotten(encoder, monkeypatch):
    encoder(["river stone cloud"])
    monkeypatch.setattr(wordpairs, "REMEMBERED", 2)
    read = []
    monkeypatch.setattr(encoder, "_read", lambda chunks, learn=encoder._read: (read.extend(chunks), learn(chunks)))
    encoder(["river meadow"])
    assert read == ["meadow"] and "cloud" not in encoder.known


def test_a_word_is_known_whatever_its_case_and_the_signs_after_it(encoder, monkeypatch):
    encoder(["harbour été . , ! 's"])
    read = []
    monkeypatch.setattr(encoder, "_read", lambda chunks, learn=encoder._read: (read.extend(chunks), learn(chunks)))
    encoder(["Harbour, HARBOUR. harbour's Été!"])
    assert read == []


def test_every_common_character_is_rewritten_and_split_as_the_file_says(encoder, path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    common = [c for c in map(chr, range(0x3000)) if not wordpairs.UNCOMMON.search(c)]
    assert len(common) > 400
    texts = [text for c in common for text in (c, f"a{c}", f"{c}B", f"x{c}{c}. É{c}.{c}'S", f"7{c}'t α{c},")]
    want = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(texts)] == want
