"""SentencePiece models made up for the tests, against the public library."""

from __future__ import annotations

import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from fieldfare.llm import sentencepiece

#: Full-width, composed, decomposed and invisible characters, ligatures, and white space of all kinds.
LETTERS = ["a", "b", "c", "e", "i", "n", " ", "  ", "\t", "\n", "\u3000", "\xa0", "\u200b", "\u0301", "\u0308", "ｆ",
           "ﬁ", "①", "é", "\xc5", "\uff76\uff9e", "각", "\u1100\u1161", "\ufeff", "▁", "漢", "😀", "½", "\x01", "\x00"]
RULES = ["nmt_nfkc", "nfkc", "nmt_nfkc_cf", "identity"]


def _field(number: int, value: bytes | int | float) -> bytes:
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    key, size = number << 3 | (0 if isinstance(value, int) else 2), value if isinstance(value, int) else len(value)
    data = b""
    for part in (key, size):
        while part > 127:
            data += bytes([part & 127 | 128])
            part >>= 7
        data += bytes([part])
    return data if isinstance(value, int) else data + value


def _unigram(rules: str, byte_fallback: bool) -> bytes:
    """A small unigram model with random scores."""
    rng = random.Random(7)
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256) if byte_fallback]
    words = {"▁", "a", "b", "c", "e", "i", "n", "f", "1", "é"}
    while len(words) < 80:
        words.add(rng.choice(["", "▁"]) + "".join(rng.choices("abcein", k=rng.randrange(2, 5))))
    pieces += [(word, -rng.uniform(2, 12), 1) for word in sorted(words)]
    model = b"".join(_field(1, _field(1, piece.encode()) + _field(2, score) + _field(3, kind)) for piece, score, kind in pieces)
    model += _field(2, _field(3, 1) + _field(35, int(byte_fallback)))
    return model + SentencePieceNormalizer(rule_name=rules).serialized_model_proto()


def _texts(n: int) -> list[str]:
    rng = random.Random(8)
    return ["", " ", "▁", "\x01", *("".join(rng.choices(LETTERS, k=rng.randrange(1, 25))) for _ in range(n))]


@pytest.mark.parametrize("rules", RULES)
def test_texts_are_normalised_as_the_library_does(rules):
    normaliser = SentencePieceNormalizer(rule_name=rules)
    transducer = sentencepiece.Transducer(_unigram(rules, False))
    for text in _texts(1500):
        assert transducer.normalise(text) == normaliser.normalize(text), ascii(text)


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_the_least_path_is_the_library_s_encoding(spark, tmp_path, byte_fallback):
    file = tmp_path / "unigram.model"
    file.write_bytes(_unigram("nmt_nfkc", byte_fallback))
    processor = SentencePieceProcessor(model_file=str(file))
    texts = _texts(1500)
    docs = spark.createDataFrame([(i, text) for i, text in enumerate([None, *texts])], "doc_id long, text string")
    encoded = sentencepiece.encode_texts(docs, str(file))
    found = {row.doc_id: row.ids for row in encoded.collect()}
    assert found == {i: processor.encode(text) for i, text in enumerate(["", *texts])}
    decoded = {row.doc_id: row.text for row in sentencepiece.decode_ids(encoded, str(file)).collect()}
    assert decoded == {i: processor.decode(ids) for i, ids in found.items()}
