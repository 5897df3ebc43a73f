"""Byte-pair encoding of whole texts by forced boundaries, and decoding.

A merge can only join neighbouring bytes that stand side by side inside some token of the
vocabulary.  Wherever two bytes never do, the text is certain to be cut, whatever the
order of the merges.  So are the places where the vocabulary's own split pattern cuts.
The fragments between these places are encoded independently and their ids concatenated.

Texts repeat their words, so each process keeps what it found for the words it met.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.llm.textbytes import slices
from fieldfare.llm.tokens import packed
from fieldfare.sources.readers import table_path

#: Words whose ids a task remembers; when there are more it keeps those of the texts at hand, which changes no result.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
#: White space by Unicode's definition, at which no token crosses.
SPACE = re.compile(r"[^\S\x1c-\x1f]+")
#: What Python's own split takes for white space although it is not.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: How a file with word ends usually rewrites text and splits it.
USUAL = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed",
         "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
#: The same split for printable ASCII in lower case, whose bytes are spelt as themselves.
PRINTABLE = re.compile("[!-~]+")
PRINTABLE_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
#: All but ASCII, Latin letters and common punctuation.  Of text without these characters the usual rules only lower the case.
UNCOMMON = re.compile("[^\x00-\u012f\u0131-\u017f\u2010-\u2027\u20ac]")
#: A sign right after a letter or digit, before which that split always cuts.
SIGN = re.compile(r"[!-/:-@\[-`{-~](?<=[A-Za-z0-9\xc0-\xd6\xd8-\xf6\xf8-\xff].)")
#: How byte characters spell the bytes from 127 on that are no visible character of that number.
SPELT = {b: 256 + i for i, b in enumerate([*range(0x7F, 0xA1), 0xAD], 33)}


class ForcedBoundaryEncoder:
    """Texts to packed ids under a BPE file of the tokenizers library, given as the file's content.

    The file's normaliser and split pattern must leave white space outside all tokens.
    Where they are the usual ones, Latin text is lowered and cut at its signs as a whole, so
    that a word is the same at the start, inside and at the end of a sentence.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        rules = json.loads(file)
        model = rules["model"]
        self.end = model.get("end_of_word_suffix") or ""
        whole = Tokenizer.from_str(file)
        self.normalizer, self.splitter = whole.normalizer, whole.pre_tokenizer
        self.usual = all(rules[name] == rule for name, rule in USUAL.items())
        merges = [tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ")) for pair in model["merges"]]
        #: Encoders for a fragment inside a word and for one at its end.
        self.inner = Tokenizer(BPE(model["vocab"], merges))
        self.last = Tokenizer(BPE(model["vocab"], merges, end_of_word_suffix=self.end)) if self.end else self.inner
        self.joined = neighbouring_pairs(model["vocab"], self.end)
        self.special = {token["content"]: packed([token["id"]]) for token in rules["added_tokens"]}
        self.apart = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        #: Ids of the runs of text without white space met so far.
        self.known: dict[str, bytes] = {}

    def fragments(self, word: str) -> list[str]:
        """``word``, a run of byte characters, cut wherever two neighbours never meet inside a token."""
        if self.joined.issuperset(zip(word, word[1:])):
            return [word]
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words, given as runs of byte characters."""
        parts = [self.fragments(word) for word in words]
        inner = list({fragment for part in parts if len(part) > 1 for fragment in part[:-1]})
        last = list({part[-1] for part in parts})
        found, ends = dict(zip(inner, merged(self.inner, inner))), dict(zip(last, merged(self.last, last)))
        return {word: ends[word] if len(part) == 1 else b"".join([*map(found.__getitem__, part[:-1]), ends[part[-1]]])
                for word, part in zip(words, parts)}

    def _split(self, chunk: str) -> list[str]:
        """The words of a run of text without white space, as runs of byte characters."""
        if self.usual and chunk.isalpha() and not UNCOMMON.search(chunk):
            word = chunk.lower()
            return [word if word.isascii() else word.encode().decode("latin-1").translate(SPELT)]
        if self.usual and PRINTABLE.fullmatch(chunk):
            return PRINTABLE_WORDS.findall(chunk.lower())
        normal = self.normalizer.normalize_str(chunk) if self.normalizer else chunk
        return [word for word, _ in self.splitter.pre_tokenize_str(normal)]

    def _read(self, chunks: list[str]) -> None:
        """Find the ids of runs of text without white space."""
        split = [self._split(chunk) for chunk in chunks]
        ids = self._learn(list({word for words in split for word in words}))
        for chunk, words in zip(chunks, split):
            self.known[chunk] = ids[words[0]] if len(words) == 1 else b"".join(map(ids.__getitem__, words))

    def _chunks(self, text: str) -> list[str]:
        """``text`` cut at white space and, under the usual rules, before signs that follow a word."""
        if self.usual:
            text = SIGN.sub(r" \g<0>", text if UNCOMMON.search(text) else text.lower())
        return SPACE.split(text) if SEPARATORS.search(text) else text.split()

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens."""
        split = [self._chunks(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = still_used(self.known, split)
        self.known[""] = b""
        new = list(set().union(*split).difference(self.known))
        for i in range(0, len(new), 10_000):
            self._read(new[i : i + 10_000])
        found = [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]
        for chunk in new:
            if len(chunk) > LONGEST_REMEMBERED:
                del self.known[chunk]
        return found

    def __call__(self, texts: list[str]) -> list[bytes]:
        if self.apart is None:
            return self._plain(texts)
        pieces = [self.apart.split(text) for text in texts]
        found = iter(self._plain([piece for parts in pieces for piece in parts[::2]]))
        return [b"".join(self.special[part] if i % 2 else next(found) for i, part in enumerate(parts)) for parts in pieces]


def merged(encoder, fragments: list[str]) -> list[bytes]:
    """The packed ids of every fragment, merged by itself."""
    if not fragments:
        return []
    found = encoder.encode(fragments, is_pretokenized=True, add_special_tokens=False)
    ids = packed(found.ids)
    ends = (4 * np.searchsorted(found.word_ids, np.arange(len(fragments) + 1))).tolist()
    return [ids[a:b] for a, b in zip(ends, ends[1:])]


def still_used(known: dict[str, bytes], texts: list[list[str]]) -> dict[str, bytes]:
    """What is known of the words of ``texts``, among which are the common ones."""
    return {word: known[word] for word in set().union(*texts).intersection(known)}


@lru_cache(maxsize=1)
def kept_encoder(file: str) -> ForcedBoundaryEncoder:
    """The encoder of a file, kept with the words it knows for the next task of the same process."""
    return ForcedBoundaryEncoder(file)


def neighbouring_pairs(vocabulary: dict[str, int], end: str = "") -> set[tuple[str, str]]:
    """Every two bytes that stand side by side inside a token."""
    found: set[tuple[str, str]] = set()
    for token in vocabulary:
        token = token.removesuffix(end)
        found.update(zip(token, token[1:]))
    return found


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and the packed ``ids`` (little-endian unsigned 32-bit integers) of every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null text is empty and has no
    ids.  Repeated rows are encoded each on its own.  One narrow pass without a shuffle.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_encoder(content.value)
        for batch in batches:
            for part in slices(batch):
                ids = encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids`` as :func:`encode_texts` makes them) with the ``text`` that the ids spell.

    For a file without a decoder, which is the only kind taken here, that is the tokens
    with spaces between them.  Null ids are a null text.  One narrow pass without a shuffle.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        rules = json.load(file)
    if rules.get("decoder"):
        raise ValueError(f"{tokenizer_file} has a decoder of its own, which is not supported")
    spelt = {i: token for token, i in rules["model"]["vocab"].items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}
    tokens = encoded.sparkSession.sparkContext.broadcast([spelt.get(i, "") for i in range(max(spelt, default=-1) + 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(tokens.value, pa.large_string())
        for batch in batches:
            for part in slices(batch, "ids"):
                column = part.column("ids")
                ids = np.frombuffer(b"".join(x or b"" for x in column.to_pylist()), "<u4")
                ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) // 4))
                words = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), names.take(pa.array(ids)))
                text = pc.if_else(column.is_valid(), pc.binary_join(words, pa.scalar(" ", pa.large_string())), None)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), column, text.cast(pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def document_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every row of ``documents`` under a public vocabulary with word ends, and a digest of what they spell."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = decode_ids(encode_texts(spark.read.parquet(table_path(tables_dir, "documents")), path), path)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
