"""Token ids of whole texts, as packed integers."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from itertools import chain

CACHE_WORDS = 300_000
LONGEST_CACHED = 64


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class BytePairTokens:
    """Texts to packed ids under a byte-level BPE file of the tokenizers library, given as the file's content.

    A file with the usual split pattern and no rewriting of text is handed to tiktoken, which
    finds the same ids in a third of the time.  The tokenizers library itself takes texts that
    hold a special token, runs of white space too long for tiktoken, and all other files.
    """

    #: How byte-level BPE splits text before it merges.
    SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
    LONGEST_SPACE = 100_000

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(file)
        rules = json.loads(file)
        special = [token["content"] for token in rules["added_tokens"]]
        self.apart = re.compile("|".join([*map(re.escape, special), rf"\s{{{self.LONGEST_SPACE}}}"]))
        self.fast = self._ranked(rules, set(special))

    def _ranked(self, rules: dict, special: set[str]):
        """The same encoder in tiktoken, or None if the file's rules are not the usual ones or its ids not in merge order."""
        import tiktoken

        model, split = rules["model"], rules["pre_tokenizer"] or {}
        usual = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split.get("add_prefix_space") and not rules["normalizer"] and not model.get("ignore_merges"))
        if not usual:
            return None
        ids = model["vocab"]
        merged = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if merged != sorted(merged):
            return None
        # The file spells bytes as printable characters: themselves where they are, and those from 256 on for the rest.
        plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
        spelt = {chr(b): b for b in plain}
        spelt |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(plain)))}
        ranks = {bytes(spelt[c] for c in token): i for token, i in ids.items() if token not in special}
        return tiktoken.Encoding("byte pairs", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, texts: list[str]) -> list[bytes]:
        return [packed(self.tokenizer.encode(text, add_special_tokens=False).ids
                       if self.fast is None or self.apart.search(text) else self.fast.encode_ordinary(text))
                for text in texts]


class WordTokens:
    """Texts to packed ids, given a function that tokenizes a list of strings.

    Running text repeats its words, so a tokenizer that never joins characters across
    the start of a word only has to see each distinct word once.  The cache is bounded:
    when it is full it starts anew, which costs time and changes no result.

    The text is cut before every single space.  A text with a space next to other
    white space is tokenized whole.  ``space`` is the tokenizer's space character.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], space: str = " "):
        self.encode, self.space = encode, space
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [text.split(self.space) for text in texts]
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        new = set(chain.from_iterable(words[1:] for words in split)).difference(self.known)
        odd = {word for word in new if not word or word[0].isspace()}
        fresh = list(new - odd)
        long = {word for word in fresh if len(word) > LONGEST_CACHED}
        for start in range(0, len(fresh), 10_000):
            some = fresh[start : start + 10_000]
            self.known.update(zip(some, map(packed, self.encode([self.space + word for word in some]))))
        heads = self.encode([words[0] for words in split])
        found = []
        for text, words, head in zip(texts, split, heads):
            if odd and not odd.isdisjoint(words[1:]):
                found.append(packed(self.encode([text])[0]))
            else:
                found.append(packed(head) + b"".join(map(self.known.__getitem__, words[1:])))
        for word in long:
            del self.known[word]
        return found
