"""Quality rules on how much of a text repeats itself.

Every text is measured whole: rolling hashes of several n-gram lengths find the
words inside n-grams that occurred before in the same text, and line hashes find
repeated lines.  A text is kept if it has enough words, few symbols, and only a
small share of its characters lies in repeated lines and n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldfare.llm.textbytes import RangeHash, flat, mix, per_text, runs_hash, slices, word_spans
from fieldfare.sources.readers import table_path

#: Largest share of a text's word characters inside n-grams seen before, by n-gram length in words.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters in lines seen before.
LINE_LIMIT = 0.20
#: Most symbols for each word.
SYMBOL_LIMIT = 0.25
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_repeat_chars")
SCHEMA = "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES) + ", base_failed boolean, kept boolean"


def _repeats(keys: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share key and text with another entry, and which of them are not the first."""
    keys = mix(keys + mix(text_of.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return shared, later


def _covered(runs: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the runs of ``width`` words that start at ``runs``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, runs, 1)
    np.add.at(steps, runs + width, -1)
    return np.cumsum(steps[:-1]) > 0


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text, and whether the base rules failed it and all rules kept it."""
    data, offsets = flat(column)
    starts, ends, words = word_spans(data, offsets)
    hashed = RangeHash(data)
    n_texts, n_words = len(column), np.diff(words)
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    chars = points[ends] - points[starts]
    text_of_word = np.repeat(np.arange(n_texts), n_words)
    out = {"n_words": n_words, "word_chars": per_text(chars, words), "n_symbols": per_text(SYMBOLS[data], offsets)}

    bounds = np.unique(np.concatenate([offsets, np.flatnonzero(data == 0x0A) + 1]))
    left, right = bounds[:-1], bounds[1:]
    right = right - (data[right - 1] == 0x0A) if len(right) else right
    line_words = np.searchsorted(starts, left), np.searchsorted(starts, right)
    full = line_words[1] > line_words[0]
    left, right, line_words = left[full], right[full], (line_words[0][full], line_words[1][full])
    text_of_line = np.searchsorted(offsets, left, side="right") - 1
    _, later = _repeats(hashed(left, right), text_of_line)
    out["n_dup_lines"] = np.bincount(text_of_line[later], minlength=n_texts)
    char_sums = np.append(0, np.cumsum(chars))
    line_chars = char_sums[line_words[1]] - char_sums[line_words[0]]
    in_lines = np.bincount(text_of_line[later], weights=line_chars[later], minlength=n_texts)

    word_hashes = hashed(starts, ends)
    total = np.maximum(out["word_chars"], 1)
    repeated = np.zeros(n_texts, np.int64)
    fine = in_lines <= LINE_LIMIT * total
    for width, limit in NGRAM_LIMITS.items():
        keys, found = runs_hash(word_hashes, words, width)
        counts = np.diff(found)
        text_of_run = np.repeat(np.arange(n_texts), counts)
        first_word = np.arange(len(keys)) + np.repeat(words[:-1] - found[:-1], counts)
        if width > 5:  # a repeated longer run holds a repeated run of five
            some = repeated[text_of_run] > 0
            keys, text_of_run, first_word = keys[some], text_of_run[some], first_word[some]
        shared, later = _repeats(keys, text_of_run)
        if width == 5:
            inside = _covered(first_word[shared], width, len(starts))
            out["n_repeat_words"] = np.bincount(text_of_word[inside], minlength=n_texts)
        inside = _covered(first_word[later], width, len(starts))
        in_runs = np.bincount(text_of_word[inside], weights=chars[inside], minlength=n_texts).astype(np.int64)
        if width == 5:
            repeated = out["n_repeat_chars"] = in_runs
        fine &= in_runs <= limit * total
    fine &= out["n_symbols"] <= SYMBOL_LIMIT * n_words
    out["base_failed"] = (n_words < LEAST_WORDS) | (100 * out["n_repeat_words"] > MOST_REPEATED_PERCENT * n_words)
    out["kept"] = fine & ~out["base_failed"]
    return out


def repetition_rules(docs: DataFrame) -> DataFrame:
    """The repetition measures and verdict of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text has no words, so the base rules fail it.  Repeated rows are
    measured each on its own.  One narrow pass without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = measure(part.column("text"))
                columns = [part.column("doc_id")]
                columns += [pa.array(found[name].astype(np.int64)) for name in MEASURES]
                columns += [pa.array(found["base_failed"]), pa.array(found["kept"])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *MEASURES, "base_failed", "kept"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def keep_varied(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the repetition rules keep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(measure(part.column("text"))["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every row of ``documents``."""
    return repetition_rules(spark.read.parquet(table_path(tables_dir, "documents")))
