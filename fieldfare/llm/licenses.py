"""Finding licence notices in documents, with DataFrame functions only.

A notice is a template of hashed five-word shingles.  Documents are seen through
overlapping windows twice as long as a template, and a window is compared with a
template if one of their MinHash bands agrees.  A pair that holds most of a template
has a similarity of ``LEAST_SIMILARITY`` at least, so ``BANDS`` bands of one hash miss it
with a probability below one in ten thousand.  The share of the template's shingles in the
window then decides, together with the phrases that tell the licence from others of its
family: a window without its name or version is not that licence.

Full licences are known by passages: their texts are cut into templates of ``PASSAGE`` words,
so any quotation twice as long holds one of them whole.  A passage that several licences share
is named after all of them.

A band can only agree where the window holds the very shingle that is smallest in the
template, so texts without any such shingle are passed over before windows are cut.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.llm.notices import NOTICES
from fieldfare.sources.readers import table_path

WORDS = 5
CONTAINED = 0.8
#: A window of 2s shingles against a template of more than s/2, of which 80 % are there.
LEAST_SIMILARITY = 0.19
BANDS = 48
#: Words of a passage of a full licence.
PASSAGE = 124
#: Where Debian and its relatives keep the texts of common licences.
SYSTEM_TEXTS = "/usr/share/common-licenses"


def _once(value: Column) -> Column:
    """``value`` made once for each row.  A plain column may be made anew wherever a later filter or lambda uses it."""
    return F.explode(F.array(value))


def _with_shingles(texts: DataFrame) -> DataFrame:
    """``text`` replaced by ``shingles``: the hashes of every run of five words, in order."""
    words = F.transform(F.split(F.lower("text"), r"[^a-z0-9\u0080-\x{10FFFF}]+"), lambda word: F.xxhash64(word))
    hashed = texts.withColumn("words", _once(words)).drop("text")
    starts = F.slice("words", 1, F.greatest(F.size("words") - (WORDS - 1), F.lit(0)))
    run = F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, WORDS)]))
    return hashed.withColumn("shingles", _once(run)).drop("words")


def _words(text: str) -> list[str]:
    return [word for word in re.split(r"[^a-z0-9\x80-\U0010ffff]+", text.lower()) if word]


def full_texts(folder: str) -> dict[str, str]:
    """The licence texts in a folder by file name; links are left out, and a missing folder holds none."""
    texts = {}
    for entry in sorted(os.scandir(folder), key=lambda entry: entry.name) if os.path.isdir(folder) else ():
        if entry.is_file(follow_symlinks=False):
            with open(entry.path, encoding="utf-8", errors="replace") as file:
                texts[entry.name] = file.read()
    return texts


def passages(texts: dict[str, str]) -> dict[str, tuple[str, ...]]:
    """Full licence texts as notices: every passage of ``PASSAGE`` words under the names of the licences that hold it."""
    def shingles(words: list[str]) -> set[tuple[str, ...]]:
        return {tuple(words[i : i + WORDS]) for i in range(len(words) - WORDS + 1)}

    words = {name: _words(text) for name, text in texts.items()}
    known = {name: shingles(own) for name, own in words.items()}
    found: dict[str, list[str]] = {}
    for own in words.values():
        for start in range(0, max(1, len(own) - WORDS + 1), PASSAGE - WORDS + 1):
            passage = own[max(0, min(start, len(own) - PASSAGE)) :][:PASSAGE]
            parts = shingles(passage)
            holders = [name for name, held in known.items() if parts and len(parts & held) >= CONTAINED * len(parts)]
            if holders:
                found.setdefault(" or ".join(holders) + " passage", []).append(" ".join(passage))
    return {name: tuple(some) for name, some in found.items()}


def _named(text: str) -> tuple[str, list[list[int]]]:
    """The words of a notice, and for each phrase in braces the places of the shingles that show it."""
    words: list[str] = []
    phrases = []
    for i, part in enumerate(re.split(r"[{}]", text)):
        start = len(words)
        words += _words(part)
        if i % 2:
            phrases.append((start, len(words)))
    places = range(len(words) - WORDS + 1)
    return " ".join(words), [[i for i in places if (i <= a and b <= i + WORDS) or (a <= i and i + WORDS <= b)] for a, b in phrases]


def _templates(spark: SparkSession, notices: dict[str, str | tuple[str, ...]]) -> DataFrame:
    """Templates by the shingles that are smallest in one of their bands, with those bands and the window step."""
    wordings = [(name, *_named(text)) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
    texts = spark.createDataFrame(wordings, "license string, text string, places array<array<int>>")
    step = F.pow(2.0, F.ceil(F.log2(F.size("template")))).cast("int")
    bands = F.explode(F.sequence(F.lit(1), F.lit(BANDS)))
    least = F.array_min(F.transform("template", lambda s: F.struct(F.xxhash64(s, "band").alias("value"), s.alias("shingle"))))
    names = F.transform("places", lambda phrase: F.transform(phrase, lambda i: F.get("shingles", i)))
    return (_with_shingles(texts).withColumn("template", _once(F.array_distinct("shingles"))).filter(F.size("template") > 0)
            .withColumn("names", names).withColumn("step", step).withColumn("band", bands).withColumn("least", least)
            .groupBy("license", "template", "names", "step", F.col("least.shingle").alias("shingle"))
            .agg(F.collect_list(F.struct("band", "least.value")).alias("bands")))


def _agrees(bands: Column | str, window: Column | str) -> Column:
    """Whether one of a template's bands has the same smallest hash in the window."""
    return F.exists(bands, lambda b: F.forall(window, lambda s: F.xxhash64(s, b["band"]) >= b["value"]))


def find_licenses(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None) -> DataFrame:
    """The notices found in every document: ``doc_id``, ``license``, ``contained``, ``first_word``, ``n_windows``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``notices`` maps
    names to texts of five words or more, or to several wordings; a phrase in braces must be
    there for the notice to count.  ``contained`` is the largest share of the notice's
    shingles found in one window, 0.8 at least, and ``first_word`` the place of the
    first such window.  Documents without a notice, null and empty texts give no row;
    repeated rows of a document count together.
    """
    templates = _templates(docs.sparkSession, NOTICES if notices is None else notices)
    rows = templates.select("shingle", "step").distinct().collect()
    # As SQL text, thousands of values are planned in a moment; as columns they take seconds.
    wanted = f"shingle in ({', '.join(f'{value}L' for value in sorted({row.shingle for row in rows})) or 'null'})"
    reach = 2 * max((row.step for row in rows), default=1)

    # Only the places that hold a wanted shingle become rows, each with no more of the text than its windows can cover.
    marked = _with_shingles(docs.select("doc_id", "text")).filter(f"exists(shingles, shingle -> {wanted})")
    places = F.expr(f"transform(shingles, (shingle, at) -> if({wanted}, struct(at, shingle), null))")
    marked = marked.withColumn("hits", _once(F.filter(places, lambda hit: hit.isNotNull())))
    base = F.greatest(F.col("hit.at") - reach, F.lit(0))
    hits = marked.withColumn("hit", F.explode("hits")).select(
        "doc_id", "hit.at", "hit.shingle", base.alias("base"), F.slice("shingles", base + 1, 2 * reach).alias("around"))
    start = F.explode(F.array_distinct(F.array(F.floor(F.col("at") / F.col("step")) * F.col("step"),
                                               F.greatest(F.floor(F.col("at") / F.col("step")) - 1, F.lit(0)) * F.col("step"))))
    windows = (hits.join(F.broadcast(templates), "shingle").withColumn("start", start)
               .withColumn("window", _once(F.slice("around", (F.col("start") - F.col("base")).cast("int") + 1, 2 * F.col("step"))))
               .filter(_agrees("bands", "window"))
               .filter(F.forall("names", lambda phrase: F.arrays_overlap(phrase, "window"))))
    share = F.size(F.array_intersect("template", "window")) / F.size("template")
    return (windows.select("doc_id", "license", "start", share.alias("contained")).filter(F.col("contained") >= CONTAINED)
            .groupBy("doc_id", "license")
            .agg(F.max("contained").alias("contained"), F.min("start").alias("first_word"),
                 F.count_distinct("start").alias("n_windows")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices, and passages of full licences, in every row of ``documents``.

    The full texts are those in the folder that the environment variable ``LICENSE_DIR`` names, by default the system's own.
    """
    known = NOTICES | passages(full_texts(os.environ.get("LICENSE_DIR", SYSTEM_TEXTS)))
    return find_licenses(spark.read.parquet(table_path(tables_dir, "documents")), known)
