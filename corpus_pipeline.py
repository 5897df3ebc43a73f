"""From raw documents to packed training sequences.

Each stage works on everything the stage before it kept, and its result is stored in the
session's shared folder, so a lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfare.llm import jaccard, language, packing, repetition, substrings
from fieldfare.llm.storage import stored
from fieldfare.sources.readers import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language of the labelled documents.

    A null or empty text has no letters.  Repeated rows stay or go together.
    """
    return language.keep_identified(docs, language.learn_languages(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or full of symbols.

    A null or empty text is too short.  Repeated rows stay or go together.
    """
    return repetition.keep_varied(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Of repeated rows with one id a single one stays.  Rows without an id are in no group and all stay.
    """
    groups = jaccard.similar_documents(docs)
    first = groups.filter("doc_id = component_id").select("doc_id")
    place = max(docs.columns, key=len) + "_place"  # no column of the documents has this name
    kept = docs.join(first, "doc_id", "left_semi").withColumn(
        place, F.row_number().over(Window.partitionBy("doc_id").orderBy("text")))
    return kept.filter(F.col(place) == 1).drop(place).union(docs.filter("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that an earlier document holds; characters cut in half go too.

    All other text stays as it is, and so do rows without an id.
    """
    rows = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    found = substrings.remove_repeats(rows, carry=("row",), whole_characters=True).select(
        *(new[name].alias(name) if name in new else F.col("row")[name].alias(name) for name in docs.columns))
    return found.union(docs.filter("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024 ids, as one row for each piece of a document.

    A null text is an empty document.  Repeated rows are packed each on its own.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` after all stages."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
