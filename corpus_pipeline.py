"""The training-corpus pipeline: raw documents in, packed token sequences out.

Each stage is a function of (spark, docs, folder of the input tables).  Its
result is stored as Parquet, and the next stage starts from the stored rows,
so a failure costs one stage at most.  All stages but the last return the
columns of the documents they were given, and an empty table passes through
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import exact, language, mixing, near, packing
from shelfwise.llm.store import saved
from shelfwise.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labels know; all texts with a letter if there are no labels.

    Null texts and texts without a letter go.  Every row is judged by itself.
    """
    return language.with_known_language(docs)


def unique_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each text, that with the smallest id; of equal ids the first row.  All null and empty texts are equal."""
    numbered = docs.withColumn("row_number_", F.monotonically_increasing_id())
    copies = exact.mark_exact_duplicates(numbered, row="row_number_").where("not kept").select("row_number_")
    return numbered.join(copies, "row_number_", "left_anti").select(*docs.columns)


def unlike_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies (80 percent alike or more), that with the smallest id; of equal ids the first row.

    Rows are told apart by their place, not by their id, so different texts
    under one id, or without an id, are all judged.  Null ids come last.  Null
    and empty texts stay.
    """
    numbered = docs.withColumn("row_number_", F.monotonically_increasing_id())
    texts = numbered.select(F.col("row_number_").alias("doc_id"), "text")
    groups = near.mark_near_duplicates(texts, percent=80).select(F.col("doc_id").alias("row_number_"), "component_id")
    members = numbered.select("row_number_", "doc_id").join(groups, "row_number_")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_number_")).alias("first"))
    copies = groups.select("row_number_").join(first.select("first.row_number_"), "row_number_", "left_anti")
    return numbered.join(copies, "row_number_", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source gets its share, in random order.

    Rows without a source form one source, and null texts are mixed like others.
    """
    return mixing.mix_sources(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences; a null text has only the mark that ends a document."""
    return packing.pack_documents(docs, packing.default_ranks())


STAGES = [
    ("language", known_language),
    ("exact_copies", unique_texts),
    ("near_copies", unlike_texts),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
