"""Exact de-duplication by content-defined chunk recipes, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import saved
from shelfwise.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
# A chunk ends at the first sentence end after 1,024 characters, or else after 8,192.
CHUNK = r"(?s).{1024,8192}?[.!?。] |.{1,8192}"

IDENTIFIERS: list[Callable[[Column], Column]] = [lambda c: F.xxhash64(c).cast("string"), lambda c: F.sha2(c, 256)]


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def chunks(text: Column) -> Column:
    """The text cut where its own content says, so equal passages give equal chunks."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifiers_differ(texts: DataFrame, identifier: Callable[[Column], Column]) -> bool:
    """Whether different chunks never share an identifier, judged on the chunks themselves.

    Equal chunks meet once per task before the shuffle, so a passage that is
    copied millions of times moves a few times only.
    """
    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(identifier(F.col("chunk")).alias("id"), "chunk").distinct()
    return distinct.groupBy("id").count().where("count > 1").isEmpty()


def mark_exact_duplicates(docs: DataFrame, row: str | None = None) -> DataFrame:
    """One row per document that says which document of its text stays.

    Texts are equal when they are identical after replacing each run of white
    space by one space.  A text becomes the ordered list of its chunks'
    identifiers, and equal lists are equal texts; the long texts themselves
    move once, as distinct chunks, to prove that no two chunks share an
    identifier.  If any did, the longer identifier is used for all.

    Of equal texts the row with the smallest doc_id stays; of repeated ids the
    first row.  Null ids come last, null texts are empty, and all empty texts
    are equal.  An empty table gives no rows; extra columns are ignored.
    ``row`` names a column with a unique number per row to carry along.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised
    text), and ``row`` if given.
    """
    texts = docs.select(
        "doc_id", (F.col(row) if row else F.monotonically_increasing_id()).alias("row_no"), normalised(F.col("text")).alias("text")
    )
    identifier = next(f for f in IDENTIFIERS if identifiers_differ(texts, f))
    recipes = saved(
        texts.select(
            "doc_id",
            "row_no",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunks(F.col("text")), identifier).alias("recipe"),
        ),
        "recipes",
    )
    groups = recipes.groupBy("recipe").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_no")).alias("first"), F.count("*").alias("group_size"))
    # Stored before the join, so that a text with very many copies can be split over tasks.
    copied = saved(groups.where("group_size > 1"), "copied-texts")
    return recipes.join(copied, "recipe", "left").select(
        "doc_id",
        F.when(F.isnull("first"), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row_no") == F.col("first.row_no"), F.lit(True)).alias("kept"),
        "text_sha256",
        *([F.col("row_no").alias(row)] if row else []),
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the document of equal text that stays."""
    return mark_exact_duplicates(read_table(spark, root, "documents"))
