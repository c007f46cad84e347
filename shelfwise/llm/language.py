"""Language identification with string kernels.

Two texts are similar when they share many n-grams: the kernel is the number
of n-grams of one to four bytes that both hold, over the geometric mean of
their counts.  A Nystrom approximation over landmark texts and one-versus-rest
kernel ridge regression give one score per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shelfwise.llm.store import bounded_sample, id_fold
from shelfwise.llm.textbytes import blocks, lowered, text_buffer
from shelfwise.tables import read_table

HASH_BITS = 15
SIZES = (1, 2, 3, 4)
UNKNOWN = "und"


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, which hashed n-grams it holds, as rows of 0 and 1."""
    n = len(offsets) - 1
    held = np.zeros((n, 1 << HASH_BITS), bool)
    part = lowered(data[offsets[0] : offsets[-1]]).astype(np.uint32)
    text = np.repeat(np.arange(n, dtype=np.int64) << HASH_BITS, np.diff(offsets))
    gram = np.zeros(len(part), np.uint32)
    ends = offsets[1:] - offsets[0]
    flat = held.reshape(-1)
    left = np.repeat(ends, np.diff(offsets)) - np.arange(len(part))
    for size in SIZES:
        m = max(len(part) - size + 1, 0)
        gram = gram[:m] * np.uint32(257) + part[size - 1 :][:m] + np.uint32(1)
        code = (gram * np.uint32(2654435769)) >> np.uint32(32 - HASH_BITS)
        flat[(text[:m] + code)[left[:m] >= size]] = True
    return held


@dataclass
class LanguageModel:
    """Scores are products of a text's normalised n-grams with ``weights``, one column per language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, held: np.ndarray) -> np.ndarray:
        x = held.astype(np.float32)
        return (x @ self.weights) / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))


def normalised(bits: np.ndarray) -> np.ndarray:
    """Rows of packed n-gram bits as vectors of length 1."""
    x = np.unpackbits(bits, axis=1).astype(np.float32)
    return x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))


def fit_kernel_ridge(bits: np.ndarray, languages: list[str], landmarks: int, ridge: float = 0.1) -> LanguageModel:
    """One-versus-rest ridge regression in the span of the first ``landmarks`` texts of each language.

    Texts stay packed and are unpacked a few at a time, so memory follows the landmarks.
    """
    names = sorted(set(languages))
    y = np.array([[name == lang for name in names] for lang in languages], np.float64)
    marks = normalised(bits[np.concatenate([np.flatnonzero(y[:, k])[:landmarks] for k in range(len(names))])])
    k_nm = np.concatenate([normalised(bits[i : i + 128]) @ marks.T for i in range(0, len(bits), 128)]).astype(np.float64)
    k_mm = (marks @ marks.T).astype(np.float64)
    system = k_nm.T @ k_nm + ridge * k_mm + 1e-6 * np.eye(len(marks))
    return LanguageModel(names, marks.T @ np.linalg.solve(system, k_nm.T @ y).astype(np.float32))


def train_language_model(labelled: DataFrame, per_language: int = 600, landmarks: int = 150) -> LanguageModel | None:
    """A model from up to ``per_language`` texts of each language, chosen by a hash of their ids.

    Only the packed n-gram bits of these texts (4 KB each) come to the driver,
    however long the texts are.  Rows without text or language are not used;
    without any usable row the result is None.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sample = bounded_sample(usable, "lang", per_language)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            bits = [np.packbits(row).tobytes() for i, j in blocks(offsets, 1 << 18) for row in presence(data, offsets[i : j + 1])]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array(bits, pa.binary())], names=["lang", "place", "bits"])

    rows = sorted(sample.select("lang", "place", "text").mapInArrow(features, "lang string, place int, bits binary").collect(), key=lambda r: (r["lang"], r["place"]))
    if not rows:
        return None
    packed = np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8).reshape(len(rows), -1)
    return fit_kernel_ridge(packed, [r["lang"] for r in rows], landmarks)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with the predicted language and its score.

    Whole texts are scored.  A text that is null or has no letter gets ``und``
    with score 0, as does every text without a model.  Every row is judged by
    itself, so repeated rows get equal results; ties go to the first language
    in alphabetical order.  An empty table gives no rows.  Input columns are
    kept, except that columns named lang_pred and score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            names, best = [], []
            for i, j in blocks(offsets, 1 << 18):
                for first in range(i, j, 256):
                    scores = model.scores(presence(data, offsets[first : min(first + 256, j) + 1])) if model else np.zeros((min(256, j - first), 1))
                    top = scores.argmax(1)
                    names += [model.languages[k] if model else UNKNOWN for k in top]
                    best.append(np.clip(scores[np.arange(len(top)), top], 0, 1))
            extra = [pa.array(names, pa.string()), pa.array(np.concatenate(best) if best else [], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=[*batch.schema.names, "lang_pred", "score"])

    out = docs.mapInArrow(predict, schema)
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return out.withColumn("lang_pred", F.when(letter, F.col("lang_pred")).otherwise(UNKNOWN)).withColumn("score", F.when(letter, F.col("score")).otherwise(0.0))


def size_class(text: Column) -> Column:
    """The length of a text by powers of two of its bytes."""
    return F.floor(F.log2(F.greatest(F.octet_length(text), F.lit(1)))).cast("int")


def score_floors(labelled: DataFrame, model: LanguageModel) -> list[float]:
    """For each size class, the score under which a text is in none of the model's languages.

    ``labelled`` are texts that the model was not trained on; all of them count.  The floor is half
    of what all but one in a hundred of them reach, so clean texts stay above it.
    Short texts score lower and have lower floors; a class with under 20
    labelled texts has the floor of the next shorter one.
    """
    usable = labelled.select("doc_id", "text", "lang").where(F.col("text").rlike(r"\p{L}")).where(F.col("lang").isin(model.languages))
    scored = identify_languages(usable, model)
    rows = scored.groupBy(size_class(F.col("text")).alias("size")).agg(F.count("*").alias("texts"), F.percentile_approx("score", 0.01).alias("low")).where("texts >= 20").collect()
    low = {r["size"]: r["low"] / 2 for r in rows}
    floors = [0.0]
    for size in range(32):
        floors.append(max(floors[-1], low.get(size, 0.0)))
    return floors[1:]


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is in one of the languages that ``docs`` are labelled with.

    Texts that are null or hold no letter go, and so do those that the language
    model finds unlike all of its languages.  Without labels to learn from,
    every text with a letter stays.
    """
    fold = id_fold(F.col("doc_id"))
    model = train_language_model(docs.where(fold != 0))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    floors = F.array(*map(F.lit, score_floors(docs.where(fold == 0), model)))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= F.get(floors, size_class(F.col("text"))))
    return identify_languages(docs, model).where(known).select(*docs.columns)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents outside fold 0."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    fold = id_fold(F.col("doc_id"))
    model = train_language_model(docs.where(fold != 0))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
