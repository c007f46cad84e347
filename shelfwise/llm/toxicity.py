"""Toxicity by maximum-scoring segments over token log-odds.

Each word of a text scores the log-odds that it stands in a toxic rather than
a clean text.  Runs of words whose scores add up to more than chance would
give are toxic passages; extreme-value statistics say how surprising they are.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import bounded_sample, id_fold
from shelfwise.llm.textbytes import MULTIPLIER, blocks, lowered, mask_of, mixed, text_buffer, words_of
from shelfwise.tables import read_table

# What a character is part of: no word, a word between spaces or punctuation, or text written without spaces.
BREAK, LETTER, UNSPACED = range(3)
ASCII_KINDS = mask_of(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))).astype(np.uint8)
# Thai and Lao, Myanmar, Khmer, kana and Han characters; those from 0x20000 on are Han too.
UNSPACED_RANGES = [(0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3005, 0x3008), (0x3040, 0x3100), (0x31F0, 0x3200), (0x3400, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFFA0)]
SHORTEST, LONGEST = 4, 12
GRAM = 4
PRIOR = 4.0


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every character below 0x20000, and at the end that of all others; symbols such as emoji stand by themselves."""
    kinds = np.full(0x20001, LETTER, np.uint8)
    for low, high in UNSPACED_RANGES:
        kinds[low:high] = UNSPACED
    for code in range(0x80, 0x20000):
        category = unicodedata.category(chr(code))
        if category[0] in "PZ" or category == "Cc":
            kinds[code] = BREAK
        elif category[0] == "S":
            kinds[code] = UNSPACED
    kinds[-1] = UNSPACED
    return kinds


def byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 text belongs to."""
    kinds = ASCII_KINDS[data]
    first = np.flatnonzero(data >= 0xC0)
    lead = data[first].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    rest = [np.minimum(first + k, len(data) - 1) for k in (1, 2, 3)]
    for k, at in enumerate(rest, 2):
        code = np.where(size >= k, code << 6 | data[at] & 0x3F, code)
    kind = character_kinds()[np.minimum(code, 0x20000)]
    kinds[first] = kind
    for k, at in enumerate(rest, 2):
        inside = (size >= k) & (data[at] & 0xC0 == 0x80)
        kinds[at[inside]] = kind[inside]
    return kinds


@dataclass
class Words:
    """The words of some texts, and the places in them from which beginnings are read.

    A word of up to 12 bytes is read from its start, a longer one from each of
    its characters, so the end of a compound counts too.  In text without
    spaces every character starts a word of four characters.
    """

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    word: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts between the offsets."""
    kinds, lead = byte_kinds(data), data & 0xC0 != 0x80
    starts, ends, _ = words_of(kinds, offsets, mask_of(bytes([LETTER])))
    long = np.where(ends - starts > LONGEST, ends - SHORTEST - starts, 0)
    runs, stops, _ = words_of(kinds, offsets, mask_of(bytes([UNSPACED])))
    if len(runs):
        grams = np.flatnonzero((kinds == UNSPACED) & lead)
        later = np.concatenate((grams[GRAM:], np.full(min(GRAM, len(grams)), len(data))))
        stop = np.minimum(later, stops[np.searchsorted(runs, grams, "right") - 1])
        starts, ends, long = np.concatenate((starts, grams)), np.concatenate((ends, stop)), np.concatenate((long, np.zeros(len(grams), np.int64)))
        order = np.argsort(starts)
        starts, ends, long = starts[order], ends[order], long[order]
    word = np.repeat(np.arange(len(starts)), long + 1)
    places = np.arange(len(word)) + (starts - np.cumsum(long + 1) + long + 1)[word]
    used = lead[places] | (places == starts[word])
    return Words(starts, ends, np.searchsorted(starts, offsets), places[used], word[used])


def prefix_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: which words reach it, and the keys of their prefixes.

    Lengths go from 4 to 12 bytes; a word's last key, at the length after its
    end, stands for the whole word.  Keys end at 12 bytes.
    """
    at = np.arange(len(starts))
    value = np.zeros(len(starts), np.uint64)
    for length in range(1, LONGEST + 2):
        size = ends[at] - starts[at]
        at, value = at[size >= length - 1], value[size >= length - 1]
        whole = ends[at] - starts[at] == length - 1
        if length <= LONGEST:
            step = np.where(whole, 0, data[np.minimum(starts[at] + length - 1, len(data) - 1)].astype(np.uint64) + np.uint64(1)) if len(data) else np.zeros(0, np.uint64)
            value = value * MULTIPLIER + step.astype(np.uint64)
            if length >= SHORTEST:
                yield length, at, mixed(value).view(np.int64)
            at, value = at[~whole], value[~whole]


@dataclass
class ToxicityModel:
    """Log-odds of known word beginnings, and the statistics of chance passages."""

    keys: np.ndarray
    scores: np.ndarray
    drift: float
    decay: float
    rate: float
    scale: float

    def word_scores(self, data: np.ndarray, words: Words) -> np.ndarray:
        """The score of each word's longest known beginning, or the drift of an ordinary word.

        A word that is read from several places has the highest of their scores.
        """
        if not len(self.keys) or not len(words.starts):
            return np.full(len(words.starts), self.drift)
        out = np.full(len(words.places), self.drift)
        alive = np.ones(len(words.places), bool)
        for length, at, keys in prefix_keys(data, words.places, words.ends[words.word]):
            use = alive[at]
            at, keys = at[use], keys[use]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[place] == keys
            out[at[known]] = self.scores[place[known]]
            alive[at[~known]] = False
        return np.maximum.reduceat(out, np.searchsorted(words.word, np.arange(len(words.starts))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All disjoint maximum-scoring segments (first, end, sum), in one pass.

    A stack holds candidate segments with the running total before and after
    each; a new positive score is joined to earlier ones for as long as that
    raises their sum.  Runs of negative scores only lower the running total,
    so the work follows the number of positive scores.
    """
    hits = np.flatnonzero(scores > 0)
    totals = np.concatenate(([0.0], np.cumsum(scores)))
    stack: list[tuple[int, int, float, float]] = []
    for i in hits.tolist():
        first, end, before, after = i, i + 1, totals[i], totals[i + 1]
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= before:
                k -= 1
            if k < 0 or stack[k][3] >= after:
                break
            first, before = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, end, before, after))
    return [(first, end, after - before) for first, end, before, after in stack]


def surprise(segments: list[tuple[int, int, float]], words: int, decay: float, rate: float) -> float:
    """How far a text's passages exceed what a text of its length holds by chance.

    By extreme-value theory n chance words hold about rate * n * exp(-decay * s)
    passages above a high score s; passages that are expected less than once add
    up their excess.
    """
    level = math.log(max(words, 1) * rate)
    return sum(max(0.0, decay * s - level) for _, _, s in segments)


def _text_scores(batch: pa.RecordBatch, model: ToxicityModel) -> Iterator[tuple[float, int, list]]:
    """Surprise, number of words and the passages' byte spans of each text."""
    data, offsets = text_buffer(batch.column("text"))
    for i, j in blocks(offsets):
        lo = offsets[i]
        part = lowered(data[lo : offsets[j]])
        words = split_words(part, offsets[i : j + 1] - lo)
        starts, ends, texts = words.starts, words.ends, words.texts
        scores = model.word_scores(part, words)
        for k in range(j - i):
            a, b = texts[k], texts[k + 1]
            found = maximal_segments(scores[a:b]) if b > a else []
            level = math.log(max(b - a, 1) * model.rate) / model.decay
            origin = offsets[i + k] - lo
            yield surprise(found, b - a, model.decay, model.rate), b - a, [(int(starts[a + x] - origin), int(ends[a + y - 1] - origin), s) for x, y, s in found if s > level]


def _word_counts(labelled: DataFrame) -> DataFrame:
    """How many toxic and clean texts hold each word beginning, with the beginning one byte shorter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            toxic = np.asarray(batch.column("toxic").to_pylist(), np.int64)
            for i, j in blocks(offsets):
                lo = offsets[i]
                part = lowered(data[lo : offsets[j]])
                words = split_words(part, offsets[i : j + 1] - lo)
                text = np.repeat(np.arange(i, j), np.diff(words.texts))[words.word]
                parent = np.zeros(len(words.places), np.int64)
                for length, at, keys in prefix_keys(part, words.places, words.ends[words.word]):
                    once = np.unique(keys.view(np.uint64) ^ mixed(text[at].astype(np.uint64) + np.uint64(1)), return_index=True)[1]
                    values, first, back = np.unique(keys[once], return_index=True, return_inverse=True)
                    n = np.bincount(back, minlength=len(values))
                    t = np.bincount(back, weights=toxic[text[at[once]]], minlength=len(values)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), length, np.int32)), pa.array(values), pa.array(parent[at[once]][first]), pa.array(t), pa.array(n.astype(np.int64) - t)], names=["length", "key", "parent", "toxic", "clean"])
                    parent[at] = keys

    counts = labelled.select("text", "toxic").mapInArrow(count, "length int, key long, parent long, toxic long, clean long")
    return counts.groupBy("length", "key", "parent").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_log_odds(length: np.ndarray, key: np.ndarray, parent: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the word beginnings that matter, and their scores.

    A beginning's odds are relative to those of all beginnings, so neither the
    number of labels nor the length of the texts moves them.  Its share of
    toxic texts has a Dirichlet prior centred on the share of the beginning
    one byte shorter.  Beginnings that neither are toxic nor lead to or
    continue a toxic one score like unknown words and are left out.
    """
    shortest = length == SHORTEST
    base = (toxic[shortest].sum() + 1) / (toxic[shortest].sum() + clean[shortest].sum() + 2)
    order = np.lexsort((key, length))
    key, parent, toxic, clean = key[order], parent[order], toxic[order], clean[order]
    bounds = np.searchsorted(length[order], np.arange(SHORTEST, LONGEST + 2))
    share, stem = np.full(len(key), base), np.full(len(key), -1)
    for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        if k:
            stem[lo:hi] = bounds[k - 1] + np.searchsorted(key[bounds[k - 1] : lo], parent[lo:hi])
        prior = share[stem[lo:hi]] if k else base
        share[lo:hi] = (toxic[lo:hi] + PRIOR * prior) / (toxic[lo:hi] + clean[lo:hi] + PRIOR)
    odds = np.log(share / (1 - share)) - math.log(base / (1 - base))
    below, above = odds > 1, odds > 1
    for lo, hi in zip(bounds[1:-1], bounds[2:]):
        below[lo:hi] |= below[stem[lo:hi]]
    for lo, hi in reversed(list(zip(bounds[1:-1], bounds[2:]))):
        above[stem[lo:hi][above[lo:hi]]] = True
    used = np.flatnonzero(below | above)
    used = used[np.argsort(key[used])]
    return key[used], np.where(odds[used] > 1, odds[used], -0.25)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> ToxicityModel:
    """A model from up to ``per_label`` toxic and as many clean texts, chosen by a hash of their ids.

    The labels (doc_id, toxic) are sampled before they meet the texts, so the
    broadcast side has 2 * ``per_label`` rows at most and no text is shuffled.

    A text counts once for each word beginning it holds, however long it is.
    Only beginnings held by three texts or more come to the driver.  Rows
    without text or label are not used.
    """
    usable = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    chosen = bounded_sample(usable, "toxic", per_label, by=("doc_id",)).select("doc_id", "toxic")
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    if sample.select("toxic").distinct().count() < 2:
        sample.unpersist()
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -1.0, 1.0, 1.0, 1.0)
    counts = _word_counts(sample).where("toxic + clean >= 3").toArrow()
    keys, scores = fit_log_odds(*(counts.column(c).to_numpy() for c in ("length", "key", "parent", "toxic", "clean")))
    model = ToxicityModel(keys, scores, -0.25, 1.0, 1.0, 1.0)
    model.decay, model.rate = chance_passages(sample.where("toxic = 0"), model)
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([s for s, _, _ in _text_scores(batch, shared.value)], pa.float64())], names=["toxic", "surprise"])

    judged = sample.select("text", "toxic").mapInArrow(judge, "toxic int, surprise double").collect()
    sample.unpersist()
    model.scale = best_cut(np.array([r["surprise"] for r in judged]), np.array([r["toxic"] for r in judged]))
    return model


def chance_passages(clean: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """How fast high-scoring passages of clean texts get rarer with their score, and how many there are per word.

    Above a high score u their scores follow an exponential law, whatever the
    scores of single words.  u is the score that a twentieth of the passages
    pass; a fifth of those pass it by ln(5) / decay.  A few toxic texts with a
    wrong label hardly move either.  With fewer than 100 passages both are 1.
    """
    shared = clean.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for i, j in blocks(offsets):
                part = lowered(data[offsets[i] : offsets[j]])
                words = split_words(part, offsets[i : j + 1] - offsets[i])
                scores = shared.value.word_scores(part, words)
                for a, b in zip(words.texts[:-1], words.texts[1:]):
                    found = [s for _, _, s in maximal_segments(scores[a:b])] if b > a else []
                    yield pa.RecordBatch.from_pydict({"words": pa.array([b - a] + [0] * len(found), pa.int64()), "score": pa.array([None, *found], pa.float64())})

    found = clean.select("text").mapInArrow(find, "words long, score double")
    n, words, high = found.agg(F.count("score"), F.sum("words"), F.percentile_approx("score", [0.95, 0.99], 10_000)).first()
    if n < 100 or high[1] <= high[0]:
        return 1.0, 1.0
    decay = math.log(5) / (high[1] - high[0])
    return decay, 0.05 * n / words * math.exp(decay * high[0])


def best_cut(surprises: np.ndarray, toxic: np.ndarray) -> float:
    """The surprise that best separates the labels, each label weighing the same."""
    order = np.argsort(surprises)
    s, y = surprises[order], toxic[order].astype(float)
    gain = np.cumsum(np.where(y == 0, 1 / max((y == 0).sum(), 1), -1 / max((y == 1).sum(), 1)))
    gain = np.where(np.append(s[1:] > s[:-1], True), gain, -np.inf)
    k = int(gain.argmax())
    return float(max((s[k] + s[min(k + 1, len(s) - 1)]) / 2, 1e-3))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document with its toxicity score and its toxic passages.

    Whole texts are scored.  The score is 1 - 2^(-surprise / cut), so it is 0.5
    at the surprise that separates the labels best.  A null or empty text has
    score 0 and no passages.  Every row is judged by itself; an empty table
    gives no rows, and extra columns are ignored.

    Columns: doc_id, score, passages (array of start, end and score; bytes of
    the text in UTF-8).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passages = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_text_scores(batch, shared.value))
            scores = pa.array([1 - 2 ** (-s / shared.value.scale) for s, _, _ in rows], pa.float64())
            found = pa.array([[{"start": a, "end": b, "score": s} for a, b, s in p] for _, _, p in rows], passages)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores, found], names=["doc_id", "score", "passages"])

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(judge, "doc_id long, score double, passages array<struct<start: long, end: long, score: double>>")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled documents outside fold 0."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").selectExpr("doc_id", "cast(toxic as int) as toxic").where("toxic is not null")
    fold = id_fold(F.col("doc_id"))
    model = train_toxicity_model(docs, labels.where(fold != 0))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
