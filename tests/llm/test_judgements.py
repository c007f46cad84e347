"""Language, toxicity and quality: held-out accuracy and brute-force counts."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language, quality, toxicity
from shelfwise.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_languages_of_unseen_documents(spark, root):
    docs = read_table(spark, root, "documents").select("doc_id", "lang")
    got = language.predicted_languages(spark, root).join(docs, "doc_id").where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert got > 0.98


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "12 - 3", "y"), (4, "word", "y")], "doc_id long, text string, score string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(docs, None).collect()}
    assert got == {i: ("und", 0.0) for i in (1, 2, 3, 4)}
    assert language.train_language_model(docs.selectExpr("doc_id", "text", "cast(null as string) as lang")) is None


def test_toxicity_of_unseen_documents(spark, root):
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    rows = toxicity.toxic_documents(spark, root).join(labels, "doc_id").where("held_out").select("toxic", "predicted").collect()
    hits = Counter((r["toxic"], r["predicted"]) for r in rows)
    assert hits[1, 1] / (hits[1, 1] + hits[1, 0]) > 0.85
    assert hits[0, 1] / (hits[0, 0] + hits[0, 1]) < 0.04


def test_maximal_segments_against_the_definition():
    def best(scores, lo, hi):
        """The best segment, then those to its left and right."""
        found = max(((sum(scores[i:j]), i - j, i, j) for i in range(lo, hi) for j in range(i + 1, hi + 1)), default=(0, 0, 0, 0))
        if found[0] <= 0:
            return []
        return best(scores, lo, found[2]) + [(found[2], found[3], found[0])] + best(scores, found[3], hi)

    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.normal(-0.2, 1, rng.integers(0, 14))
        got = toxicity.maximal_segments(scores)
        want = best(scores.tolist(), 0, len(scores))
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
        assert np.allclose([s for _, _, s in got], [s for _, _, s in want])


def test_chance_passages_are_as_rare_as_predicted(spark):
    """Random words with random scores, none of them toxic: high-scoring passages occur about as often as the law says."""
    rng = np.random.default_rng(8)
    texts = [" ".join(f"{'bad' if x < 0.2 else 'good'}{int(x * 1000):03d}" for x in rng.random(200)) for _ in range(1500)]
    words = np.frombuffer("".join(f"bad{k:03d}" for k in range(200)).encode(), np.uint8)
    keys = [key for _, _, key in toxicity.prefix_keys(words, np.arange(0, 1200, 6), np.arange(6, 1201, 6))]
    keys = np.unique(np.concatenate(keys))
    model = toxicity.ToxicityModel(keys, rng.uniform(1, 2, len(keys)), -0.8, 1.0, 1.0, 1.0)
    clean = spark.createDataFrame([(t,) for t in texts], "text string")
    model.decay, model.rate = toxicity.chance_passages(clean.limit(700), model)
    for expected in (0.3, 0.1):
        level = math.log(200 * model.rate / expected) / model.decay
        scored = toxicity.score_toxicity(clean.selectExpr("1L as doc_id", "text"), model).select("passages").collect()
        found = sum(p["score"] > level for r in scored for p in r["passages"]) / len(texts)
        assert 0.5 * expected < found < 2 * expected


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", 1), (None, "a word", 1)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs, docs)
    assert [(r["score"], r["passages"]) for r in toxicity.score_toxicity(docs, model).collect()] == [(0.0, [])] * 3


@pytest.mark.parametrize("toxic, clean, huge", [(60, 60, 200_000), (400, 40, 0), (40, 400, 0)])
def test_toxic_words_are_learned_from_any_mix_of_labels(spark, toxic, clean, huge):
    # made-up texts: ordinary words, and two invented insults in the toxic ones
    rng = np.random.default_rng(5)
    ordinary = [f"{a}{b}{c}" for a in ("gard", "wint", "tabl", "riv") for b in ("en", "er", "ol") for c in ("", "s", "ing")]
    texts = [(" ".join([*rng.choice(ordinary, 30), *["zorgface", "blarghead"] * (k < toxic) * 3]), int(k < toxic)) for k in range(toxic + clean)]
    texts += [(" ".join(rng.choice(ordinary, huge)), 1)] if huge else []
    docs = spark.createDataFrame([(i, text, label) for i, (text, label) in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs, docs)
    got = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.score_toxicity(docs, model).collect()}
    assert [got[i] for i in range(toxic + clean)] == [True] * toxic + [False] * clean


def test_word_and_line_counts(spark):
    texts = [None, "", " \n\t", "a b c", "x\nx\n \n \nx y", "été #1 <b> 100%\u00a0|", "one two three four five six seven eight " * 3, "w " * 40, "a b c d e f g h i a b c d e f g h"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    got = {r["doc_id"]: r for r in quality.judge_fertility(docs, quality.default_vocabulary()).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        words = WORD.findall(t)
        lines = [line for line in t.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + d for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for d in range(8)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_every_part_of_a_text_can_be_toxic(spark):
    # made-up texts: an insult deep inside unspaced sentences, after full-width punctuation, or at the end of compounds
    rng = np.random.default_rng(6)
    han, thai = [list(x) for x in ("天地人山水火木金土日月星雨雪花草", "กขคงจฉชซฌญฎฏฐฑฒณ")]
    kinds = [lambda bad: "".join(rng.choice(han, 30)) + "笨蛋" * bad + "".join(rng.choice(han, 9)) + "。",
             lambda bad: "".join(rng.choice(thai, 30)) + "โง่มาก" * bad + "".join(rng.choice(thai, 9)),
             lambda bad: "".join(rng.choice(["garten", "fenster", "wasser"], 3)) + ("zorgface" if bad else "blume")]
    rows = [(3 * i + k, " ".join(kind(i % 2) for _ in range(3)), i % 2) for i in range(120) for k, kind in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs.where("doc_id < 270"), docs)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert [i for i, _, toxic in rows if i >= 270 and (got[i]["score"] >= 0.5) != toxic] == []
    for i, text, _ in rows:
        for p in got[i]["passages"]:
            text.encode()[p["start"] : p["end"]].decode()


def test_junk_is_rejected_and_clean_text_kept(spark, root):
    labels = read_table(spark, root, "labels").where("quality is not null").select("doc_id", "quality")
    rows = quality.quality_verdicts(spark, root).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, rows))
    assert kept[0] < 0.08 and kept[1] > 0.95


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.judge_fertility(docs, quality.default_vocabulary()).count() == 0
    assert language.identify_languages(docs, None).count() == 0


def test_score_floors_count_every_labelled_text(spark):
    """30 long texts among 5,000 short ones are enough for a floor of their own."""
    weights = np.full((1 << language.HASH_BITS, 1), 0.01, np.float32)
    rows = [(k, f"word {k}", "en") for k in range(5000)] + [(9000 + k, " ".join(f"{k * j}th" for j in range(300)), "en") for k in range(1, 31)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    floors = language.score_floors(docs, language.LanguageModel(["en"], weights))
    assert floors[-1] > 2 * floors[3] > 0
