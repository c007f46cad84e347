"""The corpus pipeline on odd documents made up for the test."""

import os

import pytest

import corpus_pipeline
from shelfwise.tables import read_table


def test_stages_keep_the_columns_and_clean_documents(spark, scratch_dir):
    clean = [(i, f"{'the quick brown fox number ' * (i % 3 + 1)}{i} jumps over dog {i * 7}", "en", f"s{i % 2}", 1) for i in range(30)]
    odd = [(100, None, None, None, None), (101, "", "en", "s0", 0), (102, "12345", "en", "s0", 5), (103, clean[0][1], "en", "s1", 9), (103, clean[0][1], "en", "s1", 9), (None, "words without an id", "en", "s1", 3)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs, kept = spark.createDataFrame(clean + odd, schema), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch_dir)
        docs.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in schema.split(", ")]
            kept.append(sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in docs.collect()))
    ids = [(False, i) for i in range(30)]
    assert kept[0] == ids + [(False, 103), (False, 103), (True, 0)]
    assert kept[1] == kept[2] == ids + [(True, 0)]
    assert docs.count() > 0


def test_texts_stay_when_no_language_is_labelled(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "12 - 3", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, scratch_dir).collect()] == [1]


def test_texts_in_other_languages_go(spark, scratch_dir):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents").select("doc_id", "text", "lang")
    other = ["今天天气很好，我们一起去公园散步，然后回家吃饭。" * 9, "Сегодня хорошая погода, и мы пойдём гулять в парк. " * 9]
    rows = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(other)], docs.schema)
    kept = corpus_pipeline.known_language(spark, docs.union(rows), scratch_dir).select("doc_id").collect()
    assert min(r["doc_id"] for r in kept) >= 0
    assert len(kept) > 0.999 * docs.where(r"text rlike '[A-Za-z]'").count()


@pytest.mark.parametrize("changed, kept", [(5, [1]), (8, [1, 2])])
def test_near_copies_go_from_80_percent(spark, scratch_dir, changed, kept):
    # 56 shingles each: similarity 51 / 61 = 0.84 and 48 / 64 = 0.75
    words = [f"word{k}" for k in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-changed] + ["other"] * changed))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.unlike_texts(spark, docs, scratch_dir).collect()) == kept


def test_different_texts_under_one_id_stay(spark, scratch_dir):
    words = [f"word{k}" for k in range(60)]
    near, other = " ".join([*words[:-1], "changed"]), " ".join(f"other{k}" for k in range(60))
    rows = [(1, " ".join(words)), (2, near), (2, other), (None, near), (None, "a text of its own without any id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert [tuple(r) for r in corpus_pipeline.unlike_texts(spark, docs, scratch_dir).collect()] == [rows[0], rows[2], rows[4]]


def test_the_order_of_rows_does_not_choose_the_near_copy(spark, scratch_dir):
    words = [f"word{k}" for k in range(60)]
    rows = [(i, " ".join([*words[:-1], f"end{i}"])) for i in (None, 7, 3, 5)]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string").coalesce(1)
        assert [r["doc_id"] for r in corpus_pipeline.unlike_texts(spark, docs, scratch_dir).collect()] == [3]


def test_an_empty_table_passes_all_stages(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
