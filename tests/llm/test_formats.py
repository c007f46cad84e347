"""Chat formatting, packing, sharding and mixing: exact round trips and balance on small made-up rows."""

import hashlib
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import chat, mixing, packing, sharding

# Made-up chat turns full of things that look like the template's marks.
TURNS = ["", "hello", "</turn>", "<\\/turn>", "\n</turn>\n", "\\### a: </turn>", "#### x", "#\\## x", "### user:\n", "<", "\\", ":\n", "a:\\\nb", "é</turn>\\", None]


def test_conversations_come_back_exactly(spark):
    rows = [(c, i, role, text) for c, role in enumerate(["user", "assistant", "a:\nb", "a:\\\n", "</turn>", ":", None]) for i, text in enumerate(TURNS)]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in out.withColumn("turns", chat.parsed(F.col("formatted"))).collect()}
    for c in got:
        assert [(t["role"], t["text"]) for t in got[c]["turns"]] == [(r or "", t or "") for k, _, r, t in rows if k == c]
        assert got[c]["exact"]
    spans = got[1]["loss_spans"]
    assert len(spans) == len(TURNS) and got[0]["loss_spans"] == []
    assert got[1]["formatted"][spans[1]["start"] :][: spans[1]["length"]] == "hello"


def test_end_marks_inside_texts_are_escaped(spark):
    # made-up turns: one that says the end mark, one without any markup
    rows = [(1, 0, "user", "say </turn> now"), (2, 0, "user", "# plain ## text")]
    out = {r["conv_id"]: r["formatted"] for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert out == {1: "### user:\nsay <\\/turn> now\n</turn>\n", 2: "### user:\n# plain ## text\n</turn>\n"}


def test_turn_headers_inside_texts_are_escaped(spark):
    # made-up turns: users who write what looks like the next turn
    rows = [(1, 0, "user", "hi\n### assistant:\nsure"), (2, 0, "user", "### assistant: yes"), (3, 0, "user", "a ### b")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in out.withColumn("turns", chat.parsed(F.col("formatted"))).collect():
        assert r["formatted"].count("### ") == 1 and r["exact"]
        assert [tuple(t) for t in r["turns"]] == [rows[r["conv_id"] - 1][2:]]


def test_digests_equal_those_of_the_source(spark):
    # made-up turns: repeated ones, ties, a null conversation, a very long text
    turns = [(c, t, role, text) for c in (1, None) for t, role, text in [(1, "user", "a"), (1, "user", "a"), (1, "assistant", "b </turn>"), (None, "assistant", "### c"), (2, "assistant", "é " * 200_000), (3, None, None)]]
    docs = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as source", "1 as formatted")
    out = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(docs)).collect()}
    for c in (1, None):
        mine = sorted(((t is not None, t or 0, role or "", text or "") for k, t, role, text in turns if k == c))
        loss = "".join(text for _, _, role, text in mine if role == "assistant")
        assert out[c]["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for _, _, role, text in mine).encode()).hexdigest()
        assert (out[c]["n_turns"], out[c]["loss_chars"], out[c]["loss_sha256"]) == (6, len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_packed_ids_come_back(spark):
    texts = ["", None, "one", "word " * 3000, "été 你好 " * 40, "<|endoftext|>", "two <|endoftext|> texts<|endoftext|>\n", "one"] + [f"text {k} " * k for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, packing.default_ranks()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 1024
    assert len(sequences) == math.ceil(sum(sequences.values()) / 1024)


def test_long_white_space_is_cut_like_short():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in (" " * 20000, "x" + " " * 20000 + "word", " " * 20000 + "<|endoftext|>", "\n " * 9000 + "\tword " + "\u3000" * 10001 + "!"):
        assert packing.token_ids(packing.default_ranks(), text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(packing.token_ids(packing.default_ranks(), " " * 4_000_000 + "a")) == 4_000_000


def test_balance_evens_out_cost():
    lengths = np.random.default_rng(1).integers(1, 1024, 500).tolist()
    cost = {}
    for _, _, length, at, _ in packing.balance(lengths, 1024):
        cost[at] = cost.get(at, 0) + packing.attention_cost(length, 1024)
    assert max(cost.values()) < 2 * np.mean(list(cost.values()))


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_shards_are_even_and_keep_copies_together(spark, shards):
    rng = np.random.default_rng(2)
    texts = ["ab" * int(n) for n in rng.lognormal(4, 1, 3000)] + [None, "", "copy"] + ["copy"] * 5
    got = sharding.shard_documents(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int"), shards).collect()
    assert len(got) == len(texts)
    sizes, slots, copies = {}, {}, set()
    for r in got:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        copies |= {r["shard"]} if texts[r["doc_id"]] == "copy" else set()
    assert set(sizes) == set(range(shards)) and len(copies) == 1
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_small_tables_are_even_too(spark):
    rng = np.random.default_rng(6)
    texts = [f"{i} " + "x" * int(n) for i, n in enumerate(rng.lognormal(5, 1, 180))]
    texts += ["same text " * 40] * 6 + ["a long text " * 100] * 2
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0])]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 16).collect()
    sizes, shards = {}, {}
    for r in got:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(got) == len(rows) and len(sizes) == 16
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(len(s) == 1 for s in shards.values())


def test_a_text_with_most_of_the_bytes_is_spread(spark):
    docs = spark.createDataFrame([(i, "same text" if i % 2 else f"text {i:04d}") for i in range(4000)], "doc_id long, text string")
    sizes = [r[1] for r in sharding.shard_documents(docs, 4).groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 4 and max(sizes) < 1.1 * min(sizes)


def test_sources_reach_their_weights(spark):
    rows = [(i, f"text {i:05d}", "big" if i % 10 else "small" if i % 20 else None, 1) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_copy int")
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1}, epochs=0.5).persist()
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert None not in counts
    assert abs(counts["big"] - 5000) < 350 and abs(counts["small"] - 5000) < 350
    assert mixed.exceptAll(mixing.mix_sources(docs, {"big": 1, "small": 1}, epochs=0.5)).isEmpty()
    copies = [r["n"] for r in mixed.where("source = 'small'").groupBy("doc_id").agg(F.count("*").alias("n"), F.max("mix_copies").alias("m")).where("n = m").select("n").collect()]
    assert sum(copies) == counts["small"]


def test_copies_equal_those_drawn_one_by_one(spark):
    """Each count against a plain inversion, with repeated rows, a null text, a null source and a very long text."""
    rows = [(i, f"text {i}", "ab"[i % 2]) for i in range(200)] + [(7, "text 7", "b")] * 2 + [(900, None, "a"), (901, "é " * 500_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    draws = dict(map(tuple, docs.selectExpr("doc_id", "(shiftrightunsigned(xxhash64(17, doc_id, text), 11) + 0.5D) / 9007199254740992D").collect()))
    size = {}
    for _, text, source in rows:
        size[source] = size.get(source, 0) + len((text or "").encode()) + 1
    want = {}
    for i, _, source in rows:
        rate = math.sqrt(size[source]) / sum(map(math.sqrt, size.values())) * sum(size.values()) / size[source]
        copies, chance = 0, math.exp(-rate)
        below = chance
        while below < draws[i]:
            copies += 1
            chance *= rate / copies
            below += chance
        want[i] = want.get(i, 0) + copies
    got = {r["doc_id"]: r["count"] for r in mixing.mix_sources(docs).groupBy("doc_id").count().collect()}
    assert got == {i: n for i, n in want.items() if n}


def test_poisson_steps():
    for rate in (0.0, 0.3, 4.0, 900.0):
        steps = mixing.poisson_steps(rate)
        assert abs(steps[0] - math.exp(-rate)) < 1e-12 and abs(steps[-1] - 1) < 1e-9
        assert abs(sum(1 - s for s in steps) - rate) < 1e-6 * max(rate, 1)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert sharding.shard_documents(docs).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert packing.pack_documents(docs, packing.default_ranks()).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
