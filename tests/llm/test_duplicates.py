"""Exact copies, near copies and repeated passages against brute-force versions on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from shelfwise.llm import exact, near, repeats
from shelfwise.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, row_key string"


def made_up_texts(seed):
    """Random words with copies, small edits, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 260))) for _ in range(40)]
    for _ in range(30):
        base = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 3)):
            base[rng.randrange(len(base))] = rng.choice(words)
        texts.append(" ".join(base))
    passage = " ".join(rng.choices(words, k=120))
    texts += [f"{rng.choice(words)} {k} {passage} {rng.choice(words)}" for k in range(12)]
    texts += ["", None, "   ", "a", "A  a", "a\ta", "x" * 1500, "ab" * 600, None, texts[3], texts[3].replace(" ", "\n", 2)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(5)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def test_exact_copies(spark, texts):
    got = {r["doc_id"]: r for r in exact.mark_exact_duplicates(frame(spark, texts)).collect()}
    same = {}
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(normal):
        same.setdefault(t, []).append(i)
    assert len(got) == len(texts)
    for i, t in enumerate(normal):
        r = got[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (same[t][0], len(same[t]), same[t][0] == i)
        assert r["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_one_of_several_rows_with_the_same_id_stays(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (None, None)]
    got = exact.mark_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"], r["kept"]) for r in got) == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]


def near_copies(texts, percent=85):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate(lower))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [len(s) for s in sets], root


@pytest.mark.parametrize("cell_weight", [near.CELL_WEIGHT, 4000])
def test_near_copies(spark, texts, monkeypatch, cell_weight):
    monkeypatch.setattr(near, "CELL_WEIGHT", cell_weight)  # the small one cuts families into blocks
    got = {r["doc_id"]: r for r in near.mark_near_duplicates(frame(spark, texts)).collect()}
    sizes, root = near_copies(texts)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert [got[i]["component_id"] for i in range(len(texts))] == root
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def covered(texts, length, first_stays):
    """Bytes to remove, by comparing every passage of the length."""
    seen, count = {}, {}
    raw = [(t or "").encode() for t in texts]
    for t in raw:
        for i in range(len(t) - length + 1):
            count[t[i : i + length]] = count.get(t[i : i + length], 0) + 1
    out = []
    for t in raw:
        mark = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            piece = t[i : i + length]
            if count[piece] > 1 and (not first_stays or piece in seen):
                mark[i : i + length] = True
            seen[piece] = True
        out.append(mark)
    return out


@pytest.mark.parametrize("group", [repeats.GROUP_PIECES, 1])
def test_repeated_passages(spark, texts, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_PIECES", group)  # 1 sends every anchor the way of the very frequent ones
    got = {r["doc_id"]: r for r in repeats.remove_repeats(frame(spark, texts), 400, keep="none").collect()}
    for i, mark in enumerate(covered(texts, 400, False)):
        raw = np.frombuffer((texts[i] or "").encode(), np.uint8)
        assert bytes(got[i]["kept_text"]) == raw[~mark].tobytes()
        edges = np.flatnonzero(np.diff(np.concatenate(([0], mark, [0]))))
        assert [(s["start"], s["end"]) for s in got[i]["spans"]] == list(zip(edges[::2], edges[1::2]))


@pytest.mark.parametrize("group", [repeats.GROUP_PIECES, 1])
def test_first_of_repeated_passages_stays(spark, texts, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_PIECES", group)
    unique = list(dict.fromkeys(t for t in texts if t))
    df = frame(spark, unique)
    order = [r["doc_id"] for r in df.selectExpr("doc_id", "xxhash64(doc_id, text) as k").orderBy("k").collect()]
    got = {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(df, 400).collect()}
    assert [got[i] for i in order] == [int(m.sum()) for m in covered([unique[i] for i in order], 400, True)]


def test_longest_factors_of_short_sequences():
    rng = np.random.default_rng(0)
    for _ in range(200):
        x = rng.integers(0, rng.integers(1, 4) + 1, rng.integers(1, 40))
        length = int(rng.integers(1, 12))
        before, after = repeats.has_factor(x, length)
        pieces = [tuple(x[i : i + length]) if i + length <= len(x) else None for i in range(len(x))]
        assert before.tolist() == [p is not None and p in pieces[:i] for i, p in enumerate(pieces)]
        assert after.tolist() == [p is not None and p in pieces[i + 1 :] for i, p in enumerate(pieces)]


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert exact.mark_exact_duplicates(empty).count() == 0
    assert near.mark_near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
