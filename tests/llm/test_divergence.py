"""Source comparison against a plain Python version."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from shelfwise.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(word):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)


def brute_force(rows, least_docs, top):
    counts, doc_counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        words = [lower(w) for w in TERM.findall(text or "")]
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(words)
        doc_counts[lang or ""].update(set(words))
    out = set()
    for lang, sources in groups.items():
        terms = [t for t, n in doc_counts[lang].items() if n >= least_docs]

        def shares(tallies):
            n = {t: sum(c[t] for c in tallies) for t in terms}
            return {t: 1 + 10**9 * (n[t] + 2) // (sum(n.values()) + 2 * len(terms)) for t in terms}

        whole = shares([counts[lang, s] for s in sources])
        each = {s: shares([counts[lang, s]]) for s in sources}

        def ranked(part, source, values):
            order = sorted(values, key=lambda x: (-x[1], x[0].encode()))
            out.update((lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(order) if part == "pair" or k < top)

        for s in sources:
            ranked("pair", s, [(o, sum((each[s][t] - each[o][t]) ** 2 // (each[s][t] + each[o][t]) for t in terms)) for o in sources if o != s])
            p = each[s]
            ranked("term", s, [(t, (p[t] - whole[t]) ** 2 // (p[t] + whole[t])) for t in terms if counts[lang, s][t] and p[t] > whole[t]])
    return out


def made_up_rows():
    rng = random.Random(5)
    words = ["The", "the", "a", "of", "naïve", "Übung", "ärger", "x1y", "don't", "日本", "zebra", "sun", "moon"]
    rows = []
    for k in range(300):
        source = rng.choice(["a", "a", "a", "b", "c", None])
        text = " ".join(rng.choice(words[: 7 + 2 * "abc".find(source or "c")]) for _ in range(rng.randrange(30)))
        rows.append((k, rng.choice([text, text, None, ""]) if k % 7 == 0 else text, rng.choice(["en", "de", None]), source))
    rows += [(999, "the long text " * 20000, "en", "a")] * 2
    rows += [(1000, "", "xx", "only"), (1001, "one word", "xx", "other"), (1002, "12 34", "en", "numbers")]
    return rows


def test_sources_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as term", "2 as value")
    for least, top in ((10, 10), (1, 3)):
        result = [tuple(r) for r in divergence.compare_sources(docs.repartition(5), least, top).collect()]
        assert len(result) == len(set(result))
        assert set(result) == brute_force(rows, least, top)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert divergence.compare_sources(docs).isEmpty()


def test_runs_merge_to_the_same_counts():
    """A term's rows may come in many runs and batches; the merged counts do not depend on where they were cut."""
    names = [("en", "a"), ("en", "b"), ("fr", "a")]
    texts = ["b a a", "c a", "a é", None, "b b"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en", "fr", "en", "en"], "source": list("abaab"), "text": pa.array(texts, pa.string())})
    runs = []
    for k in range(len(batch)):
        for block in divergence.block_postings(batch[k : k + 1], {n: i for i, n in enumerate(names)}):
            runs += [row for b in divergence.sorted_run([block], names) for row in b.to_pylist()]
    runs.sort(key=lambda r: (r["lang"], r["term"]))
    for size in (1, 2, 100):
        batches = [pa.RecordBatch.from_pylist(runs[i : i + size]) for i in range(0, len(runs), size)]
        merged = [tuple(r.values()) for b in divergence.merged_runs(iter(batches), 3, 1) for r in b.to_pylist()]
        assert merged == [("en", "a", 2, [0, 1], [2, 1]), ("en", "b", 2, [0, 1], [1, 2]), ("en", "c", 1, [1], [1]), ("fr", "a", 1, [2], [1]), ("fr", "é", 1, [2], [1])]


def test_shares_stay_exact_for_huge_counts():
    n, weight = np.array([0, 5, 10**15, 3 * 10**12]), np.array([7, 10, 10**15 + 10, 9 * 10**15])
    assert divergence.whole_shares(n, weight).tolist() == [1 + 10**9 * (a + 2) // b for a, b in zip(n.tolist(), weight.tolist())]


def test_only_the_few_sources_are_broadcast(spark, scratch_dir):
    """Stored postings look small, however many rows they hold."""
    columns = "code long, lang string, source string, total long, terms long, lang_total long"
    groups = spark.createDataFrame([(0, "en", "a", 9, 2, 9)], columns)
    spark.range(100).selectExpr("'en' as lang", "'t' || id as term", "id as lang_n", "0L as code", "id as n").write.parquet(f"{scratch_dir}/postings")
    plan = divergence._typical_terms(spark.read.parquet(f"{scratch_dir}/postings"), groups, 10)._jdf.queryExecution().sparkPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
