"""How the word use of each source differs from its language and from other sources.

Words are counted by single-pass indexing: a task fills an in-memory index of
postings, and writes it out as a term-sorted run whenever it is full.  Spark
deals the runs to shards by a hash of the term and merges them there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import saved
from shelfwise.llm.textbytes import blocks, lowered, mask_of, text_buffer, words_of
from shelfwise.tables import read_table

# Terms are runs of ASCII letters and characters beyond ASCII.
TERM = mask_of(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
INDEX_ENTRIES = 1 << 21
SCALE = 1_000_000_000
Group = tuple[str, str]


def folded(keys: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in ascending order, and the sums of each of ``counts`` for them."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return [keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in counts)]


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The values cut into lists that begin at ``first``."""
    return pa.ListArray.from_arrays(pa.array(np.append(first, len(values)).astype(np.int32)), pa.array(values))


def block_postings(batch: pa.RecordBatch, codes: dict[Group, int]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: the distinct terms, and term, group, occurrences and documents of every posting."""
    data, offsets = text_buffer(batch.column("text"))
    group = np.array([codes[g] for g in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())], np.int64)
    for i, j in blocks(offsets):
        part = lowered(data[offsets[i] : offsets[j]])
        starts, ends, texts = words_of(part, offsets[i : j + 1] - offsets[i], TERM)
        if not len(starts):
            continue
        bounds = np.concatenate(([0], np.cumsum(ends - starts)))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(part[TERM[part]])).dictionary_encode()
        size = len(words.dictionary)
        in_text, n = folded(np.repeat(np.arange(j - i), np.diff(texts)) * size + words.indices.to_numpy(), np.ones(len(starts), np.int64))
        posting, n, docs = folded(group[i:j][in_text // size] * size + in_text % size, n, np.ones(len(n), np.int64))
        yield words.dictionary, posting % size, posting // size, n, docs


def sorted_run(index: list[tuple], names: list[Group]) -> Iterator[pa.RecordBatch]:
    """What the index holds, in term order: one row per term and language with its documents, and its count in each group."""
    words = pa.concat_arrays([x[0] for x in index]).dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    start = np.concatenate(([0], np.cumsum([len(x[0]) for x in index])))
    term = place[words.indices.to_numpy()][np.concatenate([x[1] + s for x, s in zip(index, start)])]
    group, n, docs = (np.concatenate([x[k] for x in index]) for k in (2, 3, 4))
    posting, n, docs = folded(term * len(names) + group, n, docs)
    term, group = posting // len(names), posting % len(names)
    lang = pa.array([name[0] for name in names]).dictionary_encode()
    of = lang.indices.to_numpy()[group]
    first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (of[1:] != of[:-1])))
    columns = [lang.dictionary.take(pa.array(of[first])), words.dictionary.take(pa.array(order[term[first]])).cast(pa.string()), pa.array(np.add.reduceat(docs, first)), lists(group, first), lists(n, first)]
    table = pa.table(columns, names=["lang", "term", "docs", "groups", "counts"])
    yield from table.to_batches(max_chunksize=50_000)


def merged_runs(batches: Iterator[pa.RecordBatch], groups: int, least_docs: int) -> Iterator[pa.RecordBatch]:
    """Streams a shard's rows in term order into one row per language and kept term.

    Only the last term of a batch waits for the next one, already merged, so
    even the commonest term needs no more room than one count per group.
    """
    names = ["lang", "term", "docs", "groups", "counts"]

    def fold(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        new = np.ones(len(table), bool)
        if len(table) > 1:
            new[1:] = pc.or_(*[pc.not_equal(table[c][1:], table[c][:-1]) for c in ("lang", "term")]).to_numpy()
        first = np.flatnonzero(new)
        row = np.repeat(np.cumsum(new) - 1, pc.list_value_length(table["groups"]).to_numpy())
        posting, n = folded(row * groups + pc.list_flatten(table["groups"]).to_numpy(), pc.list_flatten(table["counts"]).to_numpy())
        begin = np.searchsorted(posting // groups, np.arange(len(first)))
        keys = [table[c].take(pa.array(first)) for c in ("lang", "term")]
        return pa.table([*keys, pa.array(np.add.reduceat(table["docs"].to_numpy(), first)), lists(posting % groups, begin), lists(n, begin)], names=names)

    waiting = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch]).cast(pa.schema([("lang", pa.string()), ("term", pa.string()), ("docs", pa.int64()), ("groups", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]))
        table = fold(pa.concat_tables([waiting, table]) if waiting else table)
        waiting = table[-1:]
        yield from table[:-1].filter(pc.field("docs") >= least_docs).to_batches()
    if waiting:
        yield from waiting.filter(pc.field("docs") >= least_docs).to_batches()


def term_frequencies(docs: DataFrame, names: list[Group], least_docs: int) -> DataFrame:
    """One row per language and kept term, with its count in each group (place in ``names``) that has it."""
    codes = {name: k for k, name in enumerate(names)}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings: list[tuple] = []
        for batch in batches:
            for block in block_postings(batch, codes):
                postings.append(block)
                if sum(len(x[1]) for x in postings) > INDEX_ENTRIES:
                    yield from sorted_run(postings, names)
                    postings = []
        if postings:
            yield from sorted_run(postings, names)

    schema = "lang string, term string, docs long, groups array<long>, counts array<long>"
    runs = docs.select("lang", "source", "text").mapInArrow(index, schema)
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return shards.mapInArrow(lambda batches: merged_runs(batches, len(names), least_docs), schema)


def share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in a source or language, in billionths, at least 1; decimals take over where a long would overflow."""
    return F.expr(f"1 + if({n} < 9000000000, ({SCALE} * ({n} + 2L)) div ({total} + 2 * {terms}), ({SCALE} * cast({n} + 2L as decimal(20, 0))) div ({total} + 2 * {terms}))")


def distance(p: str, q: str) -> Column:
    """How far two shares lie apart: the squared difference over the sum, in whole numbers."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def whole_shares(n: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """:func:`share` for many terms at once; long division by thousands keeps it exact for counts beyond 9 billion."""
    out, rest = np.zeros(len(n), np.int64), n + 2
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // weight, rest * 1000 % weight
    return out + 1


def whole_distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _shared_term_corrections(frequencies: DataFrame, weights: list[int]) -> DataFrame:
    """(a, b, correction) summed over the terms that two groups share; a comes before b.

    A pair's value is first summed as if no term occurred in both; each shared
    term then adds the difference.  Terms stream through in batches, and a batch
    gives one row per pair of groups.
    """
    weight = np.maximum(np.array(weights, np.int64), 2)
    absent = whole_shares(np.zeros(len(weight), np.int64), weight)

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pc.list_value_length(batch.column("groups")).to_numpy()
            term = np.repeat(np.arange(len(length)), length)
            of, n = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("groups", "counts"))
            p, p0 = whole_shares(n, weight[of]), absent[of]
            pair, total = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for step in range(1, int(length.max(initial=1))):
                a = np.flatnonzero(term[:-step] == term[step:])
                b = a + step
                value = whole_distances(p[a], p[b]) - whole_distances(p[a], p0[b]) - whole_distances(p0[a], p[b]) + whole_distances(p0[a], p0[b])
                pair, total = folded(np.append(pair, of[a] * len(weight) + of[b]), np.append(total, value))
            yield pa.RecordBatch.from_pydict({"a": pair // len(weight), "b": pair % len(weight), "correction": total})

    parts = frequencies.select("groups", "counts").mapInArrow(correct, "a long, b long, correction long")
    return parts.groupBy("a", "b").agg(F.sum("correction").alias("correction"))


def compare_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """What sets each source apart: its distance to every other source of its language, and its most typical terms.

    A term is a run of letters, with A-Z in lower case.  Terms in fewer than
    ``least_docs`` documents of a language are left out.  With V terms and N
    occurrences a term that occurs n times has the share
    p = 1 + floor(10^9 (n + 2) / (N + 2V)), and two shares lie
    floor((p - q)^2 / (p + q)) apart.  All of it is whole-number arithmetic.

    Part ``pair`` sums the distances over all terms for every two sources.
    Part ``term`` lists up to ``top`` terms that occur in the source and are
    more frequent there than in the whole language.

    Null lang, source and text count as empty texts.  Repeated rows are
    documents of their own.  Sources without a kept term still appear in the
    pairs.  An empty table gives no rows, and extra columns are ignored.  The
    names and totals of the sources pass through the driver; the result grows
    with the square of their number, so there cannot be many.

    Columns: lang, source, part, item, value, rank (from 1 per source and part;
    ties by item).
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    spark = docs.sparkSession
    names = sorted(tuple(r) for r in docs.select("lang", "source").distinct().collect())
    frequencies = saved(term_frequencies(docs, names, least_docs), "term-frequencies")
    postings = frequencies.select("lang", "term", F.explode(F.arrays_zip("groups", "counts")).alias("one"), F.expr("aggregate(counts, 0L, (a, n) -> a + n)").alias("lang_n"))
    postings = postings.select("lang", "term", "lang_n", F.col("one.groups").alias("code"), F.col("one.counts").alias("n"))
    totals = {r["code"]: r["total"] for r in postings.groupBy("code").agg(F.sum("n").alias("total")).collect()}
    terms = {r["lang"]: r["count"] for r in frequencies.groupBy("lang").count().collect()}
    lang_totals: dict[str, int] = {}
    for code, (lang, _) in enumerate(names):
        lang_totals[lang] = lang_totals.get(lang, 0) + totals.get(code, 0)
    rows = [(code, lang, source, totals.get(code, 0), terms.get(lang, 0), lang_totals[lang]) for code, (lang, source) in enumerate(names)]
    groups = spark.createDataFrame(rows, "code long, lang string, source string, total long, terms long, lang_total long")
    return _typical_terms(postings, groups, top).union(_source_pairs(frequencies, postings, groups, [r[3] + 2 * r[4] for r in rows]))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    place = F.expr("row_number() over (partition by lang, source order by value desc, item)")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value")).withColumn("rank", place)


def _typical_terms(postings: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    # The stored postings are compressed so well that Spark would take them for the smaller side, and broadcast them.
    shares = postings.drop("lang").join(F.broadcast(groups), "code").select("lang", "source", F.col("term").alias("item"), share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q"))
    return _ranked(shares.where("p > q").withColumn("value", distance("p", "q")), "term").where(F.col("rank") <= top)


def _source_pairs(frequencies: DataFrame, postings: DataFrame, groups: DataFrame, weights: list[int]) -> DataFrame:
    """Every two sources of a language: terms that neither has, that one has and that both have, summed apart."""
    shared = _shared_term_corrections(frequencies, weights)
    known = groups.withColumn("p0", F.when(F.col("terms") > 0, share("0", "total", "greatest(terms, 1)")))
    others = known.select("lang", F.col("code").alias("other"), F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = known.join(others, "lang").where("code != other")
    # Terms that occur equally often in a source are equally far from sources without them.
    counts = postings.groupBy("code", "n").agg(F.count("*").alias("alike"))
    alone = (
        counts.hint("merge").join(pairs, "code")
        .withColumn("p", share("n", "total", "terms"))
        .groupBy("code", "other")
        .agg(F.sum(F.col("alike") * (distance("p", "q0") - distance("p0", "q0"))).alias("part"))
    )
    parts = alone.union(alone.select("other", "code", "part")).union(shared).union(shared.select("b", "a", "correction"))
    summed = parts.groupBy("code", "other").agg(F.sum("part").alias("part"))
    value = F.coalesce(F.col("terms") * distance("p0", "q0"), F.lit(0)) + F.coalesce("part", F.lit(0))
    return _ranked(pairs.join(summed, ["code", "other"], "left").withColumn("value", value), "pair")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The typical terms of every source, and its distance to the other sources of its language."""
    return compare_sources(read_table(spark, root, "documents"))
