"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.store import saved
from shelfwise.llm.textbytes import SPACE, blocks, lowered, mixed, span_hashes, text_buffer, window_hashes, words_of
from shelfwise.tables import read_table

SHINGLE = 5
ROWS, BANDS = 5, 24
SAMPLES = ROWS * BANDS
SKETCH_BITS = 512
CELL_WEIGHT = 1_500_000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)
_MASKS = np.random.default_rng(13).integers(1, 1 << 63, SAMPLES, dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's five-word shingles, and where each text's set starts and ends.

    A text with fewer than five words has its whole sequence as its only shingle.
    """
    n, lo = len(offsets) - 1, offsets[0]
    part = lowered(data[lo : offsets[-1]])
    starts, ends, texts = words_of(part, offsets - lo, ~SPACE)
    words = span_hashes(part, starts, ends)
    counts = np.diff(texts)
    owner = np.repeat(np.arange(n), counts)
    shingles = window_hashes(words, SHINGLE)
    inside = owner[: len(shingles)] == owner[SHINGLE - 1 :] if len(shingles) else np.zeros(0, bool)
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = np.array([window_hashes(words[texts[k] : texts[k + 1]], int(counts[k]))[0] ^ np.uint64(counts[k]) for k in few], np.uint64)
    values = np.concatenate((shingles[inside], whole))
    of = np.concatenate((owner[: len(shingles)][inside], few)).astype(np.uint16 if n < 1 << 16 else np.int64)
    order = np.argsort(values)
    order = order[np.argsort(of[order], kind="stable")]
    values, of = values[order], of[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    values, of = values[new], of[new].astype(np.int64)
    return values, np.searchsorted(of, np.arange(n + 1))


def min_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest of each of 120 hash functions over each non-empty set, one row per set."""
    out = np.empty((len(bounds) - 1, SAMPLES), np.uint64)
    for k in range(SAMPLES):
        out[:, k] = np.minimum.reduceat((values ^ _MASKS[k]) * _FACTORS[k], bounds[:-1])
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples: each flips one of 512 bits, so equal samples cancel out in an XOR."""
    n = len(samples)
    bit = (mixed(samples + np.arange(SAMPLES, dtype=np.uint64)) >> np.uint64(55)).astype(np.int64)
    flips = np.bincount((bit + np.arange(n)[:, None] * SKETCH_BITS).ravel(), minlength=n * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.uint64)


def estimated_similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that the number of differing sketch bits stands for."""
    odd = np.bitwise_count(sketch ^ others).sum(1)
    flips = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * odd / SKETCH_BITS, 1e-9))
    return 1 - flips / 2 / SAMPLES


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band of five samples."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(samples), 0)
    for r in range(ROWS):
        keys = mixed(keys ^ samples[:, r::ROWS])
    return keys.view(np.int64)


def _sketched(docs: DataFrame) -> DataFrame:
    """Per document: the size of its set, two sums that name the set, and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for i, j in blocks(offsets):
                values, bounds = shingle_sets(data, offsets[i : j + 1])
                size = np.diff(bounds)
                some = np.flatnonzero(size)
                sums = np.zeros((2, j - i), np.uint64)
                keys = np.zeros((0, BANDS), np.int64)
                if len(some):
                    at = np.append(bounds[some], len(values))
                    sums[0, some], sums[1, some] = np.add.reduceat(values, at[:-1]), np.add.reduceat(mixed(values), at[:-1])
                    keys = band_keys(min_hashes(values, at))
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum((size > 0) * BANDS))).astype(np.int32), pa.array(keys.ravel()))
                columns = [batch.column("doc_id").slice(i, j - i), pa.array(size), *[pa.array(s.view(np.int64)) for s in sums], lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def linked_pairs(values: np.ndarray, bounds: np.ndarray, family: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a family that any links connect; rows with ``side`` 0 and 1 meet only across.

    A pair is compared only while nothing connects it yet, and only if sizes
    and odd sketches leave it a chance; the comparison itself is exact.
    """
    sketches = odd_sketches(min_hashes(values, bounds))
    _, ids = np.unique(values, return_inverse=True)
    member = np.zeros(int(ids.max()) + 1, bool)
    size = np.diff(bounds)
    found = []
    order = np.argsort(family, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
        group = np.arange(len(rows))
        for i in range(len(rows) - 1):
            a = rows[i]
            later = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
            b = rows[later]
            fit = (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])) & ((side[a] < 0) | (side[a] != side[b]))
            later, b = later[fit], b[fit]
            likely = estimated_similarity(sketches[a], sketches[b]) >= percent / 100 - 0.2
            later, b = later[likely], b[likely]
            if not len(b):
                continue
            first = np.concatenate(([0], np.cumsum(size[b])))
            flat = ids[np.repeat(bounds[b] - first[:-1], size[b]) + np.arange(first[-1])]
            own = ids[bounds[a] : bounds[a + 1]]
            member[own] = True
            common = np.add.reduceat(member[flat].astype(np.int64), first[:-1])
            member[own] = False
            for k in np.flatnonzero(100 * common >= percent * (size[a] + size[b] - common)):
                if group[later[k]] != group[i]:
                    group[group == group[later[k]]] = group[i]
                    found.append((int(a), int(b[k])))
    return found


def _confirmed_links(docs: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links between members of a family, confirmed on their full sets.

    Small families share cells of bounded size.  A family too large for one
    cell is cut into blocks, and each pair of blocks gets a cell.
    """
    weights = families.groupBy("component").agg(F.sum(F.col("n_shingles") + 500).alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    cells = int(total // CELL_WEIGHT) * 2 + 12
    placed = (
        families.join(weights, "component")
        .withColumn("blocks", F.ceil(F.col("weight") * 2 / CELL_WEIGHT).cast("int"))
        .withColumn("block", F.when(F.col("blocks") <= 2, 0).otherwise(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
        .withColumn("other", F.explode(F.expr("if(blocks <= 2, array(0), sequence(0, blocks - 1))")))
        .selectExpr(
            "node",
            "component",
            f"if(blocks <= 2, pmod(xxhash64(component), {cells}), xxhash64(component, least(block, other), greatest(block, other))) as cell",
            "if(block = other, -1, if(block < other, 0, 1)) as side",
        )
    )
    texts = docs.selectExpr("cast(doc_id as bigint) as node", "text").join(placed, "node")

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        data, offsets = text_buffer(pa.concat_arrays(cell.column("text").chunks))
        sets = [shingle_sets(data, offsets[i : j + 1]) for i, j in blocks(offsets)]
        sizes = np.concatenate([np.diff(b) for _, b in sets])
        some = np.flatnonzero(sizes)
        bounds = np.concatenate(([0], np.cumsum(sizes[some])))
        nodes, family, side = (cell.column(c).to_numpy()[some] for c in ("node", "component", "side"))
        pairs = linked_pairs(np.concatenate([v for v, _ in sets]), bounds, family, side, percent) if len(some) > 1 else []
        a, b = (nodes[[p[k] for p in pairs]] if pairs else np.zeros(0, np.int64) for k in (0, 1))
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return texts.groupBy("cell").applyInArrow(compare, "a long, b long")


def mark_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document with the smallest id among all documents it is linked to, directly or over others.

    Two documents are linked when their sets of lower-cased five-word shingles
    share ``percent`` or more of their union.  Documents with equal sets are
    first taken together.  120 MinHash samples in 24 bands gather families of
    candidates; a pair at 85% shares a band with a probability above
    0.999999.  Inside a family odd sketches pick the pairs worth comparing,
    and the full sets decide.

    A null, empty or wordless text has no shingles and is linked with nothing.
    Rows that repeat a doc_id count as one document.  A row without doc_id is
    linked with nothing and stays.  An empty table gives no rows, and extra
    columns are ignored.

    Columns: doc_id, n_shingles, component_id, kept (whether the document is
    the smallest of its component).
    """
    sketches = saved(_sketched(docs), "sketches")
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = saved(named.groupBy("set_a", "set_b", "n_shingles").agg(F.min(F.struct("doc_id", "bands")).alias("first")).selectExpr("set_a", "set_b", "n_shingles", "first.doc_id as node", "first.bands as bands"), "sets")
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = connected_components(banded.withColumnRenamed("node", "b").join(shared, "band").select("a", "b"))
    families = candidates.join(sets.select("node", "n_shingles"), "node")
    copies = named.join(sets.drop("bands"), ["set_a", "set_b", "n_shingles"]).where("doc_id != node").selectExpr("doc_id as a", "node as b")
    components = connected_components(_confirmed_links(docs, families, percent).union(copies))
    return (
        sketches.join(components, F.col("doc_id") == F.col("node"), "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(component, doc_id) as component_id")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the smallest id of their group of near copies."""
    return mark_near_duplicates(read_table(spark, root, "documents"))
