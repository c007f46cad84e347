"""Exact k-means over vectors in space-filling-curve order, with zone maps that rule out centroids for whole blocks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import saved
from shelfwise.tables import read_table

BITS = 4
BLOCK_ROWS = 256
# Larger components are cut to this size, so that every squared distance fits into 64 bits.
LARGEST = 1 << 26
# Below this size float products of components and their sums are exact whole numbers.
EXACT_FLOATS = 1 << 22


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place of each cell (a row of coordinates of ``bits`` bits) on the Hilbert curve through all dimensions.

    Every level of the curve reflects and swaps axes so that it enters a cell
    where it left the one before; the interleaved bits of what is left, in Gray
    code, are the place.
    """
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    planes = (x[None] >> np.arange(bits - 1, -1, -1)[:, None, None]) & 1
    return [row.tobytes() for row in np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)]


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to some vector of a box.

    For two centroids the difference of the squared distances is linear in the
    vector, so its least value over the box is at a corner.  Each centroid is
    held against the one nearest to the middle of the box; one that is farther
    in every corner is out.
    """
    norms = (centroids * centroids).sum(1)
    middle = (low + high) // 2
    best = int(np.argmin(((centroids - middle) ** 2).sum(1)))
    apart = centroids - centroids[best]
    nearer = np.maximum(apart * low, apart * high).sum(1)
    return np.flatnonzero(norms - norms[best] - 2 * nearer <= 0)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equal ones) and its squared distance, in exact whole numbers."""
    low, high = vectors.min(0), vectors.max(0)
    chosen = candidates(low, high, centroids)
    some = centroids[chosen]
    if max(-low.min(), high.max(), np.abs(some).max()) < EXACT_FLOATS:
        v, c = vectors.astype(np.float64), some.astype(np.float64)
        squares = ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)
    else:
        squares = np.stack([((vectors - c) ** 2).sum(1) for c in some], 1)
    place = squares.argmin(1)
    return chosen[place], squares[np.arange(len(vectors)), place]


def _whole_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """(vec_id, v): usable vectors with each component as floor(scale * x)."""
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    usable = f"size(embedding) = {components} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"))


def _blocks(rows: DataFrame) -> DataFrame:
    """Blocks of neighbours on the Hilbert curve: (ids, v) with all components of a block in one list."""
    least, most = rows.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    span = max(most - least + 1, 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (pc.list_flatten(batch.column("v")).to_numpy().astype(np.int64).reshape(len(batch), -1) - least << BITS) // span
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, BITS), pa.binary())], names=["vec_id", "v", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.append(np.arange(0, len(batch), BLOCK_ROWS), len(batch))
            ids, v = batch.column("vec_id"), pc.list_flatten(batch.column("v"))
            width = len(v) // max(len(batch), 1)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(first.astype(np.int32), ids), pa.ListArray.from_arrays((first * width).astype(np.int32), v)], names=["ids", "v"])

    # Equal vectors share a place; a hash of the id parts them, so any number of copies spreads over the ranges.
    order = ["place", F.xxhash64("vec_id")]
    placed = rows.mapInArrow(place, "vec_id long, v array<int>, place binary")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "v").mapInArrow(cut, "ids array<long>, v array<int>")


def _each_block(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for ids, v in zip(batch.column("ids"), batch.column("v")):
            if len(ids.values):
                yield ids.values, v.values.to_numpy().astype(np.int64).reshape(-1, width)


def _means(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the whole-number mean of its vectors; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, vectors in _each_block(batches, centroids.shape[1]):
            cluster, _ = nearest(vectors, centroids)
            count += np.bincount(cluster, minlength=len(centroids))
            order = np.argsort(cluster)
            first = np.flatnonzero(np.append(True, np.diff(cluster[order]) > 0))
            sums[cluster[order][first]] += np.add.reduceat(vectors[order], first)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    parts = blocks.mapInArrow(add, "cluster int, n long, sums array<long>")
    total = F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")
    out = centroids.copy()
    for r in parts.select("cluster", "n", F.posexplode("sums").alias("at", "sum")).groupBy("cluster", "at").agg(total, F.sum("n").alias("n")).collect():
        out[r["cluster"], r["at"]] = int(r["sum"]) // r["n"]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row per usable vector with its cluster after ``rounds`` of k-means in whole numbers.

    Vectors become whole numbers, floor(scale * x), so the result does not
    depend on the order of additions.  They are stored in blocks along a Hilbert
    curve.  In each round the smallest and largest components of a block tell
    which centroids can be nearest to any of its vectors, and only those are
    compared with them.  The first centroids are the vectors whose ids have the
    smallest SHA-256 of ``seed:id``.  A vector goes to the nearest centroid,
    ties to the smaller number; a centroid moves to the floor of the mean of
    its vectors, or stays if it has none.

    Vectors that are null, of another length, or with a null or non-finite
    component are left out.  Components are cut at 2^26 after scaling.  Repeated
    rows are vectors of their own; a null id hashes like an empty text.  With
    fewer vectors than clusters there are fewer clusters.  An empty table gives
    no rows, and extra columns are ignored.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia
    (sums of distance over the cluster and over all; null beyond a long),
    centroid_sha256 (of the components as decimal numbers joined by commas).
    """
    spark = vectors.sparkSession
    rows = saved(_whole_vectors(vectors, components, scale), "whole-vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r["v"] for r in rows.orderBy(name, "v").limit(clusters).collect()]
    if not first:
        return rows.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    centroids = np.array(first, np.int64)
    blocks = saved(_blocks(rows), "vector-blocks")
    for _ in range(rounds):
        centroids = _means(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, v in _each_block(batches, centroids.shape[1]):
            cluster, distance = nearest(v, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = saved(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    sums = {r["cluster"]: int(r["s"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    whole = [s if s < 1 << 63 else None for s in (*(sums.get(k, 0) for k in range(len(centroids))), sum(sums.values()))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(k, whole[k], whole[-1], d) for k, d in enumerate(digests)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All vectors of 64 components in 16 clusters."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
