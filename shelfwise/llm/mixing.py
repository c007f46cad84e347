"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import saved, utf8_size
from shelfwise.tables import read_table

BROADCAST_STEPS = 1_000_000


def poisson_steps(rate: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... until it is 1 within double precision."""
    top = int(rate + 12 * np.sqrt(rate) + 40)
    k = np.arange(1, top + 1)
    log_p = np.concatenate(([-rate], k * np.log(max(rate, 1e-300)) - rate - np.cumsum(np.log(k))))
    return np.minimum(np.cumsum(np.exp(log_p)), 1.0).tolist()


def source_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, epochs: float) -> DataFrame:
    """The mean number of copies of a document for each source, and its Poisson distribution."""
    sizes = docs.groupBy("source").agg(F.sum(utf8_size(F.col("text")) + 1).alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("bytes").cast("double"), F.lit(temperature)))
    else:
        listed = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        sizes = sizes.join(listed, F.col("source").eqNullSafe(F.col("name")), "left").selectExpr("source", "bytes", "coalesce(weight, 0D) as weight")
    totals = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    rates = sizes.join(F.broadcast(totals)).selectExpr("source", f"coalesce(weight / nullif(all_weight, 0) * all_bytes * {float(epochs)} / bytes, 0D) as rate")

    def steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield f.assign(steps=[poisson_steps(r) for r in f["rate"]])

    return rates.mapInPandas(steps, "source string, rate double, steps array<double>")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Documents repeated so that each source gets its target share of the text, in random order.

    ``weights`` gives each source's share (they need not add up to 1; a source
    that is not listed gets none).  Without it a source's share follows its
    bytes to the power ``temperature``.  ``epochs`` is the size of the mixture
    relative to the input.  A source's mean repetition rate is its target
    bytes over its bytes; each document draws its own count from a Poisson
    distribution with that mean, by inverting it at a hash of seed, id and
    text, so a rerun or a retried task draws the same.  Copies are dealt out by a hash
    and sorted by it, which gives a global random order in one shuffle.

    Documents without a source form one source of their own.  Null texts count
    as one byte and are mixed like others.  Repeated rows draw the same count.
    An empty table gives no rows.  All columns are kept; added are
    ``mix_rate`` (the mean), ``mix_copies`` (the count drawn) and ``mix_copy``
    (from 0); input columns of these names are replaced.
    """
    docs = docs.drop("mix_rate", "mix_copies", "mix_copy")
    rates = source_rates(docs, weights, temperature, epochs).selectExpr("source as mix_source", "rate as mix_rate", "steps as mix_steps")
    rates = saved(rates, "source-rates")
    entries = rates.agg(F.sum(F.size("mix_steps") + 10)).first()[0] or 0
    if entries <= BROADCAST_STEPS:
        rates = F.broadcast(rates)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    return (
        docs.join(rates, F.col("source").eqNullSafe(F.col("mix_source")), "left")
        .withColumn("mix_draw", draw)
        .withColumn("mix_copies", F.expr("size(filter(mix_steps, p -> p < mix_draw))"))
        .where("mix_copies > 0")
        .withColumn("mix_order", F.xxhash64(F.lit(seed + 1), "doc_id", "mix_draw"))
        .withColumn("mix_copy", F.explode(F.expr("sequence(0, mix_copies - 1)")))
        .withColumn("mix_order", F.xxhash64("mix_order", "mix_copy"))
        .repartition("mix_order")
        .sortWithinPartitions("mix_order")
        .drop("mix_source", "mix_steps", "mix_draw", "mix_order")
    )


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed so that large sources weigh less: shares follow the square root of their bytes."""
    return mix_sources(read_table(spark, root, "documents"))
