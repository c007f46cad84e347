"""An exactly-once sink for keyed streaming results.

Each micro-batch is written to its own folder, ``batch_id=N``, with
overwrite: when a batch is replayed after a failure it rewrites the same
folder, so no row is lost or doubled.  For aggregations in update mode each
batch holds the new absolute values of the keys it changed; the current
table is the row of the latest batch per key.  From time to time old batches
are folded into one table of their latest rows, so a read costs as much after
years as after a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sinks.storage import file_names

FOLDED = "_folded"


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def read_all(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every row written by every batch, with its ``batch_id``."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """N of each folder ``name=N`` in ``path``, in order."""
    return sorted(int(f.split("=")[1]) for f in file_names(spark, path) if f.startswith(f"{name}="))


def _last_fold(spark: SparkSession, path: str) -> int:
    """The last batch that a completely written fold covers, or -1."""
    folds = _numbers(spark, f"{path}/{FOLDED}", "upto")
    return next((n for n in reversed(folds) if "_SUCCESS" in file_names(spark, f"{path}/{FOLDED}/upto={n}")), -1)


def latest_per_key(spark: SparkSession, path: str, schema, keys: list[str]) -> DataFrame:
    """The current table: for each key, its row from the latest batch."""
    return _latest(spark, path.rstrip("/"), schema, keys).drop("batch_id")


def _latest(spark: SparkSession, path: str, schema, keys: list[str], upto: int | None = None) -> DataFrame:
    """Each key's latest row, with its batch, among the batches up to ``upto``."""
    fold = _last_fold(spark, path)
    batches = [n for n in _numbers(spark, path, "batch_id") if n > fold and (upto is None or n <= upto)]
    rows = spark.createDataFrame([], schema)
    if batches:
        rows = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/batch_id={n}" for n in batches])
    if fold >= 0:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{path}/{FOLDED}/upto={fold}"))
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), "batch_id").alias("row"))
    return latest.select("row.*")


def fold_batches(spark: SparkSession, path: str, schema, keys: list[str], every: int = 100) -> None:
    """Write the latest rows of all old batches as one table once ``every`` batches have come since the last.

    The newest batch is left out, because a restart may write it again.  The
    folded batches stay on disk but are no longer read.
    """
    path = path.rstrip("/")
    batches = [n for n in _numbers(spark, path, "batch_id") if n > _last_fold(spark, path)]
    if len(batches) > every:
        upto = batches[-2]
        _latest(spark, path, schema, keys, upto).write.mode("overwrite").parquet(f"{path}/{FOLDED}/upto={upto}")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob.

    The file source watches folders; one Parquet file is watched through a
    glob on its name in its folder.
    """
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path}*"
    return path


def run_until_caught_up(query_builder, checkpoint: str):
    """Start a stream that processes everything available, then stops.

    The checkpoint keeps offsets and state, so the next start resumes from
    where this one stopped.
    """
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
