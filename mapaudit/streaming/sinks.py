"""Idempotent sinks for micro-batches.

A micro-batch that is replayed after a failure carries the same batch id and
the same rows, so every sink here writes a batch to a place named after its
id and replaces what a previous attempt left there. Combined with the
query's checkpoint this gives exactly-once output without a transactional
table format.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def overwrite_batch(root: str):
    """foreachBatch function writing each batch to `<root>/batch_id=<id>`."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(root, batch_id))
    return write


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows written by `overwrite_batch`, without the batch id."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    columns = [field.name for field in spark.createDataFrame([], schema).schema]
    return spark.read.parquet(root).select(*columns)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def publish_folder(spark: SparkSession, staged: str, target: str) -> bool:
    """Move a fully written folder into place with one rename.

    Returns False, removing the staged copy this run wrote, when the target
    already exists (the batch was published by an earlier attempt).
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst):
        fs.delete(src, True)
        return False
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staged} as {target}")
    return True


def staging_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/_staging/batch_id={batch_id}-{uuid.uuid4().hex[:8]}"


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for an `availableNow` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
