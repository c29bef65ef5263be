"""Salted joins for keys that hold a large share of the rows.

A hub node referenced by a third of all ways puts a third of the reference
rows under one join key. When the other side of the join is an aggregate
already partitioned on that key, adaptive execution cannot split the hot
partition, so the join salts hot keys itself:

1. a small deterministic sample of the large side estimates the rows per key;
   keys above `HOT_KEY_ROWS` are hot;
2. each hot key gets `ceil(estimate / HOT_KEY_ROWS)` buckets; its large-side
   rows go to a bucket chosen by a hash of the row, and its small-side row is
   copied into every bucket.

Keys that are not hot, or not seen in the sample, join exactly as without
salting, so no row is dropped or duplicated whatever the sample shows. The
sample uses a fixed seed, so a recomputed task salts the same way. The plan is the
same at every size; the planner broadcasts the list of hot keys if it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SAMPLE_FRACTION = 1e-4
HOT_KEY_ROWS = 2_000_000
MIN_SAMPLED_ROWS = 20
SAMPLE_SEED = 7


def hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys estimated to hold more than `HOT_KEY_ROWS` rows, with their bucket count."""
    fraction = HOT_SAMPLE_FRACTION
    seen = max(MIN_SAMPLED_ROWS, int(HOT_KEY_ROWS * fraction))
    sampled = df.select(*keys).sample(fraction=fraction, seed=SAMPLE_SEED)
    return (sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_seen"))
            .where(F.col("_seen") >= seen)
            .select(*keys, F.ceil(F.col("_seen") / F.lit(fraction * HOT_KEY_ROWS))
                    .cast("int").alias("_buckets")))


def salted_left_join(left: DataFrame, right: DataFrame, keys: list[str],
                     spread_by: list[Column]) -> DataFrame:
    """`left.join(right, keys, "left")`, with hot keys of `left` spread over buckets.

    `right` must hold at most one row per key (it is an aggregate in every
    use here); `spread_by` are columns of `left` that tell its rows apart.
    """
    hot = hot_keys(left, keys)
    bucket = F.pmod(F.xxhash64(*spread_by), F.col("_buckets")).cast("int")
    salted_left = (left.join(hot, keys, "left")
                   .withColumn("_salt", F.when(F.col("_buckets").isNull(), F.lit(0))
                               .otherwise(bucket))
                   .drop("_buckets"))
    copies = F.when(F.col("_buckets").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("_buckets") - 1))
    salted_right = (right.join(hot, keys, "left")
                    .withColumn("_salt", F.explode(copies)).drop("_buckets"))
    return salted_left.join(salted_right, [*keys, "_salt"], "left").drop("_salt")
