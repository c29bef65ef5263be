"""Positions of rows in a global order, without sorting them in one task.

Rows are sorted over many tasks by ranges of the order columns. Each task's rows then
only need the number of rows before the task, which is a sum over one row a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_IN_TASK = (1 << 33) - 1  # the part of monotonically_increasing_id that counts a task's rows


def numbered(rows: DataFrame, order: list[str], within: list[str] | None = None) -> DataFrame:
    """`rows` with `position`, from 0 without gaps in ascending `order`, and the `total` of rows.

    With `within`, every group of rows equal in these columns is numbered on its own, nulls
    being a group too; a large group is sorted by many tasks. Rows equal in all order columns
    are numbered in any order. The sorted rows are checkpointed, so positions hold
    when a task is repeated.
    """
    within = within or []
    ordered = (rows.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order)
               .withColumn("_task", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_TASK)))
               .checkpoint())
    group = Window.partitionBy(*within)
    earlier = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("_task", *within).agg(F.count("*").alias("n"), F.min("_row").alias("first"))
             .select(F.col("_task").alias("_of"), *[F.col(c).alias(f"_of_{c}") for c in within],
                     (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("_before"),
                     F.sum("n").over(group).alias("total")))
    if not within:
        parts = F.broadcast(parts)  # one row a task
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in within],
                  F.col("_task") == F.col("_of"))
    return (ordered.join(parts, same)
            .select(*rows.columns, (F.col("_before") + F.col("_row")).alias("position"), "total"))
