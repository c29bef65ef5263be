"""Connected components of a table of links, without gathering any of them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapaudit.operators.skew import salted_left_join
from mapaudit.session import new_run_folder

LINKS_AT_ONCE = 500_000  # joined in memory, which bounds what a task holds


def _numbered(nodes: pa.Array) -> np.ndarray:
    """A number for each node, in the order in which nodes first appear."""
    numbers = np.zeros(len(nodes), np.int64)
    for field in nodes.flatten() if pa.types.is_struct(nodes.type) else [nodes]:
        field = field.dictionary_encode("encode")
        numbers = numbers * len(field.dictionary) + field.indices.to_numpy()
        numbers = pa.array(numbers).dictionary_encode().indices.to_numpy()
    return numbers


def _joined(links: pa.Table) -> pa.Table:
    """Links from each node to the smallest it reaches over these links (u, v), which are sorted by v."""
    nodes = pa.concat_arrays([links[name].combine_chunks() for name in ("v", "u")])
    numbers = _numbered(nodes)  # each u has a smaller v, so the smallest node of a component has the smallest number
    v, u = np.split(numbers, 2)
    first = np.unique(numbers, return_index=True)[1]
    lowest = np.arange(len(first))
    while (apart := lowest[u] != lowest[v]).any():
        a, b = lowest[u[apart]], lowest[v[apart]]
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while (lowest != lowest[lowest]).any():
            lowest = lowest[lowest]
    linked = np.flatnonzero(lowest != np.arange(len(lowest)))
    return pa.table({"u": nodes.take(pa.array(first[linked])), "v": nodes.take(pa.array(first[lowest[linked]]))})


def _join_nearby(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= LINKS_AT_ONCE:
            yield from _joined(pa.Table.from_batches(held)).to_batches()
            held, size = [], 0
    if size:
        yield from _joined(pa.Table.from_batches(held)).to_batches()


def _is_settled(links: DataFrame) -> bool:
    """Whether each node either links to one smaller node, or has links from larger ones only."""
    ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("low")),
                                          F.struct(F.col("v").alias("node"), F.col("v").alias("low")))).alias("end"))
    return ends.groupBy("end.node").agg(F.min("end.low").alias("a"), F.max("end.low").alias("b")).where("a != b").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).

    `links` has two columns of node ids; direction and repeats do not matter, and a link
    from a node to itself says nothing. Links between nodes of similar ids are joined first,
    inside tasks, which settles most components. Rounds of joins connect the rest: each
    points every node's neighbours to the smallest of them, first the larger neighbours,
    then the others. That keeps the components, and the number of rounds grows with the
    logarithm of their size. A node with very many links is spread over tasks. Every round is written to the checkpoint
    folder, so a lost executor costs no more than one round, and read back as a table: its
    size is then known, while estimates carried along would multiply with every join.
    """
    spark, work = links.sparkSession, new_run_folder(links.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    a, b = (F.col(name) for name in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u > v").distinct(), "links")
    links = stored(links.repartitionByRange("v", "u").sortWithinPartitions("v")
                   .mapInArrow(_join_nearby, links.schema).distinct(), "joined")
    for turn in count():
        if _is_settled(links):
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = stored(salted_left_join(both, lowest, ["u"], [F.col("v")]).where("v > u")
                        .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), f"larger-{turn}")
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = (salted_left_join(larger, lowest, ["u"], [F.col("v")]).where("v != low")
                   .select(F.col("v").alias("u"), F.col("low").alias("v")))
        links = stored(smaller.union(lowest.select("u", F.col("low").alias("v"))).distinct(), f"links-{turn}")
