"""Bringing keys found in a corpus back to the documents that have them.

Documents are dealt into shards by a hash of their id, about `SHARD_BYTES` of text
each. Keys (phrases, windows, line templates) are counted once a shard, so a key
that most documents share costs a row a shard, not a row a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 2_000_000


def in_shards(docs: DataFrame, id_column: str, text_column: str,
              whole_rows: bool = False) -> DataFrame:
    """The documents as (shard, key, id, text), with the other columns as `row` if asked for."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    row = [F.struct(*[name for name in docs.columns if name != text_column]).alias("row")] if whole_rows else []
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"),
                       F.col(text_column).alias("text"), *row)
    # Documents without id are spread by their text.
    place = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text")))
    shard = F.pmod(place, F.lit(size // SHARD_BYTES + 1)).alias("shard")
    return docs.select(shard, F.lit(None).cast("bigint").alias("key"), "id", "text",
                       *(["row"] if whole_rows else []))


def with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Documents and the keys (shard, key, id) sent to their shard, sorted by shard."""
    keys = keys.select("shard", "key", "id", *[F.lit(None).cast(docs.schema[name].dataType).alias(name)
                                               for name in docs.columns[3:]])
    return docs.union(keys).repartition("shard").sortWithinPartitions("shard")


def each_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Keys and documents of one shard at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shard = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.diff(shard)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(shard)]):
            if held and end > start and held[0].column(0)[0].as_py() != shard[start]:
                yield _split(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield _split(held)


def _split(batches: list[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    table = pa.Table.from_batches(batches)
    is_key = pc.is_valid(table["key"])
    return table.filter(is_key), table.filter(pc.invert(is_key))
