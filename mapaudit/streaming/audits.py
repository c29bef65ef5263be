"""Streaming audits: census, boxes, missing nodes, duplicate ids, ordering, ingest.

Each audit is a Structured Streaming query with two parts:

* `start_*` builds the query from a streaming DataFrame and starts it. Keyed
  state (counts per node id, per entity id, per file and node) lives in
  Spark's state store under `<root>/checkpoint`, so a stopped query resumes
  where it left off without losing or double counting input. Aggregations run
  in update mode: every micro-batch emits only the keys it changed, and an
  idempotent sink stores them per batch id under `<root>/changes`.
* `read_*` folds the stored changes into the current result. All per-key
  values only grow (counts, flags) or only shrink (first positions), so the
  latest value of a key is its max or min over the changes, and replays or
  reordering of batches cannot change the answer.

Input order does not matter: results depend on stored positions carried in
the rows, never on arrival order.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mapaudit.operators.census import census_from_key_counts, tagged_key_counts
from mapaudit.operators.integrity import first_positions, first_violations, ordering_events
from mapaudit.operators.model import NODE, WAY
from mapaudit.sources.scan import (ENTITY_COLUMNS, decode_bare_files, is_framed,
                                   scan_files)
from mapaudit.streaming.sinks import (batch_folder, overwrite_batch, path_exists, publish_folder,
                                      read_batches, staging_folder)


def _start(df: DataFrame, root: str, sink, output_mode: str, trigger: dict | None,
           name: str) -> StreamingQuery:
    # Active queries need distinct names; the output folder makes the name unique.
    query_name = f"{name}_{zlib.crc32(root.encode()):08x}"
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", f"{root}/checkpoint").queryName(query_name))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def new_bare_files(files: DataFrame) -> DataFrame:
    """Bare block files of a file stream, each path taken once ever."""
    return files.where(~is_framed()).select("path", "content").dropDuplicates(["path"])


# --- Census of block files ------------------------------------------------------

CENSUS_CHANGES = "tag string, node_id bigint, n bigint"


def start_census(files: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the census of bare block files current as files arrive.

    State is one count per census key: each kind, errors, and each node id
    referenced by a way, summed over all files seen.
    """
    counts = tagged_key_counts(decode_bare_files(new_bare_files(files)))
    return _start(counts, root, overwrite_batch(f"{root}/changes"), "update", trigger,
                  "block_census")


def read_census(spark: SparkSession, root: str) -> DataFrame:
    changes = read_batches(spark, f"{root}/changes", CENSUS_CHANGES)
    latest = changes.groupBy("tag", "node_id").agg(F.max("n").alias("n"))
    return census_from_key_counts(latest).select(
        "errors", "nodes", "ways", "relations", "entities", "intersections")


# --- Box per arriving block file --------------------------------------------------

BOX_SCHEMA = "source string, min_lat double, min_lon double, max_lat double, max_lon double"


def start_block_bboxes(files: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the box of the nodes of each new bare block file to a box table."""
    decoded = decode_bare_files(new_bare_files(files))
    store = overwrite_batch(f"{root}/boxes")

    def boxes(batch: DataFrame, batch_id: int) -> None:
        per_file = (batch.where(F.col("entity_type") == NODE).groupBy("source")
                    .agg(F.min("lat").alias("min_lat"), F.min("lon").alias("min_lon"),
                         F.max("lat").alias("max_lat"), F.max("lon").alias("max_lon")))
        store(per_file, batch_id)

    return _start(decoded, root, boxes, "append", trigger, "block_bboxes")


def read_block_bboxes(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/boxes", BOX_SCHEMA)


# --- Missing nodes ----------------------------------------------------------------

USAGE_CHANGES = "node_id bigint, defined boolean, used boolean"


def _node_flags(entities: DataFrame) -> DataFrame:
    return (entities.where(F.col("entity_type").isin(NODE, WAY))
            .select(F.explode(
                F.when(F.col("entity_type") == NODE,
                       F.array(F.struct(F.col("id").alias("node_id"),
                                        F.lit(True).alias("defined"))))
                .otherwise(F.transform("node_refs", lambda r: F.struct(
                    r.alias("node_id"), F.lit(False).alias("defined")))))
                .alias("t"))
            .select("t.node_id", "t.defined"))


def start_missing_nodes(entities: DataFrame, root: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Track, per node id, whether a way used it and whether a node row defined it."""
    usage = (_node_flags(entities).groupBy("node_id")
             .agg(F.bool_or("defined").alias("defined"),
                  F.bool_or(~F.col("defined")).alias("used")))
    return _start(usage, root, overwrite_batch(f"{root}/changes"), "update", trigger,
                  "missing_nodes")


def read_missing_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Node ids used by ways and, so far, defined by no node row."""
    changes = read_batches(spark, f"{root}/changes", USAGE_CHANGES)
    return (changes.groupBy("node_id")
            .agg(F.bool_or("defined").alias("defined"), F.bool_or("used").alias("used"))
            .where(F.col("used") & ~F.col("defined")).select("node_id"))


# --- Duplicate ids ----------------------------------------------------------------

ID_CHANGES = "id bigint, n bigint"


def start_duplicate_ids(entities: DataFrame, root: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Count rows per entity id, whatever the kind, as rows arrive."""
    counts = entities.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, root, overwrite_batch(f"{root}/changes"), "update", trigger,
                  "duplicate_ids")


def read_duplicate_id_count(spark: SparkSession, root: str) -> DataFrame:
    changes = read_batches(spark, f"{root}/changes", ID_CHANGES)
    return (changes.groupBy("id").agg(F.max("n").alias("n")).where(F.col("n") > 1)
            .agg(F.count(F.lit(1)).alias("duplicate_ids")))


# --- Storage order ----------------------------------------------------------------

ORDER_CHANGES = ("source string, node_id bigint, node_at struct<block_id:bigint,pos:bigint>, "
                 "ref_at struct<block_id:bigint,pos:bigint,idx:int,way_id:bigint>")


def start_ordering_check(entities: DataFrame, root: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Per (file, node id): first stored node copy and earliest way reference.

    A reference violates when no copy of its node is stored before its way in
    the same file. Per key only the earliest reference can be the first
    violation, so both values are running minimums, whatever the arrival
    order.
    """
    state = first_positions(ordering_events(entities))
    return _start(state, root, overwrite_batch(f"{root}/changes"), "update", trigger,
                  "ordering_check")


def read_ordering_check(spark: SparkSession, root: str) -> DataFrame:
    """Per file with a violation: the first offending way and node."""
    changes = read_batches(spark, f"{root}/changes", ORDER_CHANGES)
    return first_violations(changes.groupBy("source", "node_id")
                            .agg(F.min("node_at").alias("node_at"),
                                 F.min("ref_at").alias("ref_at")))


# --- Incremental entity table -----------------------------------------------------

def start_entity_ingest(files: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append decoded entities of newly arrived files to the table under `root`.

    Each micro-batch decodes its files once and writes them in one job to a
    staging folder: entities under `section=entities` (by `entity_type`) and
    undecodable bare block files under `section=quarantine`. The folder is then
    published as `<root>/batches/batch_id=<id>` with one rename, so readers see
    all rows of a batch or none, and a replayed batch finds its folder already
    published and adds nothing. A framed file that cannot be decoded fails the
    batch and stops the query.
    """
    new_files = files.select("path", "content").dropDuplicates(["path"])
    spark = files.sparkSession

    def ingest(batch: DataFrame, batch_id: int) -> None:
        target = batch_folder(f"{root}/batches", batch_id)
        if path_exists(spark, target):
            return
        staged = staging_folder(root, batch_id)
        section = F.when(F.col("error").isNull(), F.lit("entities")).otherwise(F.lit("quarantine"))
        batch.persist()  # both kinds of files are read from it
        try:
            (scan_files(batch).withColumn("section", section)
             .write.partitionBy("section", "entity_type").parquet(staged))
        finally:
            batch.unpersist()
        publish_folder(spark, staged, target)

    return _start(new_files, root, ingest, "append", trigger, "entity_ingest")


def _ingested(spark: SparkSession, root: str) -> DataFrame | None:
    folder = f"{root}/batches"
    if not path_exists(spark, folder):
        return None
    return spark.read.parquet(folder)


def read_ingested_entities(spark: SparkSession, root: str) -> DataFrame:
    """All entities published so far."""
    table = _ingested(spark, root)
    if table is None:
        schema = ("source string, block_id bigint, pos bigint, entity_type string, id bigint, "
                  "lat_nano bigint, lon_nano bigint, lat double, lon double, "
                  "node_refs array<bigint>, member_ids array<bigint>")
        return spark.createDataFrame([], schema)
    return table.where(F.col("section") == "entities").select(*ENTITY_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable bare block files seen so far."""
    table = _ingested(spark, root)
    if table is None:
        return spark.createDataFrame([], "source string, block_id bigint, error string")
    return table.where(F.col("section") == "quarantine").select("source", "block_id", "error")
