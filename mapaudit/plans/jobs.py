"""End-to-end jobs over raw extract files.

Each job scans the files (see `mapaudit.sources.scan`), runs the analyses
of `mapaudit.operators` on the decoded rows and writes its outputs. Results
that are written and also returned are checkpointed first, so they are
computed once, survive the loss of executors, and the returned DataFrame
does not re-run the scan. Checkpoints go to the session's shared checkpoint
folder.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapaudit.operators.census import census_by_source, decoded_census
from mapaudit.operators.geometry import block_bboxes
from mapaudit.operators.integrity import (decoded_node_usage, duplicate_id_count, first_forward_reference,
                                          ordering_message, ordering_violation_counts,
                                          unique_id_check)
from mapaudit.operators.topology import junction_line, midway_junctions
from mapaudit.plans.exports import (bbox_layer, census_report, integrity_report, log_reports,
                                    write_bbox_layer, write_new_lines)
from mapaudit.sources.scan import (DECODED_SCHEMA, ENTITY_COLUMNS, damaged_file_frames, decode_bare_files,
                                   decode_blobs, is_framed, scan_blobs, scan_files, scan_pbf)

log = logging.getLogger("mapaudit")


def block_area_export(files: DataFrame, layer_path: str | None = None) -> DataFrame:
    """Box of the nodes of each bare block file, exported as one map layer.

    Returns one row (n_boxes, layer), boxes in ascending path order; when
    `layer_path` is given the layer is written there as one text file,
    replacing any earlier one.
    """
    nodes = scan_blobs(files).where(F.col("entity_type") == "node")
    boxes = nodes.groupBy("source").agg(
        F.min("lat").alias("min_lat"), F.min("lon").alias("min_lon"),
        F.max("lat").alias("max_lat"), F.max("lon").alias("max_lon"))
    if layer_path is not None:
        boxes = boxes.checkpoint()
        write_bbox_layer(boxes, ["source"], layer_path)
    return bbox_layer(boxes, ["source"])


def unique_id_audit(files: DataFrame, strict: bool = False) -> DataFrame:
    """Uniqueness of ids in the decoded block files: (duplicate_ids, passed).

    In strict mode the run fails with `Found N non unique Ids` when any id
    repeats.
    """
    entities = scan_blobs(files).select("id")
    if strict:
        return unique_id_check(entities, strict=True)
    return duplicate_id_count(entities).withColumn("passed", F.col("duplicate_ids") == 0)


def repeated_block_files(files: DataFrame) -> DataFrame:
    """Bare block files whose content was delivered more than once.

    Returns (path, first_path, n_files, n_entities) of every such file: the smallest
    path with the same content, the number of files that have it, and the entities
    decoded from it. Files are compared by a 256-bit hash and their length. Only one
    file of each content is decoded.
    """
    bare = files.where(~is_framed())
    content = [F.sha2("content", 256).alias("hash"), F.length("content").alias("size")]
    named = bare.select("path", *content)
    groups = (named.groupBy("hash", "size")
              .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("n_files"))
              .where("n_files > 1"))
    firsts = bare.join(groups.select(F.col("first_path").alias("path")), "path", "left_semi")
    counts = (scan_blobs(firsts).groupBy(F.col("source").alias("first_path"))
              .agg(F.count(F.lit(1)).alias("n_entities")))
    return (named.join(groups, ["hash", "size"]).join(counts, "first_path", "left")
            .select("path", "first_path", "n_files",
                    F.coalesce("n_entities", F.lit(0).cast("bigint")).alias("n_entities")))


def midway_junction_export(files: DataFrame, lines_path: str | None = None) -> DataFrame:
    """Mid-way junctions of the decoded block files, written as text lines.

    Returns (node_id, way_ids, line); the lines go to a new folder
    `lines_path`, and the run fails if it already exists.
    """
    ways = scan_blobs(files).where(F.col("entity_type") == "way")
    result = midway_junctions(ways).withColumn(
        "line", junction_line(F.col("node_id"), F.col("way_ids")))
    if lines_path is not None:
        result = result.checkpoint()
        write_new_lines(result, "line", lines_path)
    return result


def dataset_census_report(files: DataFrame, log_report: bool = True) -> DataFrame:
    """Errors, entity counts and intersections of the block files, with the report."""
    report = census_report(decoded_census(decode_bare_files(files)))
    report = report.select("errors", "nodes", "ways", "relations", "entities", "intersections",
                           "report")
    if log_report:
        report = report.checkpoint()
        log_reports(report)
    return report


def reference_integrity_report(files: DataFrame, missing_path: str | None = None,
                               log_report: bool = True) -> DataFrame:
    """Node integrity of the block files: counts, report and missing ids.

    The per-node usage is computed once and checkpointed; the missing ids are
    written from it to a new folder and the counts are read from it.
    """
    usage = decoded_node_usage(decode_bare_files(files))
    if missing_path is not None or log_report:
        usage = usage.checkpoint()
    missing = usage.where(F.col("used") & ~F.coalesce(F.col("defined"), F.lit(False))
                          & F.col("node_id").isNotNull())
    if missing_path is not None:
        write_new_lines(missing.select(F.col("node_id").cast("string").alias("line")), "line",
                        missing_path)
    counts = usage.agg(
        F.coalesce(F.sum("errors"), F.lit(0)).alias("errors"),
        F.count_if(F.col("defined") & F.col("node_id").isNotNull()).alias("nodes"),
        F.count_if(F.col("used") & F.col("node_id").isNotNull()).alias("nodes_used_in_ways"),
        F.count_if(F.col("used") & ~F.col("defined") & F.col("node_id").isNotNull())
        .alias("nodes_not_found"))
    report = integrity_report(counts)
    if log_report:
        log_reports(report)
    return report


def _framed_sources(files: DataFrame) -> DataFrame:
    return files.where(is_framed()).select(F.col("path").alias("source"))


def ordering_check(files: DataFrame, print_verdict: bool = True) -> DataFrame:
    """Per framed file, the first way using a node not stored before it.

    Returns (source, way_id, node_id, message); ids are null for a file in
    order. The verdicts are logged when `print_verdict` is set.
    """
    first = first_forward_reference(scan_pbf(files))
    verdict = (_framed_sources(files).join(first, "source", "left")
               .select("source", "way_id", "node_id",
                       ordering_message(F.col("node_id"), F.col("way_id")).alias("message")))
    if print_verdict:
        verdict = verdict.checkpoint()
        for row in verdict.select("source", "message").coalesce(1).toLocalIterator():
            log.info("%s: %s", row["source"], row["message"])
            print(f"{row['source']}: {row['message']}")
    return verdict


def frame_ordering_violation_counts(files: DataFrame) -> DataFrame:
    """Per framed file: references to late and to missing nodes, and ways affected.

    The counts behind each `ordering_check` verdict; a file in order, or
    without data frames, gives zeros.
    """
    counts = ordering_violation_counts(scan_pbf(files))
    cols = ("late_refs", "missing_refs", "ways_affected")
    return (_framed_sources(files).join(counts, "source", "left")
            .select("source", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in cols]))


def frame_bboxes(files: DataFrame) -> DataFrame:
    """Bounding box of the nodes of each frame of the framed files."""
    return block_bboxes(scan_pbf(files))


def framed_census(files: DataFrame) -> DataFrame:
    """Census of each framed file; a file without data frames gives zeros."""
    counts = census_by_source(scan_pbf(files))
    cols = ("nodes", "ways", "relations", "entities", "intersections")
    return (_framed_sources(files).join(counts, "source", "left")
            .select("source", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in cols]))


# ---------------------------------------------------------------------------
# The entity table: decode once, read many times.

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, root: str, committed: bool) -> list[str]:
    """Version folders of an entity table, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = [status.getPath() for status in fs.listStatus(hroot)]
    return sorted(path.getName() for path in found if path.getName().startswith("v=")
                  and (not committed or fs.exists(path.suffix("/_SUCCESS"))))


def latest_entity_table(spark: SparkSession, root: str) -> str:
    """Folder of the newest completely written version of an entity table."""
    versions = _versions(spark, root, committed=True)
    if not versions:
        raise FileNotFoundError(f"no committed entity table under {root}")
    return f"{root.rstrip('/')}/{versions[-1]}"


def _read_section(spark: SparkSession, version: str, section: str) -> DataFrame:
    """One section of a version; empty if nothing was written to it."""
    return (spark.read.schema(f"{DECODED_SCHEMA}, section string").parquet(version)
            .where(F.col("section") == section))


def _write_sections(decoded: DataFrame, target: str) -> None:
    """Write decoded rows as a version: entities by kind, and what did not decode."""
    section = F.when(F.col("error").isNull(), F.lit("entities")).otherwise(F.lit("quarantine"))
    (decoded.withColumn("section", section)
     .write.mode("errorifexists").partitionBy("section", "entity_type").parquet(target))


def read_entity_table(spark: SparkSession, root: str) -> DataFrame:
    """The entities of the newest committed version, partitioned by kind."""
    return _read_section(spark, latest_entity_table(spark, root), "entities").select(*ENTITY_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable bare block files of the newest committed version."""
    return (_read_section(spark, latest_entity_table(spark, root), "quarantine")
            .select("source", "block_id", "error"))


def decode_extracts_to_table(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Decode all extract files once into a Parquet entity table under `root`.

    Each run writes a new version folder `v=<number>`, numbered upwards, in a
    single job that decodes every file once: entities go to `section=entities`,
    partitioned by `entity_type`, and undecodable bare block files to
    `section=quarantine`. Spark writes `_SUCCESS` only when the whole job has
    committed, and readers take the newest version that has it, so a stopped run
    leaves the previous version in place and readers never see a partial table.
    Two runs at once get the same number, and the later one fails. A framed file
    that cannot be decoded fails the run. Old versions are kept for the operator
    to expire. Returns the rows of the version just written.
    """
    versions = _versions(spark, root, committed=False)
    number = int(versions[-1][2:]) + 1 if versions else 1
    target = f"{root.rstrip('/')}/v={number:09d}"
    _write_sections(scan_files(files), target)
    return _read_section(spark, target, "entities").select(*ENTITY_COLUMNS)


def recover_map_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Save what can be read of damaged framed files, and report on each file.

    The entities of all intact frames are written under `root`/entities in the layout
    of `decode_extracts_to_table`, and the damaged frames under `root`/damaged as (path,
    offset, block_id, error). A frame whose blob does not decode costs only that frame.
    Behind an unreadable frame header, or a frame cut off by the file's end, the rest of
    the file is lost and counts as one damaged frame.

    Returns (path, n_frames, n_damaged, n_entities, first_damage, complete) for each file:
    its intact frames, its damaged ones, the entities saved and the byte offset of the first
    damage. Files that are not complete have to be fetched again; empty files are such.
    Paths are unique. No damage fails the run.
    """
    frames = damaged_file_frames(files)
    places = frames.select("source", "block_id", "begin", F.col("blob").isNull().alias("lost")).checkpoint()
    # An explicit partition count keeps adaptive execution from decoding all frames in one task.
    parallelism = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _write_sections(decode_blobs(frames.repartition(parallelism, "source", "block_id"), strict=False),
                    f"{root}/entities")
    error = F.when(F.col("lost"), "the file is lost from here on").otherwise(F.col("error"))
    (_read_section(spark, f"{root}/entities", "quarantine").select("source", "block_id", "error")
     .join(places, ["source", "block_id"])
     .select(F.col("source").alias("path"), F.col("begin").alias("offset"), "block_id", error.alias("error"))
     .write.parquet(f"{root}/damaged"))

    damaged = (spark.read.parquet(f"{root}/damaged").groupBy("path")
               .agg(F.count("*").alias("n_damaged"), F.min("offset").alias("first_damage")))
    found = places.groupBy(F.col("source").alias("path")).agg(F.count("*").alias("n_found"))
    saved = (_read_section(spark, f"{root}/entities", "entities")
             .groupBy(F.col("source").alias("path")).agg(F.count("*").alias("n_entities")))
    report = files.select("path").join(found, "path", "left").join(damaged, "path", "left").join(saved, "path", "left")
    report = report.fillna(0, ["n_found", "n_damaged", "n_entities"])
    return report.select("path", (F.col("n_found") - F.col("n_damaged")).alias("n_frames"), "n_damaged", "n_entities",
                         "first_damage", ((F.col("n_found") > 0) & (F.col("n_damaged") == 0)).alias("complete"))
