"""Distributed scans of extract files into the entity table.

Input is a DataFrame of files with `path` and `content`, as returned by
`spark.read.format("binaryFile")` or stored in the `pbf_files` table. Two
layouts are read:

* bare block files (one `Blob` per file, path not ending in `.osm.pbf`):
  each file is decoded by one task; a file that does not decode becomes one
  row of `corrupt_blocks` and never stops the run.
* framed files (`*.osm.pbf`): a first, cheap pass reads only the frame
  headers of each file; the frames are then cut out of the file bytes on the
  JVM side, spread over tasks by a shuffle and decoded in parallel, so one
  large file does not serialise the job. A bad frame fails the job.

Decoding runs in Python inside `mapInArrow` (Arrow batches in and out); every
operator after the scan is a native Spark expression. Input batches are capped
by `spark.sql.execution.arrow.maxBytesPerBatch` (64 MiB by default), so a task
holds a bounded number of file bodies at a time, and each decoded block leaves
as its own output batch. Decoded rows carry
`source`, `block_id` and `pos`, so stored order is data, never the order of
rows in a partition.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapaudit.sources import pbf

# Executors receive the decoder by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(pbf)

FRAMED_SUFFIX = ".osm.pbf"

ENTITY_COLUMNS = ("source", "block_id", "pos", "entity_type", "id", "lat_nano", "lon_nano",
                  "lat", "lon", "node_refs", "member_ids")

DECODED_SCHEMA = (
    "source string, block_id bigint, pos bigint, entity_type string, id bigint, "
    "lat_nano bigint, lon_nano bigint, lat double, lon double, "
    "node_refs array<bigint>, member_ids array<bigint>, error string")

FRAME_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("block_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("offset", T.LongType()), T.StructField("size", T.LongType())]))


def is_framed(path_col="path"):
    return F.col(path_col).endswith(FRAMED_SUFFIX)


def decode_blobs(blobs: DataFrame, strict: bool) -> DataFrame:
    """Decode rows (source, block_id, blob) into entity rows plus `error`."""
    return (blobs.select("source", "block_id", "blob")
            .mapInArrow(partial(pbf.decode_arrow_batches, strict=strict), DECODED_SCHEMA))


def decode_bare_files(files: DataFrame) -> DataFrame:
    """All rows of the bare block files: entities, and one error row per bad file."""
    bare = files.where(~is_framed()).select(
        F.col("path").alias("source"), F.lit(0).cast("bigint").alias("block_id"),
        F.col("content").alias("blob"))
    return decode_blobs(bare, strict=False)


def scan_blobs(files: DataFrame) -> DataFrame:
    """Entities of every decodable bare block file; bad files are skipped."""
    return decode_bare_files(files).where(F.col("error").isNull()).select(*ENTITY_COLUMNS)


def corrupt_blocks(files: DataFrame) -> DataFrame:
    """One row (source, block_id, error) per bare block file that does not decode."""
    return (decode_bare_files(files).where(F.col("error").isNotNull())
            .select("source", "block_id", "error"))


_frame_index = F.pandas_udf(pbf.frame_index_series, FRAME_SCHEMA)


def pbf_frames(files: DataFrame) -> DataFrame:
    """Frames of the framed files as rows (source, block_id, kind, blob)."""
    framed = files.where(is_framed()).select(F.col("path").alias("source"), "content")
    return (framed.select("source", "content", F.explode(_frame_index("content")).alias("f"))
            .select("source", F.col("f.block_id").alias("block_id"), F.col("f.kind").alias("kind"),
                    F.expr("substring(content, cast(f.offset as int) + 1, cast(f.size as int))")
                    .alias("blob")))


def damaged_file_frames(files: DataFrame) -> DataFrame:
    """Frames of files that may be damaged as rows (source, block_id, begin, blob).

    `begin` is the byte offset of the frame in its file. The blob is null where the
    rest of the file is lost.
    """
    frames = F.pandas_udf(pbf.frames_before_loss_series, "array<struct<begin:bigint,offset:bigint,size:bigint>>")
    return (files.select(F.col("path").alias("source"), "content",
                         F.posexplode(frames("content")).alias("block_id", "f"))
            .select("source", F.col("block_id").cast("bigint").alias("block_id"), F.col("f.begin").alias("begin"),
                    F.expr("substring(content, cast(f.offset as int) + 1, cast(f.size as int))").alias("blob")))


def scan_pbf(files: DataFrame) -> DataFrame:
    """Entities of every framed file; fails the job if any frame cannot be decoded.

    block_id is the frame ordinal, counting the header frame as 0. Given a
    listing without `content`, the frames are read from storage by path
    (see `scan_pbf_paths`).
    """
    if "content" not in files.columns:
        return scan_pbf_paths(files)
    # An explicit partition count keeps adaptive execution from merging the
    # small frame rows back into one task: decoding is CPU-bound, not I/O-bound.
    parallelism = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = (pbf_frames(files)
              .where(F.col("kind").isin(pbf.HEADER_TYPE, pbf.DATA_TYPE))
              .repartition(parallelism, "source", "block_id"))
    return decode_blobs(frames, strict=True).select(*ENTITY_COLUMNS)


RANGE_FRAME_SCHEMA = ("source string, range_start bigint, idx bigint, frame_offset bigint, "
                      "kind string, offset bigint, size bigint")
SPLIT_BYTES = 128 * 1024 * 1024


def scan_pbf_paths(paths: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Entities of framed files read straight from storage, by path.

    For files of any size. Each file is cut into byte ranges of `split_bytes`
    that are scanned in parallel: a range task finds the first frame starting
    in its range (by the frame header's pattern, confirmed by the frame after
    it) and walks frame headers only up to its end. Frame ordinals come from
    per-range frame counts summed over the ranges of the file. The ranges must
    join up exactly (each range's first frame starts where the previous
    range's last frame ends, and the last frame ends at the file's end), or
    the job fails. The frames are then spread over tasks, and each task reads
    and decodes only its byte ranges. `paths` needs `path` and, ideally,
    `length`, as a listing such as `read_binary_files(...).select("path",
    "length")` gives without reading contents; missing lengths are looked up.
    Fails the job if any frame cannot be decoded.
    """
    spark = paths.sparkSession
    parallelism = int(spark.conf.get("spark.sql.shuffle.partitions"))
    framed = paths.where(is_framed())
    if "length" not in framed.columns:
        framed = framed.select("path").mapInArrow(pbf.file_size_batches, "path string, length bigint")
    files = (framed.select(F.col("path").alias("source"), "length")
             .dropDuplicates(["source"]))
    ranges = files.select(
        "source", "length",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("length") - 1, F.lit(0)),
                             F.lit(split_bytes).cast("bigint"))).alias("range_start"))
    ranges = ranges.withColumn("range_end", F.col("range_start") + F.lit(split_bytes))
    frames = (ranges.repartition(parallelism)
              .mapInArrow(pbf.range_frame_batches, RANGE_FRAME_SCHEMA))
    per_range = (frames.groupBy("source", "range_start")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("frame_offset").alias("first"),
                      F.max(F.col("offset") + F.col("size")).alias("last_end")))
    in_file = Window.partitionBy("source").orderBy("range_start")
    checked = (per_range.join(files, "source")
               .withColumn("before", F.coalesce(F.sum("n").over(
                   in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("previous_end", F.coalesce(F.lag("last_end").over(in_file), F.lit(0)))
               .withColumn("file_end", F.max("last_end").over(Window.partitionBy("source"))))
    joins_up = ((F.col("first") == F.col("previous_end"))
                & (F.col("file_end") == F.col("length")))
    checked = checked.where(F.when(joins_up, F.lit(True)).otherwise(F.raise_error(
        F.format_string("cannot split framed file %s: frames do not join up at byte %d",
                        F.col("source"), F.col("first"))).cast("boolean")))
    numbered = (frames.join(checked.select("source", "range_start", "before"),
                            ["source", "range_start"])
                .select("source", (F.col("before") + F.col("idx")).alias("block_id"), "kind",
                        "offset", "size")
                .where(F.col("kind").isin(pbf.HEADER_TYPE, pbf.DATA_TYPE))
                .repartition(parallelism, "source", "block_id")
                .sortWithinPartitions("source", "block_id"))
    return (numbered.mapInArrow(pbf.decode_frame_batches, DECODED_SCHEMA)
            .select(*ENTITY_COLUMNS))


def scan_files(files: DataFrame) -> DataFrame:
    """Decoded rows of bare and framed files together, with `error` rows for bad bare files."""
    framed = scan_pbf(files).withColumn("error", F.lit(None).cast("string"))
    return decode_bare_files(files).unionByName(framed)
