"""Readers for the tables the jobs work on.

`osm_entities` holds one row per stored entity (see `mapaudit.operators.model`
for the columns the operators read); `pbf_files` holds raw extract files in the
shape `spark.read.format("binaryFile")` returns them; `extract_requests` holds
junction extracts asked for by map users. Readers return lazy DataFrames, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_entities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "osm_entities")


def read_pbf_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pbf_files")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_requests")


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """List and read extract files from storage, one row per file.

    Gives the same columns as the `pbf_files` table: path, modificationTime
    renamed to modification_time, length and content.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.option("recursiveFileLookup", "true").load(path)
    return df.withColumnRenamed("modificationTime", "modification_time")
