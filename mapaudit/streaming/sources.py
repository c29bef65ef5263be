"""Streaming inputs: extract files and entity rows as they arrive.

In production the files come from `spark.readStream.format("binaryFile")`
over a landing folder; entity rows come from any streaming table source.
For tables already stored as Parquet files, `parquet_stream` reads a table's
files as they appear in a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of one table in `folder`, as a stream of rows."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `<folder>/<name>.parquet`, one file or a folder of part files, as a stream."""
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    # A streaming source must be given folders; a pattern may also match a single file.
    return spark.readStream.schema(schema).parquet(f"{folder}/{name}.parque[t]")


def binary_file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in `folder`, one row per file with path and content."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")
