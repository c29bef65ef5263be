"""Ready-to-run streaming jobs over a folder of tables.

Each job streams one table of `folder` (`pbf_files.parquet` or
`osm_entities.parquet`) through its audit into a new folder under the
session's checkpoint folder, processes everything available, and returns the
result the audit holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapaudit.session import new_run_folder
from mapaudit.streaming import audits
from mapaudit.streaming.sinks import run_until_done
from mapaudit.streaming.sources import table_stream

FILES = "pbf_files"
ENTITIES = "osm_entities"


def streaming_census(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream-census")
    run_until_done(audits.start_census(table_stream(spark, folder, FILES), root))
    return audits.read_census(spark, root)


def streaming_block_bboxes(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream-boxes")
    run_until_done(audits.start_block_bboxes(table_stream(spark, folder, FILES), root))
    return audits.read_block_bboxes(spark, root)


def streaming_missing_nodes(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream-missing")
    run_until_done(audits.start_missing_nodes(table_stream(spark, folder, ENTITIES), root))
    return audits.read_missing_nodes(spark, root)


def streaming_duplicate_id_count(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream-duplicates")
    run_until_done(audits.start_duplicate_ids(table_stream(spark, folder, ENTITIES), root))
    return audits.read_duplicate_id_count(spark, root)


def streaming_ordering_check(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream-ordering")
    run_until_done(audits.start_ordering_check(table_stream(spark, folder, ENTITIES), root))
    return audits.read_ordering_check(spark, root)


def incremental_entity_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream-ingest")
    run_until_done(audits.start_entity_ingest(table_stream(spark, folder, FILES), root))
    return audits.read_ingested_entities(spark, root)
