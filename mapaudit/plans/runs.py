"""Ready-to-run jobs: each takes a session and a folder of tables.

These are the entry points a scheduler or a notebook calls. Every function
reads the tables it needs from `folder` (`osm_entities.parquet`,
`pbf_files.parquet`, `extract_requests.parquet`), runs one analysis over the
whole of them and returns a lazy DataFrame. Jobs whose work includes
writing files (layers, text lines, the entity table) write them into a new
folder under the session's shared checkpoint folder and return the rows they
wrote or reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapaudit.operators import (areas, census, edits, geometry, integrity, merging, model, networks, roads,
                                topology)
from mapaudit.plans import exports, jobs
from mapaudit.session import new_run_folder
from mapaudit.sources import scan
from mapaudit.sources.tables import read_entities, read_pbf_files, read_requests, read_table


# --- Scans of raw extract files ---------------------------------------------

def scan_blobs(spark: SparkSession, folder: str) -> DataFrame:
    return scan.scan_blobs(read_pbf_files(spark, folder))


def scan_pbf(spark: SparkSession, folder: str) -> DataFrame:
    return scan.scan_pbf(read_pbf_files(spark, folder))


def corrupt_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return scan.corrupt_blocks(read_pbf_files(spark, folder))


def decode_extracts_to_table(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.decode_extracts_to_table(spark, read_pbf_files(spark, folder),
                                         new_run_folder(spark, "entity-table"))


def recover_map_files(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.recover_map_files(spark, read_table(spark, folder, "map_downloads"),
                                  new_run_folder(spark, "recovered"))


# --- Jobs over raw extract files --------------------------------------------

def block_area_export(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.block_area_export(read_pbf_files(spark, folder),
                                  new_run_folder(spark, "bbox-layer"))


def unique_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.unique_id_audit(read_pbf_files(spark, folder))


def unique_id_audit_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Fails the run when any id repeats."""
    return jobs.unique_id_audit(read_pbf_files(spark, folder), strict=True)


def repeated_block_files(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.repeated_block_files(read_pbf_files(spark, folder))


def midway_junction_export(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.midway_junction_export(read_pbf_files(spark, folder),
                                       new_run_folder(spark, "junction-lines"))


def dataset_census_report(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.dataset_census_report(read_pbf_files(spark, folder))


def reference_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.reference_integrity_report(read_pbf_files(spark, folder),
                                           new_run_folder(spark, "missing-ids"))


def ordering_check(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ordering_check(read_pbf_files(spark, folder))


def frame_ordering_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.frame_ordering_violation_counts(read_pbf_files(spark, folder))


def frame_bboxes(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.frame_bboxes(read_pbf_files(spark, folder))


def framed_census(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.framed_census(read_pbf_files(spark, folder))


# --- Analyses of the entity table -------------------------------------------

def entities_of_type(spark: SparkSession, folder: str) -> DataFrame:
    return model.entities_of_type(read_entities(spark, folder), ("node", "way"))


def node_points(spark: SparkSession, folder: str) -> DataFrame:
    return model.node_points(read_entities(spark, folder))


def way_node_refs(spark: SparkSession, folder: str) -> DataFrame:
    return model.way_node_refs(read_entities(spark, folder))


def way_endpoint_flags(spark: SparkSession, folder: str) -> DataFrame:
    return model.way_endpoint_flags(read_entities(spark, folder))


def relation_members(spark: SparkSession, folder: str) -> DataFrame:
    return model.relation_members(read_entities(spark, folder))


def degenerate_ways(spark: SparkSession, folder: str) -> DataFrame:
    return model.degenerate_ways(read_entities(spark, folder))


def ways_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.ways_by_id(read_entities(spark, folder), read_requests(spark, folder))


def nodes_of_ways(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.nodes_of_ways(read_entities(spark, folder), read_requests(spark, folder))


def way_geometries(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.way_geometries(read_entities(spark, folder))


def junction_point(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.junction_point(read_entities(spark, folder), read_requests(spark, folder))


def junction_extract(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.junction_extract(read_entities(spark, folder), read_requests(spark, folder))


def junction_geometries(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.junction_geometries(read_entities(spark, folder))


def junction_layer_export(spark: SparkSession, folder: str) -> DataFrame:
    layers = exports.junction_layers(read_entities(spark, folder), read_requests(spark, folder))
    layers = layers.checkpoint()
    exports.write_request_layers(layers, new_run_folder(spark, "junction-layers"))
    return layers


def missing_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.missing_nodes(read_entities(spark, folder))


def resolved_node_points(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.resolved_node_points(read_entities(spark, folder))


def block_bboxes(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.block_bboxes(read_entities(spark, folder))


def source_extents(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.source_extents(read_entities(spark, folder))


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.duplicate_ids(read_entities(spark, folder))


def duplicate_id_count(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.duplicate_id_count(read_entities(spark, folder))


def duplicate_ids_per_type(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.duplicate_ids_per_type(read_entities(spark, folder))


def unique_id_check(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.unique_id_check(read_entities(spark, folder))


def node_way_lists(spark: SparkSession, folder: str) -> DataFrame:
    return topology.node_way_lists(read_entities(spark, folder))


def junction_endpoint_status(spark: SparkSession, folder: str) -> DataFrame:
    return topology.junction_endpoint_status(read_entities(spark, folder))


def intersection_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return topology.intersection_nodes(read_entities(spark, folder))


def shared_way_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return topology.shared_way_nodes(read_entities(spark, folder))


def midway_junctions(spark: SparkSession, folder: str) -> DataFrame:
    return topology.midway_junctions(read_entities(spark, folder))


def entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return census.entity_counts(read_entities(spark, folder))


def distinct_node_counts(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.distinct_node_counts(read_entities(spark, folder))


def dataset_census(spark: SparkSession, folder: str) -> DataFrame:
    return census.dataset_census(read_entities(spark, folder))


def census_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return census.census_by_source(read_entities(spark, folder))


def census_percentages(spark: SparkSession, folder: str) -> DataFrame:
    return census.census_percentages(census.dataset_census(read_entities(spark, folder)))


def census_report(spark: SparkSession, folder: str) -> DataFrame:
    return exports.census_report(census.dataset_census(read_entities(spark, folder))).select("report")


def reference_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.reference_integrity(read_entities(spark, folder))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    counts = integrity.reference_integrity(read_entities(spark, folder))
    return exports.integrity_report(counts).select("report")


def forward_references(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.forward_references(read_entities(spark, folder))


def first_forward_reference(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.first_forward_reference(read_entities(spark, folder))


def ordering_report(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.ordering_report(read_entities(spark, folder))


def ordering_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.ordering_violation_counts(read_entities(spark, folder))


def missing_relation_members(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.missing_relation_members(read_entities(spark, folder))


def conflicting_node_copies(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.conflicting_node_copies(read_entities(spark, folder))


def export_bbox_layer(spark: SparkSession, folder: str) -> DataFrame:
    boxes = geometry.block_bboxes(read_entities(spark, folder)).checkpoint()
    exports.write_bbox_layer(boxes, ["source", "block_id"], new_run_folder(spark, "bbox-layer"))
    return exports.bbox_layer(boxes, ["source", "block_id"])


def write_junction_lines(spark: SparkSession, folder: str) -> DataFrame:
    result = exports.junction_lines(read_entities(spark, folder)).checkpoint()
    exports.write_new_lines(result, "line", new_run_folder(spark, "junction-lines"))
    return result


def write_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    result = exports.missing_id_lines(read_entities(spark, folder)).checkpoint()
    exports.write_new_lines(result, "line", new_run_folder(spark, "missing-ids"))
    return result


def approx_distinct_node_counts(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.approx_distinct_node_counts(read_entities(spark, folder))


# --- The street network, merged and cut maps, edits ---------------------------

def connected_way_networks(spark: SparkSession, folder: str) -> DataFrame:
    return networks.connected_way_networks(read_entities(spark, folder))


def way_network_edges(spark: SparkSession, folder: str) -> DataFrame:
    return networks.way_network_edges(read_entities(spark, folder))


def merge_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the merged map as a table whose files follow one another in `seq` order."""
    path = new_run_folder(spark, "merged-map")
    merging.merge_extracts(read_entities(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def area_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The part of the map between 50 and 55 degrees north, and 0 and 10 degrees east."""
    return merging.area_extract(read_entities(spark, folder), south=50, west=0, north=55, east=10)


def relation_extents(spark: SparkSession, folder: str) -> DataFrame:
    return merging.relation_extents(read_entities(spark, folder))


def edit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return edits.edit_sessions(read_entities(spark, folder))


def tag_usage(spark: SparkSession, folder: str) -> DataFrame:
    return edits.tag_usage(read_entities(spark, folder))


def apply_map_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the updated map as a table."""
    path = new_run_folder(spark, "updated-map")
    edits.apply_map_changes(*_clean_map(spark, folder, "nodes", "ways", "changes")).write.parquet(path)
    return spark.read.parquet(path)


# --- Roads and areas of the clean map -----------------------------------------

def _clean_map(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, f"map_{name}") for name in names]


def relation_rings(spark: SparkSession, folder: str) -> DataFrame:
    return areas.relation_rings(*_clean_map(spark, folder, "ways", "relations"))


def areas_around_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return areas.areas_around_nodes(*_clean_map(spark, folder, "nodes", "ways", "relations"))


def crossing_ways_without_node(spark: SparkSession, folder: str) -> DataFrame:
    return roads.crossing_ways_without_node(*_clean_map(spark, folder, "nodes", "ways"))


def nodes_within_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Street nodes within a kilometre's walk of each bus stop."""
    nodes, ways = _clean_map(spark, folder, "nodes", "ways")
    return roads.nodes_within_distance(nodes, ways, nodes.where("highway = 'bus_stop'"), metres=1000)
