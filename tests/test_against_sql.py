"""Every analysis of the entity table agrees with its reference SQL run in DuckDB.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and
repeated keys).
"""

import pytest

from helpers import folder, rows_of, sql_rows
from mapaudit.operators import census, geometry, integrity, model, topology
from mapaudit.plans import exports
from mapaudit.sources.tables import read_entities, read_requests

CASES = {
    "entities_of_type": (lambda e, r: model.entities_of_type(e), model.ENTITIES_OF_TYPE_SQL),
    "node_points": (lambda e, r: model.node_points(e), model.NODE_POINTS_SQL),
    "way_node_refs": (lambda e, r: model.way_node_refs(e), model.WAY_NODE_REFS_SQL),
    "way_endpoint_flags": (lambda e, r: model.way_endpoint_flags(e), model.WAY_ENDPOINT_FLAGS_SQL),
    "relation_members": (lambda e, r: model.relation_members(e), model.RELATION_MEMBERS_SQL),
    "degenerate_ways": (lambda e, r: model.degenerate_ways(e), model.DEGENERATE_WAYS_SQL),
    "intersection_nodes": (lambda e, r: topology.intersection_nodes(e),
                           topology.INTERSECTION_NODES_SQL),
    "shared_way_nodes": (lambda e, r: topology.shared_way_nodes(e), topology.SHARED_WAY_NODES_SQL),
    "junction_endpoint_status": (lambda e, r: topology.junction_endpoint_status(e),
                                 topology.JUNCTION_ENDPOINT_STATUS_SQL),
    "node_way_lists": (lambda e, r: topology.node_way_lists(e), topology.NODE_WAY_LISTS_SQL),
    "midway_junctions": (lambda e, r: topology.midway_junctions(e), topology.MIDWAY_JUNCTIONS_SQL),
    "junction_lines": (lambda e, r: exports.junction_lines(e), topology.JUNCTION_LINES_SQL),
    "duplicate_ids": (lambda e, r: integrity.duplicate_ids(e), integrity.DUPLICATE_IDS_SQL),
    "duplicate_ids_per_type": (lambda e, r: integrity.duplicate_ids_per_type(e),
                               integrity.DUPLICATE_IDS_PER_TYPE_SQL),
    "duplicate_id_count": (lambda e, r: integrity.duplicate_id_count(e),
                           integrity.DUPLICATE_ID_COUNT_SQL),
    "unique_id_check": (lambda e, r: integrity.unique_id_check(e), integrity.UNIQUE_ID_CHECK_SQL),
    "missing_nodes": (lambda e, r: integrity.missing_nodes(e), integrity.MISSING_NODES_SQL),
    "missing_id_lines": (lambda e, r: exports.missing_id_lines(e), integrity.MISSING_ID_LINES_SQL),
    "reference_integrity": (lambda e, r: integrity.reference_integrity(e),
                            integrity.REFERENCE_INTEGRITY_SQL),
    "distinct_node_counts": (lambda e, r: integrity.distinct_node_counts(e),
                             integrity.DISTINCT_NODE_COUNTS_SQL),
    "conflicting_node_copies": (lambda e, r: integrity.conflicting_node_copies(e),
                                integrity.CONFLICTING_NODE_COPIES_SQL),
    "missing_relation_members": (lambda e, r: integrity.missing_relation_members(e),
                                 integrity.MISSING_RELATION_MEMBERS_SQL),
    "forward_references": (lambda e, r: integrity.forward_references(e),
                           integrity.FORWARD_REFERENCES_SQL),
    "first_forward_reference": (lambda e, r: integrity.first_forward_reference(e),
                                integrity.FIRST_FORWARD_REFERENCE_SQL),
    "ordering_report": (lambda e, r: integrity.ordering_report(e), integrity.ORDERING_REPORT_SQL),
    "ordering_violation_counts": (lambda e, r: integrity.ordering_violation_counts(e),
                                  integrity.ORDERING_VIOLATION_COUNTS_SQL),
    "entity_counts": (lambda e, r: census.entity_counts(e), census.ENTITY_COUNTS_SQL),
    "dataset_census": (lambda e, r: census.dataset_census(e), census.DATASET_CENSUS_SQL),
    "census_by_source": (lambda e, r: census.census_by_source(e), census.CENSUS_BY_SOURCE_SQL),
    "census_percentages": (lambda e, r: census.census_percentages(census.dataset_census(e)),
                           census.CENSUS_PERCENTAGES_SQL),
    "block_bboxes": (lambda e, r: geometry.block_bboxes(e), geometry.BLOCK_BBOXES_SQL),
    "source_extents": (lambda e, r: geometry.source_extents(e), geometry.SOURCE_EXTENTS_SQL),
    "resolved_node_points": (lambda e, r: geometry.resolved_node_points(e),
                             geometry.RESOLVED_NODE_POINTS_SQL),
    "way_geometries": (lambda e, r: geometry.way_geometries(e), geometry.WAY_GEOMETRIES_SQL),
    "ways_by_id": (lambda e, r: geometry.ways_by_id(e, r), geometry.WAYS_BY_ID_SQL),
    "nodes_of_ways": (lambda e, r: geometry.nodes_of_ways(e, r), geometry.NODES_OF_WAYS_SQL),
    "junction_point": (lambda e, r: geometry.junction_point(e, r), geometry.JUNCTION_POINT_SQL),
    "junction_extract": (lambda e, r: geometry.junction_extract(e, r),
                         geometry.JUNCTION_EXTRACT_SQL),
    "junction_geometries": (lambda e, r: geometry.junction_geometries(e),
                            geometry.JUNCTION_GEOMETRIES_SQL),
    "bbox_layer": (lambda e, r: exports.bbox_layer(geometry.block_bboxes(e), ["source", "block_id"]),
                   exports.BBOX_LAYER_SQL),
    "census_report": (lambda e, r: exports.census_report(census.dataset_census(e)).select("report"),
                      exports.CENSUS_REPORT_SQL),
    "integrity_report": (lambda e, r: exports.integrity_report(
        integrity.reference_integrity(e)).select("report"), exports.INTEGRITY_REPORT_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, tables, name):
    build, sql = CASES[name]
    path = folder(tables)
    df = build(read_entities(spark, path), read_requests(spark, path))
    columns, expected = sql_rows(duck(tables), sql)
    assert df.columns == columns
    assert rows_of(df) == expected
