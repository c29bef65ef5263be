"""Rows with missing values: null node lists, null coordinates, repeated copies."""

from entity_builder import SCHEMA
from mapaudit.operators import census, geometry, integrity, model, topology


def odd_entities(spark):
    rows = [
        ("f", 1, 0, "node", 1, 1.0, 2.0, None, None, []),
        ("f", 1, 1, "node", 2, None, None, None, None, []),
        ("f", 1, 1, "node", 2, None, None, None, None, []),   # a copy of the row above
        ("f", 2, 0, "way", 10, None, None, None, None, []),   # a way without a node list
        ("f", 2, 1, "way", 11, None, None, [1, 2, 1], None, []),
        ("f", 2, 2, "way", 12, None, None, [], None, []),
        ("f", 3, 0, "relation", 20, None, None, None, None, []),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_null_node_list_counts_as_empty(spark):
    e = odd_entities(spark)
    degenerate = {r.way_id: r.n_refs for r in model.degenerate_ways(e).collect()}
    assert degenerate == {10: 0, 12: 0}
    assert {r.way_id for r in model.way_node_refs(e).collect()} == {11}
    geoms = {r.way_id: (r.points, r.n_missing) for r in geometry.way_geometries(e).collect()}
    assert geoms[10] == ([], 0) and geoms[12] == ([], 0)
    assert [None if p is None else (p.lat, p.lon) for p in geoms[11][0]] == [
        (1.0, 2.0), (None, None), (1.0, 2.0)]


def test_counts_with_odd_rows(spark):
    e = odd_entities(spark)
    row = census.dataset_census(e).collect()[0]
    assert (row.nodes, row.ways, row.relations, row.entities, row.intersections) == (3, 3, 1, 7, 0)
    assert integrity.duplicate_id_count(e).collect()[0].duplicate_ids == 1
    assert integrity.missing_nodes(e).count() == 0
    assert topology.shared_way_nodes(e).collect()[0].node_id == 1


def test_null_coordinates_do_not_stretch_boxes(spark):
    e = odd_entities(spark)
    box = geometry.block_bboxes(e).where("block_id = 1").collect()[0]
    assert (box.min_lat, box.max_lat, box.min_lon, box.max_lon) == (1.0, 1.0, 2.0, 2.0)
