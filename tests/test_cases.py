"""Hand-computed cases for the rules of each analysis."""

import random

import pytest

from entity_builder import Map, frame
from mapaudit.functions.text import shortest_decimal, six_decimals
from mapaudit.operators import census, geometry, integrity, topology
from mapaudit.plans import exports

@pytest.mark.parametrize("seed", range(3))
def test_box_spans_all_points_of_a_block(spark, seed):
    rng = random.Random(seed)
    points = [(round(rng.uniform(-90, 90), 7), round(rng.uniform(-180, 180), 7)) for _ in range(20)]
    m = Map()
    for i, (lat, lon) in enumerate(points):
        m.node(i, lat=lat, lon=lon)
    box = geometry.block_bboxes(frame(spark, m)).collect()[0]
    lats, lons = zip(*points)
    assert (box.min_lat, box.max_lat, box.min_lon, box.max_lon) == (
        min(lats), max(lats), min(lons), max(lons))


def test_boxes_skip_node_free_blocks_and_allow_single_points(spark):
    m = Map().way(1, [1, 2]).block(2).node(5, lat=57.5, lon=-14.0).block(3).node(
        6, lat=10, lon=-179).node(7, lat=11, lon=179)
    boxes = {r.block_id: r for r in geometry.block_bboxes(frame(spark, m)).collect()}
    assert set(boxes) == {2, 3}
    assert (boxes[2].min_lat, boxes[2].max_lat) == (57.5, 57.5)
    assert (boxes[3].min_lon, boxes[3].max_lon) == (-179.0, 179.0)


def test_ids_collide_across_kinds(spark):
    m = Map().node(7).way(7, [7]).node(8).node(8).node(8)
    entities = frame(spark, m)
    assert integrity.duplicate_id_count(entities).collect()[0].duplicate_ids == 2
    assert integrity.duplicate_ids_per_type(entities).count() == 1
    gate = integrity.unique_id_check(entities).collect()[0]
    assert (gate.duplicate_ids, gate.passed) == (2, False)
    with pytest.raises(Exception, match="Found 2 non unique Ids"):
        integrity.unique_id_check(entities, strict=True).collect()
    ok = frame(spark, Map().node(1).node(2))
    assert integrity.unique_id_check(ok, strict=True).collect()[0].passed


def _junctions(spark, m):
    entities = frame(spark, m)
    lines = {r.node_id: r.line for r in exports.junction_lines(entities).collect()}
    hubs = {r.node_id: r.n_refs for r in topology.intersection_nodes(entities).collect()}
    return lines, hubs


def test_two_crossing_ways_are_not_an_intersection(spark):
    lines, hubs = _junctions(spark, Map().way(1, [1, 2, 3]).way(2, [4, 2, 5]).relation(
        3, [(2, "node")]))
    assert lines == {} and hubs == {}


def test_three_ways_ending_at_a_node_are_not_midway(spark):
    lines, hubs = _junctions(spark, Map().way(1, [1, 2]).way(2, [2, 3]).way(3, [2, 4]))
    assert lines == {} and hubs == {2: 3}


def test_one_midway_reference_is_enough(spark):
    lines, _ = _junctions(spark, Map().way(1, [1, 2, 3]).way(2, [2, 4]).way(3, [5, 2]))
    assert lines == {2: "2,1,2,3"}


def test_closed_way_counts_its_first_node_twice(spark):
    lines, hubs = _junctions(spark, Map().way(1, [9, 2, 3, 9]).way(2, [4, 9, 5]))
    assert lines == {9: "9,1,1,2"} and hubs == {9: 3}


def test_endpoint_status_by_position(spark):
    entities = frame(spark, Map().way(1, [1, 2, 1]).way(2, [5]).way(3, [2, 6]))
    status = {r.node_id: (r.n_refs, r.all_ends)
              for r in topology.junction_endpoint_status(entities).collect()}
    assert status == {1: (2, True), 2: (2, False), 5: (1, True), 6: (1, True)}


def test_distinct_counts_and_missing_nodes(spark):
    entities = frame(spark, Map().node(1).node(1).node(2).way(1, [1, 9, 9]))
    counts = integrity.reference_integrity(entities).collect()[0]
    assert (counts.nodes, counts.nodes_used_in_ways, counts.nodes_not_found) == (2, 2, 1)
    assert census.entity_counts(entities).collect()[0].nodes == 3
    assert [r.node_id for r in integrity.missing_nodes(entities).collect()] == [9]


def test_first_forward_reference_is_the_earliest_way(spark):
    m = Map().node(1).way(1, [1, 3, 2]).node(2).node(3)
    entities = frame(spark, m)
    first = integrity.first_forward_reference(entities).collect()
    assert [(r.way_id, r.node_id) for r in first] == [(1, 3)]
    refs = {(r.node_id, r.reason) for r in integrity.forward_references(entities).collect()}
    assert refs == {(3, "late"), (2, "late")}
    assert integrity.missing_nodes(entities).count() == 0
    report = integrity.ordering_report(entities).collect()[0].message
    assert report == "Node 3 not found at the moment, but used in the way 1"


def test_ordering_is_per_file_and_by_block(spark):
    a = Map("a.osm.pbf").block(2).way(10, [1]).block(1).node(1)
    b = Map("b.osm.pbf").way(11, [1])
    entities = frame(spark, a, b)
    first = {r.source: (r.way_id, r.node_id)
             for r in integrity.first_forward_reference(entities).collect()}
    assert first == {"b.osm.pbf": (11, 1)}
    reasons = {r.source: r.reason for r in integrity.forward_references(entities).collect()}
    assert reasons == {"b.osm.pbf": "missing"}


def test_empty_table(spark):
    entities = frame(spark, Map())
    assert integrity.first_forward_reference(entities).count() == 0
    row = census.census_percentages(census.dataset_census(entities)).collect()[0]
    assert list(row) == [None, None, None, None]
    report = exports.census_report(census.dataset_census(entities)).collect()[0].report
    assert report.splitlines()[2] == "Nodes: 0 => NaN% of entities"
    assert integrity.duplicate_id_count(entities).collect()[0].duplicate_ids == 0
    layer = exports.bbox_layer(geometry.block_bboxes(entities), ["source", "block_id"]).collect()[0]
    assert (layer.n_boxes, layer.layer) == (0, "var bboxes = []")


def test_later_copy_wins_and_polylines_keep_their_length(spark):
    m = (Map().node(1, lat=1, lon=1).node(2, lat=2, lon=2).node(1, lat=5, lon=5)
         .way(10, [1, 2, 99, 1]).way(11, []))
    geoms = {r.way_id: r for r in geometry.way_geometries(frame(spark, m, m)).collect()}
    assert len(geometry.way_geometries(frame(spark, m, m)).collect()) == 4
    g = geoms[10]
    assert [None if p is None else (p.lat, p.lon) for p in g.points] == [
        (5.0, 5.0), (2.0, 2.0), None, (5.0, 5.0)]
    assert g.n_missing == 1
    assert geoms[11].points == [] and geoms[11].n_missing == 0


def test_junction_layers_statuses(spark):
    m = (Map().node(1, lat=1.5, lon=2.25).node(2, lat=3, lon=4).node(3, lat=0.0001, lon=-7)
         .way(10, [1, 2]).way(11, [2, 3]).way(12, [2, 77])._add("way", 13))
    requests = spark.createDataFrame(
        [(1, 2, [11, 10, 11], "P", "W"), (2, 1, [404], "P", "W"), (3, 3, [10], "P", "W"),
         (4, 2, [12], "P", "W"), (5, 2, [13], "P", "W"), (6, 1, [13, 10], "P", "W")],
        "request_id bigint, node_id bigint, way_ids array<bigint>, point_var string, "
        "ways_var string")
    out = {r.request_id: (r.status, r.layer)
           for r in exports.junction_layers(frame(spark, m), requests).collect()}
    assert out[2] == ("no_ways", None)
    assert out[3] == ("junction_off_ways", None)
    assert out[4] == ("missing_node", None)
    assert out[1] == ("ok", "var P = [3.0,4.0]\nvar W = [\n   [[1.5,2.25],[3.0,4.0]],\n"
                            "   [[3.0,4.0],[0.0001,-7.0]]\n]")
    assert out[5] == ("junction_off_ways", None)  # a way without node list has no nodes
    assert out[6] == ("ok", "var P = [1.5,2.25]\nvar W = [\n   [[1.5,2.25],[3.0,4.0]],\n   []\n]")


def test_number_formats(spark):
    df = spark.createDataFrame([(57.5961525,), (-14.0027055,), (0.0,), (1e-05,), (12.5,),
                                (100.0 / 3,), (1e22,)], "x double")
    rows = df.select(six_decimals(df.x).alias("six"), shortest_decimal(df.x).alias("short")).collect()
    assert [r.six for r in rows][:3] == ["57.596153", "-14.002706", "0.000000"]
    assert [r.short for r in rows] == ["57.5961525", "-14.0027055", "0.0", "0.00001", "12.5",
                                       "33.333333333333336", "10000000000000000000000.0"]


def test_missing_nodes_can_fail_the_polylines(spark):
    entities = frame(spark, Map().node(1, lat=1, lon=1).way(10, [1, 42]).way(11, [1]))
    with pytest.raises(Exception, match="way 10 uses 1 node"):
        geometry.way_geometries(entities, on_missing="error").collect()
    ok = frame(spark, Map().node(1, lat=1, lon=1).way(11, [1, 1]))
    assert geometry.way_geometries(ok, on_missing="error").count() == 1
    requests = spark.createDataFrame([(1, 1, [10])], "request_id bigint, node_id bigint, "
                                                     "way_ids array<bigint>")
    with pytest.raises(Exception, match="stored nowhere"):
        geometry.junction_extract(entities, requests, on_missing="error").collect()


def test_conflicting_copies_with_missing_coordinates(spark):
    rows = [("f", 1, 0, "node", 1, 1.0, 1.0), ("f", 1, 1, "node", 1, None, 1.0),
            ("f", 1, 2, "node", 2, 2.0, 2.0), ("f", 1, 3, "node", 2, 2.0, 2.0),
            ("f", 1, 4, "node", 3, 3.0, 3.0), ("f", 1, 5, "node", 3, 3.0, 4.0),
            ("f", 1, 6, "node", 3, 3.0, 4.0), ("f", 1, 7, "way", 3, None, None)]
    entities = spark.createDataFrame(rows, "source string, block_id bigint, pos bigint, "
                                           "entity_type string, id bigint, lat double, lon double")
    got = {r.node_id: (r.n_copies, r.n_positions)
           for r in integrity.conflicting_node_copies(entities).collect()}
    assert got == {1: (2, 2), 3: (3, 2)}


def test_junctions_without_a_stored_node_keep_their_lines(spark):
    drawn = geometry.junction_geometries(frame(
        spark, Map().node(1, 1, 1).node(2, 2, 2).way(10, [1, 2, 9, 1]).way(11, [2, 9, None]).way(12, [9, 2])))
    assert [tuple(r)[:4] + (len(r.points),) for r in drawn.orderBy("node_id", "way_id").collect()] == [
        (2, 10, 2.0, 2.0, 4), (2, 11, 2.0, 2.0, 3), (2, 12, 2.0, 2.0, 2),
        (9, 10, None, None, 4), (9, 11, None, None, 3), (9, 12, None, None, 2)]
