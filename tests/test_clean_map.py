"""Areas and roads of the clean map, against versions that compare everything with everything."""

import random

import pytest

import sequential_map
from helpers import as_multiset, folder, rows_of
from mapaudit.operators import roads
from mapaudit.plans import runs
from mapaudit.sources.tables import read_table

NODES = "node_id bigint, lat double, lon double, highway string, amenity string"
WAYS = "way_id bigint, node_refs array<bigint>, highway string, layer int"
RELATIONS = "relation_id bigint, members array<struct<member_id:bigint,member_type:string,role:string>>"


def near(rows):
    return as_multiset([[round(v, 2) if isinstance(v, float) else v for v in row] for row in rows])


def tables(spark, name, *parts):
    read = [read_table(spark, folder(name), f"map_{part}") for part in parts]
    return [[r.asDict(recursive=True) for r in t.collect()] for t in read]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_rings_and_areas_of_whole_tables(spark, name):
    nodes, ways, relations = tables(spark, name, "nodes", "ways", "relations")
    assert rows_of(runs.relation_rings(spark, folder(name))) == as_multiset(sequential_map.relation_rings(ways, relations))
    assert rows_of(runs.areas_around_nodes(spark, folder(name))) == as_multiset(
        sequential_map.areas_around_nodes(nodes, ways, relations))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_roads_of_whole_tables(spark, name):
    nodes, ways = tables(spark, name, "nodes", "ways")
    crossings = runs.crossing_ways_without_node(spark, folder(name))
    assert rows_of(crossings.drop("lat", "lon")) == as_multiset(sequential_map.crossing_ways_without_node(nodes, ways))
    assert near(runs.nodes_within_distance(spark, folder(name)).collect()) == near(
        sequential_map.nodes_within_distance(nodes, ways))


def small_map(spark, seed, size):
    """Places on a coarse grid, so that nodes lie on borders and segments touch, and ways of all lengths."""
    rng = random.Random(seed)
    nodes = [(n, rng.randrange(-6, 7) * size, rng.randrange(-6, 7) * size, rng.choice([None, "bus_stop"]), rng.choice([None, "school"]))
             for n in range(40)]
    ways = [(w, [rng.randrange(42) for _ in range(rng.randrange(1, 5))], rng.choice([None, "road", "road"]), rng.choice([None, 0, 1]))
            for w in range(25)]
    corners = rng.sample(range(40), 12)
    ways += [(100 + i, [corners[i], corners[i - 1]][::rng.choice([1, -1])], None, None) for i in range(12)]
    relations = [(1, [(100 + i, "way", "") for i in range(12)]), (2, [(rng.randrange(25), "way", "") for _ in range(6)]),
                 (3, [(100 + i, "way", "") for i in range(11)] + [(5, "node", "")]), (4, [])]
    return [spark.createDataFrame(rows, schema) for rows, schema in ((nodes, NODES), (ways, WAYS), (relations, RELATIONS))]


def test_a_crossing_lies_where_the_roads_meet(spark):
    nodes = spark.createDataFrame([(1, 0.0, 0.0, None, None), (2, 2.0, 2.0, None, None), (3, 0.0, 1.0, None, None), (4, 1.0, 0.0, None, None)], NODES)
    ways = spark.createDataFrame([(1, [1, 2], "road", None), (2, [3, 4], "path", 0)], WAYS)
    assert [tuple(r) for r in roads.crossing_ways_without_node(nodes, ways).collect()] == [(1, 0, 2, 0, 0.5, 0.5)]
