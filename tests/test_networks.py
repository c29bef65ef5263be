"""Networks, merged and cut maps, and edits, against versions that read row by row."""

import random
import re
from datetime import datetime, timedelta

import pytest

import sequential_map
from entity_builder import Map, frame
from helpers import as_multiset, folder, rows_of
from mapaudit.operators import edits, merging, networks
from mapaudit.operators import skew
from mapaudit.plans import runs
from mapaudit.sources.tables import read_entities, read_table


def rounded(rows):
    return as_multiset([[round(v, 3) if isinstance(v, float) else v for v in row] for row in rows])


def random_map(seed):
    """Two files with few ids, so that copies, loops, missing nodes and nested relations are common."""
    rng = random.Random(seed)
    files = [Map("b.osm"), Map("a.osm")]
    for file in files:
        for _ in range(25):
            file.node(rng.randrange(40), lat=rng.uniform(-5, 5), lon=rng.uniform(-5, 5))
        file.block(2)
        for _ in range(15):
            refs = [rng.randrange(45) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
            file.way(rng.randrange(30), refs + refs[:rng.choice([0, 0, 1])])
        for _ in range(8):
            file.relation(rng.randrange(8), [(rng.randrange(12), rng.choice(["node", "way", "relation"]))
                                             for _ in range(rng.randrange(4))])
    files[0]._add("way", 31)
    files[0]._add("relation", 9)
    files[0]._add("node", 41)
    return files


def hub_map():
    """Every way passes through one node; relations contain each other."""
    hub = Map().node(0, 1, 1)
    for n in range(1, 60):
        hub.node(n, n % 7, n % 11).way(100 + n, [n, 0, n + 1] if n % 2 else [0, n])
    return [hub.relation(1, [(2, "relation"), (101, "way")]).relation(2, [(1, "relation"), (5, "node")])]


MAPS = {"random 1": lambda: random_map(1), "random 2": lambda: random_map(2), "hub": hub_map, "empty": lambda: []}


@pytest.fixture(params=MAPS)
def entities(request, spark, monkeypatch):
    if request.param == "hub":  # spread the hub node over several buckets
        monkeypatch.setattr(skew, "HOT_SAMPLE_FRACTION", 1.0)
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
        monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 10)
    return frame(spark, *MAPS[request.param]()).repartition(3)


def test_networks_of_small_maps(entities):
    rows = [r.asDict(recursive=True) for r in entities.collect()]
    assert rows_of(networks.connected_way_networks(entities)) == as_multiset(sequential_map.connected_way_networks(rows))
    assert rounded(networks.way_network_edges(entities).collect()) == rounded(sequential_map.way_network_edges(rows))
    assert rows_of(merging.relation_extents(entities)) == as_multiset(sequential_map.relation_extents(rows))


@pytest.mark.parametrize("job", ["connected_way_networks", "way_network_edges", "relation_extents", "edit_sessions", "tag_usage"])
def test_whole_tables(spark, job):
    rows = [r.asDict(recursive=True) for r in read_entities(spark, folder("odd")).collect()]
    found = getattr(runs, job)(spark, folder("odd")).collect()
    assert rounded(found) == rounded(getattr(sequential_map, job)(rows))


def test_merged_map_is_numbered_and_written_in_order(spark):
    rows = [r.asDict(recursive=True) for r in read_entities(spark, folder("odd")).collect()]
    merged = runs.merge_extracts(spark, folder("odd"))
    expected = [tuple([seq, *[row[c] for c in merged.columns[1:]]]) for seq, row in sequential_map.merge_extracts(rows)]
    assert [tuple(r.asDict(recursive=True).values()) for r in merged.orderBy("seq").collect()] == expected
    files = merged.selectExpr("seq", "_metadata.file_name AS file").groupBy("file").agg({"seq": "min"}).orderBy("file").collect()
    assert [r[1] for r in files] == sorted(r[1] for r in files)


def test_area_extract_keeps_ways_whole(spark):
    rows = [r.asDict(recursive=True) for r in read_entities(spark, folder("odd")).collect()]
    found = runs.area_extract(spark, folder("odd"))
    expected = sequential_map.area_extract(rows, 50, 0, 55, 10)
    assert expected and rows_of(found) == as_multiset([tuple(row[c] for c in found.columns) for row in expected])


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_changes_are_applied_once(spark, name):
    tables = [read_table(spark, folder(name), f"map_{part}") for part in ("nodes", "ways", "changes")]
    expected = sequential_map.apply_map_changes(*[[r.asDict() for r in t.collect()] for t in tables])
    assert rows_of(runs.apply_map_changes(spark, folder(name))) == as_multiset(expected)


def test_sessions_are_found_by_as_many_tasks_as_the_edits_need(spark, monkeypatch, capsys):
    monkeypatch.setattr(edits, "EDITS_PER_TASK", 40)
    rng = random.Random(3)
    evening = datetime(2024, 5, 1, 20)
    rows = [(rng.choice([1, 2, 3, 0, None]), evening + timedelta(minutes=20 * rng.randrange(200)), rng.choice(["node", "way"]),
             rng.randrange(5), rng.choice([None, 7, 8])) for _ in range(400)]
    columns = ["uid", "edited_at", "entity_type", "id", "changeset"]
    table = spark.createDataFrame(rows + rows[:50], "uid bigint, edited_at timestamp, entity_type string, id bigint, changeset bigint")
    found = edits.edit_sessions(table)
    assert rows_of(found) == as_multiset(sequential_map.edit_sessions([dict(zip(columns, row)) for row in rows]))
    found.explain()
    n = sum(1 for row in rows + rows[:50] if row[0])
    assert f", {n // 40 + 1}), REPARTITION_BY_NUM" in capsys.readouterr().out


EDIT_COLUMNS = ["uid", "edited_at", "entity_type", "id", "changeset"]
EDITS = "uid bigint, edited_at timestamp, entity_type string, id bigint, changeset bigint"


def test_sessions_near_midnight(spark):
    midnight, hour, tick = datetime(2024, 5, 2), timedelta(hours=1), timedelta(microseconds=1)
    times = {1: [-hour, 0 * hour], 2: [-hour, tick], 3: [-hour - tick, -tick, hour - tick, 2 * hour],
             4: [0.9 * n * hour for n in range(-30, 60)], 5: [-2 * hour, -hour, hour, 2 * hour + tick], 6: [hour, 12 * hour, 12.5 * hour, 23 * hour]}
    rows = [(uid, midnight + time, kind, 7, changeset) for uid, after in times.items() for n, time in enumerate(after)
            for kind, changeset in [("node", n % 3), ("node", None), (None, None), ("way", 5)][:n % 4 + 1]]
    found = edits.edit_sessions(spark.createDataFrame(rows, EDITS))
    assert rows_of(found) == as_multiset(sequential_map.edit_sessions([dict(zip(EDIT_COLUMNS, row)) for row in rows]))


def test_sessions_within_a_day_are_not_moved_again(spark, capsys):
    noon = datetime(2024, 5, 1, 12)
    edits.edit_sessions(spark.createDataFrame([(1, noon, "node", 1, 1), (1, noon, "way", 1, None)], EDITS)).explain()
    counted_at_once = capsys.readouterr().out.split("HashAggregate")[0]
    assert "Scan ExistingRDD" in counted_at_once and "Exchange" not in counted_at_once


def test_edges_of_lists_with_unknown_nodes(spark):
    ways = Map().way(10, [None, 1, 2, 3]).way(11, [4, None, 2, None]).way(12, [6]).way(13, [5, 6, 7]).way(14, [8, 8]).way(15, [9, 20, 9, 21]).way(16, [None, None])
    found = networks.way_network_edges(frame(spark, ways))
    assert rows_of(found) == as_multiset([
        (10, None, None, 1, 2, None), (10, -1, 1, 2, 2, None), (10, 0, 2, 3, 2, None), (11, 0, 4, 2, 3, None), (11, 1, 2, None, 2, None),
        (13, 0, 5, 6, 2, None), (13, 1, 6, 7, 2, None), (15, 0, 9, 9, 3, None), (15, 1, 9, 21, 2, None)])


def test_a_placed_reference_is_moved_as_six_columns(spark, capsys):
    networks.way_network_edges(frame(spark, *random_map(1))).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[(\d+)\]: .*\blat#.*", capsys.readouterr().out)
    assert sorted(moved) == ["5", "6"]  # a node's position with its bucket, and then each reference to it
