"""Hot keys: results stay whole and equal when adaptive execution splits skewed partitions."""

import contextlib
import re

import pytest

from entity_builder import Map, frame
from helpers import rows_of
from mapaudit.operators import census, geometry, integrity, topology

HUB = 999_000


def skewed_map():
    """One big file whose ways all pass through one hub node, plus a small file."""
    big = Map("big.osm.pbf")
    for n in range(1, 401):
        big.node(n, lat=n % 17, lon=n % 23)
    big.node(HUB, lat=1.5, lon=2.5)
    big.block(2)
    for w in range(3000):
        a, b = 1 + w % 400, 1 + (w * 7) % 400
        big.way(10_000 + w, [a, HUB, b] if w % 3 else [HUB, a, b, 5000 + w % 50])
    small = Map("small.osm.pbf").way(1, [HUB, 3]).node(3, lat=0, lon=0)
    return big, small


@contextlib.contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


SPLIT_SKEW = {"spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.enabled": "true",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
              "spark.sql.shuffle.partitions": "16"}
NO_SKEW_HANDLING = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                    "spark.sql.adaptive.skewJoin.enabled": "false"}

ANALYSES = {
    "forward_references": integrity.forward_references,
    "way_geometries": geometry.way_geometries,
    "midway_junctions": topology.midway_junctions,
    "census_by_source": census.census_by_source,
    "missing_nodes": integrity.missing_nodes,
}


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_skew_splitting_keeps_results(spark, name):
    entities = frame(spark, *skewed_map())
    with conf(spark, **NO_SKEW_HANDLING):
        plain = rows_of(ANALYSES[name](entities))
    with conf(spark, **SPLIT_SKEW):
        split = rows_of(ANALYSES[name](entities))
    assert split == plain


def test_hub_counts_are_whole(spark):
    entities = frame(spark, *skewed_map())
    with conf(spark, **SPLIT_SKEW):
        hubs = {r.node_id: r.n_refs for r in topology.intersection_nodes(entities).collect()}
        lists = {r.node_id: r.way_ids for r in topology.node_way_lists(entities).collect()}
    assert hubs[HUB] == 3001
    assert len(lists[HUB]) == 3001 and lists[HUB] == sorted(lists[HUB])


@pytest.mark.parametrize("name", ["forward_references", "way_geometries", "junction_geometries"])
def test_salted_hot_keys_keep_results(spark, monkeypatch, name):
    from mapaudit.operators import skew
    analyses = dict(ANALYSES, junction_geometries=geometry.junction_geometries)
    entities = frame(spark, *skewed_map())
    plain = rows_of(analyses[name](entities))
    monkeypatch.setattr(skew, "HOT_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 200)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 1)
    hot = skew.hot_keys(frame(spark, *skewed_map()).where("entity_type = 'way'")
                        .selectExpr("explode(node_refs) AS node_id"), ["node_id"]).collect()
    assert [(r.node_id, r._buckets) for r in hot] == [(HUB, 16)]
    assert rows_of(analyses[name](entities)) == plain



def test_lines_through_a_hub_are_not_gathered_in_one_task(spark, capsys):
    with conf(spark, **NO_SKEW_HANDLING):
        geometry.junction_geometries(frame(spark, *skewed_map())).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not any("points#" in columns for columns in moved)
