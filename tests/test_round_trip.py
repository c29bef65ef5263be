"""The entity table written as PBF block files reads back to the same rows and answers."""

import os
from itertools import groupby

import pyarrow.parquet as pq

from helpers import folder, rows_of
from pbf_fixtures import blob, data_block
from mapaudit.operators import census, integrity, topology
from mapaudit.sources import scan
from mapaudit.sources.tables import read_binary_files

GRANULARITY = 100  # nanodegrees per stored unit: coordinates carry seven decimals


def encode_blocks(rows):
    """One PrimitiveBlock per (source, block_id), one group per run of one kind."""
    blocks = {}
    key = lambda r: (r["source"], r["block_id"])
    for (source, block_id), entities in groupby(sorted(rows, key=lambda r: (*key(r), r["pos"])), key):
        groups = []
        for kind, run in groupby(entities, key=lambda r: r["entity_type"]):
            run = list(run)
            if kind == "node":
                groups.append({"dense": [(r["id"], round(r["lat"] * 1e7), round(r["lon"] * 1e7))
                                         for r in run]})
            elif kind == "way":
                groups.append({"ways": [(r["id"], r["node_refs"] or []) for r in run]})
            else:
                groups.append({"relations": [(r["id"], [m["member_id"] for m in r["members"] or []])
                                             for r in run]})
        blocks[(source, block_id)] = data_block(groups, granularity=GRANULARITY)
    return blocks


def test_entity_table_round_trips_through_block_files(spark, tmp_path):
    table = pq.read_table(os.path.join(folder("sf0.001"), "osm_entities.parquet")).to_pylist()
    unique = list({(r["source"], r["block_id"], r["pos"]): r for r in table}.values())
    blocks = encode_blocks(unique)
    names = {}
    for i, ((source, block_id), payload) in enumerate(sorted(blocks.items())):
        path = tmp_path / f"block-{i:06d}.blob"
        path.write_bytes(blob(payload, compress=i % 2 == 0))
        names[path.name] = (source, block_id)

    decoded = scan.scan_blobs(read_binary_files(spark, str(tmp_path)))
    mapping = spark.createDataFrame([(n, s, b) for n, (s, b) in names.items()],
                                    "name string, table_source string, table_block bigint")
    restored = (decoded.withColumn("name", decoded.source.substr(-17, 17))
                .join(mapping, "name")
                .selectExpr("table_source AS source", "table_block AS block_id", "pos",
                            "entity_type", "id", "lat", "lon", "node_refs"))

    positions = spark.createDataFrame(
        [(r["source"], r["block_id"], r["pos"], r["entity_type"], r["id"], r["lat"], r["lon"],
          r["node_refs"]) for r in unique],
        restored.schema)
    from pyspark.sql import Window, functions as F
    renumbered = positions.withColumn(
        "pos", (F.row_number().over(Window.partitionBy("source", "block_id").orderBy("pos")) - 1)
        .cast("bigint"))
    assert rows_of(restored) == rows_of(renumbered)

    for analysis in (topology.midway_junctions, integrity.missing_nodes,
                     integrity.first_forward_reference, census.dataset_census,
                     integrity.duplicate_ids):
        assert rows_of(analysis(restored)) == rows_of(analysis(renumbered))
