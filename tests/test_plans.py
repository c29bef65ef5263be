"""Plan checks: analyses stay in the JVM, prune columns and push filters into the scan."""

import pytest

from helpers import folder
from mapaudit.operators import census, geometry, integrity, model, topology
from mapaudit.sources.tables import read_entities

ANALYSES = {
    "midway_junctions": topology.midway_junctions,
    "intersection_nodes": topology.intersection_nodes,
    "forward_references": integrity.forward_references,
    "reference_integrity": integrity.reference_integrity,
    "duplicate_id_count": integrity.duplicate_id_count,
    "dataset_census": census.dataset_census,
    "way_geometries": geometry.way_geometries,
    "block_bboxes": geometry.block_bboxes,
    "way_node_refs": model.way_node_refs,
}
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_analysis_plan(spark, name):
    plan = executed_plan(ANALYSES[name](read_entities(spark, folder("sf0.01"))))
    assert not any(node in plan for node in PYTHON_NODES)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "tags" not in line and "user_name" not in line and "edited_at" not in line
    if name not in ("duplicate_id_count",):
        assert any("entity_type" in line and "DataFilters" in line for line in scans)


def test_kind_filter_reaches_the_scan(spark):
    df = model.node_points(read_entities(spark, folder("sf0.01")))
    plan = executed_plan(df)
    assert "PushedFilters: [IsNotNull(entity_type), EqualTo(entity_type,node)]" in plan


def test_ordering_verdicts_read_their_input_once(spark):
    entities = read_entities(spark, folder("sf0.01"))
    for analysis in (integrity.first_forward_reference, integrity.ordering_report):
        plan = analysis(entities)._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan parquet") == 1


def test_first_violation_needs_no_join(spark):
    df = integrity.first_forward_reference(read_entities(spark, folder("sf0.01")))
    plan = executed_plan(df)
    assert "Join" not in plan


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_joins_are_salted_at_every_size(spark, size):
    df = integrity.forward_references(read_entities(spark, folder(size)))
    assert "_salt" in df._jdf.queryExecution().optimizedPlan().toString()


def test_polylines_are_not_compared_pairwise(spark):
    df = geometry.way_geometries(read_entities(spark, folder("sf0.001")))
    assert "array_distinct" not in df._jdf.queryExecution().optimizedPlan().toString()
