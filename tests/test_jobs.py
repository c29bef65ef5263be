"""End-to-end jobs: written outputs, save modes, the versioned entity table."""

import glob
import os

import pytest

from helpers import folder, rows_of
from mapaudit.operators import census, integrity
from mapaudit.plans import exports, jobs
from mapaudit.sources import scan
from mapaudit.sources.tables import read_entities, read_pbf_files


def read_text(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p).read() for p in parts)


def test_junction_lines_refuse_an_existing_folder(spark, tmp_path):
    entities = read_entities(spark, folder("sf0.001"))
    lines = exports.junction_lines(entities)
    target = str(tmp_path / "lines")
    exports.write_new_lines(lines, "line", target)
    written = sorted(read_text(target).splitlines())
    assert written == sorted(r.line for r in lines.collect())
    with pytest.raises(Exception):
        exports.write_new_lines(lines, "line", target)


def test_layer_file_is_replaced(spark, tmp_path):
    target = str(tmp_path / "layer")
    files = read_pbf_files(spark, folder("sf0.001"))
    first = jobs.block_area_export(files, target).collect()[0]
    jobs.block_area_export(files, target)
    text = read_text(target)
    assert text == first.layer
    assert text.startswith("var bboxes = [[") and " " not in text[len("var bboxes = "):]


def test_missing_ids_are_written_once_each(spark, tmp_path):
    files = read_pbf_files(spark, folder("sf0.01"))
    target = str(tmp_path / "missing")
    report = jobs.reference_integrity_report(files, target, log_report=False).collect()[0]
    ids = read_text(target).split()
    assert len(ids) == len(set(ids)) == report.nodes_not_found
    entities = scan.scan_blobs(files)
    expected = integrity.reference_integrity(entities).collect()[0]
    assert (report.nodes, report.nodes_used_in_ways, report.nodes_not_found) == tuple(expected)
    assert report.errors == scan.corrupt_blocks(files).count()
    assert report.report.splitlines()[1] == f"Error: {report.errors}"


def test_census_report_of_files_counts_errors(spark):
    files = read_pbf_files(spark, folder("sf0.01"))
    row = jobs.dataset_census_report(files, log_report=False).collect()[0]
    counts = census.dataset_census(scan.scan_blobs(files)).collect()[0]
    assert (row.nodes, row.ways, row.relations, row.entities, row.intersections) == tuple(counts)
    assert row.errors == scan.corrupt_blocks(files).count() > 0


def test_entity_table_versions(spark, tmp_path):
    files = read_pbf_files(spark, folder("sf0.001"))
    root = str(tmp_path / "table")
    first = jobs.decode_extracts_to_table(spark, files, root)
    expected = rows_of(scan.scan_files(files).where("error is null").drop("error"))
    assert rows_of(first) == expected
    first_version = jobs.latest_entity_table(spark, root)
    again = jobs.decode_extracts_to_table(spark, files, root)
    assert rows_of(again) == expected
    assert jobs.latest_entity_table(spark, root) != first_version
    quarantine = jobs.read_quarantine(spark, root)
    assert rows_of(quarantine) == rows_of(scan.corrupt_blocks(files))
    kinds = {os.path.basename(p)
             for p in glob.glob(f"{jobs.latest_entity_table(spark, root)}/section=entities/*")}
    assert {"entity_type=node", "entity_type=way", "entity_type=relation"} <= kinds


def test_unfinished_version_is_not_read(spark, tmp_path):
    files = read_pbf_files(spark, folder("sf0.001"))
    root = str(tmp_path / "table")
    jobs.decode_extracts_to_table(spark, files, root)
    committed = jobs.latest_entity_table(spark, root)
    # A later version whose files were never committed, as after a stopped run.
    os.makedirs(os.path.join(root, "v=99991231000000-deadbeef", "section=entities"))
    assert jobs.latest_entity_table(spark, root) == committed


def test_unique_id_audit_strict(spark):
    files = read_pbf_files(spark, folder("sf0.01"))
    row = jobs.unique_id_audit(files).collect()[0]
    assert row.duplicate_ids > 0 and not row.passed
    with pytest.raises(Exception, match=f"Found {row.duplicate_ids} non unique Ids"):
        jobs.unique_id_audit(files, strict=True).collect()


def test_approx_counts_within_two_percent_and_stable(spark):
    for name in ("sf0.01", "sf0.1"):
        entities = read_entities(spark, folder(name))
        exact = integrity.distinct_node_counts(entities).collect()[0]
        approx = integrity.approx_distinct_node_counts(entities).collect()[0]
        again = integrity.approx_distinct_node_counts(entities.union(entities)).collect()[0]
        assert approx == again
        assert abs(approx.nodes_defined - exact.nodes_defined) <= 0.02 * exact.nodes_defined
        assert abs(approx.nodes_used - exact.nodes_used) <= 0.02 * exact.nodes_used


def test_approx_counts_do_not_depend_on_partitioning(spark):
    entities = read_entities(spark, folder("sf0.01"))
    one = integrity.approx_distinct_node_counts(entities.coalesce(1)).collect()[0]
    many = integrity.approx_distinct_node_counts(entities.repartition(13)).collect()[0]
    assert one == many


def test_entity_layer_file_equals_the_layer(spark, tmp_path):
    from mapaudit.operators import geometry
    entities = read_entities(spark, folder("sf0.01"))
    boxes = geometry.block_bboxes(entities)
    target = str(tmp_path / "layer")
    exports.write_bbox_layer(boxes, ["source", "block_id"], target)
    layer = exports.bbox_layer(boxes, ["source", "block_id"]).collect()[0].layer
    assert read_text(target) == layer
    empty = str(tmp_path / "empty")
    exports.write_bbox_layer(boxes.where("false"), ["source", "block_id"], empty)
    assert read_text(empty) == "var bboxes = []"


def test_frame_ordering_counts_match_the_verdicts(spark):
    files = read_pbf_files(spark, folder("sf0.1"))
    counts = {r.source: r for r in jobs.frame_ordering_violation_counts(files).collect()}
    verdicts = {r.source: r for r in jobs.ordering_check(files, print_verdict=False).collect()}
    assert set(counts) == set(verdicts)
    for source, verdict in verdicts.items():
        c = counts[source]
        assert (c.late_refs + c.missing_refs > 0) == (verdict.way_id is not None)
        assert c.ways_affected <= c.late_refs + c.missing_refs
    refs = integrity.forward_references(scan.scan_pbf(files))
    assert sum(c.late_refs + c.missing_refs for c in counts.values()) == refs.count()
