"""Streaming audits give the batch answers, whatever the arrival order and restarts."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import folder, rows_of
from mapaudit.operators import integrity
from mapaudit.plans import jobs
from mapaudit.sources import scan
from mapaudit.sources.tables import read_entities, read_pbf_files
from mapaudit.streaming import audits
from mapaudit.streaming.sinks import run_until_done
from mapaudit.streaming.sources import parquet_stream


def split_table(source_file, target, parts, seed, extra_rows=None):
    """Write the rows of a Parquet table as `parts` files in shuffled order."""
    table = pq.read_table(source_file)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    chunks = [order[i::parts] for i in range(parts)]
    os.makedirs(target, exist_ok=True)
    names = []
    for i, chunk in enumerate(chunks):
        name = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.take(pa.array(chunk, pa.int64())), name)
        names.append(name)
    if extra_rows is not None:
        pq.write_table(table.take(pa.array(extra_rows, pa.int64())),
                       os.path.join(target, f"part-{parts:03d}.parquet"))
    return names


def run_in_two_sessions(spark, landing, later, root, start, batch_files=2):
    """Process what has landed, stop, land the rest, and resume from the checkpoint."""
    held = {}
    for name in later:
        held[name] = open(name, "rb").read()
        os.remove(name)
    run_until_done(start(parquet_stream(spark, landing, max_files_per_trigger=batch_files), root))
    for name, data in held.items():
        with open(name, "wb") as out:
            out.write(data)
    run_until_done(start(parquet_stream(spark, landing, max_files_per_trigger=batch_files), root))


@pytest.fixture
def entity_landing(tmp_path):
    landing = str(tmp_path / "landing")
    names = split_table(os.path.join(folder("sf0.01"), "osm_entities.parquet"), landing, 6, seed=3)
    return landing, names


def test_missing_nodes_stream(spark, tmp_path, entity_landing):
    landing, names = entity_landing
    root = str(tmp_path / "missing")
    run_in_two_sessions(spark, landing, names[3:], root, audits.start_missing_nodes)
    expected = integrity.missing_nodes(read_entities(spark, folder("sf0.01")))
    assert rows_of(audits.read_missing_nodes(spark, root)) == rows_of(expected)


def test_duplicate_id_stream(spark, tmp_path, entity_landing):
    landing, names = entity_landing
    root = str(tmp_path / "dups")
    run_in_two_sessions(spark, landing, names[4:], root, audits.start_duplicate_ids)
    expected = integrity.duplicate_id_count(read_entities(spark, folder("sf0.01")))
    assert rows_of(audits.read_duplicate_id_count(spark, root)) == rows_of(expected)


def test_ordering_stream(spark, tmp_path, entity_landing):
    landing, names = entity_landing
    root = str(tmp_path / "order")
    run_in_two_sessions(spark, landing, names[2:], root, audits.start_ordering_check)
    expected = integrity.first_forward_reference(read_entities(spark, folder("sf0.01")))
    assert rows_of(audits.read_ordering_check(spark, root)) == rows_of(expected)


@pytest.fixture
def file_landing(tmp_path):
    landing = str(tmp_path / "files")
    source = os.path.join(folder("sf0.01"), "pbf_files.parquet")
    rows = pq.read_metadata(source).num_rows
    # The first file is listed a second time in an extra part, as a re-listed path.
    names = split_table(source, landing, rows, seed=5, extra_rows=[0])
    return landing, names


def test_census_stream_counts_each_path_once(spark, tmp_path, file_landing):
    landing, names = file_landing
    root = str(tmp_path / "census")
    run_in_two_sessions(spark, landing, names[5:], root, audits.start_census, batch_files=3)
    expected = jobs.dataset_census_report(read_pbf_files(spark, folder("sf0.01")), log_report=False)
    got = audits.read_census(spark, root)
    assert rows_of(got) == rows_of(expected.drop("report"))


def test_box_stream(spark, tmp_path, file_landing):
    landing, names = file_landing
    root = str(tmp_path / "boxes")
    run_in_two_sessions(spark, landing, names[4:], root, audits.start_block_bboxes)
    nodes = scan.scan_blobs(read_pbf_files(spark, folder("sf0.01"))).where("entity_type = 'node'")
    expected = nodes.groupBy("source").agg({"lat": "min", "lon": "min"}).count()
    got = audits.read_block_bboxes(spark, root)
    assert got.count() == expected
    assert got.groupBy("source").count().where("count > 1").count() == 0


def test_entity_ingest_stream(spark, tmp_path, file_landing):
    landing, names = file_landing
    root = str(tmp_path / "ingest")
    run_in_two_sessions(spark, landing, names[6:], root, audits.start_entity_ingest)
    files = read_pbf_files(spark, folder("sf0.01"))
    expected = scan.scan_files(files).where("error is null").drop("error")
    assert rows_of(audits.read_ingested_entities(spark, root)) == rows_of(expected)
    assert rows_of(audits.read_quarantine(spark, root)) == rows_of(scan.corrupt_blocks(files))


def test_damaged_framed_file_stops_the_ingest(spark, tmp_path):
    from datetime import datetime

    from pbf_fixtures import blob, data_block, framed_file
    landing = tmp_path / "files"
    landing.mkdir()
    good = framed_file([data_block([{"dense": [(1, 10, 10)]}])])
    # Made-up damaged file for the test: a framed file cut short inside its last frame.
    rows = [("/x/good.osm.pbf", good), ("/x/cut.osm.pbf", good[:-6]),
            ("/x/blobs/b.blob", blob(data_block([{"ways": [(5, [1])]}])))]
    table = pa.table({"path": [p for p, _ in rows],
                      "modification_time": [datetime(2024, 1, 1)] * len(rows),
                      "length": [len(c) for _, c in rows],
                      "content": [c for _, c in rows]})
    pq.write_table(table, str(landing / "part-000.parquet"))
    root = str(tmp_path / "ingest")
    with pytest.raises(Exception, match="cannot split framed file"):
        run_until_done(audits.start_entity_ingest(parquet_stream(spark, str(landing)), root))
    assert audits.read_ingested_entities(spark, root).count() == 0
