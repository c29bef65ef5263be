"""Damaged framed files: what is saved and what is reported, against a reader of one file at a time."""

import struct
import zlib

import pytest

import pbf_fixtures as pbf
from helpers import folder
from mapaudit.plans import jobs
from mapaudit.sources.tables import read_table

FILES = "path string, content binary"


def entities_of(blob: bytes) -> int:
    """Entities of a blob by the protobuf runtime; fails if it is damaged."""
    message = pbf.M["Blob"].FromString(blob)
    payload = message.raw if message.HasField("raw") else zlib.decompress(message.zlib_data)
    assert payload and len(payload) == message.raw_size
    if pbf.M["HeaderBlock"].FromString(payload).required_features:
        return 0
    return sum(len(g.nodes) + len(g.dense.id) + len(g.ways) + len(g.relations)
               for g in pbf.M["PrimitiveBlock"].FromString(payload).primitivegroup)


def read_by_hand(content: bytes) -> tuple:
    """(n_frames, n_damaged, n_entities, first_damage, complete) of one file, and its damaged offsets."""
    at, frames, entities, damaged = 0, 0, 0, []
    while at < len(content):
        try:
            size, = struct.unpack(">I", content[at:at + 4])
            header = pbf.M["BlobHeader"].FromString(content[at + 4:at + 4 + size])
            begin = at + 4 + size
            assert header.type and header.HasField("datasize") and begin + header.datasize <= len(content)
        except Exception:
            damaged.append(at)
            break
        try:
            entities += entities_of(content[begin:begin + header.datasize])
            frames += 1
        except Exception:
            damaged.append(at)
        at = begin + header.datasize
    return (frames, len(damaged), entities, min(damaged, default=None), bool(frames and not damaged)), damaged


def recovered(spark, files, root):
    found = {r.path: tuple(r)[1:] for r in jobs.recover_map_files(spark, files, root).collect()}
    return found, sorted((r.path, r.offset) for r in spark.read.parquet(f"{root}/damaged").collect())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_downloads_equal_a_sequential_reader(spark, tmp_path, scale):
    files = read_table(spark, folder(scale), "map_downloads")
    expected = {r.path: read_by_hand(bytes(r.content)) for r in files.collect()}
    found, damaged = recovered(spark, files, str(tmp_path / "out"))
    assert found == {path: report for path, (report, _) in expected.items()}
    assert damaged == sorted((path, at) for path, (_, offsets) in expected.items() for at in offsets)
    saved = spark.read.parquet(f"{tmp_path}/out/entities").where("section = 'entities'")
    assert saved.count() == sum(report[2] for report in found.values())


def test_every_kind_of_damage(spark, tmp_path):
    block = pbf.data_block([{"dense": [(1, 10, 20), (2, 30, 40)], "ways": [(5, [1, 2])]}])
    header, good = pbf.frame("OSMHeader", pbf.blob(pbf.header_block())), pbf.frame("OSMData", pbf.blob(block))
    # Frames and files made up for the test, damaged on purpose.
    broken = pbf.frame("OSMData", pbf.blob(block)[:-6])
    files = {
        "whole": header + good + good,
        "empty": b"",
        "broken in the middle": header + broken + good,
        "cut in a blob": header + good + good[:-3],
        "cut in a length": header + good + b"\0\0",
        "junk behind": header + good + b"junk that is no frame",
        "only junk": b"\xff" * 50,
        "empty blob": header + pbf.frame("OSMData", b"") + good,
        "unknown packing": header + pbf.frame("OSMData", pbf.lzma_blob(block)),
        "only a header": header,
    }
    found, damaged = recovered(spark, spark.createDataFrame(list(files.items()), FILES), str(tmp_path / "out"))
    n, m = len(header), len(good)
    assert found == {
        "whole": (3, 0, 6, None, True), "empty": (0, 0, 0, None, False),
        "broken in the middle": (2, 1, 3, n, False), "cut in a blob": (2, 1, 3, n + m, False),
        "cut in a length": (2, 1, 3, n + m, False), "junk behind": (2, 1, 3, n + m, False),
        "only junk": (0, 1, 0, 0, False), "empty blob": (2, 1, 3, n, False),
        "unknown packing": (1, 1, 0, n, False), "only a header": (1, 0, 0, None, True)}
    assert damaged == sorted((path, row[3]) for path, row in found.items() if row[1])


def test_no_files(spark, tmp_path):
    assert recovered(spark, spark.createDataFrame([], FILES), str(tmp_path / "out")) == ({}, [])
