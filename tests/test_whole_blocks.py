"""Blocks of any size and encoding decode whole; cut ones count as damaged."""

import datetime
import zlib

import pytest

from helpers import folder, rows_of
from mapaudit.plans import jobs
from mapaudit.sources import pbf
from mapaudit.sources.tables import read_entities
from mapaudit.streaming import runs as streams
from mapaudit.plans import runs


def varint(n):
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def field(number, value):
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def way_block(*refs, padding=0):
    """A data block with one way, whose list of nodes is given field by field."""
    way = field(1, 7) + b"".join(field(8, r) for r in refs)
    return field(1, b"\0" * padding) + field(2, field(3, way))


@pytest.mark.parametrize("refs", [[bytes([2, 4, 6])], [bytes([2, 4]), bytes([6])], [2, 4, 6], [bytes([2]), 4, 6]])
def test_lists_in_one_or_more_pieces(refs):
    block = pbf.decode_blob(field(1, way_block(*refs)))
    assert block.refs.tolist() == [1, 3, 6]


def test_payload_over_32_mib():
    payload = way_block(bytes([2, 4]), padding=33 << 20)
    for blob in (field(1, payload), field(3, zlib.compress(payload, 1))):
        assert pbf.decode_blob(blob).refs.tolist() == [1, 3]


def test_header_blocks_are_read_to_their_end():
    header = field(4, b"OsmSchema-V0.6") + field(17, b"made up")
    assert pbf.decode_blob(field(1, header)) is None
    assert pbf.decode_blob(field(1, field(17, b"made up"))) is None
    with pytest.raises(pbf.DecodeError):
        pbf.decode_blob(field(1, header[:-3]))


def files_of(spark, contents):
    now = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([(path, now, len(c), bytearray(c)) for path, c in contents.items()],
                                 "path string, modification_time timestamp, length bigint, content binary")


def test_repeated_block_files(spark):
    way, header = field(1, way_block(bytes([2, 4]))), field(1, field(4, b"x"))
    found = jobs.repeated_block_files(files_of(spark, {
        "b.blob": way, "a (copy).blob": way, "c.blob": header, "d.blob": header, "e.blob": b"", "f.blob": b"",
        "g.blob": way + field(2, 14), "h.osm.pbf": way})).collect()
    assert {tuple(r) for r in found} == {
        ("b.blob", "a (copy).blob", 2, 1), ("a (copy).blob", "a (copy).blob", 2, 1), ("c.blob", "c.blob", 2, 0),
        ("d.blob", "c.blob", 2, 0), ("e.blob", "e.blob", 2, 0), ("f.blob", "e.blob", 2, 0)}


def test_entity_table_without_bad_files_or_without_good_ones(spark, tmp_path):
    good = files_of(spark, {"b.blob": field(1, way_block(bytes([2, 4])))})
    root = str(tmp_path / "table")
    assert jobs.decode_extracts_to_table(spark, good, root).count() == 1
    assert jobs.read_quarantine(spark, root).count() == 0
    assert jobs.decode_extracts_to_table(spark, files_of(spark, {"x.blob": b"\xff"}), root).count() == 0
    assert jobs.read_entity_table(spark, root).count() == 0
    assert [r.source for r in jobs.read_quarantine(spark, root).collect()] == ["x.blob"]


def test_streams_over_a_table_of_part_files(spark, tmp_path):
    read_entities(spark, folder("sf0.001")).repartition(3).write.parquet(f"{tmp_path}/osm_entities.parquet")
    found = streams.streaming_missing_nodes(spark, str(tmp_path))
    assert rows_of(found) == rows_of(runs.missing_nodes(spark, str(tmp_path)))
