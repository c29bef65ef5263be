"""Decoding of bare block files and framed files, through the Spark scans."""

import zlib
from datetime import datetime

import pytest

from pbf_fixtures import blob, data_block, framed_file, header_block, lzma_blob
from mapaudit.sources import scan

NANO = 10 ** 9


def files_df(spark, files):
    rows = [(path, datetime(2024, 1, 1), len(content), bytearray(content)) for path, content in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, "
                                       "content binary")


def entity_rows(df):
    return sorted((r.source, r.block_id, r.pos, r.entity_type, r.id, r.lat_nano, r.lon_nano,
                   r.lat, r.lon, r.node_refs, r.member_ids) for r in df.collect())


BLOCK_A = data_block(
    [{"dense": [(-5, 100, -200), (3, 150, -180), (10, 90, -250)]},
     {"ways": [(7, [3, -5, 10, 3]), (8, [])], "relations": [(9, [3, 7, -5])]}])
BLOCK_B = data_block([{"nodes": [(4000000001, 12345, -67890)]}],
                     granularity=1000, lat_offset=5000, lon_offset=-7000, date_granularity=1000)


def test_bare_blobs_decode_dense_plain_ways_relations(spark):
    files = files_df(spark, [("/x/blobs/block-000000.blob", blob(header_block())),
                             ("/x/blobs/block-000001.blob", blob(BLOCK_A, compress=False)),
                             ("/x/blobs/block-000002.blob", blob(BLOCK_B))])
    rows = entity_rows(scan.scan_blobs(files))
    a, b = "/x/blobs/block-000001.blob", "/x/blobs/block-000002.blob"
    assert rows == sorted([
        (a, 0, 0, "node", -5, 100 * 100, -200 * 100, 1e-5, -2e-5, None, None),
        (a, 0, 1, "node", 3, 150 * 100, -180 * 100, 1.5e-5, -1.8e-5, None, None),
        (a, 0, 2, "node", 10, 90 * 100, -250 * 100, 9e-6, -2.5e-5, None, None),
        (a, 0, 3, "way", 7, None, None, None, None, [3, -5, 10, 3], None),
        (a, 0, 4, "way", 8, None, None, None, None, [], None),
        (a, 0, 5, "relation", 9, None, None, None, None, None, [3, 7, -5]),
        (b, 0, 0, "node", 4000000001, 5000 + 1000 * 12345, -7000 - 1000 * 67890,
         (5000 + 1000 * 12345) / NANO, (-7000 - 1000 * 67890) / NANO, None, None),
    ])


def test_corrupt_files_become_one_error_each(spark):
    good = blob(BLOCK_A)
    # Made-up damaged files for the test: truncated, random bytes, other codec, bad zlib.
    damaged = {
        "/x/blobs/truncated.blob": good[:-7],
        "/x/blobs/random.blob": bytes(range(7, 250, 3)) * 3,
        "/x/blobs/lzma.blob": lzma_blob(BLOCK_A),
        "/x/blobs/badzlib.blob": blob(b"") [:2] + b"\x1a\x05abcde",
        "/x/blobs/short-payload.blob": blob(BLOCK_A, compress=False)[:-3],
        "/x/blobs/empty.blob": b"",
    }
    files = files_df(spark, [("/x/blobs/good.blob", good)] + list(damaged.items()))
    errors = {r.source: r.error for r in scan.corrupt_blocks(files).collect()}
    assert set(errors) == set(damaged)
    assert all(r.block_id == 0 for r in scan.corrupt_blocks(files).collect())
    sources = {r.source for r in scan.scan_blobs(files).collect()}
    assert sources == {"/x/blobs/good.blob"}


def test_identical_files_under_two_paths_both_count(spark):
    content = blob(BLOCK_B)
    files = files_df(spark, [("/x/b/1.blob", content), ("/x/b/1 (copy).blob", content)])
    assert scan.scan_blobs(files).count() == 2


def test_framed_file_numbers_frames_and_keeps_order(spark):
    content = framed_file([BLOCK_A, BLOCK_B])
    files = files_df(spark, [("/x/a.osm.pbf", content), ("/x/blobs/ignored.blob", blob(BLOCK_B))])
    rows = entity_rows(scan.scan_pbf(files))
    assert {r[0] for r in rows} == {"/x/a.osm.pbf"}
    assert [(r[1], r[2], r[4]) for r in rows] == [
        (1, 0, -5), (1, 1, 3), (1, 2, 10), (1, 3, 7), (1, 4, 8), (1, 5, 9), (2, 0, 4000000001)]


def test_truncated_framed_file_fails_the_job(spark):
    content = framed_file([BLOCK_A, BLOCK_B])[:-10]
    files = files_df(spark, [("/x/a.osm.pbf", content)])
    with pytest.raises(Exception, match="cannot"):
        scan.scan_pbf(files).collect()


def test_bad_frame_payload_fails_the_job(spark):
    from pbf_fixtures import frame
    content = framed_file([BLOCK_A]) + frame("OSMData", b"\x1a\x03abc")
    files = files_df(spark, [("/x/a.osm.pbf", content)])
    with pytest.raises(Exception, match="cannot decode"):
        scan.scan_pbf(files).collect()


def test_real_test_files_decode(spark):
    from helpers import folder
    from mapaudit.sources.tables import read_pbf_files
    files = read_pbf_files(spark, folder("sf0.01"))
    decoded = scan.scan_files(files)
    assert decoded.where("error is null").count() > 0
    framed = scan.scan_pbf(files)
    keys = framed.groupBy("source", "block_id", "pos").count().where("count > 1").count()
    assert keys == 0
    assert framed.where("block_id = 0").count() == 0


def test_zlib_helper_is_real_zlib():
    assert zlib.decompress(zlib.compress(b"abc")) == b"abc"


def test_framed_files_read_from_storage_by_path(spark, tmp_path):
    from mapaudit.sources.tables import read_binary_files
    content = framed_file([BLOCK_A, BLOCK_B, BLOCK_A])
    (tmp_path / "one.osm.pbf").write_bytes(content)
    (tmp_path / "two.osm.pbf").write_bytes(framed_file([BLOCK_B]))
    listing = read_binary_files(spark, str(tmp_path), glob="*.osm.pbf")
    in_rows = entity_rows(scan.scan_pbf(listing))
    assert len(in_rows) == 6 + 1 + 6 + 1
    assert entity_rows(scan.scan_pbf(listing.select("path"))) == in_rows
    for split in (7, 50, 101, 10_000):
        got = entity_rows(scan.scan_pbf_paths(listing.select("path", "length"), split_bytes=split))
        assert got == in_rows, split


def test_frame_pattern_inside_a_blob_is_not_a_frame(spark, tmp_path):
    from pbf_fixtures import M, frame
    from mapaudit.sources.tables import read_binary_files
    # Made-up decoy for the test: a string table holding bytes that look like a frame start.
    block = M["PrimitiveBlock"]()
    block.stringtable.s.extend([b"", b"\x00\x00\x00\x0d\x0a\x07OSMData\x18\x05", b"\x0a\x09OSMHeader"])
    block.primitivegroup.add().dense.id.extend([1, 1])
    group = block.primitivegroup[0]
    group.dense.lat.extend([1, 1])
    group.dense.lon.extend([1, 1])
    decoy = block.SerializeToString()
    raw = frame("OSMData", blob(decoy, compress=False))
    content = frame("OSMHeader", blob(header_block())) + raw + frame("OSMData", blob(BLOCK_B)) + raw
    assert content.count(b"\x0a\x07OSMData") >= 4 and content.count(b"\x0a\x09OSMHeader") >= 3
    (tmp_path / "decoy.osm.pbf").write_bytes(content)
    listing = read_binary_files(spark, str(tmp_path), glob="*.osm.pbf")
    expected = entity_rows(scan.scan_pbf(listing))
    for split in range(3, 120, 9):
        got = entity_rows(scan.scan_pbf_paths(listing.select("path", "length"), split_bytes=split))
        assert got == expected, split


def test_truncated_framed_file_by_path_fails(spark, tmp_path):
    from mapaudit.sources.tables import read_binary_files
    (tmp_path / "bad.osm.pbf").write_bytes(framed_file([BLOCK_A])[:-5])
    listing = read_binary_files(spark, str(tmp_path), glob="*.osm.pbf").select("path", "length")
    with pytest.raises(Exception, match="cannot split"):
        scan.scan_pbf_paths(listing, split_bytes=20).collect()


def test_trailing_bytes_after_the_last_frame_fail(spark, tmp_path):
    from mapaudit.sources.tables import read_binary_files
    # Made-up damaged file for the test: stray bytes after the last frame.
    (tmp_path / "tail.osm.pbf").write_bytes(framed_file([BLOCK_A, BLOCK_B]) + b"\x01\x02\x03" * 40)
    listing = read_binary_files(spark, str(tmp_path), glob="*.osm.pbf").select("path", "length")
    with pytest.raises(Exception, match="cannot split"):
        scan.scan_pbf_paths(listing, split_bytes=64).collect()
