"""PBF test files built with the protobuf runtime, independently of the decoder.

The message layouts are declared here as descriptors and encoded by the
`protobuf` package, so a wrong field number or wire type in the decoder
cannot be hidden by a matching mistake in a hand-written encoder.
"""

import struct
import zlib

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

_F = descriptor_pb2.FieldDescriptorProto


def _file():
    fd = descriptor_pb2.FileDescriptorProto(name="osm_test.proto", package="osmtest", syntax="proto2")

    def message(name, fields):
        m = fd.message_type.add(name=name)
        for number, fname, ftype, label, packed, type_name in fields:
            f = m.field.add(name=fname, number=number, type=ftype, label=label)
            if type_name:
                f.type_name = f".osmtest.{type_name}"
            if packed:
                f.options.packed = True

    opt, rep = _F.LABEL_OPTIONAL, _F.LABEL_REPEATED
    message("Blob", [(1, "raw", _F.TYPE_BYTES, opt, False, None),
                     (2, "raw_size", _F.TYPE_INT32, opt, False, None),
                     (3, "zlib_data", _F.TYPE_BYTES, opt, False, None),
                     (4, "lzma_data", _F.TYPE_BYTES, opt, False, None)])
    message("BlobHeader", [(1, "type", _F.TYPE_STRING, opt, False, None),
                           (2, "indexdata", _F.TYPE_BYTES, opt, False, None),
                           (3, "datasize", _F.TYPE_INT32, opt, False, None)])
    message("HeaderBlock", [(4, "required_features", _F.TYPE_STRING, rep, False, None),
                            (16, "writingprogram", _F.TYPE_STRING, opt, False, None)])
    message("StringTable", [(1, "s", _F.TYPE_BYTES, rep, False, None)])
    message("Node", [(1, "id", _F.TYPE_SINT64, opt, False, None),
                     (2, "keys", _F.TYPE_UINT32, rep, True, None),
                     (3, "vals", _F.TYPE_UINT32, rep, True, None),
                     (8, "lat", _F.TYPE_SINT64, opt, False, None),
                     (9, "lon", _F.TYPE_SINT64, opt, False, None)])
    message("DenseNodes", [(1, "id", _F.TYPE_SINT64, rep, True, None),
                           (8, "lat", _F.TYPE_SINT64, rep, True, None),
                           (9, "lon", _F.TYPE_SINT64, rep, True, None),
                           (10, "keys_vals", _F.TYPE_INT32, rep, True, None)])
    message("Way", [(1, "id", _F.TYPE_INT64, opt, False, None),
                    (2, "keys", _F.TYPE_UINT32, rep, True, None),
                    (8, "refs", _F.TYPE_SINT64, rep, True, None)])
    message("Relation", [(1, "id", _F.TYPE_INT64, opt, False, None),
                         (8, "roles_sid", _F.TYPE_INT32, rep, True, None),
                         (9, "memids", _F.TYPE_SINT64, rep, True, None),
                         (10, "types", _F.TYPE_INT32, rep, True, None)])
    message("PrimitiveGroup", [(1, "nodes", _F.TYPE_MESSAGE, rep, False, "Node"),
                               (2, "dense", _F.TYPE_MESSAGE, opt, False, "DenseNodes"),
                               (3, "ways", _F.TYPE_MESSAGE, rep, False, "Way"),
                               (4, "relations", _F.TYPE_MESSAGE, rep, False, "Relation")])
    message("PrimitiveBlock", [(1, "stringtable", _F.TYPE_MESSAGE, opt, False, "StringTable"),
                               (2, "primitivegroup", _F.TYPE_MESSAGE, rep, False, "PrimitiveGroup"),
                               (17, "granularity", _F.TYPE_INT32, opt, False, None),
                               (18, "date_granularity", _F.TYPE_INT32, opt, False, None),
                               (19, "lat_offset", _F.TYPE_INT64, opt, False, None),
                               (20, "lon_offset", _F.TYPE_INT64, opt, False, None)])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    return {name: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"osmtest.{name}"))
            for name in ("Blob", "BlobHeader", "HeaderBlock", "StringTable", "Node", "DenseNodes",
                         "Way", "Relation", "PrimitiveGroup", "PrimitiveBlock")}


M = _file()


def deltas(values):
    out, prev = [], 0
    for v in values:
        out.append(v - prev)
        prev = v
    return out


def header_block() -> bytes:
    return M["HeaderBlock"](required_features=["OsmSchema-V0.6", "DenseNodes"],
                            writingprogram="test").SerializeToString()


def data_block(groups, granularity=None, lat_offset=None, lon_offset=None,
               date_granularity=None) -> bytes:
    """`groups` is a list of dicts with keys dense, nodes, ways, relations.

    dense: list of (id, lat, lon) in stored units; nodes: the same, plain;
    ways: list of (id, refs); relations: list of (id, member ids).
    """
    block = M["PrimitiveBlock"]()
    block.stringtable.s.append(b"")
    if granularity is not None:
        block.granularity = granularity
    if lat_offset is not None:
        block.lat_offset = lat_offset
    if lon_offset is not None:
        block.lon_offset = lon_offset
    if date_granularity is not None:
        block.date_granularity = date_granularity
    for g in groups:
        group = block.primitivegroup.add()
        if "dense" in g:
            ids, lats, lons = zip(*g["dense"]) if g["dense"] else ((), (), ())
            group.dense.id.extend(deltas(ids))
            group.dense.lat.extend(deltas(lats))
            group.dense.lon.extend(deltas(lons))
            group.dense.keys_vals.extend([1, 2, 0] * len(ids))
        for node_id, lat, lon in g.get("nodes", []):
            group.nodes.add(id=node_id, lat=lat, lon=lon, keys=[1], vals=[2])
        for way_id, refs in g.get("ways", []):
            group.ways.add(id=way_id, keys=[1], refs=deltas(refs))
        for rel_id, members in g.get("relations", []):
            group.relations.add(id=rel_id, memids=deltas(members), types=[0] * len(members),
                                roles_sid=[0] * len(members))
    return block.SerializeToString()


def blob(payload: bytes, compress=True) -> bytes:
    if compress:
        return M["Blob"](raw_size=len(payload), zlib_data=zlib.compress(payload)).SerializeToString()
    return M["Blob"](raw=payload, raw_size=len(payload)).SerializeToString()


def lzma_blob(payload: bytes) -> bytes:
    return M["Blob"](raw_size=len(payload), lzma_data=b"\x00" * 16).SerializeToString()


def frame(kind: str, blob_bytes: bytes) -> bytes:
    header = M["BlobHeader"](type=kind, datasize=len(blob_bytes)).SerializeToString()
    return struct.pack(">I", len(header)) + header + blob_bytes


def framed_file(blocks) -> bytes:
    """A framed file: header frame, then one data frame per payload."""
    out = frame("OSMHeader", blob(header_block()))
    for payload in blocks:
        out += frame("OSMData", blob(payload))
    return out
