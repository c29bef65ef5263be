"""Decoding of OSM PBF blobs, blocks and framed files.

This module is the per-task helper behind the Spark scans in
`mapaudit.sources.scan`: it turns the bytes of one blob into column arrays.
It depends only on the standard library, NumPy and PyArrow so that it can be
shipped to executors by value.

Wire layout used (protobuf field numbers):

* framed file: repeated [4-byte big-endian length][BlobHeader][Blob]
* BlobHeader: 1 type (string), 3 datasize (int32)
* Blob: 1 raw (bytes), 2 raw_size (int32), 3 zlib_data (bytes); any other
  payload field is a compression this decoder does not support
* HeaderBlock: 4 required_features, 5 optional_features, 16 writingprogram,
  17 source (strings), 32-34 replication state; a payload with any of these
  is a header block and yields no entities
* PrimitiveBlock: 1 stringtable, 2 primitivegroup (repeated), 17 granularity
  (default 100), 19 lat_offset, 20 lon_offset (default 0)
* PrimitiveGroup: 1 node (repeated), 2 dense, 3 way (repeated), 4 relation
* Node: 1 id (sint64), 8 lat (sint64), 9 lon (sint64)
* DenseNodes: 1 id, 8 lat, 9 lon, each packed sint64, delta coded
* Way: 1 id (int64), 8 refs (packed sint64, delta coded)
* Relation: 1 id (int64), 9 memids (packed sint64, delta coded)

Coordinates in nanodegrees are offset + granularity x stored value.
A block decodes completely or raises `DecodeError`; no partial block is
ever returned.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER_TYPE = "OSMHeader"
DATA_TYPE = "OSMData"
HEADER_READ_AHEAD = 256

NODE, WAY, RELATION = "node", "way", "relation"

_VARINT, _I64, _LEN, _I32 = 0, 1, 2, 5


class DecodeError(ValueError):
    """The bytes are not a complete, supported blob or block."""


def _varint(buf: bytes, i: int, end: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if i >= end:
            raise DecodeError("truncated varint")
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, i
        shift += 7
        if shift > 63:
            raise DecodeError("varint too long")


def fields(buf: bytes, start: int = 0, end: int | None = None):
    """Yield (field number, wire type, value) of one message.

    Varints give an int; length-delimited fields give (start, end) offsets
    into `buf`; fixed-size fields give their offset.
    """
    end = len(buf) if end is None else end
    i = start
    while i < end:
        key, i = _varint(buf, i, end)
        number, wire = key >> 3, key & 7
        if number == 0:
            raise DecodeError("field number 0")
        if wire == _VARINT:
            value, i = _varint(buf, i, end)
            yield number, wire, value
        elif wire == _LEN:
            size, i = _varint(buf, i, end)
            if i + size > end:
                raise DecodeError("field runs past the end of its message")
            yield number, wire, (i, i + size)
            i += size
        elif wire == _I64 or wire == _I32:
            width = 8 if wire == _I64 else 4
            if i + width > end:
                raise DecodeError("fixed field runs past the end of its message")
            yield number, wire, i
            i += width
        else:
            raise DecodeError(f"unsupported wire type {wire}")
    if i != end:
        raise DecodeError("message overruns its length")


def _signed64(v: int) -> int:
    return v - (1 << 64) if v >= (1 << 63) else v


def _zigzag(v: int) -> int:
    return (v >> 1) ^ -(v & 1)


def packed_varints(data: np.ndarray) -> np.ndarray:
    """Decode a packed run of varints (uint8 array) into uint64, vectorised."""
    if data.size == 0:
        return np.zeros(0, dtype=np.uint64)
    if data[-1] & 0x80:
        raise DecodeError("truncated packed varint")
    stops = np.flatnonzero(data < 0x80)
    starts = np.empty_like(stops)
    starts[0] = 0
    starts[1:] = stops[:-1] + 1
    lengths = stops - starts + 1
    longest = int(lengths.max())
    if longest > 10:
        raise DecodeError("varint too long")
    values = (data[starts] & 0x7F).astype(np.uint64)
    for k in range(1, longest):
        has = lengths > k
        chunk = (data[starts[has] + k] & 0x7F).astype(np.uint64)
        values[has] |= chunk << np.uint64(7 * k)
    return values


def _unzigzag(values: np.ndarray) -> np.ndarray:
    v = values.astype(np.uint64)
    return ((v >> np.uint64(1)).astype(np.int64)) ^ (-(v & np.uint64(1)).astype(np.int64))


def _list_piece(buf: bytes, wire: int, value) -> bytes:
    """The bytes one field adds to a number list: a packed piece or a single number."""
    if wire == _LEN:
        return buf[value[0]:value[1]]
    _expect(wire, _VARINT, "number list")
    piece = bytearray()
    while value > 0x7F:
        piece.append(value & 0x7F | 0x80)
        value >>= 7
    piece.append(value)
    return bytes(piece)


def delta_segments(lists: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode many packed, zigzag, delta-coded runs at once.

    Returns the concatenated values and, per run, its number of values. All
    runs are decoded in one NumPy pass; the delta sums restart at each run.
    """
    sizes = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    if sizes.sum() == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(len(lists), dtype=np.int64)
    data = np.frombuffer(b"".join(lists), dtype=np.uint8)
    ends = np.cumsum(sizes)
    nonempty = sizes > 0
    if np.any(data[ends[nonempty] - 1] & 0x80):
        raise DecodeError("truncated packed varint")
    terminators = np.concatenate(([0], np.cumsum(data < 0x80)))
    counts = terminators[ends] - terminators[ends - sizes]
    running = np.cumsum(_unzigzag(packed_varints(data)), dtype=np.int64)
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    before = np.concatenate(([0], running))[first]
    return running - np.repeat(before, counts), counts


_NODE_CODE, _WAY_CODE, _RELATION_CODE = 0, 1, 2
KIND_NAMES = (NODE, WAY, RELATION)


class BlockColumns:
    """Column arrays of the entities of one block, in stored order.

    `kind` holds 0 for nodes, 1 for ways and 2 for relations. Way node lists
    and relation member lists are flat value arrays with a count per entity
    (0 for other kinds).
    """

    __slots__ = ("kind", "ids", "lat", "lon", "ref_counts", "refs", "member_counts", "members")

    def __init__(self, runs):
        def cat(name, dtype=np.int64):
            parts = [r[name] for r in runs]
            return np.concatenate(parts).astype(dtype) if parts else np.zeros(0, dtype=dtype)
        self.kind = cat("kind", np.int8)
        self.ids = cat("ids")
        self.lat = cat("lat")
        self.lon = cat("lon")
        self.ref_counts = cat("ref_counts")
        self.refs = cat("refs")
        self.member_counts = cat("member_counts")
        self.members = cat("members")

    def __len__(self):
        return len(self.ids)

    @property
    def kinds(self) -> list[str]:
        return [KIND_NAMES[k] for k in self.kind]


def _run(kind_code, ids, lat=None, lon=None, ref_counts=None, refs=None,
         member_counts=None, members=None):
    n = len(ids)
    zeros = np.zeros(n, dtype=np.int64)
    empty = np.zeros(0, dtype=np.int64)
    return {"kind": np.full(n, kind_code, dtype=np.int8), "ids": np.asarray(ids, dtype=np.int64),
            "lat": zeros if lat is None else lat, "lon": zeros if lon is None else lon,
            "ref_counts": zeros if ref_counts is None else ref_counts,
            "refs": empty if refs is None else refs,
            "member_counts": zeros if member_counts is None else member_counts,
            "members": empty if members is None else members}


def _expect(wire: int, wanted: int, what: str):
    if wire != wanted:
        raise DecodeError(f"{what} has wire type {wire}")


def _dense_run(buf, span, granularity, lat_offset, lon_offset):
    columns = {1: b"", 8: b"", 9: b""}
    for number, wire, value in fields(buf, *span):
        if number in columns:
            columns[number] += _list_piece(buf, wire, value)
    values, counts = delta_segments(list(columns.values()))
    if not (counts[0] == counts[1] == counts[2]):
        raise DecodeError("dense node columns differ in length")
    n = int(counts[0])
    ids, lat, lon = values[:n], values[n:2 * n], values[2 * n:]
    return _run(_NODE_CODE, ids, lat * granularity + lat_offset, lon * granularity + lon_offset)


def _plain_node_run(buf, spans, granularity, lat_offset, lon_offset):
    ids, lats, lons = [], [], []
    for span in spans:
        node = {}
        for number, wire, value in fields(buf, *span):
            if number in (1, 8, 9):
                _expect(wire, _VARINT, "node field")
                node[number] = _zigzag(value)
        if len(node) != 3:
            raise DecodeError("node without id or coordinates")
        ids.append(node[1])
        lats.append(node[8])
        lons.append(node[9])
    lat = np.asarray(lats, dtype=np.int64)
    lon = np.asarray(lons, dtype=np.int64)
    return _run(_NODE_CODE, ids, lat * granularity + lat_offset, lon * granularity + lon_offset)


def _list_run(buf, spans, kind_code, list_field):
    """Ways (refs in field 8) or relations (member ids in field 9) of one run."""
    ids, lists = [], []
    for span in spans:
        entity_id = None
        packed = []
        for number, wire, value in fields(buf, *span):
            if number == 1:
                _expect(wire, _VARINT, "entity id")
                entity_id = _signed64(value)
            elif number == list_field:
                packed.append(_list_piece(buf, wire, value))
        if entity_id is None:
            raise DecodeError("way or relation without id")
        ids.append(entity_id)
        lists.append(b"".join(packed))
    values, counts = delta_segments(lists)
    if kind_code == _WAY_CODE:
        return _run(kind_code, ids, ref_counts=counts, refs=values)
    return _run(kind_code, ids, member_counts=counts, members=values)


def decode_block(payload: bytes) -> BlockColumns | None:
    """Decode a header or data block; None for a header block."""
    granularity, lat_offset, lon_offset = 100, 0, 0
    groups = []
    found = list(fields(payload))  # a block cut short fails here, whatever its kind
    if any(number in (4, 5, 16, 32, 33, 34) or number == 17 and wire == _LEN
           for number, wire, _ in found):
        return None
    for number, wire, value in found:
        if number == 2:
            _expect(wire, _LEN, "primitive group")
            groups.append(value)
        elif number == 17:
            _expect(wire, _VARINT, "granularity")
            granularity = _signed64(value)
        elif number == 19:
            _expect(wire, _VARINT, "lat_offset")
            lat_offset = _signed64(value)
        elif number == 20:
            _expect(wire, _VARINT, "lon_offset")
            lon_offset = _signed64(value)
        elif number == 1:
            _expect(wire, _LEN, "string table")
    runs = []
    for span in groups:
        # Consecutive members of one kind form a run, decoded together in stored order.
        pending_kind, pending = None, []

        def flush():
            if pending_kind == 1:
                runs.append(_plain_node_run(payload, pending, granularity, lat_offset, lon_offset))
            elif pending_kind == 3:
                runs.append(_list_run(payload, pending, _WAY_CODE, 8))
            elif pending_kind == 4:
                runs.append(_list_run(payload, pending, _RELATION_CODE, 9))

        for number, wire, value in fields(payload, *span):
            if number not in (1, 2, 3, 4):
                continue
            _expect(wire, _LEN, "group member")
            if number != pending_kind:
                flush()
                pending_kind, pending = number, []
            if number == 2:
                runs.append(_dense_run(payload, value, granularity, lat_offset, lon_offset))
                pending_kind = None
            else:
                pending.append(value)
        flush()
    return BlockColumns(runs)


def blob_payload(blob: bytes) -> bytes:
    """The uncompressed block bytes of one Blob message."""
    if len(blob) == 0:
        raise DecodeError("empty blob")
    raw = zdata = None
    raw_size = None
    other = []
    for number, wire, value in fields(blob):
        if number == 1:
            _expect(wire, _LEN, "raw")
            raw = blob[value[0]:value[1]]
        elif number == 2:
            _expect(wire, _VARINT, "raw_size")
            raw_size = value
        elif number == 3:
            _expect(wire, _LEN, "zlib_data")
            zdata = blob[value[0]:value[1]]
        elif number in (4, 5, 6, 7):
            other.append(number)
    if raw is not None:
        payload = raw
    elif zdata is not None:
        try:
            inflater = zlib.decompressobj()
            payload = inflater.decompress(zdata)
            if not inflater.eof:
                raise DecodeError("incomplete zlib stream")
        except zlib.error as exc:
            raise DecodeError(f"bad zlib stream: {exc}") from None
    elif other:
        raise DecodeError(f"unsupported compression (field {other[0]})")
    else:
        raise DecodeError("blob has no payload")
    if raw_size is not None and raw_size != len(payload):
        raise DecodeError(f"payload is {len(payload)} bytes, expected {raw_size}")
    return payload


def decode_blob(blob: bytes) -> BlockColumns | None:
    """Decode one Blob into its entities; None for a header block."""
    try:
        return decode_block(blob_payload(blob))
    except DecodeError:
        raise
    except (IndexError, ValueError, OverflowError) as exc:
        raise DecodeError(f"malformed block: {exc}") from None


class _InMemory:
    """The two reads `frame_at` needs, over bytes already in memory."""

    def __init__(self, data: bytes):
        self.data = data

    def size(self) -> int:
        return len(self.data)

    def read_at(self, n: int, offset: int) -> bytes:
        return bytes(self.data[offset:offset + n])


def frame_index(data: bytes) -> list[tuple[int, str, int, int]]:
    """Frames of a framed file as (ordinal, type, blob offset, blob size).

    Only frame headers are read; the blobs are skipped, so this is cheap.
    Raises `DecodeError` for a truncated or malformed file.
    """
    handle = _InMemory(data)
    frames = []
    offset = 0
    while offset < len(data):
        kind, blob_offset, blob_size = frame_at(handle, len(data), offset)
        frames.append((len(frames), kind, blob_offset, blob_size))
        offset = blob_offset + blob_size
    return frames


def frames_before_loss(data: bytes) -> list[tuple[int, int | None, int | None]]:
    """Frames of a framed file that may be damaged, as (offset, blob offset, blob size).

    Where a frame's header is unreadable or the file ends inside the frame, nothing
    behind it can be found: the last entry is its offset, without a blob.
    """
    handle = _InMemory(data)
    frames = []
    offset = 0
    while offset < len(data):
        try:
            _, blob_offset, blob_size = frame_at(handle, len(data), offset)
        except DecodeError:
            frames.append((offset, None, None))
            break
        frames.append((offset, blob_offset, blob_size))
        offset = blob_offset + blob_size
    return frames


# ---------------------------------------------------------------------------
# Task-side adapters: Arrow batches in, Arrow batches out.

def _arrow():
    import pyarrow as pa
    import pyarrow.compute as pc
    return pa, pc


def _list_array(pa, counts, values, present):
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int64()),
                                    mask=pa.array(~present))


DECODED_NAMES = ["source", "block_id", "pos", "entity_type", "id", "lat_nano", "lon_nano",
                 "lat", "lon", "node_refs", "member_ids", "error"]


def block_batch(source: str, block_id: int, block: BlockColumns):
    """One Arrow batch of the decoded schema for the entities of one block."""
    pa, pc = _arrow()
    n = len(block)
    is_node = block.kind == _NODE_CODE
    lat_nano = pa.array(block.lat, pa.int64(), mask=~is_node)
    lon_nano = pa.array(block.lon, pa.int64(), mask=~is_node)
    kinds = pa.DictionaryArray.from_arrays(pa.array(block.kind.astype(np.int32)),
                                           pa.array(list(KIND_NAMES)))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n, source, dtype=object), pa.string()),
        pa.array(np.full(n, block_id, dtype=np.int64)),
        pa.array(np.arange(n, dtype=np.int64)),
        pc.cast(kinds, pa.string()),
        pa.array(block.ids, pa.int64()),
        lat_nano,
        lon_nano,
        pc.divide(pc.cast(lat_nano, pa.float64()), 1e9),
        pc.divide(pc.cast(lon_nano, pa.float64()), 1e9),
        _list_array(pa, block.ref_counts, block.refs, block.kind == _WAY_CODE),
        _list_array(pa, block.member_counts, block.members, block.kind == _RELATION_CODE),
        pa.nulls(n, pa.string()),
    ], names=DECODED_NAMES)


def error_batch(source: str, block_id: int, error: str):
    """One Arrow batch with the single error row of a block that did not decode."""
    pa, _ = _arrow()
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(),
             pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
             pa.string()]
    values = [source, block_id] + [None] * 9 + [error]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                      names=DECODED_NAMES)


def decode_arrow_batches(batches, strict: bool = False):
    """mapInArrow task: rows (source, block_id, blob) to decoded entity rows.

    A blob that does not decode gives one row with `error` set and no
    entities, or, when `strict`, fails the task with the reason.
    """
    for batch in batches:
        sources = batch.column("source").to_pylist()
        block_ids = batch.column("block_id").to_pylist()
        blobs = batch.column("blob")
        for row, (source, block_id) in enumerate(zip(sources, block_ids)):
            blob = blobs[row].as_py()
            try:
                block = decode_blob(blob if blob is not None else b"")
            except DecodeError as exc:
                if strict:
                    raise RuntimeError(f"cannot decode {source} block {block_id}: {exc}") from None
                yield error_batch(source, block_id, str(exc))
                continue
            if block is not None and len(block):
                yield block_batch(source, block_id, block)


def frame_index_series(contents):
    """pandas UDF body: each framed file's bytes to its list of frames.

    Fails the task on a truncated or malformed file, since a framed file
    either decodes completely or stops the job.
    """
    import pandas as pd
    out = []
    for data in contents:
        try:
            frames = frame_index(data)
        except DecodeError as exc:
            raise RuntimeError(f"cannot split framed file: {exc}") from None
        out.append([{"block_id": b, "kind": k, "offset": o, "size": s} for b, k, o, s in frames])
    return pd.Series(out)


def frames_before_loss_series(contents):
    """pandas UDF body: each file's bytes to its frames, damaged ones included."""
    import pandas as pd
    return pd.Series([[{"begin": begin, "offset": offset, "size": size}
                       for begin, offset, size in frames_before_loss(data or b"")] for data in contents])


# ---------------------------------------------------------------------------
# Reading framed files straight from storage, for files too large to be one value.

def _open(path: str):
    """Open a file by URI or local path with PyArrow's file systems."""
    from pyarrow import fs
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem().open_input_file(local)
    if "://" not in path:
        return fs.LocalFileSystem().open_input_file(path)
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def file_size_batches(batches):
    """mapInArrow task: paths to (path, length), looked up in storage."""
    pa, _ = _arrow()
    for batch in batches:
        paths = batch.column("path").to_pylist()
        lengths = []
        for path in paths:
            with _open(path) as handle:
                lengths.append(handle.size())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()),
                                          pa.array(lengths, pa.int64())],
                                         names=["path", "length"])


def decode_frame_batches(batches):
    """mapInArrow task: frame ranges (source, block_id, offset, size) to entities.

    Reads each frame's bytes from storage and decodes them; a frame that does
    not decode fails the task.
    """
    for batch in batches:
        rows = zip(batch.column("source").to_pylist(), batch.column("block_id").to_pylist(),
                   batch.column("offset").to_pylist(), batch.column("size").to_pylist())
        handle, opened = None, None
        try:
            for source, block_id, offset, size in rows:
                if source != opened:
                    if handle is not None:
                        handle.close()
                    handle, opened = _open(source), source
                data = handle.read_at(size, offset)
                try:
                    block = decode_blob(bytes(data))
                except DecodeError as exc:
                    raise RuntimeError(f"cannot decode {source} block {block_id}: {exc}") from None
                if block is not None and len(block):
                    yield block_batch(source, block_id, block)
        finally:
            if handle is not None:
                handle.close()


# ---------------------------------------------------------------------------
# Splitting one framed file into byte ranges that are scanned in parallel.

# A frame header starts with field 1 (the type string); these are its first bytes
# for the two frame types, after the 4-byte length.
FRAME_MARKERS = (b"\x0a\x07OSMData", b"\x0a\x09OSMHeader")
SEARCH_CHUNK = 1024 * 1024


def frame_at(handle, size: int, offset: int) -> tuple[str, int, int]:
    """(kind, blob offset, blob size) of the frame starting at `offset`."""
    head = handle.read_at(min(HEADER_READ_AHEAD, size - offset), offset)
    if len(head) < 4:
        raise DecodeError("truncated frame length")
    (header_size,) = struct.unpack(">I", head[:4])
    start = offset + 4
    if start + header_size > size:
        raise DecodeError("bad or truncated blob header")
    header = head[4:4 + header_size]
    if len(header) < header_size:
        header = handle.read_at(header_size, start)
    kind = blob_size = None
    for number, wire, value in fields(header):
        if number == 1:
            _expect(wire, _LEN, "header type")
            kind = header[value[0]:value[1]].decode("utf-8", "replace")
        elif number == 3:
            _expect(wire, _VARINT, "datasize")
            blob_size = value
    if kind is None or blob_size is None:
        raise DecodeError("blob header without type or size")
    blob_offset = start + header_size
    if blob_offset + blob_size > size:
        raise DecodeError("bad or truncated blob")
    return kind, blob_offset, blob_size


def _starts_chain(handle, size: int, offset: int) -> bool:
    """Whether a frame starts at `offset` and the next one (if any) parses too."""
    try:
        _, blob_offset, blob_size = frame_at(handle, size, offset)
        following = blob_offset + blob_size
        if following < size:
            frame_at(handle, size, following)
        return True
    except (DecodeError, ValueError):
        return False


def first_frame_from(handle, size: int, start: int) -> int | None:
    """Offset of the first frame starting at or after `start`, or None."""
    if start == 0:
        return 0 if size > 0 else None
    position = start
    while position < size:
        chunk = handle.read_at(min(SEARCH_CHUNK + 16, size - position), position)
        candidates = []
        for marker in FRAME_MARKERS:
            found = chunk.find(marker)
            while found >= 0:
                if position + found - 4 >= start:
                    candidates.append(position + found - 4)
                found = chunk.find(marker, found + 1)
        for offset in sorted(candidates):
            if _starts_chain(handle, size, offset):
                return offset
        position += SEARCH_CHUNK
    return None


def range_frames(handle, size: int, start: int, end: int) -> list[tuple[int, str, int, int]]:
    """Frames of a file that start in [start, end): (offset, kind, blob offset, size)."""
    offset = first_frame_from(handle, size, start)
    frames = []
    while offset is not None and offset < end and offset < size:
        kind, blob_offset, blob_size = frame_at(handle, size, offset)
        frames.append((offset, kind, blob_offset, blob_size))
        offset = blob_offset + blob_size
    return frames


def range_frame_batches(batches):
    """mapInArrow task: (source, length, range_start, range_end) to the frames starting there."""
    pa, _ = _arrow()
    for batch in batches:
        columns = ([], [], [], [], [], [], [])
        rows = zip(*(batch.column(c).to_pylist()
                     for c in ("source", "length", "range_start", "range_end")))
        for source, length, range_start, range_end in rows:
            try:
                with _open(source) as handle:
                    frames = range_frames(handle, length, range_start, range_end)
            except DecodeError as exc:
                raise RuntimeError(f"cannot split framed file {source}: {exc}") from None
            for idx, (offset, kind, blob_offset, blob_size) in enumerate(frames):
                for column, value in zip(columns, (source, range_start, idx, offset, kind,
                                                   blob_offset, blob_size)):
                    column.append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()),
             pa.array(columns[4], pa.string()), pa.array(columns[5], pa.int64()),
             pa.array(columns[6], pa.int64())],
            names=["source", "range_start", "idx", "frame_offset", "kind", "offset", "size"])
