"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Every three-word shingle of a text is hashed with XXH64; a bit of the fingerprint
is set when more than half of the shingles have it set. Two fingerprints link when
they differ in at most `distance` bits, and linked documents form a component.

Equal fingerprints are one row from the start, however many copies there are. The
64 bits are cut into eight blocks. Two fingerprints that differ in d bits agree in
at least 8 - d blocks, so each fingerprint goes to one group for every choice of
8 - d blocks. A group's members can only differ in the d blocks left out, so no
group has more than 2^(8d) members, whatever the data. Inside a task the bit
planes of many groups are stored vertically, 64 fingerprints to a machine word.
Neighbours at a growing offset are compared all at once: carry-save counters add
up the planes' differences, and words whose pairs have all passed the distance are
left out of the remaining planes.

Defined results: a null or empty text has the fingerprint zero, which links like
any other; a text of one or two words is one shingle; repeated rows share their
component; rows without id take the component of their fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapaudit.llm.text import LOWER_ASCII, texts
from mapaudit.operators.components import connected_components

SEED = 42
BLOCKS = 8
#: Machine words of pairs compared at once.
COMPARED_WORDS = 1 << 14
#: Shingles whose hashes are held at once.
SHINGLES = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a text as a signed 64-bit integer."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.append(np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1, 0)[:-1]
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n], ends[-n:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for i in range(0, n, SHINGLES):
        places = zip(starts[i:i + SHINGLES].tolist(), ends[i:i + SHINGLES].tolist())
        hashes = np.array([digest(line[a:b], SEED) for a, b in places], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    @F.arrow_udf("bigint")
    def simhashes(column: pa.Array) -> pa.Array:
        return pa.array([simhash(value, shingle_words) for value in texts(column)], pa.int64())

    return simhashes(text)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows, one per bit, each holding that bit of 64 values in every word."""
    padded = np.zeros(-(-len(values) // 64) * 64 + 64, np.uint64)
    padded[:len(values)] = values
    planes = np.empty((64, len(padded) // 64), np.uint64)
    for start in range(0, len(padded), 1 << 16):
        bits = np.unpackbits(padded[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        packed = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
        planes[:, start // 64:start // 64 + packed.shape[1] // 8] = packed.view(np.uint64)
    return planes


def _ahead(planes: np.ndarray, offset: int) -> np.ndarray:
    """The planes moved so that each value meets the one `offset` places further on."""
    words, bits = divmod(offset, 64)
    moved = np.zeros_like(planes)
    moved[:, :planes.shape[1] - words] = planes[:, words:]
    if bits:
        carried = np.zeros_like(moved)
        carried[:, :-1] = moved[:, 1:] << np.uint64(64 - bits)
        moved = (moved >> np.uint64(bits)) | carried
    return moved


def within_distance(planes: np.ndarray, others: np.ndarray, skip: np.ndarray,
                    distance: int) -> np.ndarray:
    """Pairs of equal place that differ in at most `distance` bits, one bit each.

    `skip` has a bit set for each pair that need not be looked at.
    """
    over = skip.copy()
    places = np.flatnonzero(~over)
    counters = np.zeros((distance.bit_length() + 1, len(places)), np.uint64)
    for bit in range(64):
        carry = planes[bit, places] ^ others[bit, places]
        if not carry.any():
            continue
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        passed = over[places] | _more_than(counters, distance)
        over[places] = passed
        alive = ~passed != 0
        if np.count_nonzero(alive) * 4 < 3 * len(places):
            places, counters = places[alive], counters[:, alive]
    return ~over


def _more_than(counters: np.ndarray, distance: int) -> np.ndarray:
    """Where the number spelled by the counters' bits exceeds the distance."""
    more = np.zeros_like(counters[0])
    equal = ~more
    for i in reversed(range(len(counters))):
        if distance >> i & 1:
            equal &= counters[i]
        else:
            more |= equal & counters[i]
            equal &= ~counters[i]
    return more


def close_pairs(groups: np.ndarray, values: np.ndarray, distance: int) -> np.ndarray:
    """Places (i, j) of all values of one group within the distance; groups lie together."""
    size_left = np.cumsum(np.concatenate(([True], groups[1:] != groups[:-1])))
    ends = np.searchsorted(size_left, size_left, side="right")
    places = np.arange(len(values))
    planes = bit_planes(values)
    found = []
    offset = 1
    while len(places):
        near = ends[places] - places > offset  # the value so far ahead is in the same group
        if near.sum() * 2 < len(places) and offset > 1:
            # Most groups are done: the planes are built anew for the others.
            wanted = np.isin(size_left[places], np.unique(size_left[places[near]]))
            places = places[wanted]
            planes = bit_planes(values[places])
            near = ends[places] - places > offset
        if not near.any():
            break
        width = planes.shape[1]
        offsets = range(offset, offset + min(int((ends[places] - places).max()) - offset,
                                             max(1, COMPARED_WORDS // width)))
        skip = np.ones((len(offsets), width * 64), np.uint8)
        for row, ahead in zip(skip, offsets):
            row[:len(places)] = ends[places] - places <= ahead
        hits = within_distance(np.tile(planes, len(offsets)),
                               np.concatenate([_ahead(planes, o) for o in offsets], axis=1),
                               np.packbits(skip, bitorder="little").view(np.uint64), distance)
        hits = np.flatnonzero(np.unpackbits(hits.view(np.uint8), bitorder="little"))
        at = places[hits % (width * 64)]
        found.append(np.stack([at, at + offset + hits // (width * 64)]))
        offset += len(offsets)
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints; `prints` has (id, bits)."""
    masks = [sum(0xFF << 8 * block for block in chosen)
             for chosen in combinations(range(BLOCKS), BLOCKS - distance)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    groups = F.explode(F.array(*[
        F.struct(F.lit(i).cast("short").alias("choice"), F.col("bits").bitwiseAND(F.lit(mask)).alias("part"))
        for i, mask in enumerate(signed)])).alias("group")
    members = prints.select(groups, "id", "bits").select("group.*", "id", "bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last group of a batch may go on in the next
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            choice, part, ids, bits = (c.to_numpy() for c in table.columns)
            new = (choice[1:] != choice[:-1]) | (part[1:] != part[:-1])
            last = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
            rest = table.slice(last)
            yield links(new[:max(last - 1, 0)], ids[:last], bits[:last])
        if rest is not None:
            choice, part, ids, bits = (c.to_numpy() for c in rest.columns)
            yield links(np.zeros(len(ids) - 1, bool), ids, bits)

    def links(new: np.ndarray, ids: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        group = np.concatenate(([0], np.cumsum(new))) if len(ids) else np.zeros(0, np.int64)
        a, b = close_pairs(group, bits.view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return (members.repartition("choice", "part").sortWithinPartitions("choice", "part")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The fingerprint and the component of every document: (id, bits, component).

    The component is the smallest id that can be reached over links.
    """
    prints = docs.select(F.col(id_column).alias("id"),
                         fingerprint(text_column, shingle_words).alias("bits")).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("id").alias("id")).checkpoint()
    components = connected_components(
        fingerprint_links(distinct.where("id is not null").select("id", "bits"), distance))
    of_bits = (distinct.join(components, distinct.id == components.node, "left")
               .select("bits", F.coalesce("component", "id").alias("component")).checkpoint())
    return prints.join(of_bits, "bits").select("id", "bits", "component")
