"""Phrases whose words occur together more often than apart, by dynamic itemset counting.

The texts are dealt into shards, which are scanned in turn, over and over. Words are counted
from the first scan on. A longer phrase joins in with the scan after the one in which both
of its subphrases (all words but the last, all but the first) have reached the
threshold, and is counted for one full cycle, so it has then met every text once. Phrases of
all lengths are thus counted in the same scans, and most word sequences never.

What has reached the threshold is told to the tasks as two tables, `2 ** slot_bits` bytes
together, whatever the number of phrases: a phrase's hash gives a slot in each, and the later of
both the scan from which longer phrases may use it. Phrases whose slots others have filled may
start too early, which costs a little work; their counts are exact, as each still gets one full
cycle. With one table, that work would grow much faster with the text.

Counts travel packed: a row holds those of one bucket of hashes, sorted, so that most of their bytes
compress well. Phrases that the tables already know are no longer sent.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapaudit.llm.text import LOWER_ASCII
from mapaudit.operators.skew import salted_left_join
from mapaudit.session import new_run_folder

SHARDS = 2  # more would start longer phrases sooner, but add up the counts so far more often
BLOCK_BYTES = 16_000_000
SPAN_TOKENS = 500_000  # as many are counted at once, which bounds a task's memory
SLOT_BITS = 24
RUN_BYTES = 1_000_000  # of text are cut into words at once
PACKED_KEYS = 1_500_000  # about as many counts are sorted and added up at once in a task
_CUT = b"\xff"  # marks the end of a piece; never part of UTF-8
_CLEAN = bytes.maketrans(b".,;:!?\n\v\f\r\t", _CUT * 10 + b" ")
_BLOCKS = "shard int, lang string, n bigint, words binary, hashes binary, tokens binary"
# A key has 40 bits of a phrase's hash and 8 of its last scan; its 10 highest bits are the bucket.
_COUNTS = "bucket int, reached boolean, size int, counts binary"
_PACKED = pa.schema([("bucket", pa.int32()), ("reached", pa.bool_()), ("size", pa.int32()), ("counts", pa.binary())])
_BUCKET_SHIFT = 38
_PHRASES = "lang string, phrase string, n bigint"
_TEXTS = "bucket int, lang string, size int, length bigint, phrases binary, counts binary"
_PACKED_PHRASES = pa.schema([("bucket", pa.int32()), ("lang", pa.string()), ("size", pa.int32()),
                             ("length", pa.int64()), ("phrases", pa.binary()), ("counts", pa.binary())])


def _block(lang: str, texts: list[bytes], shard: int) -> dict:
    """Texts of one language as places in a list of distinct words; place 0 ends a piece."""
    text = (_CUT + _CUT.join(texts)).translate(LOWER_ASCII).translate(_CLEAN)
    runs, start = [], 0
    while start < len(text):
        end = text.find(_CUT, start + RUN_BYTES)
        end = len(text) if end < 0 else end
        runs.append(pa.array(text[start:end].replace(_CUT, b" " + _CUT + b" ").split(), pa.large_binary()).dictionary_encode())
        start = end
    coded = pa.chunked_array(runs).unify_dictionaries()
    words = coded.chunk(0).dictionary.to_pylist()
    tokens = np.concatenate([run.indices.to_numpy() for run in coded.chunks]).astype("<i4", copy=False)
    seed = zlib.crc32(lang.encode())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in words), "<u8", len(words))
    return {"shard": shard, "lang": lang, "n": int(np.count_nonzero(tokens)), "words": b"\n".join(words),
            "hashes": hashes.tobytes(), "tokens": tokens.tobytes()}


def _blocks(docs: DataFrame, shards: int, block_bytes: int) -> DataFrame:
    """The documents (lang, text) as blocks of whole texts, about `block_bytes` together."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("shard", pa.int32()), ("lang", pa.string()), ("n", pa.int64()),
                            *[(name, pa.binary()) for name in ("words", "hashes", "tokens")]])
        held: dict[str, list[bytes]] = {}
        size, turn = 0, TaskContext.get().partitionId()

        def flush():
            for lang, texts in held.items():
                yield pa.RecordBatch.from_pylist([_block(lang, texts, turn % shards)], schema)
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                text = text.as_py() or b""
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size >= block_bytes:
                    yield from flush()
                    size, turn = 0, turn + 1
        yield from flush()
    return docs.mapInArrow(build, _BLOCKS)


def _codes(tokens: np.ndarray, places: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """A number for the phrase of `size` words at each place, the same only for equal phrases."""
    codes = tokens[places].astype(np.int64)
    for ahead in range(1, size):
        if len(codes) and int(codes.max()) >= (1 << 62) // n_words:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * n_words + tokens[places + ahead]
    return codes


def _slot_of(hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """What the tables, whose length is a power of two, say for each hash: 0 unless all know it."""
    tables = np.atleast_2d(slots)
    length = tables.shape[1]
    known = tables[0][hashes >> np.uint64(65 - length.bit_length())]
    for table in tables[1:]:
        other = table[hashes >> np.uint64(24) & np.uint64(length - 1)]
        known = np.maximum(known, other) * ((known > 0) & (other > 0))
    return known


class Block:
    """A block's tokens, and the hashes of the phrases that start at each of them."""

    def __init__(self, row: dict):
        self.lang = row["lang"]
        self.words = row["words"]
        self.tokens = np.frombuffer(row["tokens"], "<i4")
        self.hashes = np.frombuffer(row["hashes"], "<u8")

    def spans(self) -> list[np.ndarray]:
        """The tokens in stretches of about `SPAN_TOKENS`, cut only where a piece ends."""
        ends = np.flatnonzero(self.tokens == 0)
        nearest = np.searchsorted(ends, np.arange(SPAN_TOKENS, len(self.tokens), SPAN_TOKENS))
        return np.split(self.tokens, np.unique(ends[nearest[nearest < len(ends)]]))

    def open_phrases(self, tokens: np.ndarray, slots: np.ndarray,
                     max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the places of phrases that may be counted, and there their hashes and first scans.

        A phrase is open once both of its subphrases have a scan in their slots.
        """
        places = np.flatnonzero(tokens)
        hashes, starts = self.hashes[tokens[places]], np.zeros(len(places), np.uint8)
        yield 1, places, hashes, starts
        for size in range(2, max_words + 1):
            known = _slot_of(hashes, slots)
            # An older phrase may have the slot; this one still can't have been counted before its start.
            usable = np.flatnonzero(known > 0)
            known, places, hashes = np.maximum(known, starts)[usable], places[usable], hashes[usable]
            both = np.flatnonzero(places[1:] == places[:-1] + 1)
            last = self.hashes[tokens[places[both] + size - 1]] ^ np.uint64(size)
            hashes = hashes[both] * np.uint64(0x9E3779B97F4A7C15) + last * np.uint64(0xC2B2AE3D27D4EB4F)
            places, starts = places[both], np.maximum(known[both], known[both + 1])
            yield size, places, hashes, starts

    def count(self, slots: np.ndarray, scan: int, shards: int, max_words: int) -> Iterator[pa.RecordBatch]:
        """(key, n) of the phrases that are being counted in this scan."""
        for tokens in self.spans():
            for _, _, hashes, starts in self.open_phrases(tokens, slots, max_words):
                counted = (starts <= scan) & (scan < starts.astype(int) + shards)
                ends = starts[counted].astype(np.uint64) + np.uint64(shards - 1)
                keys, n = np.unique(hashes[counted] >> np.uint64(24) << np.uint64(8) | ends, return_counts=True)
                yield from _slices(pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"]))

    def texts(self, slots: np.ndarray, max_words: int) -> Iterator[pa.RecordBatch]:
        """The phrases that have reached the threshold and their counts, packed in a row for each bucket."""
        listed = pa.array(self.words.split(b"\n"), pa.large_binary())
        for size, places, hashes, _ in self.open_phrases(self.tokens, slots, max_words):
            known = _slot_of(hashes, slots) > 0
            places, buckets = places[known], (hashes[known] >> np.uint64(54)).astype(np.int32)
            del hashes, known
            _, first, n = np.unique(_codes(self.tokens, places, size, len(listed)), return_index=True, return_counts=True)
            # Within a bucket, phrases that begin with the same word stay together, which compresses best.
            order = np.argsort(buckets[first], kind="stable")
            places, buckets, n = places[first[order]], buckets[first[order]], n[order]
            starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            for some in np.array_split(starts, len(n) // 200_000 + 1):
                if len(some):
                    end = np.searchsorted(buckets, buckets[some[-1]], "right")
                    words = [listed.take(pa.array(self.tokens[places[some[0]:end] + ahead])) for ahead in range(size)]
                    phrases = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))
                    ends = np.append(some, end)
                    lines = pc.binary_join(pa.LargeListArray.from_arrays(ends - some[0], phrases),
                                           pa.scalar(b"\n", pa.large_binary()))
                    packed = [pa.compress(line.as_buffer(), "zstd", asbytes=True) for line in lines]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets[some]), pa.repeat(self.lang, len(some)), pa.array(np.diff(ends), pa.int32()),
                         pc.binary_length(lines), pa.array(packed, pa.binary()),
                         pa.array([_squeeze(n[i:j]) for i, j in zip(ends, ends[1:])], pa.binary())], schema=_PACKED_PHRASES)


def _slices(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), 100_000):
        yield rows.slice(start, 100_000)


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers: all their first bytes, then all second ones and so on."""
    return pa.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _restore(squeezed: pa.Buffer, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(squeezed, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.int64)[:, 0]


def _added_up(held: list[np.ndarray]) -> np.ndarray:
    """Keys and their counts, two rows of numbers, sorted and with each key once."""
    keys, n = np.concatenate(held, axis=1)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return np.stack([keys[first], np.add.reduceat(n[order], first)]) if len(keys) else np.stack([keys, n])


def _pack(counts: np.ndarray, reached: bool = False) -> pa.RecordBatch:
    """Sorted keys and their counts as a row for each bucket."""
    buckets, starts = np.unique(counts[0] >> _BUCKET_SHIFT, return_index=True)
    parts = np.split(counts, starts[1:], axis=1) if len(starts) else []
    packed = [_squeeze(part.reshape(-1)) for part in parts]
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets, pa.int32()), pa.array([reached] * len(parts), pa.bool_()),
         pa.array([part.shape[1] for part in parts], pa.int32()), pa.array(packed, pa.binary())], schema=_PACKED)


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The bucket of each row, and its keys and their counts."""
    for batch in batches:
        for bucket, size, packed in zip(batch["bucket"].to_pylist(), batch["size"].to_pylist(), batch["counts"]):
            yield bucket, _restore(packed.as_buffer(), 2 * size).reshape(2, size)


def _packed_news(counts: Iterable[pa.RecordBatch], slots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack the counts (key, n) of the phrases that the tables don't know yet."""
    held, size = [], 0
    for batch in counts:
        keys, n = batch["key"].to_numpy(), batch["n"].to_numpy()
        new = _slot_of(keys.view(np.uint64) >> np.uint64(8) << np.uint64(24), slots) == 0
        held.append(np.stack([keys[new], n[new]]))
        size += held[-1].shape[1]
        if size >= PACKED_KEYS:
            yield _pack(_added_up(held))
            held, size = [], 0
    if size:
        yield _pack(_added_up(held))


def _count(counts: np.ndarray | pa.Table) -> int:
    return counts.shape[0] if isinstance(counts, pa.Table) else counts.shape[1]


def _in_buckets(rows: Iterable[tuple], add_up: Callable, most: int) -> Iterator:
    """Add up counts (bucket, counts), sorted by bucket: the totals of some whole buckets at a time.

    What is held is added up whenever it has `most` counts or has doubled, so memory follows the different phrases.
    """
    held, size, limit, last = [], 0, most, None
    for bucket, counts in rows:
        if size >= most and bucket != last:
            yield add_up(held)
            held, size, limit = [], 0, most
        elif size >= limit:
            held = [add_up(held)]
            size = _count(held[0])
            limit = max(most, 2 * size)
        held.append(counts)
        size, last = size + _count(counts), bucket
    if held:
        yield add_up(held)


def _packed_totals(batches: Iterable[pa.RecordBatch], scan: int, min_count: int) -> Iterator[pa.RecordBatch]:
    """Of packed counts, sorted by bucket, the totals that reach the threshold and those still being counted."""
    for counts in _in_buckets(_unpack(batches), _added_up, PACKED_KEYS):
        reached = counts[1] >= min_count
        yield _pack(counts[:, reached], True)
        yield _pack(counts[:, ~reached & (counts[0] & 255 > scan)])


def _phrase_totals(batches: Iterable[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n) of the packed phrases, sorted by bucket, that reach the threshold."""
    def unpacked() -> Iterator[tuple[int, pa.Table]]:
        for batch in batches:
            for row in range(len(batch)):
                bucket, lang, size, length = (batch[name][row].as_py() for name in ("bucket", "lang", "size", "length"))
                lines = pa.decompress(batch["phrases"][row].as_buffer(), length, "zstd", asbytes=True)
                yield bucket, pa.table({"lang": pa.repeat(lang, size), "phrase": pa.array(lines.split(b"\n"), pa.large_binary()),
                                        "n": _restore(batch["counts"][row].as_buffer(), size)})

    def add_up(held: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return found.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])

    for found in _in_buckets(unpacked(), add_up, PACKED_KEYS // 3):
        found = found.filter(pc.greater_equal(found["n"], min_count))
        phrases = found["phrase"].cast(pa.large_string()).cast(pa.string())
        yield from found.set_column(1, "phrase", phrases).to_batches(100_000)


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, counts in _unpack(batches):
        yield pa.RecordBatch.from_arrays([pa.array(counts[0])], names=["key"])


def _mark_reached(slots: np.ndarray, reached: DataFrame, scan: int) -> None:
    """Enter the phrases in both tables, as usable from the next scan on, where none was before.

    Spark gathers the slots as bitmaps of 32,768 each, so the driver gets at
    most one bit a slot.
    """
    length, flat = slots.shape[1], slots.reshape(-1)
    slot = F.col("slot") + 1
    reached = reached.select(F.explode(F.array(
        F.shiftrightunsigned("key", 49 - length.bit_length()),
        F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(length - 1)) + length)).alias("slot"))
    maps = (reached.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    for row in maps.toLocalIterator():
        part = flat[(row.bucket - 1) * 32_768:row.bucket * 32_768]
        part[(np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")[:len(part)] > 0) & (part == 0)] = scan + 1


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10,
                  shards: int = SHARDS, block_bytes: int = BLOCK_BYTES,
                  slot_bits: int = SLOT_BITS) -> tuple[DataFrame, DataFrame]:
    """Count the frequent phrases of `docs`, which has the columns lang and text.

    Returns (lang, phrase, size, n) of all phrases of up to `max_words` words that occur
    `min_count` times or more in their language, and (lang, n) with all word occurrences.
    """
    spark = docs.sparkSession
    work = new_run_folder(spark, "phrases")
    _blocks(docs, shards, block_bytes).write.partitionBy("shard").parquet(f"{work}/blocks", compression="zstd")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{work}/blocks")
    slots = np.zeros((2, 1 << (slot_bits - 1)), np.uint8)
    for scan in range(max_words * shards):  # by then every phrase has had its cycle
        table = spark.sparkContext.broadcast(slots.tobytes())

        def count(batches: Iterator[pa.RecordBatch], scan=scan, table=table) -> Iterator[pa.RecordBatch]:
            slots = np.frombuffer(table.value, np.uint8).reshape(2, -1)
            counts = (found for block in _read(batches) for found in block.count(slots, scan, shards, max_words))
            yield from _packed_news(counts, slots)

        def add_up(batches: Iterator[pa.RecordBatch], scan=scan) -> Iterator[pa.RecordBatch]:
            yield from _packed_totals(batches, scan, min_count)

        found = blocks.where(F.col("shard") == scan % shards).drop("shard").mapInArrow(count, _COUNTS)
        if scan:
            earlier = spark.read.schema(_COUNTS).parquet(f"{work}/counts/{scan - 1}")
            found = found.union(earlier.where(~F.col("reached")))
        (found.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add_up, _COUNTS)
         .write.parquet(f"{work}/counts/{scan}"))
        reached = spark.read.schema(_COUNTS).parquet(f"{work}/counts/{scan}").where("reached")
        _mark_reached(slots, reached.mapInArrow(_keys, "key bigint"), scan)
        table.destroy()
    table = spark.sparkContext.broadcast(slots.tobytes())

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _read(batches):
            yield from block.texts(np.frombuffer(table.value, np.uint8).reshape(2, -1), max_words)

    def add_up_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _phrase_totals(batches, min_count)

    frequent = (blocks.drop("shard").mapInArrow(texts, _TEXTS)
                .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add_up_texts, _PHRASES)
                .select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "n").checkpoint())
    return frequent, blocks.groupBy("lang").agg(F.sum("n").alias("n"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for place in range(len(batch)):
            yield Block({"lang": batch["lang"][place].as_py(), "words": batch["words"][place].as_py(),
                         "tokens": batch["tokens"][place].as_buffer(), "hashes": batch["hashes"][place].as_buffer()})


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a^2 / (left right)), in decimals of 38 digits, so nothing is rounded."""
    a, left, right = (n.cast("decimal(16,0)") for n in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The counts of both parts and the score at each phrase's weakest cut."""
    words = F.split("phrase", " ")
    cuts = (phrases.select("lang", "phrase", "a", "size", words.alias("words"),
                           F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", F.posexplode(F.array(
                _phrase(F.slice("words", F.lit(1), F.col("cut"))),
                _phrase(F.slice("words", F.col("cut") + 1, F.col("size"))))).alias("side", "part")))
    # Common words begin or end very many phrases.
    parts = salted_left_join(cuts, counts.select("lang", F.col("phrase").alias("part"), "n"),
                             ["lang", "part"], [F.col("phrase"), F.col("cut")])
    # Dealt out by phrase, both aggregates find their rows together.
    return (parts.select("lang", "phrase", "a", "cut", "side", "n").repartition("lang", "phrase")
            .groupBy("lang", "phrase", "a", "cut")
            .agg(F.max(F.when(F.col("side") == 0, F.col("n"))).alias("l"),
                 F.max(F.when(F.col("side") == 1, F.col("n"))).alias("r"))
            .withColumn("score", cut_score(F.col("a"), F.col("l"), F.col("r")))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))


def _without_parts(phrases: DataFrame, share: int) -> DataFrame:
    """Leave out phrases that a longer one contains, if it makes up `share` % of their occurrences."""
    longer = phrases.withColumn("words", F.split("phrase", " "))
    for size in range(2, phrases.agg(F.max("size")).first()[0] or 0):
        part = _phrase(F.slice("words", F.col("start"), F.lit(size)))
        most = (longer.where(F.col("size") > size)
                .select("lang", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - size + 1)).alias("start"))
                .groupBy("lang", part.alias("phrase")).agg(F.max("a").alias("around")))
        phrases = (phrases.join(most, ["lang", "phrase"], "left")
                   .where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("a"))).drop("around"))
    return phrases


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, contained_share: int = 50,
                 per_language: int = 2000, **counting: int) -> DataFrame:
    """The highest-scoring phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    `docs` has the columns lang and text; others are not looked at. Texts are cut into pieces
    at punctuation and line ends, and phrases lie within a piece. A phrase with `a`
    occurrences scores by its weakest cut into two parts with `l` and `r`. Phrases mostly seen
    inside a longer one are left out. Ties go to the more frequent phrase, then by
    text. A null language counts as `und`, a null text as empty; an empty table gives no rows.
    `counting` may set the shards, block_bytes and slot_bits of `count_phrases`.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts, words = count_phrases(docs, max_words, min_count, **counting)
    phrases = counts.where(F.col("size") > 1).withColumnRenamed("n", "a")
    scored = _scored(_without_parts(phrases, contained_share), counts)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of many parts first, so that no task sorts a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    top = (scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= per_language)
           .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
           .where(F.col("rank") <= per_language))
    return top.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase",
                                          "a", "l", "r", "n", "score")
