"""Token ids in files of directly addressable codes.

The ids of consecutive documents form a segment. An id is split into chunks of
eight bits, lowest first; level k holds the k-th chunk of all ids that reach it. A
bitmap at each level tells which ids go on to the next, and a rank directory holds
the number of set bits before every 512th position. Token i is read by stepping
down the levels: its place in the next level is the rank of its continuation bit.
So any token can be read without decoding the ones around it.

Files are Parquet with one row a segment, in order of document id: partition and
segment number, the tokens before it in its partition, document ids, token counts,
and the levels. A segment ends with the
document that takes it past `segment_tokens`.

Defined results: a null or empty text has only the end id; documents without id
come first; repeated ids stay apart, in the order of a hash of their text.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mapaudit.llm.bpe import byte_characters
from mapaudit.llm.text import texts

SEGMENT_TOKENS = 1_000_000
RANK_STEP = 512
CACHED_WORDS = 300_000
#: Visible ASCII and Latin-1 letters: normalisation only changes their case.
_PLAIN = "[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*"
#: Such letters and the marks behind them; the split pattern cuts between the two, and only there.
_LETTERS_AND_MARKS = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@\\[-`{-~]*)").fullmatch

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT = pa.schema([("partition", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL))])
SEGMENT_SQL = ("partition int, segment int, before bigint, doc_ids array<bigint>, counts array<bigint>, "
               "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a segment's ids."""
    levels = []
    while True:
        more = ids > 255
        steps = np.add.reduceat(more, np.arange(0, len(ids), RANK_STEP), dtype=np.int64) if len(ids) else ids[:0]
        ranks = np.concatenate(([0], np.cumsum(steps)))[:max(len(steps), 1)].astype(np.int64)
        levels.append({"chunks": (ids & 255).astype(np.uint8).tobytes(),
                       "more": np.packbits(more, bitorder="little").tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        ids = ids[more] >> 8


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One token of a segment, read without decoding any other."""
    token = shift = 0
    for level in levels:
        token |= level["chunks"][place] << shift
        if not level["more"][place // 8] >> place % 8 & 1:
            break
        step = place // RANK_STEP
        before = int.from_bytes(level["more"][step * RANK_STEP // 8:place // 8 + 1], "little")
        before &= (1 << place - step * RANK_STEP) - 1
        place = int.from_bytes(level["ranks"][8 * step:8 * step + 8], "little") + before.bit_count()
        shift += 8
    return token


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All tokens of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks),
                             bitorder="little").astype(bool)
        chunks[more] |= ids << np.uint32(8)
        ids = chunks
    return ids


class WordEncoder:
    """Encodes texts whose vocabulary never joins words across white space.

    New words are lower-cased and cut by the split pattern of the vocabulary file, and
    each distinct piece goes through the library's BPE model once. Words with characters
    that the file's other steps could change, or with a special token, take the library's
    whole way. Encoded words are kept, up to twice `CACHED_WORDS`, and as many pieces.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.cut = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = "|".join(re.escape(token["content"]) for token in content["added_tokens"])
        self.plain = re.compile(f"(?!.*(?:{special})){_PLAIN}" if special else _PLAIN).fullmatch
        self.pieces = _Pieces(self.tokenizer.model)
        self.words = _Words(self._encoded, {})

    def __call__(self, text: bytes) -> bytes:
        if len(self.words) > CACHED_WORDS:
            self.words.older = {}
            self.words = _Words(self._encoded, self.words)
        if len(self.pieces) > 2 * CACHED_WORDS:
            self.pieces.clear()
        return b"".join(map(self.words.__getitem__, text.split()))

    def _encoded(self, word: bytes) -> bytes:
        if word.isalpha():
            return self.pieces[word.lower().decode()]
        text = word.decode()
        simple = _LETTERS_AND_MARKS(text)
        if simple:
            letters, marks = simple.groups()
            return self.pieces[letters.lower()] + (self.pieces[marks] if marks else b"")
        if self.plain(text):
            return b"".join(map(self.pieces.__getitem__, self.cut(text.lower())))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class _Words(dict):
    """Token ids of words, taken from older ones or worked out when first asked for."""

    def __init__(self, encoded: Callable[[bytes], bytes], older: dict[bytes, bytes]):
        super().__init__()
        self.encoded, self.older = encoded, older

    def __missing__(self, word: bytes) -> bytes:
        # Reading `older` with `get` works out nothing there.
        ids = self[word] = self.older.get(word) or self.encoded(word)
        return ids


class _Pieces(dict):
    """Token ids of lower-case pieces, worked out when first asked for."""

    def __init__(self, model):
        super().__init__()
        self.tokenize = model.tokenize
        self.shown = {byte: character for character, byte in byte_characters().items()}

    def __missing__(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else "".join(map(self.shown.__getitem__, piece.encode()))
        ids = self[piece] = array("I", [token.id for token in self.tokenize(shown)]).tobytes()
        return ids


def write_tokens(docs: DataFrame, path: str, encoder: Callable[[], Callable[[bytes], bytes]],
                 end_id: int, id_column: str = "doc_id", text_column: str = "text",
                 segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode all documents and write them to `path` in ascending order of id."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(), np.uint32(end_id).tobytes()
        partition, number = TaskContext.get().partitionId(), 0
        doc_ids, coded, size, before = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            row = {"partition": partition, "segment": number, "before": before, "doc_ids": doc_ids,
                   "counts": [len(c) // 4 for c in coded],
                   "levels": pack(np.frombuffer(b"".join(coded), np.uint32))}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                doc_ids.append(doc_id)
                coded.append(encode(text) + end)
                size += len(coded[-1]) // 4
                if size >= segment_tokens:
                    yield segment()
                    number += 1
                    before += size
                    doc_ids, coded, size = [], [], 0
        if doc_ids:
            yield segment()

    ordered = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    order = [F.asc_nulls_first("id"), F.xxhash64("text")]
    (ordered.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(segments, SEGMENT_SQL).write.parquet(path))


def read_tokens(stored: DataFrame) -> DataFrame:
    """Every document of the files: (id, start, ids), `start` counting all tokens before it."""
    size = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    start = F.sum("size").over(Window.orderBy("partition")) - F.col("size")
    parts = (stored.groupBy("partition").agg(F.sum(size).alias("size"))
             .select("partition", start.alias("part_start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                ends = np.cumsum(counts)
                ids = pa.array(unpack(row["levels"]).view(np.int32))
                offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - counts),
                     pa.ListArray.from_arrays(offsets, ids)], names=["id", "start", "ids"])

    # One row for each task that wrote: small enough to order in one place and to broadcast.
    return (stored.join(F.broadcast(parts), "partition")
            .select((F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "counts", "levels")
            .mapInArrow(documents, "id bigint, start bigint, ids array<int>"))
