"""Removal of passages that earlier documents already have.

A word is removed if it lies in a run of `window` words that also occurs in a
document with a smaller id. The work is done in shards of documents:

1. From every window, the phrase of `PHRASE` words with the lowest hash is chosen.
   Equal windows choose equal phrases, and neighbouring windows mostly share one.
   Phrases that are confirmed to occur in several documents go to the shards that
   have them, as the place of one occurrence.
2. Each shard compiles its confirmed phrases into an Aho-Corasick automaton and
   streams its documents through it. The windows whose phrase the automaton finds
   are hashed, and the smallest id of every such window is looked up over all shards.
3. Each shard removes the windows that belong to a smaller id.

A shard hands on one row for each phrase or window, however many of its documents
repeat it, so a passage that a third of all documents share costs a row a shard.
Steps 2 and 3 read the same shuffled documents.
Windows are compared by 64-bit hashes of their words.

Defined results: a null text has no words; documents without id are kept as they
are and claim nothing; rows with equal ids remove nothing from one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapaudit.llm.shards import in_shards
from mapaudit.llm.text import texts as documents

PHRASE = 12
#: Bytes of text that are cut into words at a time before documents are in shards.
GROUP_BYTES = 1_000_000
#: Stands between the words of two texts; no word holds white space.
_BORDER = b"\n"
_BASE = np.uint64(0x9E3779B97F4A7C13)


def _rolled(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` codes, put together from runs of powers of two."""
    total, done = None, 0
    step, width = codes, 1
    while width <= length:
        if length & width:
            part = step[done:len(codes) - length + 1 + done]
            total = part if total is None else total + part * _power(done)
            done += width
        step = step[:-width] + step[width:] * _power(width) if len(step) > width else step[:0]
        width *= 2
    return total


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), exponent, 1 << 64))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of `width` values the place of the lowest, the first among equals."""
    places, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = places[:-step], places[step:]
        places = np.where(values[b] < values[a], b, a)
        reach += step
    return places


class Words:
    """The words of many texts in one list, so that numpy handles all texts at once."""

    def __init__(self, texts: Iterator[bytes]):
        self.words: list[bytes] = []
        begins, ends = [], []
        for text in texts:
            begins.append(len(self.words))
            self.words += text.split()
            ends.append(len(self.words))
            self.words.append(_BORDER)
        self.begins, self.ends = np.array(begins, np.int64), np.array(ends, np.int64)

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The number of the text that holds each place."""
        return np.searchsorted(self.begins, places, "right") - 1

    def hash_windows(self, window: int) -> None:
        """Sets the first word, hash and chosen phrase of every window that lies in one text."""
        left = np.repeat(self.ends, self.ends - self.begins + 1) - np.arange(len(self.words))
        self.starts = np.flatnonzero(left >= window)
        if not len(self.starts):
            self.hashes = self.phrase_at = self.phrases = self.starts
            return
        codes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        self.hashes = _rolled(codes, window)[self.starts].view(np.int64)
        phrases = _rolled(codes, PHRASE)
        self.phrases = phrases.view(np.int64)
        order = (phrases ^ (phrases >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        self.phrase_at = _lowest(order, window - PHRASE + 1)[self.starts]

    def occurrences(self, phrases: set[bytes]) -> np.ndarray:
        """Which words begin one of the phrases, found by an automaton of them all."""
        automaton = ahocorasick.Automaton()
        for phrase in phrases:  # one character for each byte, and a space at either end
            automaton.add_word(phrase.decode("latin-1"), len(phrase))
        found = np.zeros(len(self.words), bool)
        if len(automaton):
            automaton.make_automaton()
            line = b" ".join([b"", *self.words, b""]).decode("latin-1")
            at = np.array([end - length + 1 for end, length in automaton.iter(line)], np.int64)
            begins = np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1)
            found[np.searchsorted(begins, at, "right")] = True
        return found

    def phrase(self, place: int) -> bytes:
        return b" ".join([b"", *self.words[place:place + PHRASE], b""])


def _words_of(shard: pa.Table) -> Words:
    return Words(text for chunk in shard["text"].chunks for text in documents(chunk))


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in groups with about `GROUP_BYTES` of text (column `text`)."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(size // GROUP_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(size)]):
        yield batch.slice(start, end - start)


def remove_repeated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    window: int = 50) -> DataFrame:
    """Documents without repeated passages: (id, text, n_words, n_removed).

    The text is the words that stay, joined by single spaces. A window has at least
    `PHRASE` words.
    """
    docs = in_shards(docs, id_column, text_column).select("shard", "id", "text")

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch):
                found = Words(documents(group["text"]))
                found.hash_windows(window)
                at = np.unique(found.phrase_at)
                owner = found.owners(at)
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [group["shard"].take(rows), pa.array(found.phrases[at]), group["id"].take(rows),
                     pa.array(at - found.begins[owner])], names=["shard", "key", "id", "at"])

    def windows(shard: pa.Table, places: pa.Table) -> pa.Table:
        if not len(places):
            return pa.table({name: pa.array([], pa.int64()) for name in ("shard", "key", "low", "high")})
        shard = shard.filter(pc.is_valid(shard["id"]))
        found = _words_of(shard)
        ids = shard["id"].to_numpy()
        by_id = np.argsort(ids, kind="stable")
        # Rows with equal ids all offer the phrase at the place: one of them is meant.
        first, last = (np.searchsorted(ids[by_id], places["id"].to_numpy(), side) for side in ("left", "right"))
        confirmed = {found.phrase(found.begins[row] + at)
                     for low, high, at in zip(first.tolist(), last.tolist(), places["at"].to_pylist())
                     for row in by_id[low:high] if found.begins[row] + at + PHRASE <= found.ends[row]}
        known = found.occurrences(confirmed)
        found.hash_windows(window)
        hit = known[found.phrase_at]
        hashes, ids = found.hashes[hit], ids[found.owners(found.starts[hit])]
        order = np.lexsort((ids, hashes))
        hashes, ids = hashes[order], ids[order]
        first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] - 1))
        low, high = ids[first], ids[np.append(first[1:], len(hashes))[:len(first)] - 1]
        return pa.table({"shard": np.full(len(first), shard["shard"][0].as_py()), "key": hashes[first],
                         "low": low, "high": pa.array(high, mask=high == low)})

    def cut(shard: pa.Table, owned: pa.Table) -> pa.Table:
        found = _words_of(shard)
        gone = np.zeros(len(found.words) + 1, np.int64)
        if len(owned):
            hashes, owners = owned["key"].to_numpy(), owned["id"].to_numpy()
            order = np.argsort(hashes)
            hashes, owners = hashes[order], owners[order]
            found.hash_windows(window)
            at = np.minimum(np.searchsorted(hashes, found.hashes), len(hashes) - 1)
            # Documents without id are before all others, so nothing is taken from them.
            ids = pc.fill_null(shard["id"], np.iinfo(np.int64).min).to_numpy()
            later = owners[at] < ids[found.owners(found.starts)]
            starts = found.starts[later & (hashes[at] == found.hashes)]
            gone[starts] += 1
            gone[starts + window] -= 1
        stays = np.cumsum(gone)[:-1] <= 0
        n_kept = np.concatenate(([0], np.cumsum(stays)))
        n_kept = n_kept[found.ends] - n_kept[found.begins]
        n_words = found.ends - found.begins
        kept = [b" ".join(compress(found.words[begin:end], stays[begin:end].tolist()) if removed
                          else found.words[begin:end])
                for begin, end, removed in zip(found.begins, found.ends, n_words - n_kept)]
        return pa.table({"id": shard["id"], "text": pa.array(kept, pa.binary()).cast(pa.string()),
                         "n_words": n_words, "n_removed": n_words - n_kept})

    over_key = Window.partitionBy("key")
    # `first` takes both columns of a place from the same row; any occurrence in the shard will do.
    confirmed = (docs.where("id is not null")
                 .mapInArrow(phrases, "shard bigint, key bigint, id bigint, at bigint")
                 .groupBy("key", "shard").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                              F.first("id").alias("id"), F.first("at").alias("at"))
                 .withColumn("lowest", F.min("low").over(over_key))
                 .withColumn("highest", F.max("high").over(over_key))
                 .where("lowest < highest").select("shard", "id", "at"))
    shards = docs.groupBy("shard")
    owned = (shards.cogroup(confirmed.groupBy("shard"))
             .applyInArrow(windows, "shard bigint, key bigint, low bigint, high bigint")
             .withColumn("id", F.min("low").over(over_key)).where("id < coalesce(high, low)")
             .select("shard", "key", "id"))
    return (shards.cogroup(owned.groupBy("shard"))
            .applyInArrow(cut, "id bigint, text string, n_words bigint, n_removed bigint"))
