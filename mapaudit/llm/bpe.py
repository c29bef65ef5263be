"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

A vocabulary file gives the tokens and the merges by rank. Distinct new words of
many texts go through the merges together: their symbols lie in one flat array,
and each round looks up all neighbouring pairs by binary search over the sorted
pair keys. It merges the lowest-ranked pair of every word, and every other pair
that no lower-ranked merge can still take apart, so that even a very long word
needs few rounds. A word leaves the array when no pair of it is known. Encoded
words are kept per worker, up to twice `CACHED_WORDS`, so that a frequent word is
merged once.

Defined results: a null or empty text has no tokens; the string of a special
token in a text becomes that token; decoding gives the text back exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from mapaudit.llm.text import per_worker

CACHED_WORDS = 200_000
#: In shorter words, looking for more than one merge a round costs more than it saves.
LONG_WORD = 32
#: Characters of text whose new words are merged together.
BATCH_CHARACTERS = 1_000_000

#: Where byte-level BPE may not merge: contractions, letters, digits, other signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Marks a piece without a space before it; no word that follows a space starts like this.
WITHOUT_SPACE = "\n"
_RARE_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_SPACE_THEN_SPACE = regex.compile(r" (?=\s|$)")


def _space_before_space(text: str) -> bool:
    """Whether white space or the end follows any space, so that words can't be cut there."""
    return ("  " in text or " \n" in text or text.endswith(" ")
            or bool(_RARE_SPACE.search(text) and _SPACE_THEN_SPACE.search(text)))


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class LowestRank:
    """Looks up the lowest rank of each key by binary search; keys come in rank order."""

    def __init__(self, keys: np.ndarray):
        self.none = len(keys)
        self.keys, self.ranks = np.unique(keys, return_index=True)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], self.none)


class Vocabulary:
    """Tokens and merges of a byte-level BPE vocabulary file in JSON."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        to_byte = byte_characters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes = [b""] * (1 + max(*ids.values(), *self.special.values()))
        for token, i in ids.items():
            self.bytes[i] = bytes(to_byte[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.size = len(self.bytes)
        self.of_byte = np.zeros(256, np.int64)
        for character, byte in to_byte.items():
            self.of_byte[byte] = ids[character]
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        left = np.array([ids[a] for a, _ in merges], np.int64)
        right = np.array([ids[b] for _, b in merges], np.int64)
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)
        self.pairs = LowestRank(left * self.size + right)
        self.first = np.array([b[0] if b else 0 for b in self.bytes], np.int64)
        self.last = np.array([b[-1] if b else 0 for b in self.bytes], np.int64)
        self.from_left = LowestRank(self.last[left] * self.size + right)
        self.from_right = LowestRank(self.first[right] * self.size + left)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words after one another, and how many each word has."""
        none = self.pairs.none
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        rank = np.full(len(symbols), none)
        changed = np.ones(len(symbols), bool)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            last = np.append(starts[1:], len(symbols)) - 1
            look = np.flatnonzero(changed[:-1] | changed[1:])
            rank[look] = self.pairs(symbols[look] * self.size + symbols[look + 1])
            rank[last] = none
            sizes = last - starts + 1
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            long = np.repeat(sizes > LONG_WORD, sizes)
            keep = lowest < none
            if not keep.all():
                done.append((owner[~keep], symbols[~keep]))
            picked = self._mergeable(symbols, rank, lowest, starts, changed, long)
            changed[:] = False
            changed[picked] = True
            symbols[picked] = self.made[rank[picked]]
            keep[picked + 1] = False
            symbols, owner, rank, changed = symbols[keep], owner[keep], rank[keep], changed[keep]
        owner = np.concatenate([o for o, _ in done] or [owner])
        symbols = np.concatenate([s for _, s in done] or [symbols])
        return (symbols[np.argsort(owner, kind="stable")].astype(np.int32),
                np.bincount(owner, minlength=len(words)))

    def _mergeable(self, symbols: np.ndarray, rank: np.ndarray, lowest: np.ndarray,
                   starts: np.ndarray, changed: np.ndarray, long: np.ndarray) -> np.ndarray:
        """Places of the pairs that merge in this round; none of them overlap."""
        none = self.pairs.none
        at = np.flatnonzero((rank == lowest) & (rank < none))
        # In a run such as "aaaa" the pairs overlap: every other one is merged, from the left.
        first = np.diff(at, prepend=-2) != 1
        in_run = np.arange(len(at)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        at = at[in_run % 2 == 0]
        # Others are safe if no lower-ranked merge could join their parts to a neighbour.
        # This is only looked for in long words. Those that were not safe stay so until a symbol beside them changes.
        near = np.concatenate(([False], changed, [False, False]))
        near = near[:-3] | near[1:-2] | near[2:-1] | near[3:]
        others = np.flatnonzero(near & (rank > lowest) & (rank < none) & long)
        before = self.last[symbols[others - 1]] * self.size + symbols[others]
        after = self.first[symbols[(others + 2) % len(symbols)]] * self.size + symbols[others + 1]
        begins = np.zeros(len(symbols) + 2, bool)
        begins[starts] = begins[len(symbols)] = True
        safe = (begins[others] | (self.from_left(before) > rank[others])) \
            & (begins[others + 2] | (self.from_right(after) > rank[others]))
        return np.concatenate((at, others[safe]))

    def _chunks(self, text: str) -> list[str]:
        """The text in pieces across which nothing merges.

        Mostly these are words, each standing for itself and the space before it; a
        piece with no space before it is marked by `WITHOUT_SPACE`.
        """
        parts = [text]
        if self.special_split and any(s in text for s in self.special):
            parts = self.special_split.split(text)
        chunks: list[str] = []
        for part in parts:
            if part in self.special:
                chunks.append(WITHOUT_SPACE + part)
            elif _space_before_space(part):
                chunks += [WITHOUT_SPACE + piece for piece in SPLIT.findall(part)]
            elif part:
                words = part.split(" ")
                words[0] = WITHOUT_SPACE + words[0]
                chunks += words if len(words[0]) > 1 else words[1:]
        return chunks

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, in order."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(self._chunks(text))
            size += len(text)
            if size >= BATCH_CHARACTERS:
                yield from self._encoded(waiting)
                waiting, size = [], 0
        yield from self._encoded(waiting)

    def _encoded(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.words) > CACHED_WORDS:
            self.words, self.older = {}, self.words
        words, older = self.words, self.older
        new = set().union(*texts).difference(words)
        words.update((chunk, older[chunk]) for chunk in new if chunk in older)
        self._learn([chunk for chunk in new if chunk not in older])
        for chunks in texts:
            yield np.frombuffer(b"".join(map(words.__getitem__, chunks)), np.int32)

    def _learn(self, chunks: list[str]) -> None:
        """Merge new chunks and keep their token ids."""
        pieces: list[str] = []
        counts = []
        for chunk in chunks:
            text = chunk[1:] if chunk[0] == WITHOUT_SPACE else " " + chunk
            if chunk.isalpha() or text in self.special:
                found = [text]
            elif chunk[:-1].isalpha() and chunk[-1] in ".,;:!?":
                found = [text[:-1], text[-1]]
            else:
                found = SPLIT.findall(text)
            pieces += found
            counts.append(len(found))
        ids, lengths = self.merge([piece.encode() for piece in pieces])
        ends = np.cumsum(lengths)[np.cumsum(counts) - 1] * ids.itemsize if chunks else []
        flat, start = ids.tobytes(), 0
        for chunk, end in zip(chunks, np.asarray(ends).tolist()):
            self.words[chunk] = flat[start:end]
            start = end
        for token, i in self.special.items():
            self.words[WITHOUT_SPACE + token] = np.int32(i).tobytes()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def _ids(vocabulary: Vocabulary, column: pa.Array) -> pa.ListArray:
    rows = list(vocabulary.encode(value.as_py() or "" for value in column))
    offsets = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))


def _texts(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    return pa.array((vocabulary.decode(value.values.to_numpy().tolist() if value.is_valid else [])
                     for value in ids), pa.string())


def encode(text: str | Column, vocabulary_path: str) -> Column:
    """Token ids of a text column, as an array of integers."""
    vocabulary = per_worker(lambda: Vocabulary(vocabulary_path))

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        return _ids(vocabulary(), column)

    # Spark may not encode anew for each use of the column.
    return ids.asNondeterministic()(text)


def decode(ids: str | Column, vocabulary_path: str) -> Column:
    """The text of a column of token ids; null ids give an empty text."""
    vocabulary = per_worker(lambda: Vocabulary(vocabulary_path))

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return _texts(vocabulary(), column)

    return text(ids)


def round_trip(text: str | Column, vocabulary_path: str) -> Column:
    """Token ids of a text column and the text that they decode to, as a struct (ids, decoded).

    A task does both in one Python worker with one vocabulary. `decode` of an `encode`d
    column takes two workers at a time, and each keeps its memory for later tasks.
    """
    vocabulary = per_worker(lambda: Vocabulary(vocabulary_path))

    @F.arrow_udf("ids array<int>, decoded string")
    def both(column: pa.Array) -> pa.Array:
        ids = _ids(vocabulary(), column)
        return pa.StructArray.from_arrays([ids, _texts(vocabulary(), ids)], names=["ids", "decoded"])

    return both.asNondeterministic()(text)
