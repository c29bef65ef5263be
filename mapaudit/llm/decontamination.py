"""Benchmark decontamination with a generalised suffix automaton.

Test items and documents are normalised to lower-case words (runs of letters,
digits and all non-ASCII characters). One automaton accepts every word sequence
that occurs in any item. A document streams through it word by word while the
automaton tracks the longest suffix read so far that some item contains. A span
is a leak when it is at least `min_words` long, or when it covers a whole item
that is shorter than that.

Items are the stated query set: they pass the driver in blocks of at most
`block_words` words (longer single items form a block of their own), each block
becomes one broadcast automaton, and every document meets every block. The
documents are read once and not shuffled.

Defined results: a null or empty text has no words and no leak; null and empty
items match nothing; an item without id is reported as an empty id; repeated
items count once per id; extra columns are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapaudit.llm.text import struct_array, texts

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: Maps separators to spaces and A-Z to a-z; every other byte belongs to a word.
NORMALISE = bytes.maketrans(_SEPARATORS + _UPPER, b" " * len(_SEPARATORS) + _UPPER.lower())
_WORD = re.compile(rb"[^ ]+")


class ItemAutomaton:
    """Suffix automaton over the word sequences of a block of items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], min_words: int):
        self.min_words = min_words
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words])
                 for name, words in items if words]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((min(len(words), min_words) for _, words in coded), default=1)
        self._mark(coded)

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the item that ends in state `last`."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._new(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            if self.length[target] != self.length[at] + 1:
                target = self._split(at, word, target)
            self.link[state] = target
        return state

    def _new(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter sequences of `target` a state of their own."""
        twin = self._new(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = twin
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = twin
            at = self.link[at]
        return twin

    def _holding(self, state: int, words: int) -> int:
        """The state of the last `words` words of a match that ends in `state`."""
        while self.length[self.link[state]] >= words:
            state = self.link[state]
        return state

    def _mark(self, coded: list[tuple[str, list[int]]]) -> None:
        """Note which items hold each window, and where short items end."""
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        self.window = list(range(len(self.link)))
        for state in order:
            if self.length[self.link[state]] >= self.min_words:
                self.window[state] = self.window[self.link[state]]
        self.holders: dict[int, set[str]] = {}
        ends: dict[int, list[tuple[int, str]]] = {}
        for name, words in coded:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= self.min_words:
                    self.holders.setdefault(self.window[state], set()).add(name)
            if len(words) < self.min_words:
                ends.setdefault(self._holding(state, len(words)), []).append((len(words), name))
        #: Short items that end where a match in this state ends.
        self.short: list[tuple[tuple[int, str], ...]] = [()] * len(self.link)
        for state in order:
            self.short[state] = self.short[self.link[state]] + tuple(ends.get(state, ()))

    def leaks(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Leaked spans (first word, word after the last) and the items they come from."""
        coded = np.fromiter(map(self.vocabulary.get, words, _zeros()), np.int64, len(words))
        known = np.flatnonzero(np.diff(np.concatenate(([0], coded != 0, [0])).astype(np.int8)))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for start, end in known.reshape(-1, 2):
            if end - start >= self.shortest:
                self._stream(coded[start:end].tolist(), int(start), spans, found)
        return spans, found

    def _stream(self, coded: list[int], start: int, spans: list, found: set) -> None:
        state = matched = 0
        for end, word in enumerate(coded, start + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            span = 0
            if matched >= self.min_words:
                span = self.min_words
                found |= self.holders[self.window[state]]
            for length, name in self.short[state]:
                if length <= matched:
                    span = max(span, length)
                    found.add(name)
            if span:
                spans.append((end - span, end))


def _zeros() -> Iterator[int]:
    while True:
        yield 0


def _blocks(items: DataFrame, id_column: str, text_column: str,
            block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    for name, text in items.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        words = (text or "").encode().translate(NORMALISE).split()
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((name or "", words))
        size += len(words)
    yield block


def _merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def _without(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words of the given spans."""
    places = [m.span() for m in _WORD.finditer(text.translate(NORMALISE))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


LEAKS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                   ("items", pa.list_(pa.string())), ("clean_text", pa.string())])


def find_leaks(items: DataFrame, text: str | Column, id_column: str = "item_id",
               text_column: str = "text", min_words: int = 10,
               block_words: int = 100_000) -> Column:
    """A column that tells how a text overlaps with the test items.

    Its fields are `n_words`, `n_hit` (leaked words), `items` (ids of the items,
    sorted as strings) and `clean_text` (the text without the leaked spans, null
    where there is none).
    """
    sc = items.sparkSession.sparkContext
    automata = [sc.broadcast(ItemAutomaton(block, min_words))
                for block in _blocks(items, id_column, text_column, block_words)]

    @F.arrow_udf("struct<n_words:bigint,n_hit:bigint,items:array<string>,clean_text:string>")
    def leaks(column: pa.Array) -> pa.Array:
        rows = []
        for value in texts(column):
            words = value.translate(NORMALISE).split()
            spans: list[tuple[int, int]] = []
            found: set[str] = set()
            for automaton in automata:
                more, names = automaton.value.leaks(words)
                spans += more
                found |= names
            merged = _merged(spans)
            clean = _without(value, merged).decode() if merged else None
            rows.append((len(words), sum(b - a for a, b in merged), sorted(found), clean))
        return struct_array(rows, LEAKS)

    # Spark may not evaluate the column twice for a filter on its result.
    return leaks.asNondeterministic()(text)


def remove_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text",
                 max_coverage: float = 0.8, **options) -> DataFrame:
    """Cut leaked spans out of the texts and drop documents made mostly of them.

    A document goes when leaked words are more than `max_coverage` of its words.
    All columns of `docs` stay; other documents keep their text unchanged.
    """
    row = docs.select(F.struct("*").alias("row"), find_leaks(items, text_column, **options).alias("leak"))
    row = row.where("leak.n_hit <= leak.n_words * %r" % max_coverage)
    text = F.coalesce("leak.clean_text", F.col("row")[text_column])
    return row.select(*[(text if name == text_column else F.col("row")[name]).alias(name)
                        for name in docs.columns])
