"""Quality rules: counts of a text, and how far its make-up is from its language's.

First come plain rules: a text with fewer than `min_words` words, or with more
than `max_repeated` per cent of its words inside repeated five-word windows,
fails. Then two histograms of the text are compared with those of each language:
character classes, and common words (one bin for each, one for the rest). The
references are sums over all documents of the language; a word is common if it is
at least `common_share` of the language's words. A text is kept if the
Jensen-Shannon distance to at least one language stays within both limits; a
histogram is only judged when the text is long enough for it to be stable.

Defined results: a null or empty text has no words and fails; documents without a
language count towards no reference but are judged; with no reference at all,
only the plain rules decide; extra columns are left alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapaudit.llm.text import LOWER_ASCII, WHITESPACE, per_worker, struct_array, texts

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
#: Distinct words a task gathers before it hands its counts on.
GATHERED_WORDS = 200_000

#: Character classes: lower case, upper case, digits, spaces, line ends, sentence
#: marks, other signs, and letters outside ASCII (counted by their first byte).
_CLASSES = [rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[ \t]", rb"[\n\r]", rb"[.,;:'\"!?()-]",
            rb"[^\x80-\xff]", rb"[\xc0-\xff]", rb"[\x80-\xbf]"]
CLASS_OF_BYTE = np.array([next(i for i, c in enumerate(_CLASSES) if re.fullmatch(c, bytes([b]), re.S))
                          for b in range(256)])
N_CLASSES = len(_CLASSES) - 1  # continuation bytes are not counted


def _classes(text: bytes) -> np.ndarray:
    return np.bincount(CLASS_OF_BYTE[np.frombuffer(text, np.uint8)], minlength=N_CLASSES)[:N_CLASSES]


@dataclass
class LanguageReferences:
    """Character-class and common-word shares, one row per language."""

    languages: list[str]
    classes: np.ndarray
    words: dict[str, int]
    word_shares: np.ndarray


def language_references(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                        common_share: float = 0.002) -> LanguageReferences:
    """Histograms of each language, summed over all its documents.

    A language without words as common as `common_share`, such as one written without spaces,
    has all its words in the bin of rare ones, so its texts are told by character classes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        classes: dict[str, np.ndarray] = {}

        def rows() -> pa.RecordBatch:
            found = [(lang, f"w{w.decode()}", n) for lang, c in words.items() for w, n in c.items()]
            found += [(lang, f"c{i}", int(n)) for lang, c in classes.items() for i, n in enumerate(c)]
            words.clear()
            classes.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*found)] if found
                else [pa.array([], pa.string()), pa.array([], pa.string()), pa.array([], pa.int64())],
                names=["lang", "bin", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                words.setdefault(lang, Counter()).update(text.translate(LOWER_ASCII).split())
                classes[lang] = classes.get(lang, 0) + _classes(text)
                if sum(map(len, words.values())) > GATHERED_WORDS:
                    yield rows()
        yield rows()

    known = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
    bins = (known.where("lang is not null and text is not null")
            .mapInArrow(count, "lang string, bin string, n bigint")
            .groupBy("lang", "bin").agg(F.sum("n").alias("n"))
            .withColumn("is_word", F.col("bin").startswith("w"))).persist()
    totals = bins.groupBy("lang", "is_word").agg(F.sum("n").alias("total"))
    top = (bins.join(totals, ["lang", "is_word"])
           .where(~F.col("is_word") | (F.col("n") >= F.col("total") * common_share))
           .collect())  # at most 1 / common_share words and 8 classes a language
    bins.unpersist()
    languages = sorted({row.lang for row in top})
    words = {w: i for i, w in enumerate(sorted({row.bin[1:] for row in top if row.is_word}))}
    classes = np.zeros((len(languages), N_CLASSES))
    shares = np.zeros((len(languages), len(words) + 1))
    for row in top:
        if row.is_word:
            shares[languages.index(row.lang), words[row.bin[1:]]] = row.n / row.total
        else:
            classes[languages.index(row.lang), int(row.bin[1:])] = row.n / max(row.total, 1)
    shares[:, -1] = 1 - shares[:, :-1].sum(axis=1)
    return LanguageReferences(languages, classes, words, shares)


def jensen_shannon(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of a histogram to each reference."""
    p, q = counts / max(counts.sum(), 1), references
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = (np.where(p > 0, p * np.log2(p / middle), 0)
                 + np.where(q > 0, q * np.log2(q / middle), 0))
    return np.sqrt(np.clip(terms.sum(axis=-1) / 2, 0, 1))


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


RULES = pa.struct([(name, pa.int64()) for name in
                   ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                  + [("base_failed", pa.bool_()), ("class_distance", pa.float64()),
                     ("word_distance", pa.float64()), ("kept", pa.bool_())])


def apply_rules(references: LanguageReferences, text: str | Column, min_words: int = 10,
                max_repeated: int = 20, max_class_distance: float = 0.25,
                max_word_distance: float = 0.46, min_class_bytes: int = 200,
                min_histogram_words: int = 100) -> Column:
    """A column with the counts, distances and verdict (`kept`) of each text."""
    columns = per_worker(lambda: {w.encode(): i for w, i in references.words.items()})

    def judge(text: bytes) -> tuple:
        words = text.split()
        characters = len(text.decode()) - sum(text.count(space) for space in WHITESPACE)
        symbols = sum(text.count(symbol) for symbol in SYMBOLS)
        repeats = repeated_words(words)
        failed = len(words) < min_words or 100 * repeats > max_repeated * len(words)
        class_distance = word_distance = None
        fits = np.ones(max(len(references.languages), 1), bool)
        if references.languages and len(text) >= min_class_bytes:
            far = jensen_shannon(_classes(text), references.classes)
            class_distance = float(far.min())
            fits = fits & (far <= max_class_distance)
        if references.languages and len(words) >= min_histogram_words:
            rest = len(columns())
            place = [columns().get(word, rest) for word in text.translate(LOWER_ASCII).split()]
            far = jensen_shannon(np.bincount(place, minlength=rest + 1), references.word_shares)
            word_distance = float(far.min())
            fits = fits & (far <= max_word_distance)
        return (len(words), characters, symbols, repeated_lines(text), repeats, failed,
                class_distance, word_distance, bool(not failed and fits.any()))

    @F.arrow_udf("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
                 "n_repeat_words:bigint,base_failed:boolean,class_distance:double,"
                 "word_distance:double,kept:boolean>")
    def rules(column: pa.Array) -> pa.Array:
        return struct_array([judge(value) for value in texts(column)], RULES)

    return rules(text)
