"""The language of web pages, from Bayesian fusion of several kinds of evidence.

Text: the likelihood of the page's letter trigrams under each language, learned from
documents of known language. Markup: the language the page declares. Address: the
host name, in a hierarchy of all pages, top-level suffix, the last two parts of the name
(for most names the registered domain) and host.
How often each level turned out to be in a language, by text and markup, is counted by
grouped aggregation; a level with few pages leans on the level above it. The page's
verdict is the language with the highest posterior probability.

Defined results: a missing page, declaration or address adds no evidence; with none
at all the prior over all pages decides; without documents to learn from, languages
are null. Of equally likely languages, the first by name is taken.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapaudit.llm.markup import blocks
from mapaudit.llm.text import LOWER_ASCII, texts

TRIGRAMS = 1 << 14
#: Trigrams overlap, so each is taken as this much of an independent observation.
TRIGRAM_WEIGHT = 0.2
#: How often a page's declared language is the right one.
DECLARED_RIGHT = 0.9
#: Pages a level of the address needs to count as much as the level above it.
SMOOTHING = 5.0

_ROOT_TAG = re.compile(rb"(?i)<html[^>]*+")
_DECLARED = re.compile(rb"""(?i)\slang\s*=\s*["']?([a-z]{2,3})\b""")
_LETTERS = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of letter trigrams (of UTF-8 bytes), hashed to a fixed number of bins."""
    values = np.frombuffer(text.translate(LOWER_ASCII), np.uint8)
    values = np.where(_LETTERS[values], values, 32).astype(np.int64)
    mixed = (values[:-2] * 65_536 + values[1:-1] * 256 + values[2:]) * 0x9E3779B1 >> 13
    return np.bincount(mixed % TRIGRAMS, minlength=TRIGRAMS)


def own_text(html: bytes) -> bytes:
    """What the page says itself, without menus, adverts and the like, in time that grows with its length."""
    return " ".join(block.text for block in blocks(html.decode(errors="replace")) if not block.furniture).encode()


def declared_language(html: bytes) -> str | None:
    """The language in the page's first <html> tag that names one, wherever it is."""
    found = next(filter(None, (_DECLARED.search(tag[0]) for tag in _ROOT_TAG.finditer(html))), None)
    return found[1].decode().lower() if found else None


def language_likelihoods(docs: DataFrame, text_column: str = "text",
                         language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each trigram bin in them, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                counts[language] = counts.get(language, 0) + trigram_counts(text)
        for language, found in counts.items():
            bins = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(bins), pa.string()), pa.array(bins),
                                              pa.array(found[bins])], names=["language", "bin", "n"])

    sums = (docs.where(F.col(language_column).isNotNull()).select(language_column, text_column)
            .mapInArrow(count, "language string, bin bigint, n bigint")
            .groupBy("language", "bin").agg(F.sum("n").alias("n")).collect())  # TRIGRAMS a language at most
    languages = sorted({row.language for row in sums})
    table = np.ones((len(languages), TRIGRAMS))
    for row in sums:
        table[languages.index(row.language), row.bin] += row.n
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _leaning(pages: Column) -> Callable[[Column, Column], Column]:
    """A language's share of a level's pages, smoothed with its share in the level above."""
    return lambda of_language, above: (of_language + SMOOTHING * above) / (pages + SMOOTHING)


def identify(pages: DataFrame, docs: DataFrame, id_column: str = "page_id", url_column: str = "url",
             html_column: str = "html") -> DataFrame:
    """(id, language, probability, text_language, declared) of every page."""
    languages, likelihoods = language_likelihoods(docs)
    shared = docs.sparkSession.sparkContext.broadcast(likelihoods)  # one row a language

    @F.arrow_udf("struct<evidence:array<double>,declared:string>")
    def evidence(column: pa.Array) -> pa.Array:
        scores, declared = [], []
        for html in texts(column):
            name = declared_language(html)
            score = shared.value @ trigram_counts(own_text(html)) * TRIGRAM_WEIGHT
            if name in languages:
                wrong = (1 - DECLARED_RIGHT) / max(len(languages) - 1, 1)
                score = score + np.log(np.where(np.array(languages) == name, DECLARED_RIGHT, wrong))
            scores.append(score - score.max() if len(score) else score)
            declared.append(name)
        return pa.StructArray.from_arrays([pa.array(scores, pa.list_(pa.float64())),
                                           pa.array(declared, pa.string())], ["evidence", "declared"])

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    read = pages.select(F.col(id_column).alias("id"), host.alias("host"), evidence(html_column).alias("found"))
    read = read.select("id", "host", F.substring_index("host", ".", -2).alias("domain"),
                       F.substring_index("host", ".", -1).alias("suffix"), "found.*").checkpoint()
    weights = F.transform("evidence", lambda x: F.exp(x))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)

    def share(i: int):
        return F.sum(weights[i] / total).alias(f"s{i}")

    levels = read.groupBy("suffix", "domain", "host").agg(
        F.count("*").alias("n"), *map(share, range(len(languages)))).checkpoint()

    def sums(keys: list[str]) -> DataFrame:
        """Pages of a level and their shares of each language, as a struct named after the level."""
        shares = F.array(*[F.sum(f"s{i}") for i in range(len(languages))]).cast("array<double>")
        return levels.groupBy(*keys).agg(F.struct(F.sum("n").alias("n"), shares.alias("shares")).alias(f"of_{len(keys)}"))

    keys = ["suffix", "domain", "host"]
    hosts = sums(keys).join(sums(keys[:2]), keys[:2]).join(sums(keys[:1]), keys[:1])
    everywhere = sums([]).first()[0]
    hosts = hosts.select("host", "of_3", "of_2", "of_1", F.struct(
        F.lit(everywhere.n).alias("n"), F.array(*map(F.lit, everywhere.shares or [])).cast("array<double>").alias("shares")).alias("of_0"))
    own = F.transform(weights, lambda weight: weight / total)
    prior = F.array(*[F.lit(1.0 / max(len(languages), 1))] * len(languages)).cast("array<double>")
    for level in map(F.col, ("of_0", "of_1", "of_2", "of_3")):
        # A page must not vouch for itself, so its own share is taken out; a level leans on the one above.
        others = F.zip_with(level["shares"], own, lambda all_pages, page: F.greatest(all_pages - page, F.lit(0.0)))
        prior = F.zip_with(others, prior, _leaning(level["n"] - 1))
    posterior = F.zip_with("evidence", prior, lambda e, p: F.exp(e) * p)
    named = F.array(*map(F.lit, languages)).cast("array<string>")

    def best(column: str):
        return F.get(named, (F.array_position(column, F.array_max(column)) - 1).cast("int"))

    return (read.join(hosts, "host").withColumn("posterior", posterior)
            .select("id", best("posterior").alias("language"),
                    (F.array_max("posterior") / F.aggregate("posterior", F.lit(0.0), lambda a, b: a + b))
                    .alias("probability"), best("evidence").alias("text_language"), "declared"))
