"""Removal of lines that recur across documents, word for word or by their template.

A line that `min_documents` documents have word for word (white space aside) stays in
the one with the smallest id and goes from all others. So does a line whose template
`template_documents` documents have. Templates are found in a tree:

1. The number of tokens and the first `DEPTH` tokens of a line choose its leaf. Only
   leaves with several different lines and enough documents are followed.
2. In these, the lines with each token at each position are counted over all documents.
3. A line's templates leave its rarer tokens open: for every order of magnitude found
   among its counts there is one, whose fixed words are at least that frequent. So
   "Posted by Anna in Sport" has the template "Posted by <*> in <*>" even if Anna wrote
   many of the lines, and other lines of the leaf do not disturb it. A token with a digit
   (dates, counts, prices, addresses, ids) is always open.

A template needs enough fixed words (`NUMBERS_OPEN`, `WORDS_OPEN`), so rows of numbers
and short lines are only compared word for word. The result does not depend on the
order of the documents' rows.

Defined results: null and empty texts stay as they are; documents without id keep
their lines and claim none; a document may end up empty but is not dropped; blank lines
stay; lines that stay are unchanged and in order, and so are all other columns.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapaudit.llm.shards import each_shard, in_shards, with_keys
from mapaudit.llm.text import texts

#: Leading tokens that choose the branch below the token count.
DEPTH = 2
#: Fixed words that a template needs, and their least share of its tokens: if only tokens
#: with digits are open, and if words are.
NUMBERS_OPEN, WORDS_OPEN = (2, 0.4), (3, 0.5)
#: Stands for a token with a digit among the hashes of a line's tokens.
OPEN = 0
#: A token with a digit. It can only match where a token begins, so long tokens take linear time.
_VARIABLE = re.compile(rb"(?<!\S)[^\s0-9]*+[0-9]\S*")


def _hash(value: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(value, seed % (1 << 64)) - (1 << 63)


def tokens_of(line: bytes) -> list[bytes]:
    """The tokens of a line, those with a digit left open."""
    return _VARIABLE.sub(b"<*>", line).split()


def leaf_of(words: list[bytes]) -> int | None:
    """The leaf of a line in the tree, or None if it is too short for a template."""
    if len(words) <= NUMBERS_OPEN[0]:
        return None
    return _hash(b" ".join(tokens_of(b" ".join(words[:DEPTH]))), len(words))


def templates_of(tokens: list[int], counts: dict[int, int]) -> set[int]:
    """The templates of a line, from the hashes of its tokens and how many lines have each."""
    sizes = [counts.get(token, 0).bit_length() for token in tokens]
    found = set()
    for least in set(sizes) - {0}:
        fixed = [token if size >= least else OPEN for token, size in zip(tokens, sizes)]
        n_open = fixed.count(OPEN)
        words, share = NUMBERS_OPEN if n_open == tokens.count(OPEN) else WORDS_OPEN
        if n_open and len(tokens) - n_open >= max(words, share * len(tokens)):
            found.add(_hash(array("q", fixed).tobytes()))
    return found


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shard, key, line, id): each document's lines, and the leaves they are in."""
    for batch in batches:
        keys, lines, owner = [], [], []
        for place, text in enumerate(texts(batch.column(2))):
            words = [line.split() for line in text.split(b"\n")]
            found = {_hash(b" ".join(line)): leaf_of(line) for line in words if line}
            long = {line: leaf for line, leaf in found.items() if leaf is not None}
            keys += [*found, *long.values()]
            lines += [*[None] * len(found), *long]
            owner += [place] * (len(found) + len(long))
        same = pa.array(owner, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(same), pa.array(keys, pa.int64()), pa.array(lines, pa.int64()),
             batch.column(1).take(same)], names=["shard", "key", "line", "id"])


def _lines_in_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shard, key, id, line, tokens) of the lines in the leaves sent to each shard."""
    for keys, shard in each_shard(batches):
        leaves = set(keys["key"].to_pylist())
        if not leaves:
            continue
        ids, lines, tokens = [], [], []
        for doc_id, text in zip(shard["id"].to_pylist(), texts(shard["text"])):
            for line in text.split(b"\n") if doc_id is not None else ():
                words = line.split()
                leaf = leaf_of(words)
                if leaf in leaves:
                    ids.append(doc_id)
                    lines.append(_hash(b" ".join(words)))
                    tokens.append([OPEN if token == b"<*>" else _hash(token, leaf + place)
                                   for place, token in enumerate(tokens_of(line))])
        number = pa.array([shard["shard"][0].as_py()] * len(ids), pa.int64())
        yield from pa.table({"shard": number, "key": pa.nulls(len(ids), pa.int64()), "id": pa.array(ids, pa.int64()),
                             "line": pa.array(lines, pa.int64()),
                             "tokens": pa.array(tokens, pa.list_(pa.int64()))}).to_batches(10_000)


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shard, key, low, high, n, lines) of the templates in each shard: their documents and lines."""
    for keys, shard in each_shard(batches):
        counts = dict(zip(keys["key"].to_pylist(), keys["id"].to_pylist()))
        known: dict[int, set[int]] = {}
        owners: dict[int, set[int]] = {}
        lines: dict[int, set[int]] = {}
        for doc_id, line, tokens in zip(shard["id"].to_pylist(), shard["line"].to_pylist(), shard["tokens"]):
            if line not in known:
                known[line] = templates_of(tokens.as_py(), counts)
            for template in known[line]:
                owners.setdefault(template, set()).add(doc_id)
                lines.setdefault(template, set()).add(line)
        if owners:
            yield from pa.table({
                "shard": pa.array([shard["shard"][0].as_py()] * len(owners), pa.int64()),
                "key": pa.array(owners, pa.int64()), "low": pa.array(map(min, owners.values()), pa.int64()),
                "high": pa.array(map(max, owners.values()), pa.int64()),
                "n": pa.array(map(len, owners.values()), pa.int64()),
                "lines": pa.array(map(list, lines.values()), pa.list_(pa.int64()))}).to_batches(10_000)


def drop_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         min_documents: int = 2, template_documents: int = 5) -> DataFrame:
    """The documents without lines that other documents had first."""
    rows = in_shards(docs, id_column, text_column, whole_rows=True)
    over_key = Window.partitionBy("key")

    def keep(text: bytes, doc_id: int | None, first: dict[int, int]) -> bytes:
        if doc_id is None or not first:
            return text
        return b"\n".join(line for line in text.split(b"\n")
                          if not (words := line.split()) or first.get(_hash(b" ".join(words)), doc_id) >= doc_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, shard in each_shard(batches):
            first: dict[int, int] = {}
            for key, doc_id in zip(keys["key"].to_pylist(), keys["id"].to_pylist()):
                first[key] = min(doc_id, first.get(key, doc_id))
            kept = [keep(text, doc_id, first) if valid else None for text, doc_id, valid in
                    zip(texts(shard["text"]), shard["id"].to_pylist(), shard["text"].is_valid().to_pylist())]
            kept = pa.array(kept, pa.binary()).cast(pa.string())
            yield from pa.table({"row": shard["row"], "text": kept}).to_batches()

    found = (rows.where("id is not null").select("shard", "id", "text")
             .mapInArrow(_lines, "shard bigint, key bigint, line bigint, id bigint")
             .groupBy("key", "shard").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"),
                                          F.min("line").alias("line"), F.max("line").alias("other"))
             .select("shard", "key", "high", F.min("low").over(over_key).alias("id"),
                     F.sum("n").over(over_key).alias("n"), F.min("line").over(over_key).alias("line"),
                     F.max("other").over(over_key).alias("other"))
             .where(F.when(F.col("line").isNull(), (F.col("n") >= min_documents) & (F.col("id") < F.col("high")))
                    .otherwise((F.col("n") >= template_documents) & (F.col("line") < F.col("other"))))
             .select("shard", "key", "id", F.col("line").isNotNull().alias("leaf")).checkpoint())
    lines = (with_keys(rows.select("shard", "key", "id", "text"), found.where("leaf"))
             .mapInArrow(_lines_in_leaves, "shard bigint, key bigint, id bigint, line bigint, tokens array<bigint>")
             .checkpoint())
    counts = (lines.select("shard", F.explode("tokens").alias("key")).where(F.col("key") != OPEN)
              .groupBy("key", "shard").agg(F.count("*").alias("n"))
              .select("shard", "key", F.sum("n").over(over_key).alias("id"))
              .where(F.col("id") >= template_documents))
    templates = (with_keys(lines, counts)
                 .mapInArrow(_templates, "shard bigint, key bigint, low bigint, high bigint, n bigint, lines array<bigint>")
                 .withColumn("id", F.min("low").over(over_key)).withColumn("n", F.sum("n").over(over_key))
                 .where((F.col("n") >= template_documents) & (F.col("id") < F.col("high")))
                 .select("shard", F.explode("lines").alias("key"), "id")
                 .groupBy("shard", "key").agg(F.min("id").alias("id")))
    recurring = found.where("not leaf").select("shard", "key", "id").union(templates.select("shard", "key", "id"))
    row = rows.schema["row"].dataType.simpleString()
    kept = with_keys(rows, recurring).mapInArrow(cut, f"row {row}, text string")
    return kept.select(*[(F.col("text") if name == text_column else F.col("row")[name]).alias(name)
                         for name in docs.columns])
