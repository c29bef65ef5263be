import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mapaudit.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, max_words, min_count, per_language=2000):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    inner = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and 100 * a >= 50 * f[(p[0], *p[i:j])]}
    scored = {}
    for p in candidates.keys() - inner:
        cuts = [(f[p[:k + 1]], f[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1)]
        score, _, (left, right) = min((10**6 * f[p]**2 // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        scored.setdefault(p[0], []).append((-score, -f[p], " ".join(p[1:]).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
                  for lang, found in scored.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:per_language], 1))


@pytest.mark.parametrize("max_words, block_bytes, slot_bits", [(3, 2_000, 24), (4, 500, 5)])
def test_equals_counting_every_phrase(spark, max_words, block_bytes, slot_bits):
    rng = random.Random(max_words)
    pieces = ["New", "york", "city", "HALL", "of", "the", "é", "漢字", "x\x00y", ".", ", ", "\n", "\r\n", "\t", "\x85"]
    weights = [9, 9, 7, 5, 6, 6, 2, 2, 1, 1, 1, 1, 1, 1, 1]
    rows = [(rng.choice(["en", "de", None, ""]), " ".join(rng.choices(pieces, weights, k=rng.randint(0, 60))))
            for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", "one of a kind"), ("en", "new york " * 3_000)] + rows[:20]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    found = collocations.collocations(docs.repartition(3), max_words=max_words, min_count=4, per_language=30,
                                      block_bytes=block_bytes, slot_bits=slot_bits)
    assert sorted(map(tuple, found.collect())) == expected(rows, max_words, 4, 30)


def test_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    rng = random.Random(5)
    rows = [(a, a + rng.randint(0, a), a + rng.randint(0, 5)) for a in (rng.randint(1, 10**15) for _ in range(200))]
    found = spark.createDataFrame(rows, "a bigint, l bigint, r bigint").withColumn(
        "score", collocations.cut_score(F.col("a"), F.col("l"), F.col("r")))
    assert [r.score for r in found.collect()] == [10**6 * a * a // (l * r) for a, l, r in rows]


def test_a_phrase_is_counted_for_one_cycle_after_both_parts_are_known():
    row = collocations._block("en", [b"a b a b. c"], 0)
    block = collocations.Block(row)
    slots = np.zeros(1 << collocations.SLOT_BITS, np.uint8)
    hashes = dict(zip(row["words"].split(b"\n"), np.frombuffer(row["hashes"], np.uint64)))

    def counts(scan):
        return sorted(r["n"] for batch in block.count(slots, scan, 2, 2) for r in batch.to_pylist())

    assert counts(0) == counts(1) == [1, 2, 2]  # c, a, b
    slots[hashes[b"a"] >> np.uint64(40)] = 1
    assert counts(1) == [1, 2, 2]
    slots[hashes[b"b"] >> np.uint64(40)] = 2  # reached in the second scan, so the third and fourth count
    assert [counts(scan) for scan in range(2, 5)] == [[1, 2], [1, 2], []]  # b a, a b


def test_counts_are_the_same_in_spans_of_any_length(monkeypatch):
    texts = [b"a b c a b. a b c\nd", b"", b"a b c d e a b c"] * 5
    block = collocations.Block(collocations._block("en", texts, 0))
    found = []
    for length in (1, 7, 1000):
        monkeypatch.setattr(collocations, "SPAN_TOKENS", length)
        counts = Counter()
        for batch in block.count(np.ones(1 << 10, np.uint8), 1, 2, 3):
            assert length > 7 or len(batch) <= 8
            counts.update(dict(zip(batch["key"].to_pylist(), batch["n"].to_pylist())))
        found.append(counts)
    assert found[0] == found[1] == found[2] and sum(found[0].values()) > 0


def test_few_rare_phrases_pass_for_frequent_ones(spark):
    rng = np.random.default_rng(1)
    slots = np.zeros((2, 1 << 15), np.uint8)
    hashes = rng.integers(0, 1 << 63, 24_000, dtype=np.uint64) << np.uint64(1)
    keys = (hashes[:4_000] >> np.uint64(24) << np.uint64(8)).view(np.int64)
    collocations._mark_reached(slots, spark.createDataFrame([(int(key),) for key in keys], "key bigint"), 2)
    known = collocations._slot_of(hashes, slots)
    assert (known[:4_000] == 3).all()
    assert (known[4_000:] > 0).mean() < 0.03  # one table of 65,536 slots would let 6 % pass


@pytest.mark.parametrize("most", [10, 300, 10**6])
def test_packed_counts_add_up_and_stay_small(monkeypatch, most):
    monkeypatch.setattr(collocations, "PACKED_KEYS", most)
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 1 << 40, 40_000) << 8 | 2
    slots = np.zeros((2, 1 << 15), np.uint8)
    tasks = [rng.choice(keys[:size], 20_000) for size in (50, 40_000, 40_000)]
    sent = [batch for task in tasks for batch in collocations._packed_news(
        [pa.RecordBatch.from_pydict({"key": task, "n": np.ones(len(task), np.int64)})], slots)]
    assert sum(len(x) for batch in sent for x in batch["counts"].to_pylist()) < 8 * sum(len(set(task)) for task in tasks)
    rows = sorted((row for batch in sent for row in batch.to_pylist()), key=lambda row: row["bucket"])
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 7], collocations._PACKED) for i in range(0, len(rows), 7)]
    found = {True: Counter(), False: Counter()}
    for batch in collocations._packed_totals(batches, 1, 5):
        for reached, (_, (some, n)) in zip(batch["reached"].to_pylist(), collocations._unpack([batch])):
            assert not found[reached].keys() & set(some.tolist())
            found[reached].update(dict(zip(some.tolist(), n.tolist())))
    counts = Counter(np.concatenate(tasks).tolist())
    assert found[True] == {key: n for key, n in counts.items() if n >= 5}
    assert found[False] == {key: n for key, n in counts.items() if n < 5}


def test_phrases_known_as_frequent_are_not_sent_again():
    keys = np.arange(1, 9) << 40
    slots = np.zeros((2, 1 << 15), np.uint8)
    counts = [pa.RecordBatch.from_pydict({"key": keys, "n": np.ones(8, np.int64)})]
    assert sum(batch["size"][i].as_py() for batch in collocations._packed_news(counts, slots) for i in range(len(batch))) == 8
    assert list(collocations._packed_news(counts, np.ones_like(slots))) == []


@pytest.mark.parametrize("most", [3, 10**6])
def test_packed_phrases_add_up(monkeypatch, most):
    monkeypatch.setattr(collocations, "PACKED_KEYS", most)
    texts = [b"a b c a b. a b \xc3\xa9\nd", b"", b"a b c d e a b c"]
    rows = [row for lang in ("en", "de", "en")
            for batch in collocations.Block(collocations._block(lang, texts, 0)).texts(np.ones(1 << 10, np.uint8), 2)
            for row in batch.to_pylist()]
    rows.sort(key=lambda row: row["bucket"])
    found = [tuple(row.values()) for batch in collocations._phrase_totals(
        [pa.RecordBatch.from_pylist(rows, collocations._PACKED_PHRASES)], 5) for row in batch.to_pylist()]
    assert sorted(found) == [("de", "a", 5), ("de", "a b", 5), ("de", "b", 5),
                             ("en", "a", 10), ("en", "a b", 10), ("en", "b", 10), ("en", "b c", 6), ("en", "c", 6)]
