import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from mapaudit.llm import merkle, runs
from mapaudit.operators.numbering import numbered

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, node string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(doc_id, source, lang, n_chars, text, *_):
    return sha(*map(field, (doc_id, source, lang, n_chars, text)))


def build(digests, fan_out=16):
    """The last node over the digests, and the (left, right) siblings of each."""
    proofs = [[] for _ in digests]
    nodes = [(digest, [i]) for i, digest in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), fan_out):
            run = nodes[start:start + fan_out]
            for place, (_, below) in enumerate(run):
                sides = [["".join(n[0] for n in part)] for part in (run[:place], run[place + 1:])]
                for i in below:
                    proofs[i].append((sides[0][0], sides[1][0]))
            above.append((sha(*[n[0] for n in run]), [i for n in run for i in n[1]]))
        nodes = above
    return nodes[0][0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    ordered = [sorted(groups[s], key=lambda r: (r[0], leaf(*r)))
               for s in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))]
    trees = [build([leaf(*row) for row in group]) for group in ordered]
    root, upper = build([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, proofs), top in zip(ordered, trees, upper):
        for row, proof in zip(group, proofs):
            steps = proof + top
            node = leaf(*row)
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                node = leaf(*row[:4], "".join(c.lower() if c.isascii() else c for c in row[4]))
            for left, right in steps:
                node = sha(left, node, right)
            found.append((row[0], leaf(*row), subroot, root, sha(*[l + r for l, r in steps]), node, node == root))
    return sorted(found)


def random_rows(seed):
    """300 documents of a large source, and few of others: null, empty and non-ASCII names."""
    rng = random.Random(seed)
    sources = ["big"] * 300 + [None] * 17 + ["", "é", "-", "Z"] + ["z"] * 16
    ids = rng.sample(range(-100, 100_000), len(sources))
    return [(doc_id, source, rng.choice([None, "en"]), rng.choice([None, 5]),
             rng.choice([None, "", "Ünder Way", "plain", "A" * 50_000, "12:x"]), "unused")
            for doc_id, source in zip(ids, sources)]


@pytest.mark.parametrize("rows", [
    random_rows(1),
    random_rows(2)[:17],                       # one source: its subroot is the root
    [(5, "only", "en", 1, "A", "")],           # one document is leaf, subroot and root
    [(n, str(n), None, None, None, "") for n in range(40)],  # every document has its own source
    [(7, "s", "en", 1, "Same", "")] * 20,      # repeated rows are leaves of their own
])
def test_proofs_equal_a_sequential_tree(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, runs.manifest_proofs(spark, str(tmp_path)).collect())) == expected(rows)


def test_empty_table_has_no_proofs(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert runs.manifest_proofs(spark, str(tmp_path)).collect() == []


def test_other_columns_stay_and_null_ranks_come_first(spark):
    rows = [(None, "g", "0b", "mine", "old"), (1, "g", "0a", "yours", "old")]
    leaves = spark.createDataFrame(rows, "doc_id int, source string, leaf string, path string, root string")
    found = {r.path: r for r in merkle.prove(leaves, "source", "doc_id").collect()}
    assert found["mine"].root == found["yours"].root == sha("0b", "0a")
    assert [(s.left, s.right) for s in found["mine"].proof] == [("", "0a")]


def test_numbering_has_no_gaps_in_large_and_small_groups(spark):
    rows = [(None if n % 3 else "a", n * 37 % 1000) for n in range(1000)]
    df = spark.createDataFrame(rows, "g string, n int").repartition(7)
    found = numbered(df, ["n"], within=["g"]).orderBy("g", "position").collect()
    for group in (None, "a"):
        of_group = [r for r in found if r.g == group]
        assert [r.position for r in of_group] == list(range(len(of_group)))
        assert [r.n for r in of_group] == sorted(n for g, n in rows if g == group)
        assert {r.total for r in of_group} == {len(of_group)}
    everywhere = numbered(df, ["n"]).orderBy(F.col("position")).collect()
    assert [(r.n, r.position, r.total) for r in everywhere] == [(n, n, 1000) for n in range(1000)]
