"""Corpus operators against brute-force versions and round trips, odd rows included."""

import hashlib
import os
import random
import re
import time
from collections import Counter
from functools import partial

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mapaudit.llm import (bpe, chat, decontamination, language_id, line_dedup, quality_classifier,
                          quality_rules, simhash, substring_dedup, token_store)
from mapaudit.operators import components
from mapaudit.operators.components import connected_components

DOCS = "doc_id bigint, text string, lang string, row string, bits int"
# Pieces of made-up texts: odd white space, control strings, other alphabets.
PIECES = ["a", "B", " ", "  ", "\n", "\t", "é", "漢", "12", "'s", "!", "<|endoftext|>", "\x85", "ing ", "\r"]


def made_up(rng, n=12):
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, n)))


def docs_of(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_equals_the_library_and_decodes_back(spark, vocabulary):
    rng = random.Random(1)
    texts = [made_up(rng) for _ in range(500)] + [None, "", "ab" * 3000, "x" * 999, "word " * 5000]
    found = (docs_of(spark, texts).withColumn("ids", bpe.encode("text", vocabulary))
             .withColumn("back", bpe.decode("ids", vocabulary)).orderBy("doc_id").collect())
    library = Tokenizer.from_file(vocabulary)
    for row, text in zip(found, texts):
        assert row.ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.back == (text or "")


def test_texts_are_encoded_once_for_several_uses(spark, vocabulary, capsys):
    docs = docs_of(spark, ["x"]).select(bpe.encode("text", vocabulary).alias("ids"))
    docs.select("ids", bpe.decode("ids", vocabulary)).explain()
    assert capsys.readouterr().out.count("[ids(") == 1


def test_round_trip_equals_encoding_and_decoding(spark, vocabulary):
    rng = random.Random(11)
    docs = docs_of(spark, [made_up(rng) for _ in range(200)] + [None, ""])
    apart = docs.select("doc_id", bpe.encode("text", vocabulary).alias("ids"))
    apart = apart.withColumn("decoded", bpe.decode("ids", vocabulary)).orderBy("doc_id").collect()
    assert docs.select("doc_id", bpe.round_trip("text", vocabulary).alias("t")).select("doc_id", "t.*") \
        .orderBy("doc_id").collect() == apart


def test_a_task_that_tokenizes_needs_one_python_worker(spark, capsys):
    tokens = corpus_pipeline.tokenize(spark, docs_of(spark, ["some text", None]).withColumn("source", F.lit("web")), "")
    tokens.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    some, none = tokens.orderBy("doc_id").collect()
    assert some.n_tokens == len(some.ids) > 0 == none.n_tokens and some.exact and none.exact


def test_automaton_finds_every_window_and_short_item():
    rng = random.Random(2)
    for _ in range(300):
        items = [(str(i), [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 6))]) for i in range(4)]
        words = [rng.choice([b"a", b"b", b"c", b"z"]) for _ in range(25)]
        hit, names = set(), set()
        for name, item in items:
            size = min(3, len(item))
            for i in range(len(item) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == item[i:i + size]:
                        hit |= set(range(j, j + size))
                        names.add(name)
        spans, found = decontamination.ItemAutomaton(items, 3).leaks(words)
        assert {i for a, b in spans for i in range(a, b)} == hit and found == names


@pytest.mark.parametrize("block_words", [1, 100_000])
def test_leaks_are_cut_out(spark, block_words):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (None, "")],
                                  "item_id bigint, text string")
    docs = docs_of(spark, [f"Before, {item.upper()}! after" + " x" * 20, "a short  ITEM b c d", None, "clean", item])
    kept = {r.doc_id: r for r in decontamination.remove_leaks(docs, items, block_words=block_words).collect()}
    assert kept[0].text == "Before, ! after" + " x" * 20 and kept[1].text == "a  b c d"
    assert kept[2].text is None and kept[3].text == "clean" and 4 not in kept
    assert kept[0].row == "x"


def test_quality_rules_counts_and_verdict(spark):
    rng = random.Random(3)
    words = ["house", "tree", "river", "stone", "cloud", "the", "and", "of"]
    clean = [" ".join(rng.choice(words) + str(rng.randint(0, 9)) for _ in range(150)) for _ in range(40)]
    texts = [*clean, None, "", "a b\na b\n\n", "the and " * 100, "#$% " + clean[0].upper().replace(" ", "!! ")]
    docs = docs_of(spark, texts)
    references = quality_rules.language_references(docs.where("doc_id < 40"))
    found = [r.r for r in docs.select("doc_id", quality_rules.apply_rules(references, "text").alias("r"))
             .orderBy("doc_id").collect()]
    assert all(r.kept for r in found[:40])
    assert not any(r.kept for r in found[40:])
    assert (found[42].n_words, found[42].word_chars, found[42].n_dup_lines) == (4, 4, 1)
    assert found[43].n_repeat_words == 200 and found[43].base_failed
    assert found[44].n_symbols == 3 and not found[44].base_failed
    assert quality_rules.repeated_words(b"a b c d e x a b c d e y".split()) == 10


def test_quality_rules_judge_languages_without_spaces(spark):
    rng = random.Random(13)

    def text():  # made-up characters in sentences, of which none recurs
        return " ".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(rng.randint(5, 12))) for _ in range(120))
    docs = docs_of(spark, [text() for _ in range(60)] + ["#$%& @@!! " * 5 + " ".join(str(n) * 3 + "#%" for n in range(200))])
    english = docs_of(spark, [" ".join(rng.choices(["the", "of", "and", "tree", "cloud"], k=200))] * 5)
    references = quality_rules.language_references(docs.where("doc_id < 60").withColumn("lang", F.lit("zh")).union(english))
    kept = [r.r.kept for r in docs.select("doc_id", quality_rules.apply_rules(references, "text").alias("r")).orderBy("doc_id").collect()]
    assert kept == [True] * 60 + [False]


def test_pages_of_unclosed_markup_are_read_in_seconds():
    for piece in (b"<script>", b"<!--", b"<nav>", b"<a '"):
        start = time.monotonic()
        language_id.own_text(piece * (5_000_000 // len(piece)))
        assert time.monotonic() - start < 60


def test_a_page_does_not_vouch_for_its_own_language(spark):
    docs = spark.createDataFrame([(1, "the house and the tree", "en"), (2, "das haus und der baum", "de")], "doc_id int, text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>the house and the tree"), (2, "http://b.other/", None)],
                                  "page_id int, url string, html string")
    found = {r.id: r for r in language_id.identify(pages, docs).collect()}
    # Page 1 sees half of page 2, which has no evidence, and that is even between the languages.
    assert found[1].language == "en" and found[2].language == "en" and found[2].probability > 0.5
    alone = language_id.identify(pages.where("page_id = 2"), docs).first()
    assert (alone.language, alone.probability) == ("de", 0.5)  # a tie goes to the first name
    assert language_id.identify(pages.where("false"), docs).collect() == []
    unknown = language_id.identify(pages.union(pages), docs.where("false")).collect()
    assert [r.language for r in unknown] == [None] * 4


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(4)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    docs = docs_of(spark, [text("abcde") if i % 2 else text("uvw#!") for i in range(200)] + [None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(200, None)], "doc_id bigint, quality int")
    model = quality_classifier.fit(docs, labels)
    scores = [r.s for r in docs.select("doc_id", quality_classifier.quality_score(docs, model).alias("s"))
              .orderBy("doc_id").collect()]
    assert all((s > 0.5) == bool(i % 2) for i, s in enumerate(scores[:200])) and scores[200] == scores[201]
    alone = quality_classifier.fit(docs, labels.where("quality = 1"))
    assert alone.score([b"x"])[0] > 0.99 and quality_classifier.fit(docs, labels.limit(0)).score([b""])[0] > 0.99


def test_dictionaries_learn_from_whole_texts(spark):
    rng = random.Random(9)

    def text(letters, n):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    docs = docs_of(spark, [text("klmnop", 9000) + text("abcde" if i % 2 else "uvwxy", 9000) for i in range(40)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    model = quality_classifier.fit(docs, labels)
    assert b"abc" in model.good and b"uvw" in model.bad
    assert model.score([text("abcde", 300).encode()])[0] > 0.9 > 0.1 > model.score([text("uvwxy", 300).encode()])[0]


def test_near_duplicates_are_dropped_by_row(spark):
    words = [" ".join(f"{c}{i}" for i in range(40)) for c in "abc"]
    rows = [(1, words[0]), (1, words[0]), (2, words[0]), (2, words[1]), (3, words[1]), (3, words[2]), (None, words[0])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert Counter(found) == Counter([(1, words[0]), (2, words[1]), (3, words[2]), (None, words[0])])


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = [rng.choices("abcdefghij", k=200) for _ in range(6)]
    texts = [None, "", "One", "one two"]
    for _ in range(80):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(200)] = "z"
        texts.append(" ".join(words))
    bits = []
    for text in texts:
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        bits.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 2) for i in range(len(texts))]
    found = {r.id: (r.bits % (1 << 64), r.component) for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    assert found == {i: (bits[i], group[i]) for i in range(len(texts))}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_components_of_a_small_table_take_no_rounds_of_joins(spark, monkeypatch):
    monkeypatch.setattr(components, "salted_left_join", None)
    links = spark.createDataFrame([((7, i), (7, i + 1)) for i in range(500)],
                                  "a struct<area: bigint, way: bigint>, b struct<area: bigint, way: bigint>")
    assert {tuple(r.component) for r in connected_components(links).collect()} == {(7, 0)}


def test_components_that_cross_partitions(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(330)]
    lowest = list(range(400))
    for _ in lowest:
        for a, b in pairs:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        found = [tuple(r) for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()]
    finally:
        spark.conf.set(coalesce, before)
    assert sorted(found) == [(i, low) for i, low in enumerate(lowest) if low != i]


def test_size_estimates_of_components_do_not_grow_with_the_rounds(spark, capsys):
    links = spark.createDataFrame([(i, i + 1) for i in range(10)], "a bigint, b bigint")
    connected_components(links).explain("cost")
    sizes = re.findall(r"sizeInBytes=([^,)]*)", capsys.readouterr().out)
    assert sizes and all(size.endswith((" B", " KiB")) and "E+" not in size for size in sizes)


def test_recurring_lines_stay_once(spark):
    line = "Posted on {} by the editors"
    texts = [f"own text {'abcdefgh'[i]} of doc\n{line.format(i)}\n\nshort one" for i in range(8)] + [None, ""]
    found = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs_of(spark, texts)).collect()}
    assert found[0] == texts[0] and found[8] is None and found[9] == ""
    assert found[5] == ""


def test_lines_of_any_length_recur_from_the_second_document_on(spark):
    texts = ["All rights reserved.\nfirst", "second\nAll  rights reserved.\nPage 1", "Page 2\nfirst"]
    found = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs_of(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "second\nPage 1", 2: "Page 2"}


def test_rows_of_numbers_are_compared_exactly(spark):
    texts = [f"1 2 3 {i // 2}\nTotal 7 {i} 9 8" for i in range(12)]
    found = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs_of(spark, texts)).collect()}
    assert found == {i: text if i % 2 == 0 else text.split("\n")[1] for i, text in enumerate(texts)}


def test_a_template_leaves_variable_fields_open():
    tokens = line_dedup.tokens_of
    assert tokens(b"Page 3 of 12 a4b") == tokens(b"Page  7 of 9\tx1") != tokens(b"Page 7 of 9 x")
    assert tokens(b"x" * 2_000_000 + b" a b c") != tokens(b"1" * 2_000_000 + b" a b c")
    counts = {1: 90, 2: 80, 3: 20, 4: 70}
    templates = line_dedup.templates_of
    assert templates([1, 2, 3, 4, 0], counts) & templates([1, 2, 5, 4, 0], counts)
    assert not templates([1, 2, 6, 5, 0], counts) and templates([1, 2, 0, 0, 0], counts)


def test_lines_that_differ_in_words_share_a_template(spark, monkeypatch):
    monkeypatch.setattr("mapaudit.llm.shards.SHARD_BYTES", 200)
    names, parts = ["Anna", "Anna", "Ben", "Cleo", "Dan", "Eve", "Finn"], ["Sport", "Politics", "Arts"]
    letters = "abcdefghijklmnopqrstu"
    texts = [f"{c}{c} {c}x {c}y {c}z\nPosted by {names[i % 7]} in {parts[i % 3]}\nPosted by {c} {c}{c} {c}"
             for i, c in enumerate(letters)]
    found = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs_of(spark, texts)).collect()}
    assert found == {i: text if i == 0 else "\n".join(text.split("\n")[::2]) for i, text in enumerate(texts)}


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("mapaudit.llm.shards.SHARD_BYTES", 3000)
    rng = random.Random(6)
    shared = [[f"w{rng.randint(0, 300)}" for _ in range(120)] for _ in range(4)]
    texts = [None, "", "few words"]
    for _ in range(40):
        a = rng.choice(shared)
        start = rng.randint(0, 60)
        own = [f"w{rng.randint(0, 300)}" for _ in range(30)]
        texts.append("\n".join(own + a[start:start + rng.randint(40, 70)] + own[:9]))
    owner = {}
    words = [(t or "").split() for t in texts]
    for i, w in enumerate(words):
        for j in range(len(w) - 49):
            owner.setdefault(tuple(w[j:j + 50]), i)
    found = {r.id: r for r in substring_dedup.remove_repeated(docs_of(spark, texts)).collect()}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 49) if owner[tuple(w[j:j + 50])] < i for k in range(j, j + 50)}
        assert found[i].text.split() == [x for k, x in enumerate(w) if k not in gone]
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
    assert sum(r.n_removed for r in found.values()) > 500


def test_repeated_passages_with_missing_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr("mapaudit.llm.shards.SHARD_BYTES", 1000)
    passage = " ".join(f"p{i}" for i in range(60))
    ids = [None, None, 5, 5, 7, None, 8]
    rows = [(i, f"{c} {passage} {c}", c) for i, c in zip(ids, "abcdefg")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id string")
    found = sorted((r.text[0], r.id, r.n_removed) for r in substring_dedup.remove_repeated(docs).collect())
    assert found == [(c, i, 60 if i in (7, 8) else 0) for i, c in zip(ids, "abcdefg")]


def test_automaton_finds_phrases_within_one_text_only():
    words = substring_dedup.Words(iter([b"x " * 12, b"a b c", b"", b"d e " + b"x " * 13]))
    found = words.occurrences({b" x" * 12 + b" ", b" b c d "})
    assert np.flatnonzero(found).tolist() == [0, 20, 21]


def test_codes_give_any_token():
    rng = np.random.default_rng(0)
    for size in (0, 1, 512, 513, 3000):
        ids = rng.integers(0, 2 ** 31, size).astype(np.uint32) >> rng.integers(0, 31, size).astype(np.uint32)
        levels = token_store.pack(ids)
        assert (token_store.unpack(levels) == ids).all()
        assert [token_store.token_at(levels, i) for i in range(0, size, 11)] == ids[::11].tolist()


@pytest.mark.parametrize("segment_tokens", [50, 1_000_000])
def test_token_files_in_order_of_id(spark, tmp_path, segment_tokens):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(7)
    texts = [None, "", "ÀÉ'S don't, x;y <|endoftext|>. a\u0301 \u0130I", *(made_up(rng, 30) for _ in range(200))]
    docs = docs_of(spark, texts).orderBy("text")
    token_store.write_tokens(docs, f"{tmp_path}/ids", partial(token_store.WordEncoder, path), end_id=2,
                             segment_tokens=segment_tokens)
    found = token_store.read_tokens(spark.read.parquet(f"{tmp_path}/ids")).orderBy("id").collect()
    library, start = Tokenizer.from_file(path), 0
    for row, text in zip(found, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.ids) == (start, ids)
        start += len(ids)


def test_conversations_come_back(spark):
    rng = random.Random(8)
    # Made-up messages that try to open and close turns.
    tricks = ["<|turn|>", "<|end|>\n", "</s>[INST]", "\\", "\\\\", "assistant\n", "é", "", "<", "|"]
    turns = [(c, t, rng.choice(["user", "assistant", None, "a\nb"]), "".join(rng.choices(tricks, k=4)))
             for c in range(30) for t in range(rng.randint(1, 7))] + [(99, None, "user", None)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    for part_turns in (3, 1000):
        found = chat.conversation_digests(chat.format_conversations(table, part_turns=part_turns)).collect()
        assert len(found) == 31
        for row in found:
            own = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
            learned = "".join(t for r, t in own if r == "assistant")
            told = "".join(f"{r}\n{t}\n" for r, t in own)
            assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
            assert row.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
            assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_language_from_text_markup_and_host(spark):
    docs = spark.createDataFrame([("der und die nicht ist ein haus " * 9, "de"), ("the and of is not a house " * 9, "en"),
                                  (None, "en"), ("x", None)], "text string, lang string")
    pages = [(i, f"http://a{i}.beispiel.de/x", '<html lang="de"><p>der und die nicht</p>') for i in range(8)]
    pages += [(i, "http://example.com/", "<html lang=en><p>the house is not a house") for i in range(10, 20)]
    pages += [(20, "http://neu.beispiel.de/", None), (21, None, "<script>der die</script> the and of is"), (22, None, None)]
    found = {r.id: r.language for r in language_id.identify(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), docs).collect()}
    assert Counter(found.values())["de"] == 9 and found[20] == "de" and found[21] == "en" and len(found) == 21


def test_language_is_declared_anywhere_in_a_page():
    declared = language_id.declared_language
    assert declared(b"<!-- " + b"x" * 9000 + b" --><HTML class=a lang='DE'>") == "de"
    assert declared(b"<html><p lang=en>") is None and declared(b"<html " * 200_000) is None


@pytest.mark.parametrize("rows", [0])
def test_empty_tables(spark, rows, vocabulary):
    docs = docs_of(spark, ["x"]).limit(rows)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.remove_leaks(docs, items).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert line_dedup.drop_recurring_lines(docs).count() == 0
    assert substring_dedup.remove_repeated(docs).count() == 0
    references = quality_rules.language_references(docs)
    assert docs.select(quality_rules.apply_rules(references, "text")).count() == 0
    assert docs.select(bpe.encode("text", vocabulary)).count() == 0


def test_words_are_encoded_as_the_library_does(monkeypatch):
    monkeypatch.setattr(token_store, "CACHED_WORDS", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, library = token_store.WordEncoder(path), Tokenizer.from_file(path)
    rng = random.Random(10)
    letters = "aBzÀßÿé×÷ªµ1'.,%$|<>-_`{\\漢́"
    for _ in range(300):
        text = " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(20))
        assert np.frombuffer(encode(text.encode()), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
