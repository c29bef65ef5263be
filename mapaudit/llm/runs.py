"""Corpus jobs over a folder of tables, one row per document.

Each function takes a session and a folder with `documents.parquet` and the other
corpus tables, applies one operator to the whole of them, and returns counts and
digests from which two runs can be compared without moving the texts. Vocabulary
files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string
import zlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapaudit.llm import (bpe, collocations, decontamination, language_id, line_dedup, merkle, page_text,
                          quality_classifier, quality_rules, simhash, substring_dedup, token_store)
from mapaudit.llm.text import read_table
from mapaudit.session import new_run_folder


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from which."""
    leak = decontamination.find_leaks(read_table(spark, folder, "benchmark"), "text")
    return (read_table(spark, folder, "documents").select("doc_id", leak.alias("leak"))
            .select("doc_id", "leak.n_words", "leak.n_hit",
                    F.size("leak.items").cast("long").alias("n_items"),
                    _digest(F.concat_ws(",", "leak.items")).alias("items_sha256"),
                    (F.col("leak.n_hit") > 0).alias("contaminated")))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances to the language references and verdict of each document."""
    docs = read_table(spark, folder, "documents")
    references = quality_rules.language_references(docs)
    return (docs.select("doc_id", quality_rules.apply_rules(references, "text").alias("rules"))
            .select("doc_id", "rules.*"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the decoded text."""
    tokens = bpe.round_trip("text", vocabulary_file("byte_bpe_50k.json"))
    return (read_table(spark, folder, "documents").select("doc_id", tokens.alias("tokens"))
            .select("doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
                    _digest(F.concat_ws(",", F.col("tokens.ids").cast("array<string>"))).alias("ids_sha256"),
                    _digest(F.col("tokens.decoded")).alias("decoded_sha256")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = quality_classifier.fit(docs, labels)
    return (docs.select("doc_id", held_out.alias("held_out"),
                        quality_classifier.quality_score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with lines whose template recurs across them left in the first one only."""
    return line_dedup.drop_recurring_lines(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a passage of an earlier one, and what stays."""
    found = substring_dedup.remove_repeated(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                        _digest(F.col("text")).alias("kept_sha256"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, learned from the documents' languages."""
    found = language_id.identify(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "page_id")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's tokens, read back from token files."""
    path = f"{new_run_folder(spark, 'tokens')}/codes"
    encoder = partial(token_store.WordEncoder, vocabulary_file("word_bpe_49k.json"))
    token_store.write_tokens(read_table(spark, folder, "documents"), path, encoder, end_id=2)

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(row.values.to_numpy().astype("<u4")) for row in ids], pa.int64())

    return token_store.read_tokens(spark.read.parquet(path)).select(
        F.col("id").alias("doc_id"), "start", F.size("ids").cast("long").alias("n_tokens"),
        checksum("ids").alias("ids_crc32"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle digests and proof of each document, tried against altered documents.

    Every fifth document, by a checksum of its id, is checked with its text's capitals
    lower-cased, as if altered after signing; its proof then has to fail unless the text
    has no capitals.
    """
    docs = read_table(spark, folder, "documents")
    other = [merkle.field(F.col(name)) for name in ("doc_id", "source", "lang", "n_chars")]
    altered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    is_altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", merkle.digest(*other, merkle.field(F.col("text"))).alias("leaf"),
                         F.when(is_altered, merkle.digest(*other, merkle.field(altered))).alias("altered"))
    proofs = merkle.prove(leaves.checkpoint(), "source", "doc_id")  # sorting must not hash the texts again
    folded = merkle.fold(F.coalesce("altered", "leaf"), F.col("proof"))
    return (proofs.select("doc_id", "leaf", "subroot", "root", _digest(merkle.siblings(F.col("proof"))).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The word sequences of each language that occur together far more often than apart."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without what its site repeats on other pages."""
    found = page_text.extract(read_table(spark, folder, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("bigint").alias("n_chars"))
