"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes a session, the documents its predecessor kept, and the folder of
tables (for labels and benchmark items). `run` writes every stage's result to the
checkpoint folder and reads it again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapaudit.llm import bpe, decontamination, line_dedup, quality_classifier, simhash
from mapaudit.llm.runs import vocabulary_file
from mapaudit.llm.text import read_table
from mapaudit.session import new_run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that resemble those labelled good."""
    model = quality_classifier.fit(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_classifier.quality_score(docs, model) >= 0.3)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take boilerplate lines out of all documents but the first."""
    return line_dedup.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group, one with the smallest id; documents without id stay.

    Rows are compared one by one, so rows that share an id but not their text are separate.
    """
    # The documents' own columns stay apart from those added here, whatever their names.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).checkpoint()  # row numbers that stay
    groups = (simhash.near_duplicates(rows.where("doc.doc_id is not null").select("row", "doc.text"), "row")
              .select(F.col("id").alias("row"), "component"))
    first = (rows.select("row", "doc.doc_id").join(groups, "row")
             .groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("first"))
             .select(F.col("first.row").alias("kept")))
    return (rows.join(first, rows.row == first.kept, "left").where("doc.doc_id is null or kept is not null")
            .select("doc.*"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents."""
    return decontamination.remove_leaks(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives the text back."""
    tokens = bpe.round_trip("text", vocabulary_file("byte_bpe_50k.json"))
    text = F.coalesce("text", F.lit(""))
    return (docs.withColumn("tokens", tokens)
            .select("doc_id", "lang", "source", F.size("tokens.ids").alias("n_tokens"), "tokens.ids",
                    (F.col("tokens.decoded") == text).alias("exact")))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("token ids", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the token ids."""
    work = new_run_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
