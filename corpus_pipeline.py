"""From raw documents to packed training sequences, one stage after another.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the tables; it returns the documents that it keeps, with all their columns.
The last stage returns token pieces and their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.llm import decontamination, fertility, near_duplicates, packing, toxicity
from guildhall.llm.queries import table, vocabulary
from guildhall.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents that score below one half."""
    model = toxicity.train_on(docs, table(spark, tables, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents that read like ordinary prose of their language."""
    counts = fertility.text_counts(F.col("text"))
    judged = fertility.judge_fertility(
        docs, "text", "lang", vocabulary("piece_bpe_32k.model"), work_dir(spark, "fertility"),
        [F.struct(*docs.columns).alias("row"), counts.alias("counts")])
    kept = judged.filter(F.col("natural") & ~fertility.reads_badly(F.col("document.counts")))
    return kept.select("document.row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return near_duplicates.drop_duplicates(docs, "doc_id", "text", work_dir(spark, "near_duplicates"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents without passages of the benchmark."""
    return decontamination.without_leaks(docs, table(spark, tables, "benchmark"), "text", "item_id", "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of all documents in sequences of 4096 tokens."""
    pieces = packing.pack_documents(docs, "doc_id", "text", vocabulary("word_bpe_49k.json"))
    return pieces.withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    at = work_dir(spark, "corpus_pipeline")
    docs = table(spark, tables, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{at}/{number}_{name}")
        docs = spark.read.parquet(f"{at}/{number}_{name}")
    return docs
