"""One query for each operator, over whole tables, with production settings.

Every query takes a session and the folder of the tables ``documents``, ``labels``,
``pages`` and ``benchmark``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.llm import (
    decontamination,
    fertility,
    html_text,
    near_duplicates,
    ngram_model,
    packing,
    phrases,
    secrets,
    sharding,
    token_counts,
    toxicity,
    url_filters,
    url_rules,
)
from guildhall.llm.columns import use_text_batches
from guildhall.session import work_dir

#: Hosts and paths to keep or drop; the longest rule that fits a URL decides.
URL_RULES = [
    url_rules.UrlRule("com/", "allow"),
    url_rules.UrlRule("example.com/en/", "block"),
    url_rules.UrlRule("www.example.com/en/", "allow"),
    url_rules.UrlRule("net/es/", "block"),
    url_rules.UrlRule("net/fr/", "block"),
]
#: Pages without running text of their own, for URLs that no rule above fits.
PAGE_FILTERS = """
! later pages of listings, and other orders of the same listing
?page=
&page=
?sort=
&sort=
?orderby=
/page/*/|
! results of a search
/search?
/search/*
?s=
?q=
! accounts, shops and forms
/login^
/logout^
/signin^
/signup^
/register^
/cart^
/checkout^
/wp-login.php
/wp-admin/
?replytocom=
?add-to-cart=
! lists of links
/tag/*
/tags/*
/category/*
/archive/|
/sitemap^
/feed/|
! adverts and counters
||doubleclick.net^
||googlesyndication.com^
/adclick^
! terms and guides are text, wherever they lie
@@/docs/*
@@/wiki/*
""".splitlines()
SHARDS = 16


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    use_text_batches(spark)
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """A fixed share of rows for each number from 0, by the key's checksum."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Words and tokens of every document, for budgets and mixing weights."""
    matcher = token_counts.LongestMatch(token_counts.read_ranks(vocabulary("byte_bpe_50k.tiktoken")))
    docs = table(spark, tables, "documents")
    return docs.select("doc_id", token_counts.token_counts(F.col("text"), matcher).alias("_")).select(
        "doc_id", "_.*")


def url_verdicts(spark: SparkSession, tables: str, filters: Iterable[str] = PAGE_FILTERS) -> DataFrame:
    """Which pages to keep by their URL.

    The rules for hosts and paths come first.  Where none fits, the filter list decides, and
    ``filter`` names its line; pages that no line fits are kept.
    """
    pages = table(spark, tables, "pages")
    judged = pages.select("page_id", url_rules.judge_urls(pages, URL_RULES).alias("_"),
                          url_filters.deciding_filter(pages, "url", url_filters.read_filters(filters)).alias("filter"))
    by_filter = F.when(F.col("filter").startswith("@@") | F.col("filter").isNull(), "allow").otherwise("block")
    ruled = F.col("_.rule").isNotNull()
    return judged.select("page_id", "_.host", "_.path", "_.rule",
                         F.when(ruled, F.col("_.verdict")).otherwise(by_filter).alias("verdict"),
                         F.when(~ruled, F.col("filter")).alias("filter"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    model = toxicity.train_on(docs, labels.filter(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out from training."""
    docs = table(spark, tables, "documents")
    held_out = fold("doc_id", 7) == 2
    model = ngram_model.train(docs.filter(~held_out), "text", work_dir(spark, "ngram_model"))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         ngram_model.log_probability(F.col("text"), model).alias("_"))
    return scored.select("doc_id", "held_out", "_.n_tokens", "_.n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "_.base_score", "_.score")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the edits between the two."""
    found = decontamination.find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"),
                                       "doc_id", "text", "item_id", "text")
    return found.select(F.col("key").alias("doc_id"), F.col("item").alias("item_id"), "distance")


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document; the first of each group is kept."""
    grouped = near_duplicates.group_duplicates(
        table(spark, tables, "documents"), "doc_id", "text", work_dir(spark, "near_duplicates"),
        words=3, percent=85)
    return grouped.select(F.col("key").alias("doc_id"), "n_shingles", "component_id",
                          (F.col("key") == F.col("component_id")).alias("kept"))


def shard_placement(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and place of every document, in shards of near-equal bytes."""
    placed = sharding.shard_records(table(spark, tables, "documents"), "doc_id", "text", SHARDS,
                                    work_dir(spark, "sharding"))
    return placed.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
                         "shard", F.col("position").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, tables, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents read like ordinary prose, by simple counts and by fertility."""
    judged = fertility.judge_fertility(
        table(spark, tables, "documents"), "text", "lang", vocabulary("piece_bpe_32k.model"),
        work_dir(spark, "fertility"), [F.col("doc_id"), fertility.text_counts(F.col("text")).alias("counts")])
    failed = fertility.reads_badly(F.col("document.counts"))
    return judged.select("document.doc_id", "document.counts.*", failed.alias("base_failed"),
                         (~failed & F.col("natural")).alias("kept"), "fertility.*")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(table(spark, tables, "documents"), "doc_id", "text",
                                    vocabulary("word_bpe_49k.json"))
    return pieces.select(F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def _span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds secrets, and how many of each known format."""
    spans = F.col("spans")
    found = table(spark, tables, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("spans"))
    return found.select(
        "doc_id",
        *[_count_kind(spans, kind).alias(f"n_{kind}") for kind in secrets.FORMATS],
        F.sha2(_span_list(F.filter(spans, lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _span_list(spans).alias("spans"))


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The firmest phrases of each language, to find names, terms and stock passages."""
    return phrases.find_phrases(table(spark, tables, "documents"), "text", "lang")
