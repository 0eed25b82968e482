"""The operations of this subpackage on a folder of tables.

Every function takes a session and a folder with ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``, and returns
one row per document or page, or per phrase.  Vocabularies of public tokenizers are read
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import (benchmark_overlap, collocations, credentials, fertility, main_text, mixture, prefix_counts, repeated_phrases,
                          simhash, token_files, url_rules, warc)
from tripline.sources.files import read_table

URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
SOURCE_WEIGHTS = (3, 1, 2)
TOKEN_LIMIT = 4096
#: Closes every document in token files.
END_ID = 2


def vocabulary(name: str) -> str:
    """Path of a tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's address; labels of low quality or toxic content mark bad pages."""
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.coalesce(bad, F.lit(False)).alias("bad"))
    return url_rules.judge_urls(read_table(spark, folder, "pages"), labels, URL_RULES)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150% of the corpus takes of every document."""
    return mixture.mixture(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the first one of its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in tokens, and whether it exceeds the limit of a model's context."""
    return prefix_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"), TOKEN_LIMIT)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records found there."""
    return warc.archive_pages(read_table(spark, folder, "pages")).drop("html")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, token measures and verdict of every document."""
    judged = fertility.judged(read_table(spark, folder, "documents").select("doc_id", "lang", "text"), vocabulary("piece_bpe_32k.model"))
    return judged.select("doc_id", "measures.*", "base_failed", "kept")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and list where the files have them."""
    return token_files.encode_corpus(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), END_ID)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_text(read_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which."""
    found = benchmark_overlap.benchmark_overlap(read_table(spark, folder, "documents").select("doc_id", "text"),
                                                read_table(spark, folder, "benchmark"), window=10)
    n_hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.col("overlap.items")
    return found.select("doc_id", "overlap.n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256")).withColumn("contaminated", F.col("n_hit") > 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the others."""
    return repeated_phrases.without_repeats(read_table(spark, folder, "documents"), window=50).drop("kept_text")


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has credentials, and how many of each kind that is always reported."""
    found = credentials.find_credentials(read_table(spark, folder, "documents"))
    sure = F.filter("spans", lambda s: s["kind"].isin(*credentials.SURE))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, credentials.SURE), F.sha2(credentials.listed(sure), 256).alias("base_sha256"), credentials.listed(F.col("spans")).alias("spans"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language, of those that occur 100 times or more."""
    return collocations.collocations(read_table(spark, folder, "documents"))
