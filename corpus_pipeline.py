"""From raw documents to token files for training.

Every stage takes the documents that the one before it kept, as written to
shared storage, and returns those that go on.  All but the last return the
columns of the documents table; the last lists what the token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.llm.benchmark_overlap import without_benchmark
from tripline.llm.fertility import good_documents
from tripline.llm.mixture import mixed
from tripline.llm.queries import END_ID, SOURCE_WEIGHTS, vocabulary
from tripline.llm.simhash import drop_near_duplicates
from tripline.llm.storage import keep
from tripline.llm.token_files import encode_corpus
from tripline.sources.files import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, vocabulary("piece_bpe_32k.model"))


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target; documents taken twice are there twice."""
    return mixed(docs, SOURCE_WEIGHTS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list the documents in them."""
    return encode_corpus(docs, vocabulary("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_deduplication),
    ("decontamination", decontamination),
    ("source mixture", source_weights),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Documents with a null or empty text are too short for the quality rules and
    go.  Of repeated rows one stays, as of all near-duplicates, unless the mix
    takes it again.  An empty table gives empty token files.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
