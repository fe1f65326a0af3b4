"""Turn a raw document table into token files for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps;
they are written as Parquet and read again before the next stage, so a stage that
fails can be repeated on its own.  The last stage returns where each document's
tokens lie.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, mixing, near_copies, quality, token_files
from ledgerlake.llm.stored import stored
from ledgerlake.plans.storage import scratch_path

LEAST_QUALITY = 0.7
END_ID = 2


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr("doc_id id", "quality label")
    weights = quality.train(docs.selectExpr("doc_id id", "text"), labels)
    return quality.keep_good(docs, weights, LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mix_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write all documents as token files, and read back where each one lies."""
    path = scratch_path(spark, "corpus_tokens")
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    token_files.write_tokens(docs.selectExpr("doc_id id", "text"), path, tokenizer, END_ID)
    return token_files.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
