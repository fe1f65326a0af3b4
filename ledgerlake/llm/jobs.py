"""Ready-to-run training-data jobs; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    decontamination,
    html_text,
    languages,
    licenses,
    mixing,
    near_copies,
    neighbours,
    quality,
    ranking,
    repeated_text,
    token_files,
    token_links,
    url_rules,
)
from ledgerlake.llm.stored import stored
from ledgerlake.plans.storage import scratch_path

URL_RULES = (
    ("org", "/", url_rules.ALLOW),
    ("example.org", "/es/", url_rules.BLOCK),
    ("example.org", "/en/1", url_rules.BLOCK),
    ("com", "/fr/", url_rules.ALLOW),
    ("com", "/de/", url_rules.BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, ... takes of each document."""
    docs = read_table(spark, data_dir, "documents")
    text = F.col("text")
    sizes = stored(docs.select(
        F.col("doc_id").alias("id"), mixing.text_key(text).alias("key"), "source", mixing.word_count(text).alias("size"),
    ), "mix_sizes")
    mixed = mixing.with_copies(sizes, mixing.sampling_plan(sizes))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    weights = quality.train(docs.withColumnRenamed("doc_id", "id"), labels.selectExpr("doc_id id", "quality label"))
    return quality.add_scores(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of every document to a token folder, read them back
    and give each document's place, length and checksum."""
    docs = read_table(spark, data_dir, "documents").selectExpr("doc_id id", "text")
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    path = scratch_path(spark, "token_files")
    token_files.write_tokens(docs, path, tokenizer, end_id=2)
    return token_files.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence that a document states, with its version and place."""
    docs = read_table(spark, data_dir, "documents").selectExpr("doc_id id", "text")
    return licenses.find_licenses(docs).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage that a document holds, with its place and edits."""
    docs = read_table(spark, data_dir, "documents").selectExpr("doc_id id", "text")
    return decontamination.benchmark_matches(docs, read_table(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").selectExpr("vec_id id", "embedding vector")
    found = neighbours.nearest(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").selectExpr("page_id id", "url", "html")
    return html_text.extract_text(pages).select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 13-word windows that an earlier
    document has."""
    docs = read_table(spark, data_dir, "documents").selectExpr("doc_id id", "text")
    return repeated_text.remove_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document among links of similar 4-word n-gram sets."""
    docs = read_table(spark, data_dir, "documents").selectExpr("doc_id id", "text")
    return near_copies.link_near_copies(docs, size=4, percent=85).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = languages.learn_profiles(docs.where(~held_out))
    found = languages.add_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    docs = read_table(spark, data_dir, "documents").selectExpr("doc_id id", "text")
    items = read_table(spark, data_dir, "benchmark").selectExpr("item_id id", "text")
    found = ranking.best_documents(docs, items, k=10)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def tokenizer_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").selectExpr("doc_id id", "text")
    found = token_links.link_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
