"""The operators applied to whole tables.

Every job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.llm import (byte_bpe, cotraining, lexical_search, line_rules, lm_scores, ngram_join, packing, sharding,
                          source_terms, token_files, url_rules, vector_search, warc)
from solvency.llm.pieces import tokenizer_file
from solvency.sources.tables import raw_path

#: Parts of the web that are left out or let in, whatever the page.
SITE_RULES = [("block", "||net/"), ("allow", "||example.net/en/"), ("block", "||example.com/de/"), ("allow", "||org/fr/")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(raw_path(tables_dir, name))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in freshly written token files."""
    return token_files.write_and_read(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, the text decoded from them and the bytes where tokens start."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, tables_dir, "documents"), ranks, offsets=True), ranks)
    return decoded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
                          F.sha2("starts", 256).alias("starts_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1024 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40, with equal texts together as far as even sizes allow."""
    return sharding.assign(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from freshly written web archives."""
    return warc.write_and_read(table(spark, tables_dir, "pages"))


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return line_rules.judge(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, and whether the classifier keeps it."""
    return cotraining.score(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")).select(
        "doc_id", "p_good", "kept")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles those labelled good, against all documents."""
    good = table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return lm_scores.score(table(spark, tables_dir, "documents"), good, tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return vector_search.search(vectors, vectors.where("vec_id % 50 = 0"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: 85 percent of four-word n-grams in common."""
    return ngram_join.link(table(spark, tables_dir, "documents"), size=4, percent=85)


def source_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in wording, and the words that mark each of them."""
    return source_terms.audit(table(spark, tables_dir, "documents"))


def filtered_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the site rule that applies to it, and whether its URL is allowed."""
    rules = url_rules.rule_table(spark, SITE_RULES + url_rules.PAGE_PATTERNS)
    judged = url_rules.judge(table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", F.regexp_extract("pattern", r"^\|\|(.*)", 1).alias("rule"), "verdict", "pattern").withColumn(
        "rule", F.nullif("rule", F.lit("")))


def matching_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
