"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents left so far and the
folder of the input tables.  Its result is written and read again before the
next one starts, so a lost executor never sends the work back to an earlier
stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.llm import cotraining, line_rules, ngram_join, packing
from solvency.llm.jobs import table
from solvency.llm.pieces import tokenizer_file
from solvency.session import materialize, run_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that a host repeats over its documents, and documents that fail the rules."""
    judged = line_rules.judge(docs).where("kept")
    length = F.when(F.col("clean_text") == F.col("text"), F.col("n_chars")).otherwise(F.length("clean_text"))
    return judged.withColumns({"n_chars": length.cast("long"), "text": F.col("clean_text")}).select(*COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that the classifier takes for toxic or of low quality."""
    return cotraining.score(docs, table(spark, sf_dir, "labels")).where("kept").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Documents without an id go by a number made from their text, above all usual ids.
    Of repeated rows, one stays; different texts with one id stay both if that id is the
    smallest of their groups.
    """
    number = F.expr("coalesce(cast(doc_id as long), shiftleft(1L, 62) + pmod(xxhash64(text), shiftleft(1L, 62)))")
    numbered = docs.withColumn("number", number)
    linked = ngram_join.link(numbered.select(F.col("number").alias("doc_id"), "text"))
    first = materialize(linked.where("doc_id = component_id").groupBy(F.col("doc_id").alias("number")).agg(
        F.count("*").alias("copies")))
    kept = numbered.join(first.where("copies = 1"), "number", "left_semi").select(*COLUMNS)
    repeated = first.where("copies > 1")
    if repeated.isEmpty():
        return kept
    return kept.union(numbered.join(repeated, "number", "left_semi").dropDuplicates(["number", "text"]).select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the remaining documents in training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents."""
    folder = run_path(spark, "corpus-pipeline")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
