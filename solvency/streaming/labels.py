"""Default labels kept current as bankruptcy filings arrive on a stream."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.functions.dates import parse_mixed_date
from solvency.functions.keys import firm_id_from_text
from solvency.plans import statements as st
from solvency.plans.panel import with_labels, with_publication
from solvency.sources import schemas
from solvency.sources.versions import has_table, merge_by_key, read_table_version, replace_table
from solvency.streaming.common import file_stream, job_paths, run_until_caught_up

LABEL_COLUMNS = ["firm_id", "period_end", "publication_date", "horizon_end", "filed_date", "defaulted"]
FIRM_BUCKETS = 16


def _bucket():
    return F.pmod(F.col("firm_id"), F.lit(FIRM_BUCKETS)).cast("int")


def first_filing_updates(filings: DataFrame, chapters=("7", "11")) -> DataFrame:
    """Streaming aggregate: each firm's earliest chapter 7 or 11 filing date.
    A minimum is unaffected by repeats and by arrival order."""
    parsed = filings.select(firm_id_from_text("firm_key").alias("firm_id"),
                            F.trim("chapter").alias("chapter"),
                            parse_mixed_date("filed_date").alias("filed_date"))
    kept = parsed.where(F.col("chapter").isin(list(chapters)) & F.col("firm_id").isNotNull())
    return kept.groupBy("firm_id").agg(F.min("filed_date").alias("filed_date"))


def stream_filing_label_updates(spark: SparkSession, tables_dir: str,
                                source_dir: str | None = None,
                                file_glob: str | None = "filings.parquet",
                                max_files: int | None = None, output: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Relabel statements whenever a filing changes its firm's first filing.

    The label table starts with every statement unlabelled (no filing); each
    micro-batch recomputes the labels of the firms whose first filing moved
    and upserts them.  Returns the label table after all available filings.
    """
    out, ck = job_paths(spark, "stream_filing_labels", output, checkpoint)
    stm = with_publication(st.statements(spark, tables_dir)).select(
        "firm_id", "period_end", "publication_date", "horizon_end")
    if not has_table(spark, out):
        none = spark.createDataFrame([], "firm_id long, filed_date date")
        replace_table(with_labels(stm, none).select(*LABEL_COLUMNS).withColumn("bucket", _bucket()), out, "bucket")
    src = source_dir or tables_dir
    stream = file_stream(spark, src, schemas.FILINGS_RAW,
                         file_glob if source_dir is None else None, max_files)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        changed = batch.persist(StorageLevel.MEMORY_AND_DISK)
        firms = stm.join(changed.select("firm_id"), "firm_id", "left_semi")
        relabelled = (with_labels(firms, changed).select(*LABEL_COLUMNS)
                      .withColumn("bucket", _bucket()))
        merge_by_key(relabelled, out, ["firm_id", "period_end"], "bucket")
        changed.unpersist()

    run_until_caught_up(first_filing_updates(stream), upsert, ck)
    return read_table_version(spark, out).select(*LABEL_COLUMNS)
