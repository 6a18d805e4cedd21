"""Streaming views of the price feed: yearly return volatility per security,
and each security's latest market capitalisation."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.sources import schemas
from solvency.sources.versions import merge_by_key, put_partitions, read_table_version
from solvency.streaming.common import file_stream, job_paths, run_until_caught_up

TRADING_DAYS = 252
SECURITY_BUCKETS = 16


def yearly_volatility(prices: DataFrame, periods: int = TRADING_DAYS) -> DataFrame:
    """Return volatility and counts per security and ``year``; equal rows count once."""
    return prices.dropDuplicates(schemas.PRICES.names).groupBy("security_id", "year").agg(
        F.count("price").alias("n_prices"), F.count("ret").alias("n_ret"),
        (F.stddev_pop("ret") * F.lit(math.sqrt(periods))).alias("sig_ret"))


def store_prices(batch: DataFrame, batch_id: int, path: str) -> None:
    """Adds a batch's rows to the stored prices, as a partition of its own.

    A batch that is run again after a stop replaces its partition.  Rows are sorted by
    year, so that a later reader of a few years skips most of each file.
    """
    rows = batch.dropDuplicates().withColumns({"year": F.year("date"), "batch": F.lit(batch_id)})
    put_partitions(rows.sortWithinPartitions("year", "security_id"), path, "batch")


def stored_prices_of(spark: SparkSession, path: str, touched: DataFrame) -> DataFrame:
    """All stored prices of the securities and years in ``touched``."""
    years = [r.year for r in touched.select("year").distinct().collect()]
    return read_table_version(spark, path).where(F.col("year").isin(years)).join(
        touched, ["security_id", "year"], "left_semi")


def stream_equity_volatility(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                             file_glob: str | None = "prices.parquet", max_files: int | None = None,
                             output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Maintain per-security yearly volatility of reported returns as prices
    stream in; returns the table after all available input.

    The stream itself keeps no state.  Its rows go to a table, ``<output>_prices``, and
    each batch computes anew the securities and years that it has rows for.  So repeats
    count once and late rows update their past year, however long the stream runs.
    """
    out, ck = job_paths(spark, "stream_equity_volatility", output, checkpoint)
    stored = f"{out}_prices"
    src = source_dir or tables_dir
    stream = file_stream(spark, src, schemas.PRICES, file_glob if source_dir is None else None,
                         max_files)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store_prices(batch, batch_id, stored)
        touched = read_table_version(spark, stored).where(F.col("batch") == batch_id).select(
            "security_id", "year").distinct()
        changed = yearly_volatility(stored_prices_of(spark, stored, touched)).persist(StorageLevel.MEMORY_AND_DISK)
        merge_by_key(changed, out, ["security_id", "year"], "year")
        changed.unpersist()

    run_until_caught_up(stream, upsert, ck, mode="append")
    return read_table_version(spark, out).select("security_id", F.col("year").cast("int"), "n_prices",
                                          "n_ret", "sig_ret")


def latest_value_updates(prices: DataFrame) -> DataFrame:
    """Streaming aggregate per security: the greatest date with a known price
    and, among that date's rows, the greatest market cap.  A late row older
    than the current latest date cannot change the maximum."""
    known = prices.where(F.col("price").isNotNull()).select(
        "security_id", F.struct("date", (F.col("price") * F.col("shares") * F.lit(1000.0))
                                .alias("market_cap")).alias("dm"))
    return known.groupBy("security_id").agg(F.max("dm").alias("latest"))


def latest_value_rows(updates: DataFrame) -> DataFrame:
    """Flatten the streaming aggregate's rows for the table."""
    return updates.select(
        "security_id", F.col("latest.date").alias("last_date"),
        F.col("latest.market_cap").alias("market_cap"),
        F.pmod(F.col("security_id"), F.lit(SECURITY_BUCKETS)).cast("int").alias("bucket"))


def stream_latest_market_value(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                               file_glob: str | None = "prices.parquet",
                               max_files: int | None = None, output: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Keep each security's latest market capitalisation current."""
    out, ck = job_paths(spark, "stream_latest_market_value", output, checkpoint)
    src = source_dir or tables_dir
    stream = file_stream(spark, src, schemas.PRICES, file_glob if source_dir is None else None,
                         max_files)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        rows = latest_value_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        merge_by_key(rows, out, ["security_id"], "bucket")
        rows.unpersist()

    run_until_caught_up(latest_value_updates(stream), upsert, ck)
    return read_table_version(spark, out).select("security_id", "last_date", "market_cap")
