"""Streaming jobs: results independent of batches, order and restarts."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from solvency.plans import panel as P
from solvency.sources import schemas, tables
from solvency.streaming import labels as SL
from solvency.streaming import prices as SP


def _land(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order, one folder each,
    then move them into ``folder`` as numbered files."""
    shuffled = df.orderBy(F.rand(seed)).repartition(parts)
    staging = folder + "_staging"
    shuffled.write.mode("overwrite").parquet(staging)
    os.makedirs(folder, exist_ok=True)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return staging, files


def _publish(staging, folder, files):
    for i, f in enumerate(files):
        os.link(os.path.join(staging, f), os.path.join(folder, f"part-{i:04d}.parquet"))


def _batch_volatility(spark, d):
    p = tables.prices(spark, d).dropDuplicates()
    return {(r.security_id, r.year): r for r in p.groupBy("security_id", F.year("date").alias("year")).agg(
        F.count("price").alias("n_prices"), F.count("ret").alias("n_ret"),
        (F.stddev_pop("ret") * math.sqrt(252)).alias("sig_ret")).collect()}


def _check_vol(got, expected):
    got = {(r.security_id, r.year): r for r in got.collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        g = got[k]
        assert (g.n_prices, g.n_ret) == (e.n_prices, e.n_ret)
        assert (g.sig_ret is None) == (e.sig_ret is None)
        if e.sig_ret is not None:
            assert math.isclose(g.sig_ret, e.sig_ret, rel_tol=1e-9, abs_tol=1e-12)


def test_volatility_stream_with_repeats_and_restart(spark, odd_dir, tmp_path):
    prices = tables.prices(spark, odd_dir)
    # Every row arrives twice, in shuffled files: repeats must count once.
    doubled = prices.unionByName(prices)
    land = str(tmp_path / "landing")
    staging, files = _land(doubled, land, 6, seed=1)
    out, ck = str(tmp_path / "vol"), str(tmp_path / "vol_ck")
    _publish(staging, land, files[:3])
    SP.stream_equity_volatility(spark, odd_dir, source_dir=land, max_files=1, output=out, checkpoint=ck)
    # Restart on the same checkpoint after more files landed.
    os.makedirs(land + "_more", exist_ok=True)
    for i, f in enumerate(files[3:], start=3):
        os.link(os.path.join(staging, f), os.path.join(land, f"part-{i:04d}.parquet"))
    got = SP.stream_equity_volatility(spark, odd_dir, source_dir=land, max_files=2,
                                      output=out, checkpoint=ck)
    _check_vol(got, _batch_volatility(spark, odd_dir))


def test_a_batch_run_again_counts_once(spark, tmp_path):
    """A stop between a batch's two writes runs that batch again; late rows reach their year.
    The prices are made up for the test."""
    path = str(tmp_path / "stored")
    first = "1L, 9L, 'x', date'2001-01-02', 5D, 1D, 1D, 1D, 1D, 0.1D"
    late = "1L, 9L, 'x', date'2001-01-03', 6D, 1D, 1D, 1D, 1D, 0.3D"
    other = "2L, 9L, 'x', date'2002-01-03', 6D, 1D, 1D, 1D, 1D, cast(null as double)"

    def rows(*values):
        text = " union all ".join(f"select {v}" for v in values)
        return spark.sql(text).toDF(*schemas.PRICES.names)

    for batch_id, batch in enumerate([rows(first, first, other), rows(late, first), rows(late, first)]):
        SP.store_prices(batch, min(batch_id, 1), path)
    touched = spark.sql("select 1L security_id, 2001 year")
    got = SP.yearly_volatility(SP.stored_prices_of(spark, path, touched)).collect()
    assert [(r.security_id, r.year, r.n_prices, r.n_ret) for r in got] == [(1, 2001, 2, 2)]
    assert math.isclose(got[0].sig_ret, 0.1 * math.sqrt(252))


def test_volatility_stream_keeps_no_state(spark, odd_dir, tmp_path):
    SP.stream_equity_volatility(spark, odd_dir, output=str(tmp_path / "vol"), checkpoint=str(tmp_path / "ck"))
    assert "offsets" in os.listdir(tmp_path / "ck") and not os.path.exists(tmp_path / "ck" / "state")


def test_latest_market_value_stream(spark, odd_dir, tmp_path):
    prices = tables.prices(spark, odd_dir)
    land = str(tmp_path / "landing")
    staging, files = _land(prices, land, 4, seed=2)
    _publish(staging, land, files)
    got = {r.security_id: r for r in SP.stream_latest_market_value(
        spark, odd_dir, source_dir=land, max_files=1,
        output=str(tmp_path / "o"), checkpoint=str(tmp_path / "c")).collect()}
    known = prices.where("price IS NOT NULL")
    last = known.groupBy("security_id").agg(F.max("date").alias("last_date"))
    exp = (known.join(last, "security_id").where(F.col("date") == F.col("last_date"))
           .groupBy("security_id", "last_date").agg(F.max(F.col("price") * F.col("shares") * 1000.0)
                                                    .alias("market_cap")).collect())
    assert len(got) == len(exp)
    for e in exp:
        g = got[e.security_id]
        assert g.last_date == e.last_date
        assert (g.market_cap is None and e.market_cap is None) or math.isclose(g.market_cap, e.market_cap)


def _prices_in_a_folder(spark, tmp_path):
    """A tables folder whose prices are a folder of files.  The prices are made up for the test."""
    rows = spark.sql("""select * from values (1L, 9L, 'x', date'2001-01-02', 5D, 1D, 1D, 1D, 1D, 0.1D),
        (1L, 9L, 'x', date'2001-01-03', 6D, 1D, 2D, 1D, 1D, 0.3D), (2L, 9L, 'y', date'2002-01-03', 7D, 1D, 3D, 1D, 1D, 0.2D)""")
    rows.toDF(*schemas.PRICES.names).repartition(3).write.parquet(str(tmp_path / "tables" / "prices.parquet"))
    return str(tmp_path / "tables")


def test_volatility_stream_reads_a_table_in_a_folder(spark, tmp_path):
    got = SP.stream_equity_volatility(spark, _prices_in_a_folder(spark, tmp_path)).collect()
    assert sorted((r.security_id, r.year, r.n_ret) for r in got) == [(1, 2001, 2), (2, 2002, 1)]


def test_latest_value_stream_reads_a_table_in_a_folder(spark, tmp_path):
    got = SP.stream_latest_market_value(spark, _prices_in_a_folder(spark, tmp_path)).collect()
    assert sorted((r.security_id, str(r.last_date), r.market_cap) for r in got) == [
        (1, "2001-01-03", 12000.0), (2, "2002-01-03", 21000.0)]


def test_label_stream_reads_tables_in_folders(spark, odd_dir, tmp_path):
    folders = str(tmp_path / "tables")
    for name in ("filings", "fundamentals"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{folders}/{name}.parquet")
    got, expected = SL.stream_filing_label_updates(spark, folders), P.default_labels(spark, odd_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_label_stream_equals_batch_labels(spark, odd_dir, tmp_path):
    filings = tables.filings_raw(spark, odd_dir)
    land = str(tmp_path / "landing")
    staging, files = _land(filings.unionByName(filings), land, 3, seed=3)
    _publish(staging, land, files)
    got = SL.stream_filing_label_updates(spark, odd_dir, source_dir=land, max_files=1,
                                         output=str(tmp_path / "o"), checkpoint=str(tmp_path / "c"))
    expected = P.default_labels(spark, odd_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
