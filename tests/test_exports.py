"""Staging, CSV hand-off and incremental refresh of the panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from solvency.plans import exports as E
from solvency.plans import panel as P
from solvency.sources import schemas, tables
from solvency.sources.staging import read_panel_csv, stage_prices, write_panel_csv
from solvency.sources.versions import read_table_version


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stage_prices_keeps_distinct_rows_and_reruns(spark, odd_dir, tmp_path):
    out = str(tmp_path / "prices")
    first = stage_prices(spark, odd_dir, out)
    src = tables.prices(spark, odd_dir).dropDuplicates().withColumn("year", F.year("date"))
    assert _same(first, src)
    assert first.columns == [f.name for f in schemas.PRICES.fields] + ["year"]
    again = stage_prices(spark, odd_dir, out)
    assert _same(again, src)
    assert read_table_version(spark, out).where("year = 2001").inputFiles()


def test_csv_round_trip_is_exact(spark, odd_dir, tmp_path):
    full = P.panel(spark, odd_dir)
    back = E.panel_csv_round_trip(spark, odd_dir, str(tmp_path / "csv"))
    assert _same(back, full)


def test_csv_keeps_awkward_names(spark, tmp_path):
    # Made-up names exercising quoting, commas, accents and spaces.
    names = ['  Société "Générale", Ltd  ', "A,B", 'quote"inside', "", "tab\tname", "multi\nline"]
    rows = []
    for i, n in enumerate(names):
        rec = {f.name: None for f in schemas.PANEL.fields}
        rec.update(firm_id=i, period_end=dt.date(2000, 12, 31), firm_name=n,
                   publication_date=dt.date(2001, 4, 30), defaulted=0, TLTA=0.1 * (i + 1))
        rows.append(rec)
    df = spark.createDataFrame(rows, schemas.PANEL)
    path = str(tmp_path / "names")
    write_panel_csv(df, path)
    assert _same(read_panel_csv(spark, path), df)


def test_incremental_refresh_equals_full_rebuild(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "saved")
    full = P.panel(spark, odd_dir)
    got = E.panel_incremental_refresh(spark, odd_dir, folder=folder)
    assert _same(got, full)
    # A refresh run again (as after a stop) or with nothing new changes nothing.
    fund = tables.fundamentals_raw(spark, odd_dir)
    fil = tables.filings_raw(spark, odd_dir)
    late = F.coalesce(F.col("reported_date"), F.add_months("period_end", 4)) > F.lit("2015-12-31").cast("date")
    E.refresh_panel(spark, folder, fund, fil, fund.where(late), fil)
    assert _same(read_table_version(spark, folder).select(*E.PANEL_COLUMNS), full)
    E.refresh_panel(spark, folder, fund, fil, fund.limit(0), fil.limit(0))
    assert _same(read_table_version(spark, folder).select(*E.PANEL_COLUMNS), full)
