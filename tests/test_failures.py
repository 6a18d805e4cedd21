"""Ratios before a filing, and two sources of failures: hand-worked cases and plain Python."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from solvency.plans import failures as A
from solvency.plans import panel as P
from solvency.plans import statements as st
from solvency.sources import tables
from solvency.sources.schemas import RATIOS


def day(text):
    return text and dt.date.fromisoformat(text)


@pytest.mark.parametrize("published, filed, years", [
    ("2019-03-15", "2019-03-15", 0), ("2019-03-15", "2020-03-14", 0), ("2019-03-15", "2020-03-15", 1),
    ("2019-03-15", "2019-03-14", None), ("2020-02-29", "2021-02-27", 0), ("2020-02-29", "2021-02-28", 1),
    ("2020-02-29", "2024-02-28", 3), ("2020-02-29", "2024-02-29", 4), ("2019-02-28", "2020-02-28", 1),
    ("2019-02-28", "2020-02-29", 1), ("2019-02-28", "2020-02-27", 0), ("2018-04-30", "2021-04-30", 3),
    ("2018-04-30", "2021-04-29", 2), ("2000-12-31", None, None)])
def test_years_before_a_filing(spark, published, filed, years):
    row = spark.createDataFrame([(day(published), day(filed))], "publication_date date, filed_date date")
    assert row.select(A.years_before()).first()[0] == years


def month_step(date, months):
    year, month = divmod(date.year * 12 + date.month - 1 + months, 12)
    for last in range(date.day, 27, -1):
        try:
            return dt.date(year, month + 1, last)
        except ValueError:
            continue
    return dt.date(year, month + 1, date.day)


def test_profile_matches_plain_medians(spark, odd_dir):
    statements = P.with_ratios(P.with_publication(st.statements(spark, odd_dir))).collect()
    first = {r.firm_id: r.filed_date for r in st.first_bankruptcy_filing(spark, odd_dir).collect()}
    cells = {}
    for r in statements:
        k = -1
        if r.firm_id in first:
            filed = first[r.firm_id]
            k = next((k for k in range(60) if filed and month_step(r.publication_date, 12 * k) <= filed
                      < month_step(r.publication_date, 12 * k + 12)), None)
        for ratio in RATIOS if k is not None else ():
            cells.setdefault((k, ratio), []).extend([r[ratio]] if r[ratio] is not None else [])
    expected = {key: (len(v), statistics.median(v) if v else None) for key, v in cells.items()}
    got = A.ratio_profile_before_filing(spark, odd_dir).collect()
    assert {(r.years_before, r.ratio) for r in got} == {key for key in expected if key[0] >= 0}
    for r in got:
        for found, (n, median) in (((r.n, r.median), expected[r.years_before, r.ratio]),
                                   ((r.n_sound, r.median_sound), expected[-1, r.ratio])):
            assert found[0] == n and (found[1] is None) == (median is None)
            assert median is None or abs(found[1] - median) <= 1e-9 * max(1, abs(median))


def test_labelled_statements_are_those_of_year_zero(spark, mid_dir):
    labels = P.default_labels(spark, mid_dir)
    assert labels.where("filed_date is not null").select(
        F.bool_and((F.coalesce(A.years_before(), F.lit(-1)) == 0) == (F.col("defaulted") == 1))).first()[0]


def test_each_failed_firm_occurs_once(spark):
    first = spark.createDataFrame([(1, day("2010-05-05")), (2, None), (3, day("2011-01-01"))], "firm_id long, filed_date date")
    companies = spark.createDataFrame([
        ("000001", "A", "02", day("2010-05-01"), 12), ("1", "A", "03", day("2009-01-01"), 12), ("000002", "B", "03", None, 12),
        ("000003", "C", "01", day("2012-01-01"), 12), ("000004", "D", "02", day("2013-01-01"), 12), ("4", "D", "02", None, 12),
        ("x", "E", "02", day("2013-01-01"), 12), ("000005", "F", None, None, 12), ("6", "G", "03", None, 12), ("06", "G", "02", None, 12)],
        "firm_id string, firm_name string, deletion_reason string, deletion_date date, fiscal_month int")
    labelled = spark.createDataFrame([(1, 1), (1, 0), (4, 0), (9, 1)], "firm_id long, defaulted int")
    got = {r.firm_id: tuple(r)[1:] for r in A.source_check_frame(first, companies, labelled).collect()}
    assert got == {
        1: ("both", day("2010-05-05"), "03", day("2009-01-01"), -489, 2, 1), 2: ("both", None, "03", None, None, 0, 0),
        3: ("filings", day("2011-01-01"), None, None, None, 0, 0), 4: ("companies", None, "02", day("2013-01-01"), None, 1, 0),
        6: ("companies", None, "02", None, None, 0, 0)}


def test_source_check_covers_both_sources(spark, mid_dir):
    rows = A.bankruptcy_source_check(spark, mid_dir).collect()
    filed = {r.firm_id for r in st.first_bankruptcy_filing(spark, mid_dir).collect()}
    headers = {int(r.firm_id) for r in tables.companies_raw(spark, mid_dir).where("deletion_reason in ('02', '03')").collect()}
    assert sorted(r.firm_id for r in rows) == sorted(filed | headers)
    assert {r.firm_id for r in rows if r.source == "both"} == filed & headers


@pytest.mark.parametrize("date, filed, months", [
    ("2020-03-30", "2020-03-31", 0), ("2020-03-31", "2020-03-31", -1), ("2020-02-29", "2020-03-31", 0),
    ("2020-02-28", "2020-03-31", 1), ("2020-01-31", "2020-03-31", 1), ("2020-01-30", "2020-03-31", 2),
    ("2019-03-15", "2020-03-15", 11), ("2019-03-14", "2020-03-15", 12), ("2020-04-01", "2020-03-15", -1), ("2020-04-15", "2020-03-15", -2)])
def test_months_before_a_filing(spark, date, filed, months):
    row = spark.createDataFrame([(day(date), day(filed))], "date date, filed_date date")
    assert row.select(A.months_before()).first()[0] == months


def test_returns_before_a_filing(spark):
    """Firms 1 and 2 fail; firm 3 is only part of the market.  Repeated rows count once."""
    rows = [(1, "2020-05-20", 0.1), (1, "2020-05-20", 0.1), (2, "2020-05-20", -0.4), (3, "2020-05-20", 0.6),
            (1, "2020-05-21", -0.2), (3, "2020-05-21", 0.2), (2, "2020-05-21", float("nan")), (2, "2020-04-20", float("inf")),
            (1, "2020-06-15", -0.9)]
    prices = spark.createDataFrame([(s, day(d), 1.0, 1.0, r) for s, d, r in rows],
                                   "security_id long, date date, price double, shares double, ret double")
    links = spark.createDataFrame([(s, s, day("2000-01-01"), None) for s in (1, 2, 3)],
                                  "security_id long, firm_id long, link_start date, link_end date")
    filed = spark.createDataFrame([(1, day("2020-06-15")), (2, day("2020-06-15")), (3, None)], "firm_id long, filed_date date")
    found = {r.months_before: tuple(r)[1:] for r in A.returns_before_filing_frame(prices, links, filed).collect()}
    # Market: 0.1 on 20 May, 0 on 21 May.  Firm 1 ends 0.2 below it and firm 2 0.5.
    assert found[0] == (2, pytest.approx(-0.35), pytest.approx(-0.35))
    assert found[1] == (0, None, None) and len(found) == 2
