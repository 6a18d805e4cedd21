"""Statement, filing and panel jobs against independent SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solvency.plans import panel as P
from solvency.plans import panel_sql as S
from solvency.plans import statements as st
from solvency.sources import schemas

from conftest import assert_same_rows

JOBS = [
    (P.financial_ratios, S.FINANCIAL_RATIOS_SQL),
    (P.publication_windows, S.PUBLICATION_WINDOWS_SQL),
    (st.first_bankruptcy_filing, S.FIRST_BANKRUPTCY_FILING_SQL),
    (P.default_labels, S.DEFAULT_LABELS_SQL),
    (P.lagged_ratios, S.LAGGED_RATIOS_SQL),
    (P.fill_ratio_gaps, S.FILL_RATIO_GAPS_SQL),
    (P.panel, S.PANEL_SQL),
    (st.load_fundamentals, S.LOAD_FUNDAMENTALS_SQL),
    (st.load_filings, S.LOAD_FILINGS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def _date(s):
    return dt.date.fromisoformat(s)


def _raw_statements(spark, rows):
    """Made-up statements: (firm_id, period_end, reported_date, items dict)."""
    out = []
    for firm, pe, rep, items in rows:
        rec = {f.name: None for f in schemas.FUNDAMENTALS_RAW.fields}
        rec.update(firm_id=firm, firm_name=f"FIRM {firm}", period_end=_date(pe),
                   reported_date=_date(rep) if rep else None)
        rec.update(items)
        out.append(rec)
    return spark.createDataFrame(out, schemas.FUNDAMENTALS_RAW)


def _raw_filings(spark, rows):
    return spark.createDataFrame(rows, schemas.FILINGS_RAW)


def test_ratios_lag_and_fill_hand_worked(spark):
    raw = _raw_statements(spark, [
        ("000001", "2001-12-31", None, {"wcap": 10.0, "at": 100.0}),
        ("000001", "2002-12-31", None, {"wcap": 5.0, "at": 0.0}),
        ("000001", "2003-12-31", None, {"wcap": None, "at": 100.0}),
        ("000001", "2004-12-31", None, {"wcap": 40.0, "at": 100.0}),
    ])
    panel = P.panel_frame(raw, _raw_filings(spark, []))
    rows = panel.orderBy("period_end").select("WCTA", "WCTA_lag").collect()
    assert [r.WCTA for r in rows] == [0.1, 0.1, 0.1, 0.4]
    assert [r.WCTA_lag for r in rows] == [None, 0.1, 0.1, 0.1]


def test_publication_window_clamps_month_end(spark):
    raw = _raw_statements(spark, [("7", "2019-10-31", None, {})])
    r = P.with_publication(st.statements_frame(raw)).first()
    assert r.publication_date == _date("2020-02-29")
    assert r.horizon_end == _date("2021-02-28")


def test_default_label_boundaries(spark):
    stm = spark.createDataFrame(
        [(i, _date("2020-04-30"), _date("2021-04-30")) for i in range(5)],
        "firm_id long, publication_date date, horizon_end date")
    filed = [_date("2020-04-29"), _date("2020-04-30"), _date("2021-04-29"), _date("2021-04-30")]
    ff = spark.createDataFrame([(i, d) for i, d in enumerate(filed)],
                               "firm_id long, filed_date date")
    out = P.with_labels(stm, ff).orderBy("firm_id").collect()
    assert [r.defaulted for r in out] == [0, 1, 1, 0, 0]


def test_first_filing_takes_first_known_values(spark):
    raw = _raw_filings(spark, [
        (1, "9", "A", "15", "2000-01-01"),
        (2, "9", None, "11", "1/1/2001"),
        (3, "9.0", "B", "7", "2005"),
        (3, "9.0", "B", "7", "2005"),  # an exact repeat
    ])
    r = st.first_filing_frame(st.filings_frame(raw)).collect()
    assert len(r) == 1
    assert (r[0].firm_id, r[0].filed_date, r[0].chapter, r[0].debtor_name) == \
        (9, _date("2001-01-01"), "11", "B")


def test_firm_key_and_date_parsing(spark):
    raw = _raw_filings(spark, [
        (1, "001690", None, "7", "6/5/2018"),
        (2, "1690.0", None, "7", "06/05/2018"),
        (3, "nan", None, "7", "2018-06-05"),
        (4, "1690.5", None, "7", "2/30/2019"),
        (5, None, None, "7", "2018"),
        (6, " 12 ", None, "7", "June 2018"),
    ])
    got = {r.filing_id: (r.firm_id, r.filed_date)
           for r in st.filings_frame(raw).collect()}
    assert got == {1: (1690, _date("2018-06-05")), 2: (1690, _date("2018-06-05")),
                   3: (None, _date("2018-06-05")), 4: (None, None),
                   5: (None, _date("2018-01-01")), 6: (12, None)}


def test_loads_account_for_every_row(spark, odd_dir, tmp_path):
    """Rejected rows keep the values that they came with; here some are made up."""
    from solvency.sources import tables
    made_up = _raw_statements(spark, [("00000X", "2010-12-31", None, {"at": 4.0}), (" ", "2010-12-31", "2011-03-01", {"at": 5.0})])
    fund = tables.fundamentals_raw(spark, odd_dir).unionByName(made_up)
    filings = tables.filings_raw(spark, odd_dir)
    fund.write.parquet(str(tmp_path / "fundamentals.parquet"))
    filings.write.parquet(str(tmp_path / "filings.parquet"))
    for _ in range(2):  # A rerun replaces both outputs.
        loaded = st.load_fundamentals(spark, str(tmp_path), str(tmp_path / "f"))
        rejected = st.rejected_rows(spark, "fundamentals", str(tmp_path / "f"))
        assert rejected.exceptAll(made_up).count() == 0 and rejected.count() == 2
        assert st.readable_fundamentals(fund).count() + rejected.count() == fund.count()
        assert loaded.exceptAll(st.statements_frame(fund)).count() == 0
        parsed = st.load_filings(spark, str(tmp_path), str(tmp_path / "c"))
        refused = st.rejected_rows(spark, "filings", str(tmp_path / "c"))
        assert parsed.count() == filings.distinct().count()
        unread = parsed.where("firm_id is null or filed_date is null").select("filing_id")
        assert {r[0] for r in unread.collect()} == {r.filing_id for r in refused.collect()} != set()
        assert refused.exceptAll(filings).count() == 0


def test_latest_version_and_quarantine(spark):
    raw = _raw_statements(spark, [
        ("000005", "2010-12-31", None, {"at": 1.0}),
        ("000005", "2010-12-31", "2011-03-01", {"at": 2.0}),
        ("000005", "2010-12-31", "2011-09-01", {"at": 3.0}),
        ("00000X", "2010-12-31", None, {"at": 4.0}),
    ])
    assert st.readable_fundamentals(raw).count() == 3
    r = st.statements_frame(raw).collect()
    assert len(r) == 1 and r[0]["at"] == 3.0


def test_panel_is_independent_of_input_order(spark, small_dir):
    from solvency.sources import tables
    fund = tables.fundamentals_raw(spark, small_dir)
    fil = tables.filings_raw(spark, small_dir)
    a = P.panel_frame(fund, fil)
    b = P.panel_frame(fund.repartition(7).orderBy(F.rand(3)), fil.orderBy(F.rand(5)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fill_never_crosses_firms(spark):
    raw = _raw_statements(spark, [
        ("1", "2001-12-31", None, {"lt": None, "at": 1.0}),
        ("1", "2002-12-31", None, {"lt": 2.0, "at": 1.0}),
        ("1", "2003-12-31", None, {"lt": None, "at": 1.0}),
        ("2", "2001-12-31", None, {"lt": None, "at": 1.0}),
    ])
    both = P.fill_both_ways(P.panel_frame(raw, _raw_filings(spark, [])))
    got = {(r.firm_id, str(r.period_end)): r.TLTA for r in both.collect()}
    assert got == {(1, "2001-12-31"): 2.0, (1, "2002-12-31"): 2.0,
                   (1, "2003-12-31"): 2.0, (2, "2001-12-31"): None}
