"""Ingest rules on small hand-built deliveries, including odd files and lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.functions.parsing import parse_stamp
from panelcast.operators import ingest

FILES = "file_path string, file_size bigint, header_line string, delivered_at timestamp"
LINES = (
    "line_id bigint, file_path string, line_no int, ticker_field string, date_field string, open_field string, "
    "high_field string, low_field string, close_field string, extra_field string"
)
T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def delivery(spark):
    files = spark.createDataFrame(
        [
            ("d/AAA.csv", 500, "ticker,date,open,high,low,close", T0),
            ("d/aaa.CSV", 500, "TICKER,Date,Open,High,Low,Close", T0),  # same ticker as AAA, other case
            ("d/BBB.A.csv", 500, "Ticker,date,open,high,low,close", T0),  # stem with a dot
            ("d/CCC.csv", 500, "ticker,date,open,high,low,close,volume", T0),  # seven columns
            ("d/DDD.txt", 500, "ticker,date,open,high,low,close", T0),  # not csv
            ("d/EEE.csv", 90, "ticker,date,open,high,low,close", T0),  # too small
            ("d/FFF.csv", 0, None, T0),  # empty
            ("d/GGG.csv", 500, "ticker,dAte,open,high,low,close", T0),  # mixed-case name
        ],
        FILES,
    )
    lines = spark.createDataFrame(
        [
            (1, "d/AAA.csv", 1, "AAA", "2020-01-02", "1", "2", "0.5", "1.5", None),
            (2, "d/AAA.csv", 2, "aaa", "2020-01-03", "abc", "2", "-", "1.6", None),  # bad open kept
            (3, "d/AAA.csv", 3, "", "2021-02-30", "1", "2", "1", "1", None),  # impossible date
            (4, "d/AAA.csv", 4, "AAA", "2020-01-04", "1", "2", "1", "NaN", None),  # NaN close
            (5, "d/AAA.csv", 5, "AAA", "2020-01-05", "1", "2", "1", "1d", None),  # 1d close
            (6, "d/AAA.csv", 6, "AAA", "2020-01-06", "1", "2", "1", "1.7", "9"),  # too many fields
            (7, "d/AAA.csv", 7, "AAA", "2020-01-02", "1", "2", "0.5", "1.5", None),  # repeated line
            (8, "d/aaa.CSV", 1, "aaa", "2020-01-02 10:30:00", "1", "2", "1", "1.9", None),
            (9, "d/BBB.A.csv", 1, "BBB", "20190105", "1", "2", "1", "3", None),  # compact date
            (10, "d/BBB.A.csv", 2, "BBB", "2019-01-06", "1", "2", None, None, None),  # ended early
            (11, "d/BBB.A.csv", 3, "BBB", "2019-01-07", "1e2", "+2", "1", "-3.5E-1", None),
            (12, "d/CCC.csv", 1, "CCC", "2019-01-07", "1", "2", "1", "3", "0"),
            (13, "d/DDD.txt", 1, "DDD", "2019-01-07", "1", "2", "1", "3", None),
            (14, "d/GGG.csv", 1, "GGG", "2019-01-07", "1", "2", "1", "3", None),
        ],
        LINES,
    )
    return files, lines


def test_panel_rows_follow_the_rules(delivery):
    files, lines = delivery
    got = {(r.file_path, r.line_no): r for r in ingest.build_panel(files, lines).collect()}
    assert sorted(got) == [("d/AAA.csv", 1), ("d/AAA.csv", 2), ("d/AAA.csv", 7), ("d/BBB.A.csv", 3), ("d/aaa.CSV", 1)]
    assert got[("d/AAA.csv", 2)].Open is None and got[("d/AAA.csv", 2)].Low is None
    assert got[("d/aaa.CSV", 1)].ticker == "AAA"
    assert got[("d/aaa.CSV", 1)].Date == dt.datetime(2020, 1, 2, 10, 30)
    assert got[("d/BBB.A.csv", 3)].ticker == "BBB.A"
    assert got[("d/BBB.A.csv", 3)].Open == 100.0 and got[("d/BBB.A.csv", 3)].Close == -0.35
    assert all(r.Volume == 0 for r in got.values())


def test_file_status_reasons_and_counts(delivery):
    files, lines = delivery
    st = {r.file_path: r for r in ingest.file_status(files, lines).collect()}
    assert {p: (r.status, r.reason) for p, r in st.items()} == {
        "d/AAA.csv": ("accepted", None),
        "d/aaa.CSV": ("accepted", None),
        "d/BBB.A.csv": ("accepted", None),
        "d/CCC.csv": ("skipped", "bad_header"),
        "d/DDD.txt": ("skipped", "not_csv"),
        "d/EEE.csv": ("skipped", "too_small"),
        "d/FFF.csv": ("skipped", "too_small"),
        "d/GGG.csv": ("skipped", "bad_header"),
    }
    assert (st["d/AAA.csv"].lines, st["d/AAA.csv"].kept, st["d/AAA.csv"].dropped) == (7, 3, 4)
    assert (st["d/FFF.csv"].lines, st["d/FFF.csv"].kept) == (0, 0)


def test_rejected_lines_give_first_reason(delivery):
    files, lines = delivery
    got = {r.line_id: r.reason for r in ingest.rejected_lines(files, lines).collect()}
    assert got == {3: "bad_date", 4: "bad_close", 5: "bad_close", 6: "extra_field", 9: "bad_date", 10: "bad_close"}


def test_no_accepted_file_fails(spark, delivery):
    files, lines = delivery
    bad = files.filter("file_path = 'd/CCC.csv'")
    with pytest.raises(ValueError):
        ingest.require_accepted(ingest.file_status(bad, lines))


def test_dates_are_read_strictly(spark):
    texts = {"2020-02-29": dt.datetime(2020, 2, 29), "2020-02-29 23:59:59": dt.datetime(2020, 2, 29, 23, 59, 59)}
    bad = ["2020-02-29\n", " 2020-02-29", "2021-02-29", "2020-02-29T10:00:00", "2020-02-29 24:00:00", "2020-02-29 10:00", "2020-2-9", "2020-02-29 10:00:00Z", ""]
    rows = spark.createDataFrame([(t,) for t in [*texts, *bad]], "t string").select("t", parse_stamp(F.col("t")).alias("stamp")).collect()
    assert {r.t: r.stamp for r in rows if r.stamp is not None} == texts
