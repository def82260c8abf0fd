"""The reader of CSV folders on real files."""

from __future__ import annotations

import csv
import io
import random

import pytest

from panelcast.plans import jobs

HEADER = "Ticker,Date,Open,High,Low,Close"


def day(i):
    return f"X,2020-01-{i:02d},1.5,2,1,{i}.25"


@pytest.fixture
def folder(tmp_path):
    top = tmp_path / "price files+more"
    days = "\n".join(day(i) for i in range(1, 6))
    files = {
        "a/B B.csv": f"{HEADER}\n{days}\n",
        "a/deep/é+%41.CSV": f"{HEADER}\r\n" + days.replace("\n", "\r\n"),
        "quotes.csv": f'{HEADER}\n"X, ""the"" first",2020-02-01,1,2,1,7\n"two\nlines",2020-02-02,"1","2",1,"8"\nX,2020-02-03,1,2,1,9,\n\nX,2020-02-05,,x,1,10\n{days}\n',
        "volume.csv": f"{HEADER},Volume\n{days}\n",
        "small.csv": f"{HEADER}\n{day(1)}\n",
        "notes.txt": f"{HEADER}\n{days}\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        path = top / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return top


def test_panel_and_status_of_real_files(spark, folder, tmp_path):
    panel = jobs.csv_folder_ingest(spark, str(folder), str(tmp_path / "out")).collect()
    status = {r.file_path: (r.reason, r.kept) for r in spark.read.parquet(str(tmp_path / "out/file_status")).collect()}
    assert status == {
        "a/B B.csv": (None, 5), "a/deep/é+%41.CSV": (None, 5), "quotes.csv": (None, 8), "volume.csv": ("bad_header", 0),
        "small.csv": ("too_small", 0), "notes.txt": ("not_csv", 0), "empty.csv": ("too_small", 0),
    }
    quoted = {r.line_no: (r.ticker, r.Open, r.High, r.Close) for r in panel if r.file_path == "quotes.csv"}
    # Line 3 has a seventh field, if an empty one, and line 4 is blank.
    assert quoted == {1: ("QUOTES", 1, 2, 7), 2: ("QUOTES", 1, 2, 8), 5: ("QUOTES", None, None, 10)} | {5 + i: ("QUOTES", 1.5, 2, i + 0.25) for i in range(1, 6)}
    assert {(r.ticker, r.line_no, r.Close) for r in panel if r.file_path.startswith("a/")} == {(t, i, i + 0.25) for t in ("B B", "É+%41") for i in range(1, 6)}


def test_missing_folder_and_folder_without_price_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.csv_folder_ingest(spark, str(tmp_path / "nowhere"))
    (tmp_path / "notes.txt").write_text("no prices")
    with pytest.raises(ValueError):
        jobs.csv_folder_ingest(spark, str(tmp_path))
