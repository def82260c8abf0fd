"""Ingest of delivered per-ticker price files into one typed daily panel.

Delivered files arrive as two relations: one row per file (path, size,
header line, delivery time) and one row per data line with the raw text of
its first six fields and of a seventh, overflow field. Ingest

* reads only files whose name ends in ``.csv`` (any case) and that are larger
  than 100 bytes;
* accepts a file only if its header names exactly ``ticker,date,open,high,low,close``
  (case-insensitive; the last five each all lower-case or Title-case);
* drops lines that carry a seventh field (too many fields);
* takes the ticker from the file name (upper-cased stem), not from the line;
* parses dates and prices strictly, keeping null Open/High/Low but dropping
  lines without a Date or a Close;
* keeps repeated lines and repeated (ticker, Date) pairs.

Everything is a join, a filter and a projection: one pass over the lines, with
the per-file verdicts (a relation of one row per file) joined in by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.parsing import file_name, parse_number, parse_stamp, ticker_from_path

HEADER_NAMES = ["ticker", "date", "open", "high", "low", "close"]
PANEL_COLUMNS = ["ticker", "Date", "Open", "High", "Low", "Close", "Volume", "file_path", "line_no"]
MIN_FILE_BYTES = 100


def header_ok(header: Column) -> Column:
    """True when a header line names the six expected columns in order.

    Names compare case-insensitively; each of the last five must be written
    all lower-case or Title-case, as only those spellings can be read.
    """
    names = F.split(header, ",", -1)
    lowered_equal = F.lower(header) == F.lit(",".join(HEADER_NAMES))

    def cased(i: int) -> Column:
        n = names[i]
        title = F.concat(F.upper(F.substring(n, 1, 1)), F.lower(F.substring(n, 2, 1 << 20)))
        return (n == F.lower(n)) | (n == title)

    ok = header.isNotNull() & (F.size(names) == 6) & lowered_equal
    for i in range(1, 6):
        ok = ok & cased(i)
    return F.coalesce(ok, F.lit(False))


def file_verdicts(files: DataFrame) -> DataFrame:
    """One row per delivered file with its ticker, status and reject reason.

    Reasons are checked in order: not_csv, too_small, bad_header.
    """
    name = file_name(F.col("file_path"))
    reason = (
        F.when(~F.lower(name).endswith(".csv"), F.lit("not_csv"))
        .when(F.col("file_size") <= MIN_FILE_BYTES, F.lit("too_small"))
        .when(~header_ok(F.col("header_line")), F.lit("bad_header"))
    )
    return files.select(
        "file_path",
        ticker_from_path(F.col("file_path")).alias("ticker"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("skipped")).alias("status"),
        reason.alias("reason"),
    )


def accepted_files(files: DataFrame) -> DataFrame:
    """Paths of the files ingest reads, with the ticker each one delivers."""
    return file_verdicts(files).filter(F.col("status") == "accepted").select("file_path", "ticker")


def _parsed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of accepted files with their parsed values, before any line is dropped.

    The ticker comes with the file's verdict (one row per file), so the
    file name is parsed once per file, not once per line.
    """
    return lines.join(accepted_files(files), "file_path").select(
        "line_id",
        "file_path",
        "line_no",
        "date_field",
        "close_field",
        "extra_field",
        "ticker",
        parse_stamp(F.col("date_field")).alias("Date"),
        parse_number(F.col("open_field")).alias("Open"),
        parse_number(F.col("high_field")).alias("High"),
        parse_number(F.col("low_field")).alias("Low"),
        parse_number(F.col("close_field")).alias("Close"),
    )


def build_panel(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The typed price panel: one row per loaded line of an accepted file."""
    parsed = _parsed_lines(files, lines)
    return parsed.filter(
        F.col("extra_field").isNull() & F.col("Date").isNotNull() & F.col("Close").isNotNull()
    ).select(
        "ticker",
        "Date",
        "Open",
        "High",
        "Low",
        "Close",
        F.lit(0).cast("bigint").alias("Volume"),
        "file_path",
        "line_no",
    )


def rejected_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of accepted files that give no panel row, with the first reason."""
    parsed = _parsed_lines(files, lines)
    reason = (
        F.when(F.col("extra_field").isNotNull(), F.lit("extra_field"))
        .when(F.col("Date").isNull(), F.lit("bad_date"))
        .when(F.col("Close").isNull(), F.lit("bad_close"))
    )
    return (
        parsed.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("line_id", "file_path", "line_no", "reason", "date_field", "close_field", "extra_field")
    )


def file_status(files: DataFrame, lines: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """Per delivered file: status, reason, and how many of its lines were loaded.

    Line counts are partial aggregates per path (one small row per file), so
    the join back to the file list moves only that summary.
    """
    if panel is None:
        panel = build_panel(files, lines)
    line_counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    kept_counts = panel.groupBy("file_path").agg(F.count(F.lit(1)).alias("kept"))
    v = file_verdicts(files)
    out = v.join(line_counts, "file_path", "left").join(kept_counts, "file_path", "left")
    accepted = F.col("status") == "accepted"
    lines_c = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    kept_c = F.when(accepted, F.coalesce(F.col("kept"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return out.select(
        "file_path",
        "ticker",
        "status",
        "reason",
        lines_c.alias("lines"),
        kept_c.alias("kept"),
        F.when(accepted, lines_c - kept_c).otherwise(F.lit(0)).cast("bigint").alias("dropped"),
    )


def require_accepted(status: DataFrame) -> None:
    """Fail when no delivered file was accepted (nothing to build a panel from)."""
    if status.filter(F.col("status") == "accepted").limit(1).count() == 0:
        raise ValueError("no delivered price file passed the ingest checks")
