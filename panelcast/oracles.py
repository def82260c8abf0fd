"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the workload's tables registered as views under their
table names and computes the same result as the job of the same name by a
different route (plain SQL, recursive CTEs for the recurrences), so tests
can compare the two.
"""

from __future__ import annotations

# The typed panel: lines of accepted files, strictly parsed, without Date or Close dropped.
PANEL_CTE = r"""
files_ok AS (
  SELECT file_path,
         upper(regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '')) AS ticker
  FROM quote_files
  WHERE lower(regexp_extract(file_path, '([^/]*)$', 1)) LIKE '%.csv'
    AND file_size > 100
    AND header_line IS NOT NULL
    AND lower(header_line) = 'ticker,date,open,high,low,close'
    AND list_bool_and([n = lower(n) OR n = upper(n[1]) || lower(n[2:]) FOR n IN string_split(header_line, ',')[2:6]])
),
parsed AS (
  SELECT l.line_id, l.file_path, l.line_no, l.date_field, l.close_field, l.extra_field, f.ticker,
    CASE WHEN regexp_full_match(l.date_field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(l.date_field, '%Y-%m-%d')
         WHEN regexp_full_match(l.date_field, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(l.date_field, '%Y-%m-%d %H:%M:%S')
    END AS "Date",
    CASE WHEN regexp_full_match(l.open_field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(l.open_field AS DOUBLE) END AS "Open",
    CASE WHEN regexp_full_match(l.high_field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(l.high_field AS DOUBLE) END AS "High",
    CASE WHEN regexp_full_match(l.low_field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(l.low_field AS DOUBLE) END AS "Low",
    CASE WHEN regexp_full_match(l.close_field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(l.close_field AS DOUBLE) END AS "Close"
  FROM quote_lines l JOIN files_ok f USING (file_path)
),
panel AS (
  SELECT ticker, "Date", "Open", "High", "Low", "Close", CAST(0 AS BIGINT) AS "Volume", file_path, line_no
  FROM parsed WHERE extra_field IS NULL AND "Date" IS NOT NULL AND "Close" IS NOT NULL
)"""

# Runs with their normalised ticker lists, and panel rows tagged per run and split.
SPLITS_CTE = PANEL_CTE + r""",
run_sel AS (
  SELECT run_id, train_end, val_end,
         list_distinct(list_filter([upper(trim(t)) FOR t IN coalesce(selected_tickers, [])], lambda x: length(x) > 0)) AS sel,
         coalesce(len(selected_tickers), 0) = 0 AS takes_all
  FROM run_config
),
splits AS (
  SELECT r.run_id,
         CASE WHEN p."Date" <= r.train_end THEN 'train' WHEN p."Date" <= r.val_end THEN 'val' ELSE 'test' END AS split,
         p.*
  FROM panel p JOIN run_sel r ON r.takes_all OR list_contains(r.sel, p.ticker)
)"""

USABLE_CTE = r"""
usable AS (
  SELECT run_id, lower(model) AS model, split, upper(trim(ticker)) AS ticker, target_date, pred_id, y_true, y_pred
  FROM predictions WHERE y_pred IS NOT NULL AND NOT isnan(y_pred)
)"""

ORACLE_SQL: dict[str, str] = {}

ORACLE_SQL["price_file_ingest"] = f"WITH {PANEL_CTE} SELECT * FROM panel"

ORACLE_SQL["rejected_quote_lines"] = f"""WITH {PANEL_CTE}
SELECT line_id, file_path, line_no,
  CASE WHEN extra_field IS NOT NULL THEN 'extra_field' WHEN "Date" IS NULL THEN 'bad_date' ELSE 'bad_close' END AS reason,
  date_field, close_field, extra_field
FROM parsed WHERE extra_field IS NOT NULL OR "Date" IS NULL OR "Close" IS NULL"""

ORACLE_SQL["ingest_file_status"] = f"""WITH {PANEL_CTE},
v AS (
  SELECT q.file_path,
    upper(regexp_replace(regexp_extract(q.file_path, '([^/]*)$', 1), '\\.[^.]*$', '')) AS ticker,
    CASE WHEN lower(regexp_extract(q.file_path, '([^/]*)$', 1)) NOT LIKE '%.csv' THEN 'not_csv'
         WHEN q.file_size <= 100 THEN 'too_small'
         WHEN q.file_path NOT IN (SELECT file_path FROM files_ok) THEN 'bad_header' END AS reason
  FROM quote_files q)
SELECT v.file_path, v.ticker, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'skipped' END AS status, reason,
  CAST((SELECT count(*) FROM quote_lines l WHERE l.file_path = v.file_path) AS BIGINT) AS lines,
  CAST(CASE WHEN reason IS NULL THEN (SELECT count(*) FROM panel p WHERE p.file_path = v.file_path) ELSE 0 END AS BIGINT) AS kept,
  CAST(CASE WHEN reason IS NULL THEN (SELECT count(*) FROM quote_lines l WHERE l.file_path = v.file_path)
            - (SELECT count(*) FROM panel p WHERE p.file_path = v.file_path) ELSE 0 END AS BIGINT) AS dropped
FROM v"""

ORACLE_SQL["panel_profile"] = f"""WITH {PANEL_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ticker) AS BIGINT) AS tickers,
  min("Date") AS date_min, max("Date") AS date_max, CAST((SELECT count(*) FROM files_ok) AS BIGINT) AS files FROM panel"""

ORACLE_SQL["ticker_row_counts"] = f"""WITH {PANEL_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ticker) AS INT) AS rank, ticker, CAST(count(*) AS BIGINT) AS rows
FROM panel GROUP BY ticker"""

ORACLE_SQL["top_tickers_by_rows"] = f"""WITH {PANEL_CTE}, c AS (
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ticker) AS INT) AS rank, ticker, CAST(count(*) AS BIGINT) AS rows
FROM panel GROUP BY ticker) SELECT * FROM c WHERE rank <= 10"""

ORACLE_SQL["ticker_profile"] = f"""WITH {PANEL_CTE}
SELECT ticker, min("Date") AS date_min, max("Date") AS date_max, CAST(count(*) AS BIGINT) AS rows, avg("Close") AS avg_price,
  floor(date_diff('second', min("Date"), max("Date")) / 86400.0) / 365.0 AS years
FROM panel GROUP BY ticker"""

ORACLE_SQL["ticker_price_stats"] = f"""WITH {PANEL_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg("Close") DESC, ticker) AS INT) AS rank, ticker, avg("Close") AS mean,
  min("Close") AS min, max("Close") AS max, CAST(count(*) AS BIGINT) AS count FROM panel GROUP BY ticker"""

ORACLE_SQL["first_tickers"] = f"""WITH {PANEL_CTE}, d AS (SELECT DISTINCT ticker FROM panel)
SELECT CAST(row_number() OVER (ORDER BY ticker COLLATE "binary") AS INT) AS pos, ticker,
  row_number() OVER (ORDER BY ticker COLLATE "binary") <= 5 AS head FROM d"""

ORACLE_SQL["panel_preview"] = f"""WITH {PANEL_CTE}
SELECT CAST(row_number() OVER (ORDER BY ticker, "Date", file_path, line_no) AS INT) AS pos,
  "Date", "Open", "High", "Low", "Close", "Volume", ticker
FROM panel ORDER BY ticker, "Date", file_path, line_no LIMIT 5"""

ORACLE_SQL["duplicate_bar_report"] = f"""WITH {PANEL_CTE}
SELECT ticker, "Date", CAST(count(*) AS BIGINT) AS copies, list_sort(list(DISTINCT file_path)) AS files,
  count(DISTINCT ("Open", "High", "Low", "Close")) = 1 AS same_values
FROM panel GROUP BY ticker, "Date" HAVING count(*) > 1"""

ORACLE_SQL["ticker_file_collisions"] = f"""WITH {PANEL_CTE},
o AS (SELECT ticker, count(*) AS od FROM (SELECT ticker, "Date" FROM panel GROUP BY ticker, "Date" HAVING count(DISTINCT file_path) > 1) GROUP BY ticker)
SELECT p.ticker, list_sort(list(DISTINCT p.file_path)) AS files, CAST(count(*) AS BIGINT) AS rows,
  CAST(coalesce(any_value(o.od), 0) AS BIGINT) AS overlap_dates
FROM panel p LEFT JOIN o USING (ticker) GROUP BY p.ticker HAVING count(DISTINCT p.file_path) > 1"""

ORACLE_SQL["close_histogram"] = f"""WITH {PANEL_CTE},
b AS (SELECT CASE WHEN min("Close") = max("Close") THEN min("Close") - 0.5 ELSE min("Close") END AS lo,
             CASE WHEN min("Close") = max("Close") THEN max("Close") + 0.5 ELSE max("Close") END AS hi FROM panel),
g AS (SELECT CAST(i AS INT) AS bin, lo + (i - 1) * (hi - lo) / 100 AS bin_lo, lo + i * (hi - lo) / 100 AS bin_hi FROM b, range(1, 101) t(i)),
c AS (SELECT CAST(least(floor(("Close" - lo) / ((hi - lo) / 100)) + 1, 100) AS INT) AS bin, count(*) AS n FROM panel, b GROUP BY 1)
SELECT g.bin, g.bin_lo, g.bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM g LEFT JOIN c USING (bin)"""

ORACLE_SQL["split_materialize"] = f"""WITH {SPLITS_CTE}
SELECT run_id, split, ticker, "Date", "Open", "High", "Low", "Close", "Volume", file_path, line_no FROM splits"""

ORACLE_SQL["split_row_counts"] = f"""WITH {SPLITS_CTE},
g AS (SELECT run_id, s AS split FROM run_config, (VALUES ('train'), ('val'), ('test')) t(s)),
c AS (SELECT run_id, split, count(*) AS rows, count(DISTINCT ticker) AS tickers FROM splits GROUP BY ALL)
SELECT g.run_id, g.split, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(tickers, 0) AS BIGINT) AS tickers,
  CAST(sum(coalesce(rows, 0)) OVER (PARTITION BY g.run_id) AS BIGINT) AS total
FROM g LEFT JOIN c USING (run_id, split)"""

ORACLE_SQL["split_presence"] = f"""WITH {SPLITS_CTE}
SELECT run_id, ticker, CAST(count(*) FILTER (split = 'train') AS BIGINT) AS train_rows,
  CAST(count(*) FILTER (split = 'val') AS BIGINT) AS val_rows, CAST(count(*) FILTER (split = 'test') AS BIGINT) AS test_rows,
  count(*) FILTER (split = 'train') >= 30 AND count(*) FILTER (split = 'val') >= 30 AND count(*) FILTER (split = 'test') >= 30 AS in_all
FROM splits GROUP BY run_id, ticker"""

ORACLE_SQL["test_price_classes"] = f"""WITH {SPLITS_CTE}
SELECT run_id, ticker, avg("Close") AS mean, min("Close") AS min, max("Close") AS max, CAST(count(*) AS BIGINT) AS count,
  CASE WHEN avg("Close") > 500 THEN 'expensive' WHEN avg("Close") < 80 THEN 'cheap' ELSE 'good' END AS price_class
FROM splits WHERE split = 'test' GROUP BY run_id, ticker"""

SCREEN_CTE = PANEL_CTE + r""",
sc AS (
  SELECT r.run_id, p.ticker, min(p."Date") AS date_min, max(p."Date") AS date_max, CAST(count(*) AS BIGINT) AS rows,
    avg(p."Close") AS avg_price,
    floor(date_diff('second', min(p."Date"), max(p."Date")) / 86400.0) / 365.0 AS years,
    CAST(count(*) FILTER (p."Date" <= r.train_end) AS BIGINT) AS train_rows,
    CAST(count(*) FILTER (p."Date" > r.train_end AND p."Date" <= r.val_end) AS BIGINT) AS val_rows,
    CAST(count(*) FILTER (p."Date" > r.val_end) AS BIGINT) AS test_rows,
    any_value(r.min_years) AS min_years, any_value(r.price_low) AS lo, any_value(r.price_high) AS hi
  FROM panel p JOIN run_config r ON r.start_date IS NULL OR p."Date" >= CAST(r.start_date AS TIMESTAMP)
  GROUP BY r.run_id, p.ticker
),
screened AS (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY years DESC, ticker) AS INT) AS rank,
    ticker, date_min, date_max, rows, avg_price, years, train_rows, val_rows, test_rows
  FROM sc WHERE years >= min_years AND avg_price BETWEEN lo AND hi AND train_rows >= 30 AND val_rows >= 30 AND test_rows >= 30
)"""

ORACLE_SQL["ticker_screening"] = f"WITH {SCREEN_CTE} SELECT * FROM screened"
ORACLE_SQL["screened_top50"] = f"WITH {SCREEN_CTE} SELECT run_id, rank, ticker, years, avg_price FROM screened WHERE rank <= 50"

AVAIL_CTE = PANEL_CTE + r""",
req AS (SELECT DISTINCT run_id, upper(trim(t)) AS ticker FROM (SELECT run_id, unnest(selected_tickers) AS t FROM run_config) WHERE length(upper(trim(t))) > 0),
av AS (
  SELECT q.run_id, q.ticker, CAST(count(p.ticker) AS BIGINT) AS rows,
    CASE WHEN count(p.ticker) > 0 THEN floor(date_diff('second', min(p."Date"), max(p."Date")) / 86400.0) / 365.0 END AS years,
    any_value(r.min_years) AS min_years, coalesce(bool_or(p."Date" > r.val_end), false) AS in_test
  FROM req q JOIN run_config r USING (run_id)
  LEFT JOIN panel p ON p.ticker = q.ticker AND (r.start_date IS NULL OR p."Date" >= CAST(r.start_date AS TIMESTAMP))
  GROUP BY q.run_id, q.ticker
),
avail AS (
  SELECT run_id, ticker, rows, years,
    CASE WHEN rows = 0 THEN 'missing' WHEN years < min_years THEN 'insufficient' ELSE 'available' END AS status, in_test
  FROM av
)"""

ORACLE_SQL["ticker_availability_check"] = f"WITH {AVAIL_CTE} SELECT * FROM avail"
ORACLE_SQL["requested_not_in_test"] = f"WITH {AVAIL_CTE} SELECT run_id, ticker, rows, years FROM avail WHERE status = 'available' AND NOT in_test"
ORACLE_SQL["availability_status_totals"] = f"""WITH {AVAIL_CTE},
g AS (SELECT run_id, s AS status FROM run_config, (VALUES ('available'), ('missing'), ('insufficient')) t(s) WHERE coalesce(len(selected_tickers), 0) > 0)
SELECT g.run_id, g.status, CAST(count(a.ticker) AS BIGINT) AS count FROM g LEFT JOIN avail a USING (run_id, status) GROUP BY g.run_id, g.status"""

ORACLE_SQL["watch_list_resolution"] = f"""WITH {PANEL_CTE},
w AS (SELECT entry_id, list_name, CASE WHEN length(upper(trim(ticker_text))) > 0 THEN upper(trim(ticker_text)) END AS ticker FROM watch_list),
s AS (SELECT ticker, count(*) AS rows, min("Date") AS f, max("Date") AS l FROM panel GROUP BY ticker)
SELECT entry_id, list_name, w.ticker,
  CASE WHEN w.ticker IS NULL THEN 'invalid' WHEN coalesce(s.rows, 0) = 0 THEN 'missing' ELSE 'available' END AS status,
  CAST(coalesce(s.rows, 0) AS BIGINT) AS rows, CAST(s.f AS DATE) AS first_date, CAST(s.l AS DATE) AS last_date
FROM w LEFT JOIN s ON s.ticker = w.ticker"""

REPORT_CTE = USABLE_CTE + r""",
report AS (
  SELECT run_id, upper(model) AS model, split, CAST(count(*) AS BIGINT) AS n,
    avg((y_true - y_pred) ^ 2) AS "MSE", sqrt(avg((y_true - y_pred) ^ 2)) AS "RMSE", avg(abs(y_true - y_pred)) AS "MAE",
    CASE WHEN count(*) < 2 THEN NULL
         WHEN var_pop(y_true) * count(*) = 0 THEN CASE WHEN sum((y_true - y_pred) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum((y_true - y_pred) ^ 2) / (var_pop(y_true) * count(*)) END AS "R2",
    100 * avg(abs((y_true - y_pred) / y_true)) FILTER (y_true <> 0) AS "MAPE"
  FROM usable GROUP BY run_id, upper(model), split
)"""

ORACLE_SQL["evaluation_report"] = f"WITH {REPORT_CTE} SELECT * FROM report"
ORACLE_SQL["model_leaderboard"] = f"""WITH {REPORT_CTE}
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY "RMSE", model) AS INT) AS rank, model, "RMSE", "MAE", "R2", "MAPE",
  row_number() OVER (PARTITION BY run_id ORDER BY "RMSE", model) = 1 AS is_best
FROM report WHERE split = 'test'"""
ORACLE_SQL["metric_comparison_long"] = f"""WITH {REPORT_CTE}
SELECT run_id, model, split, m AS metric, v AS value FROM report,
  LATERAL (VALUES ('MSE', "MSE"), ('RMSE', "RMSE"), ('MAE', "MAE"), ('R2', "R2"), ('MAPE', "MAPE")) t(m, v)"""

ORACLE_SQL["ticker_error_breakdown"] = f"""WITH {USABLE_CTE}
SELECT run_id, model, split, ticker, CAST(count(*) AS BIGINT) AS n, sqrt(avg((y_true - y_pred) ^ 2)) AS "RMSE",
  avg(abs(y_true - y_pred)) AS "MAE", 100 * avg(abs((y_true - y_pred) / y_true)) FILTER (y_true <> 0) AS "MAPE"
FROM usable GROUP BY ALL"""

ORACLE_SQL["monthly_error_breakdown"] = f"""WITH {USABLE_CTE}
SELECT run_id, model, split, CAST(date_trunc('month', target_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n,
  sqrt(avg((y_true - y_pred) ^ 2)) AS "RMSE", avg(abs(y_true - y_pred)) AS "MAE",
  100 * avg(abs((y_true - y_pred) / y_true)) FILTER (y_true <> 0) AS "MAPE"
FROM usable GROUP BY ALL"""

ORACLE_SQL["residual_stats"] = f"""WITH {USABLE_CTE}
SELECT run_id, model, split, CAST(count(*) AS BIGINT) AS n, avg(y_pred - y_true) AS mean, median(y_pred - y_true) AS median,
  stddev_pop(y_pred - y_true) AS std, avg(abs((y_pred - y_true) / y_true * 100)) FILTER (y_true <> 0) AS mean_abs_pct
FROM usable GROUP BY ALL"""

ORACLE_SQL["parity_bounds"] = f"""WITH {USABLE_CTE}
SELECT run_id, model, split, least(min(y_true), min(y_pred)) AS lo, greatest(max(y_true), max(y_pred)) AS hi FROM usable GROUP BY ALL"""

ORACLE_SQL["truth_vs_forecast_sample"] = f"""WITH {USABLE_CTE}, r AS (
SELECT run_id, model, CAST(row_number() OVER (PARTITION BY run_id, model ORDER BY ticker, target_date, pred_id) AS INT) AS seq,
  pred_id, ticker, target_date, y_true, y_pred FROM usable WHERE split = 'test') SELECT * FROM r WHERE seq <= 500"""

ORACLE_SQL["residual_histogram"] = f"""WITH {USABLE_CTE},
r AS (SELECT run_id, model, split, y_pred - y_true AS e FROM usable),
b AS (SELECT run_id, model, split,
        CASE WHEN min(e) = max(e) THEN min(e) - 0.5 ELSE min(e) END AS lo,
        CASE WHEN min(e) = max(e) THEN max(e) + 0.5 ELSE max(e) END AS hi FROM r GROUP BY ALL),
g AS (SELECT run_id, model, split, CAST(i AS INT) AS bin, lo + (i - 1) * (hi - lo) / 100 AS bin_lo, lo + i * (hi - lo) / 100 AS bin_hi
      FROM b, range(1, 101) t(i)),
c AS (SELECT r.run_id, r.model, r.split, CAST(least(floor((e - lo) / ((hi - lo) / 100)) + 1, 100) AS INT) AS bin, count(*) AS n
      FROM r JOIN b USING (run_id, model, split) GROUP BY ALL)
SELECT g.run_id, g.model, g.split, g.bin, g.bin_lo, g.bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (run_id, model, split, bin)"""

ORACLE_SQL["best_epoch"] = """
SELECT history_id, run_id, model, trial, CAST(len(val_loss) AS INT) AS epochs,
  CAST(CASE WHEN val_loss IS NOT NULL THEN list_position(val_loss, list_min(val_loss)) END AS INT) AS best_epoch,
  list_min(val_loss) AS best_val_loss,
  CASE WHEN val_loss IS NOT NULL THEN val_mae[list_position(val_loss, list_min(val_loss))] END AS best_val_mae
FROM fit_histories"""

ORACLE_SQL["checkpoint_epochs"] = """
WITH e AS (SELECT history_id, unnest(range(1, len(val_loss) + 1)) AS epoch, val_loss FROM fit_histories WHERE val_loss IS NOT NULL)
SELECT history_id, CAST(epoch AS INT) AS epoch, val_loss[epoch] AS val_loss FROM e
WHERE epoch = 1 OR val_loss[epoch] < list_min(val_loss[1:epoch - 1])"""

ORACLE_SQL["history_ingest"] = """
WITH h AS (SELECT *, greatest(coalesce(len(loss), 0), coalesce(len(val_loss), 0), coalesce(len(mae), 0), coalesce(len(val_mae), 0)) AS n FROM fit_histories),
e AS (SELECT h.*, unnest(range(1, n + 1)) AS epoch FROM h WHERE n > 0)
SELECT history_id, run_id, model, trial, written_at, CAST(epoch AS INT) AS epoch,
  CASE WHEN isnan(loss[epoch]) THEN NULL ELSE loss[epoch] END AS loss,
  CASE WHEN isnan(val_loss[epoch]) THEN NULL ELSE val_loss[epoch] END AS val_loss,
  CASE WHEN isnan(mae[epoch]) THEN NULL ELSE mae[epoch] END AS mae,
  CASE WHEN isnan(val_mae[epoch]) THEN NULL ELSE val_mae[epoch] END AS val_mae
FROM e"""

ORACLE_SQL["orders_priority_bars"] = """
SELECT o_orderpriority AS ticker, CAST(o_orderdate AS DATE) AS "Date", arg_min(o_totalprice, o_orderkey) AS "Open",
  max(o_totalprice) AS "High", min(o_totalprice) AS "Low", arg_max(o_totalprice, o_orderkey) AS "Close", CAST(count(*) AS BIGINT) AS "Volume"
FROM orders WHERE o_orderpriority IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY 1, 2"""

ORACLE_SQL["events_hourly_bars"] = """
SELECT event_type AS ticker, date_trunc('hour', ts) AS "Date", arg_min(value, (ts, event_id, value)) AS "Open",
  max(value) AS "High", min(value) AS "Low", arg_max(value, (ts, event_id, value)) AS "Close", CAST(count(*) AS BIGINT) AS "Volume"
FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2"""

ORACLE_SQL["supplier_price_bars"] = """
WITH l AS (SELECT *, l_extendedprice / l_quantity AS price FROM lineitem
  WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL AND l_quantity <> 0)
SELECT CAST(l_suppkey AS VARCHAR) AS ticker, CAST(l_shipdate AS DATE) AS "Date",
  arg_min(price, (l_orderkey, l_linenumber, price, l_partkey, l_quantity)) AS "Open", max(price) AS "High", min(price) AS "Low",
  arg_max(price, (l_orderkey, l_linenumber, price, l_partkey, l_quantity)) AS "Close", CAST(count(*) AS BIGINT) AS "Volume"
FROM l GROUP BY 1, 2"""

NUMBERED_CTE = PANEL_CTE + r""",
num AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY "Date", file_path, line_no) AS rn FROM panel)"""

ORACLE_SQL["sma_indicators"] = f"""WITH {NUMBERED_CTE}
SELECT ticker, "Date", file_path, line_no, "Close",
  CASE WHEN rn >= 20 THEN avg("Close") OVER (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS "SMA_20",
  CASE WHEN rn >= 50 THEN avg("Close") OVER (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS "SMA_50"
FROM num"""

ORACLE_SQL["bollinger_bands"] = f"""WITH {NUMBERED_CTE}
SELECT ticker, "Date", file_path, line_no,
  CASE WHEN rn >= 20 THEN avg("Close") OVER w + 2 * stddev_pop("Close") OVER w END AS "BB_high",
  CASE WHEN rn >= 20 THEN avg("Close") OVER w - 2 * stddev_pop("Close") OVER w END AS "BB_low"
FROM num WINDOW w AS (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

ORACLE_SQL["close_change"] = f"""WITH {NUMBERED_CTE}
SELECT ticker, "Date", file_path, line_no, "Close" - lag("Close") OVER (PARTITION BY ticker ORDER BY rn) AS change FROM num"""

ORACLE_SQL["dilated_lag_filter"] = f"""WITH {NUMBERED_CTE}
SELECT ticker, "Date", file_path, line_no,
  0.5 * "Close" + 0.3 * coalesce(lag("Close", 1) OVER w, 0) + 0.2 * coalesce(lag("Close", 2) OVER w, 0) AS lag_1,
  0.5 * "Close" + 0.3 * coalesce(lag("Close", 2) OVER w, 0) + 0.2 * coalesce(lag("Close", 4) OVER w, 0) AS lag_2,
  0.5 * "Close" + 0.3 * coalesce(lag("Close", 4) OVER w, 0) + 0.2 * coalesce(lag("Close", 8) OVER w, 0) AS lag_4,
  0.5 * "Close" + 0.3 * coalesce(lag("Close", 8) OVER w, 0) + 0.2 * coalesce(lag("Close", 16) OVER w, 0) AS lag_8
FROM num WINDOW w AS (PARTITION BY ticker ORDER BY rn)"""

ORACLE_SQL["ema_12"] = f"""WITH RECURSIVE {NUMBERED_CTE},
rec AS (
  SELECT ticker, rn, "Close" AS y FROM num WHERE rn = 1
  UNION ALL
  SELECT n.ticker, n.rn, 2.0 / 13 * n."Close" + (1 - 2.0 / 13) * r.y FROM rec r JOIN num n ON n.ticker = r.ticker AND n.rn = r.rn + 1
)
SELECT n.ticker, n."Date", n.file_path, n.line_no, CASE WHEN n.rn >= 12 THEN r.y END AS "EMA_12"
FROM num n JOIN rec r USING (ticker, rn)"""

ORACLE_SQL["ragged_history_report"] = r"""
SELECT history_id, run_id, model, trial, loss_len, val_loss_len, mae_len, val_mae_len FROM (
  SELECT history_id, run_id, model, trial,
         coalesce(len(loss), 0) AS loss_len, coalesce(len(val_loss), 0) AS val_loss_len,
         coalesce(len(mae), 0) AS mae_len, coalesce(len(val_mae), 0) AS val_mae_len
  FROM fit_histories)
WHERE greatest(loss_len, val_loss_len, mae_len, val_mae_len) <> least(loss_len, val_loss_len, mae_len, val_mae_len)"""

ORACLE_SQL["rsi_14"] = f"""WITH RECURSIVE {NUMBERED_CTE},
mv AS (
  SELECT ticker, rn, greatest(coalesce("Close" - lag("Close") OVER w, 0), 0) AS up,
         greatest(-coalesce("Close" - lag("Close") OVER w, 0), 0) AS down
  FROM num WINDOW w AS (PARTITION BY ticker ORDER BY rn)
),
rec AS (
  SELECT ticker, rn, up AS u, down AS d FROM mv WHERE rn = 1
  UNION ALL
  SELECT m.ticker, m.rn, m.up / 14.0 + (1 - 1 / 14.0) * r.u, m.down / 14.0 + (1 - 1 / 14.0) * r.d
  FROM rec r JOIN mv m ON m.ticker = r.ticker AND m.rn = r.rn + 1
)
SELECT n.ticker, n."Date", n.file_path, n.line_no,
  CASE WHEN n.rn >= 14 THEN CASE WHEN r.d = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + r.u / r.d) END END AS "RSI_14"
FROM num n JOIN rec r USING (ticker, rn)"""

ORACLE_SQL["macd"] = f"""WITH RECURSIVE {NUMBERED_CTE},
rec AS (
  SELECT ticker, rn, "Close" AS e12, "Close" AS e26 FROM num WHERE rn = 1
  UNION ALL
  SELECT n.ticker, n.rn, 2.0 / 13 * n."Close" + (1 - 2.0 / 13) * r.e12, 2.0 / 27 * n."Close" + (1 - 2.0 / 27) * r.e26
  FROM rec r JOIN num n ON n.ticker = r.ticker AND n.rn = r.rn + 1
),
m AS (SELECT ticker, rn, CASE WHEN rn >= 26 THEN e12 - e26 END AS macd FROM rec),
sig AS (
  SELECT ticker, rn, macd AS s FROM m WHERE rn = 26
  UNION ALL
  SELECT m.ticker, m.rn, 0.2 * m.macd + 0.8 * g.s FROM sig g JOIN m ON m.ticker = g.ticker AND m.rn = g.rn + 1
)
SELECT n.ticker, n."Date", n.file_path, n.line_no, m.macd AS "MACD", CASE WHEN n.rn >= 34 THEN g.s END AS "MACD_signal"
FROM num n JOIN m USING (ticker, rn) LEFT JOIN sig g USING (ticker, rn)"""

ORACLE_SQL["early_stop_epoch"] = r"""
WITH h AS (
  SELECT f.history_id, f.run_id, f.model, r.patience, f.val_loss
  FROM fit_histories f LEFT JOIN run_config r USING (run_id) WHERE f.val_loss IS NOT NULL
),
e AS (SELECT history_id, patience, val_loss, unnest(range(1, len(val_loss) + 1)) AS epoch FROM h),
i AS (SELECT *, CASE WHEN epoch = 1 OR val_loss[epoch] < list_min(val_loss[1:epoch - 1]) THEN epoch END AS imp FROM e),
l AS (SELECT *, max(imp) OVER (PARTITION BY history_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp FROM i),
s AS (SELECT history_id, min(epoch) FILTER (WHERE epoch - last_imp >= patience) AS stop_epoch FROM l GROUP BY history_id),
b AS (
  SELECT l.history_id, max(l.imp) FILTER (WHERE s.stop_epoch IS NULL OR l.epoch <= s.stop_epoch) AS best_epoch
  FROM l JOIN s USING (history_id) GROUP BY l.history_id
)
SELECT h.history_id, h.run_id, h.model, CAST(h.patience AS INT) AS patience, CAST(b.best_epoch AS INT) AS best_epoch,
  CAST(s.stop_epoch AS INT) AS stop_epoch, coalesce(s.stop_epoch = len(h.val_loss), false) AS ends_at_stop
FROM h LEFT JOIN s USING (history_id) LEFT JOIN b USING (history_id)"""

# Feature rows without their values: a row survives the trim when its position in its
# (run, split, ticker) series reaches the longest warm-up of the run's indicators
# (SMA_20 20, SMA_50 50, EMA_12 12, RSI_14 14, MACD with its signal 34, BB 20) and its
# Open, High and Low are present.
FEATURE_ROWS_CTE = SPLITS_CTE + r""",
snum AS (SELECT s.*, row_number() OVER (PARTITION BY run_id, split, ticker ORDER BY "Date", file_path, line_no) AS rn FROM splits s),
warm AS (
  SELECT run_id, lookback, horizon, greatest(1,
    CASE WHEN list_contains(indicators, 'SMA_20') THEN 20 ELSE 1 END,
    CASE WHEN list_contains(indicators, 'SMA_50') THEN 50 ELSE 1 END,
    CASE WHEN list_contains(indicators, 'EMA_12') THEN 12 ELSE 1 END,
    CASE WHEN list_contains(indicators, 'RSI_14') THEN 14 ELSE 1 END,
    CASE WHEN list_contains(indicators, 'MACD') THEN 34 ELSE 1 END,
    CASE WHEN list_contains(indicators, 'BB') THEN 20 ELSE 1 END) AS w
  FROM run_config
),
frows AS (
  SELECT n.*, w.lookback, w.horizon FROM snum n JOIN warm w USING (run_id)
  WHERE n.rn >= w.w AND n."Open" IS NOT NULL AND n."High" IS NOT NULL AND n."Low" IS NOT NULL
)"""

ORACLE_SQL["warmup_trim_counts"] = f"""WITH {FEATURE_ROWS_CTE}
SELECT i.run_id, i.split, CAST(i.rows_in AS BIGINT) AS rows_in, CAST(coalesce(o.rows_out, 0) AS BIGINT) AS rows_out,
  CAST(i.rows_in - coalesce(o.rows_out, 0) AS BIGINT) AS dropped, CAST(coalesce(o.tickers_out, 0) AS BIGINT) AS tickers_out
FROM (SELECT run_id, split, count(*) AS rows_in FROM splits GROUP BY run_id, split) i
LEFT JOIN (SELECT run_id, split, count(*) AS rows_out, count(DISTINCT ticker) AS tickers_out FROM frows GROUP BY run_id, split) o
USING (run_id, split)"""

ORACLE_SQL["sequence_eligibility"] = f"""WITH {FEATURE_ROWS_CTE}
SELECT run_id, split, ticker, CAST(count(*) AS BIGINT) AS n, count(*) > any_value(lookback + horizon) AS eligible,
  CAST(CASE WHEN count(*) > any_value(lookback + horizon) THEN count(*) - any_value(lookback + horizon) + 1 ELSE 0 END AS BIGINT) AS samples
FROM frows GROUP BY run_id, split, ticker"""

ORACLE_SQL["daily_bar_panel"] = f"""WITH {PANEL_CTE},
counted AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.ticker, p."Date" ORDER BY f.delivered_at DESC, p.file_path DESC, p.line_no DESC) AS place
  FROM panel p JOIN quote_files f USING (file_path)
)
SELECT ticker, CAST("Date" AS DATE) AS "Date",
  (array_agg("Open" ORDER BY "Date") FILTER (place = 1))[1] AS "Open", max("High") FILTER (place = 1) AS "High", min("Low") FILTER (place = 1) AS "Low",
  (array_agg("Close" ORDER BY "Date" DESC) FILTER (place = 1))[1] AS "Close", CAST(0 AS BIGINT) AS "Volume",
  count(*) FILTER (place = 1) AS bars, count(*) FILTER (place > 1) AS replaced
FROM counted GROUP BY ticker, CAST("Date" AS DATE)"""

ORACLE_SQL["next_run_settings"] = f"""WITH {SCREEN_CTE},
chosen AS (SELECT run_id, list(ticker ORDER BY rank) AS names FROM screened GROUP BY run_id),
present AS (
  SELECT run_id, CASE WHEN coalesce(len(selected_tickers), 0) = 0 THEN (SELECT list(DISTINCT ticker) FROM panel)
    ELSE list_distinct(list_transform(selected_tickers, lambda t: upper(trim(t)))) END AS names
  FROM run_config
),
pairs AS (SELECT p.run_id, coalesce(c.names, []) AS recommended, coalesce(p.names, []) AS present FROM present p LEFT JOIN chosen c USING (run_id))
SELECT run_id, recommended, CAST(len(list_filter(recommended, lambda t: list_contains(present, t))) AS BIGINT) AS kept,
  list_sort(list_filter(recommended, lambda t: NOT list_contains(present, t))) AS added,
  list_sort(list_filter(present, lambda t: NOT list_contains(recommended, t))) AS removed
FROM pairs"""
