"""DuckDB SQL stating what the price jobs return, over the raw tables as views.

Used by the test suite as an independent statement of each job's result.
"""

# Every landed line with its derived ticker and typed cells.
PARSED_LINES_SQL = r"""
SELECT nullif(regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(.+)_prices\.csv$', 1), '') AS ticker,
       CASE WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(trim(date_text) AS DATE) END AS trade_date,
       try_cast(trim(open_text) AS DECIMAL(18,6)) AS open,
       try_cast(trim(high_text) AS DECIMAL(18,6)) AS high,
       try_cast(trim(low_text) AS DECIMAL(18,6)) AS low,
       try_cast(trim(close_text) AS DECIMAL(18,6)) AS close_price,
       try_cast(trim(adj_close_text) AS DECIMAL(18,6)) AS adj_close,
       CASE WHEN regexp_full_match(trim(volume_text), '[+-]?[0-9]+(\.0*)?')
            THEN try_cast(regexp_extract(trim(volume_text), '^[+-]?[0-9]+') AS BIGINT) END AS volume,
       file_path, line_no, ingested_at, date_text, close_text
FROM price_rows
"""

# The current price table: latest delivery per (ticker, trade_date).
CURRENT_PRICES_SQL = f"""
SELECT ticker, trade_date, open, high, low, close_price, adj_close, volume, file_path, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                   ORDER BY ingested_at DESC, file_path DESC, line_no DESC) AS rn
      FROM ({PARSED_LINES_SQL}) p
      WHERE ticker IS NOT NULL AND trade_date IS NOT NULL) r
WHERE rn = 1
"""

TICKER_FROM_FILENAME_SQL = r"""
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
       nullif(regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(.+)_prices\.csv$', 1), '') AS ticker
FROM (SELECT DISTINCT file_path FROM price_rows)
"""

TYPED_PRICES_SQL = f"""
SELECT ticker, trade_date, close_price, volume FROM ({PARSED_LINES_SQL}) WHERE ticker IS NOT NULL
"""

INGEST_PRICE_FILES_SQL = f"""
SELECT ticker, trade_date, open, high, low, close_price, adj_close, volume, file_path, line_no, ingested_at
FROM ({PARSED_LINES_SQL}) WHERE ticker IS NOT NULL
"""

QUARANTINE_PRICE_ROWS_SQL = f"""
SELECT file_path, line_no, date_text AS raw_date, close_text AS raw_close,
       CASE WHEN ticker IS NULL THEN 'no_ticker' WHEN trade_date IS NULL THEN 'bad_date' ELSE 'bad_close' END AS reason
FROM ({PARSED_LINES_SQL})
WHERE ticker IS NULL OR trade_date IS NULL OR close_price IS NULL
"""

UPSERT_PRICE_DELIVERIES_SQL = CURRENT_PRICES_SQL

DISTINCT_TICKERS_SQL = f"""
SELECT DISTINCT ticker FROM ({PARSED_LINES_SQL}) WHERE ticker IS NOT NULL
"""

FILTER_TICKER_SQL = f"""
SELECT ticker, trade_date, close_price, volume FROM ({CURRENT_PRICES_SQL}) WHERE ticker = 'LMDA'
"""

FILTER_LOOKBACK_SQL = f"""
SELECT ticker, trade_date, close_price, volume FROM ({CURRENT_PRICES_SQL})
WHERE trade_date BETWEEN DATE '2021-03-31' - INTERVAL 800 DAY AND DATE '2021-03-31'
"""

PRICE_HISTORY_SQL = f"""
SELECT trade_date, close_price, volume FROM ({CURRENT_PRICES_SQL})
WHERE ticker = 'QVRN' AND trade_date BETWEEN DATE '2024-06-28' - INTERVAL 400 DAY AND DATE '2024-06-28'
ORDER BY trade_date
"""

HIST_CLOSING_PRICE_SQL = f"""
SELECT trade_date AS "Date", close_price AS "Close", volume AS "Volume" FROM ({PRICE_HISTORY_SQL})
"""

BATCH_PRICE_HISTORY_SQL = f"""
WITH req AS (
  SELECT request_id, nullif(trim(ticker), '') AS ticker, as_of,
         CAST(greatest(coalesce(years, 1), 0) * 400 AS INTEGER) AS days
  FROM advice_requests)
SELECT r.request_id, r.ticker, p.trade_date, p.close_price, p.volume
FROM req r JOIN ({CURRENT_PRICES_SQL}) p
  ON p.ticker = r.ticker AND p.trade_date BETWEEN r.as_of - r.days AND r.as_of
"""

HISTORY_SUMMARY_SQL = f"""
WITH rows AS ({BATCH_PRICE_HISTORY_SQL}),
agg AS (
  SELECT request_id, count(*) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
         arg_min_null(close_price, trade_date) AS first_close, arg_max_null(close_price, trade_date) AS last_close,
         min(close_price) AS low_close, max(close_price) AS high_close, avg(volume) AS avg_volume
  FROM rows GROUP BY request_id)
SELECT r.request_id, coalesce(a.n_bars, 0) AS n_bars, a.first_date, a.last_date, a.first_close, a.last_close,
       a.low_close, a.high_close,
       CASE WHEN a.first_close <> 0 THEN (CAST(a.last_close AS DOUBLE) / CAST(a.first_close AS DOUBLE) - 1) * 100 END
         AS pct_change,
       a.avg_volume, CAST(r.as_of - a.last_date AS INTEGER) AS stale_days
FROM advice_requests r LEFT JOIN agg a USING (request_id)
"""

PRICE_QUALITY_REPORT_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_LINES_SQL}) WHERE ticker IS NOT NULL),
lines AS (
  SELECT ticker, count(*) AS n_lines, count(DISTINCT file_path) AS n_files,
         count(*) - count(DISTINCT (file_path, line_no)) AS n_duplicate_lines,
         count(*) FILTER (WHERE trade_date IS NULL) AS n_bad_date,
         count(*) FILTER (WHERE close_price IS NULL) AS n_bad_close,
         count(DISTINCT trade_date) AS n_days
  FROM p GROUP BY ticker),
days AS (
  SELECT ticker, count(*) FILTER (WHERE nc >= 2) AS n_restated_days
  FROM (SELECT ticker, trade_date, count(DISTINCT close_price) AS nc FROM p
        WHERE trade_date IS NOT NULL GROUP BY ticker, trade_date) GROUP BY ticker)
SELECT l.ticker, n_lines, n_files, n_duplicate_lines, n_bad_date, n_bad_close, n_days,
       coalesce(n_restated_days, 0) AS n_restated_days
FROM lines l LEFT JOIN days d USING (ticker)
"""

PRICE_GAPS_SQL = f"""
WITH cur AS ({CURRENT_PRICES_SQL}),
cal AS (SELECT DISTINCT trade_date FROM cur),
span AS (SELECT ticker, min(trade_date) AS lo, max(trade_date) AS hi FROM cur GROUP BY ticker)
SELECT s.ticker, c.trade_date AS missing_date
FROM span s JOIN cal c ON c.trade_date > s.lo AND c.trade_date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM cur x WHERE x.ticker = s.ticker AND x.trade_date = c.trade_date)
"""

DAILY_RETURNS_SQL = f"""
SELECT ticker, trade_date, prev_date,
       CASE WHEN prev_close <> 0 THEN CAST(close_price AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END AS ret
FROM (SELECT ticker, trade_date, close_price,
             lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_date,
             lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
      FROM ({CURRENT_PRICES_SQL}) WHERE close_price IS NOT NULL)
WHERE prev_date IS NOT NULL
"""

MOVING_AVERAGES_SQL = f"""
SELECT ticker, trade_date, close_price,
       CASE WHEN rn >= 50 THEN a50 END AS ma50, CASE WHEN rn >= 200 THEN a200 END AS ma200
FROM (SELECT ticker, trade_date, close_price,
             row_number() OVER w AS rn,
             avg(CAST(close_price AS DOUBLE)) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS a50,
             avg(CAST(close_price AS DOUBLE)) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS a200
      FROM ({CURRENT_PRICES_SQL}) WHERE close_price IS NOT NULL
      WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
"""

ROLLING_VOLATILITY_20D_SQL = f"""
SELECT ticker, trade_date, CASE WHEN rn >= 20 THEN sd END AS vol20
FROM (SELECT ticker, trade_date, row_number() OVER w AS rn,
             stddev_samp(ret) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
      FROM ({DAILY_RETURNS_SQL}) WHERE ret IS NOT NULL
      WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
"""

TRAILING_YEAR_STATS_SQL = f"""
WITH c AS (SELECT ticker, trade_date, close_price FROM ({CURRENT_PRICES_SQL}) WHERE close_price IS NOT NULL)
SELECT a.ticker, a.trade_date, min(b.close_price) AS low_52w, max(b.close_price) AS high_52w,
       CASE WHEN arg_min(b.close_price, b.trade_date) <> 0 THEN
         (CAST(a.close_price AS DOUBLE) / CAST(arg_min(b.close_price, b.trade_date) AS DOUBLE) - 1) * 100 END
         AS change_pct,
       count(*) AS n_in_window
FROM c a JOIN c b ON a.ticker = b.ticker AND b.trade_date > a.trade_date - 365 AND b.trade_date <= a.trade_date
GROUP BY a.ticker, a.trade_date, a.close_price
"""

INDUSTRY_DAILY_RETURNS_SQL = f"""
WITH s AS (SELECT DISTINCT ticker, lower(trim(industry)) AS industry FROM securities WHERE industry IS NOT NULL)
SELECT s.industry, r.trade_date, count(DISTINCT r.ticker) AS n_tickers, avg(r.ret) AS avg_ret
FROM ({DAILY_RETURNS_SQL}) r JOIN s ON s.ticker = r.ticker
WHERE r.ret IS NOT NULL
GROUP BY s.industry, r.trade_date
"""

MAX_DRAWDOWN_SQL = f"""
WITH c AS (SELECT ticker, trade_date, close_price FROM ({CURRENT_PRICES_SQL}) WHERE close_price > 0),
run AS (SELECT ticker, trade_date, close_price,
               max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak FROM c),
dd AS (SELECT ticker, trade_date, peak, CAST(close_price AS DOUBLE) / CAST(peak AS DOUBLE) - 1 AS drawdown FROM run),
worst AS (SELECT ticker, arg_min(trade_date, (drawdown, trade_date)) AS trough_date, min(drawdown) AS max_drawdown
          FROM dd GROUP BY ticker)
SELECT w.ticker, w.max_drawdown,
       (SELECT min(c.trade_date) FROM c WHERE c.ticker = w.ticker AND c.trade_date <= w.trough_date
          AND c.close_price = (SELECT d.peak FROM dd d WHERE d.ticker = w.ticker AND d.trade_date = w.trough_date))
         AS peak_date,
       w.trough_date
FROM worst w
"""

NORMALIZE_COLUMNS_SQL = """
SELECT file_path, line_no, date_text AS "Date", open_text AS "Open", high_text AS "High", low_text AS "Low",
       close_text AS "Close", adj_close_text AS "Adj_Close", volume_text AS "Volume", ingested_at
FROM price_rows
"""

UNION_PRICE_FEEDS_SQL = """
SELECT split_part(file_path, '/', 2) AS feed, file_path, line_no, date_text, close_text, volume_text, ingested_at
FROM price_rows
"""

OVERWRITE_PRICES_TABLE_SQL = TYPED_PRICES_SQL
