"""DuckDB SQL stating what the deterministic reports return.

Each constant computes one report over the landed tables registered as
views under their own names (``raw_bars``, ``feed_bars``, ``watchlist``,
``exchange_holidays``, ``model_forecasts``, ``forecast_summaries``).  They
are independent statements of the same rules, used to test the Spark
plans; ``CHECKS`` maps report names to them.  Reports whose result is not
fixed (approximate sketches, fitted trees) or whose ids are derived from
hashing have no entry.
"""

from __future__ import annotations

from barlake.config import REPORT

_T = REPORT.run_time.strftime("%Y-%m-%d %H:%M:%S")
_RUN_TS = f"TIMESTAMPTZ '{_T}+00'"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


CONFORMED_CTE = f"""
conformed AS (
  SELECT source_symbol AS symbol,
         CAST(timezone('UTC', date) AS DATE) AS date,
         {_nan('open')}, {_nan('high')}, {_nan('low')}, {_nan('close')}, {_nan('adj_close')},
         volume, source_system, source_interval, ingestion_ts, ingestion_date, ingestion_run_id
  FROM raw_bars
),
classified AS (
  SELECT *,
    CASE WHEN symbol IS NULL THEN 'symbol_null'
         WHEN date IS NULL THEN 'date_null'
         WHEN open IS NULL THEN 'open_null'
         WHEN high IS NULL THEN 'high_null'
         WHEN low IS NULL THEN 'low_null'
         WHEN close IS NULL THEN 'close_null'
         WHEN volume IS NULL THEN 'volume_null'
         WHEN high < low THEN 'high_lt_low'
         WHEN volume < 0 THEN 'volume_negative' END AS quality_issue
  FROM conformed
),
flagged AS (SELECT *, quality_issue IS NULL AS is_valid FROM classified),
valid AS (SELECT * EXCLUDE (quality_issue, is_valid) FROM flagged WHERE is_valid),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
                                 ORDER BY ingestion_ts DESC NULLS LAST, ingestion_run_id DESC, close DESC, open DESC, high DESC, low DESC, adj_close DESC NULLS FIRST, volume DESC, source_system DESC NULLS FIRST, source_interval DESC NULLS FIRST, ingestion_date DESC NULLS FIRST) AS rn
    FROM valid) WHERE rn = 1
)"""

GOLD_CTE = CONFORMED_CTE + """,
ret AS (
  SELECT *, (close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) * 100
            AS daily_return_pct
  FROM clean
),
gold AS (
  SELECT *,
    avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
    avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50,
    avg(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
      AS avg_volume_20,
    stddev_samp(daily_return_pct) OVER (PARTITION BY symbol ORDER BY date
      ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS volatility_20d_pct,
    CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
  FROM ret
)"""

CLEAN_PRICES_SQL = f"WITH {CONFORMED_CTE} SELECT * FROM clean"
CONFORMED_BARS_SQL = f"WITH {CONFORMED_CTE} SELECT * FROM conformed"
CLASSIFIED_BARS_SQL = f"WITH {CONFORMED_CTE} SELECT * FROM flagged"
QUALITY_REJECTS_SQL = f"WITH {CONFORMED_CTE} SELECT * FROM flagged WHERE NOT is_valid"
VALIDATION_COUNTS_SQL = f"WITH {CONFORMED_CTE} SELECT quality_issue, count(*) AS rows FROM flagged GROUP BY 1"

REVISION_COUNTS_SQL = f"""WITH {CONFORMED_CTE}
SELECT v.symbol, v.date, count(*) AS versions, count(DISTINCT v.close) AS distinct_closes,
       first(v.close ORDER BY v.ingestion_ts ASC NULLS LAST, v.ingestion_run_id ASC, v.close, v.open, v.high, v.low, v.adj_close NULLS FIRST, v.volume, v.source_system NULLS FIRST, v.source_interval NULLS FIRST, v.ingestion_date NULLS FIRST) AS first_close,
       any_value(c.close) AS final_close
FROM valid v JOIN clean c USING (symbol, date)
GROUP BY v.symbol, v.date"""

LATE_REVISIONS_SQL = f"""WITH {CONFORMED_CTE}
SELECT symbol, date, ingestion_date, CAST(ingestion_date - date AS INTEGER) AS lag_days
FROM clean WHERE ingestion_date - date > 7"""

_CUT = f"DATE '{REPORT.upsert_cut.isoformat()}'"
UPSERT_PRICES_SQL = f"""WITH {CONFORMED_CTE},
t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
        ORDER BY ingestion_ts DESC NULLS LAST, ingestion_run_id DESC, close DESC, open DESC, high DESC, low DESC, adj_close DESC NULLS FIRST, volume DESC, source_system DESC NULLS FIRST, source_interval DESC NULLS FIRST, ingestion_date DESC NULLS FIRST) rn FROM valid
        WHERE ingestion_date < {_CUT}) WHERE rn = 1),
s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
        ORDER BY ingestion_ts DESC NULLS LAST, ingestion_run_id DESC, close DESC, open DESC, high DESC, low DESC, adj_close DESC NULLS FIRST, volume DESC, source_system DESC NULLS FIRST, source_interval DESC NULLS FIRST, ingestion_date DESC NULLS FIRST) rn FROM valid
        WHERE ingestion_date >= {_CUT}) WHERE rn = 1),
j AS (SELECT t AS tr, s AS sr,
             (t.symbol IS NULL OR (s.symbol IS NOT NULL AND s.ingestion_ts >= t.ingestion_ts)) AS take
      FROM t FULL OUTER JOIN s ON t.symbol = s.symbol AND t.date = s.date),
w AS (SELECT CASE WHEN take THEN sr ELSE tr END AS r FROM j)
SELECT r.symbol, r.date, r.open, r.high, r.low, r.close, r.adj_close, r.volume, r.source_system,
       r.source_interval, r.ingestion_ts, r.ingestion_date, r.ingestion_run_id FROM w"""

QUERY_PRICES_SQL = f"""WITH {CONFORMED_CTE}
SELECT date, close, volume, adj_close FROM clean
WHERE symbol = '{REPORT.symbol}'
  AND date BETWEEN DATE '{REPORT.prices_start.isoformat()}' AND DATE '{REPORT.prices_end.isoformat()}'
ORDER BY date"""

DAILY_RETURNS_SQL = f"WITH {GOLD_CTE} SELECT symbol, date, close, daily_return_pct FROM ret"
MOVING_AVERAGES_SQL = f"WITH {GOLD_CTE} SELECT symbol, date, sma_20, sma_50 FROM gold"
AVERAGE_VOLUME_SQL = f"WITH {GOLD_CTE} SELECT symbol, date, avg_volume_20 FROM gold"
ROLLING_VOLATILITY_SQL = f"WITH {GOLD_CTE} SELECT symbol, date, volatility_20d_pct FROM gold"
DAILY_FEATURES_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold"
QUERY_FEATURES_SQL = (
    f"WITH {GOLD_CTE} SELECT * FROM gold WHERE symbol = '{REPORT.symbol}' ORDER BY date DESC LIMIT 50"
)

MONTHLY_CTE = GOLD_CTE + """,
monthly AS (
  SELECT symbol, CAST(date_trunc('month', date) AS TIMESTAMP) AS month_start,
         arg_min(open, date) AS month_open, max(high) AS month_high, min(low) AS month_low,
         arg_max(close, date) AS month_close, CAST(sum(volume) AS BIGINT) AS month_volume
  FROM clean GROUP BY 1, 2
),
monthly_ret AS (
  SELECT *, (month_close / NULLIF(month_open, 0) - 1) * 100 AS month_return_pct FROM monthly
)"""
MONTHLY_BARS_SQL = f"WITH {MONTHLY_CTE} SELECT * FROM monthly_ret"
MONTHLY_EXTREMES_SQL = f"""WITH {MONTHLY_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY month_return_pct DESC, month_start) AS b,
             row_number() OVER (PARTITION BY symbol ORDER BY month_return_pct ASC, month_start) AS w
      FROM monthly_ret WHERE month_return_pct IS NOT NULL)
SELECT symbol,
       max(CASE WHEN b = 1 THEN month_start END) AS best_month,
       max(CASE WHEN b = 1 THEN month_return_pct END) AS best_return_pct,
       max(CASE WHEN w = 1 THEN month_start END) AS worst_month,
       max(CASE WHEN w = 1 THEN month_return_pct END) AS worst_return_pct
FROM r GROUP BY symbol"""

EXTENDED_CALENDAR_SQL = f"""WITH {CONFORMED_CTE}
SELECT symbol, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(quarter(date) AS INTEGER) AS quarter
FROM clean"""

RSI_14_SQL = f"""WITH {CONFORMED_CTE},
ch AS (SELECT symbol, date, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS change FROM clean),
gl AS (SELECT symbol, date,
         avg(greatest(change, 0)) OVER w AS g, avg(greatest(-change, 0)) OVER w AS l, count(change) OVER w AS k
       FROM ch WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, date,
       CASE WHEN k >= 14 THEN (CASE WHEN g + l = 0 THEN 50.0 ELSE 100.0 * g / (g + l) END) END AS rsi_14
FROM gl"""

MOMENTUM_10_SQL = f"""WITH {CONFORMED_CTE},
m AS (SELECT symbol, date, close, lag(close, 10) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM clean)
SELECT symbol, date, close - prev AS momentum_10, (close / NULLIF(prev, 0) - 1) * 100 AS momentum_pct_10 FROM m"""

ROLLING_VWAP_20_SQL = f"""WITH {CONFORMED_CTE}
SELECT symbol, date,
       sum((high + low + close) / 3 * volume) OVER w / NULLIF(sum(CAST(volume AS DOUBLE)) OVER w, 0) AS vwap_20
FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

VOLUME_ANOMALIES_SQL = f"""WITH {CONFORMED_CTE},
s AS (SELECT symbol, date, volume,
        CASE WHEN count(volume) OVER w = 20 THEN avg(volume) OVER w END AS mean_20,
        CASE WHEN count(volume) OVER w = 20 THEN stddev_samp(volume) OVER w END AS std_20
      FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT symbol, date, volume, mean_20, std_20, (volume - mean_20) / std_20 AS z_score
FROM s WHERE std_20 > 0 AND volume > mean_20 + 3 * std_20"""

NONPOSITIVE_PRICES_SQL = f"""WITH {CONFORMED_CTE}
SELECT symbol, date, open, high, low, close FROM clean WHERE least(open, high, low, close) <= 0"""

MISSING_CTE = CONFORMED_CTE + """,
spans AS (SELECT symbol, min(date) AS first, max(date) AS last FROM clean GROUP BY symbol),
days AS (SELECT symbol, CAST(d AS DATE) AS session_date
         FROM spans, generate_series(first + 1, last - 1, INTERVAL 1 DAY) g(d)
         WHERE last - first > 1),
missing AS (
  SELECT symbol, session_date FROM days
  WHERE isodow(session_date) <= 5
    AND session_date NOT IN (SELECT holiday_date FROM exchange_holidays)
    AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.symbol = days.symbol AND c.date = days.session_date)
)"""
MISSING_SESSIONS_SQL = f"WITH {MISSING_CTE} SELECT * FROM missing"

DATA_GAPS_REPORT_SQL = f"""WITH {MISSING_CTE}
SELECT c.symbol, min(c.date) AS first_date, max(c.date) AS last_date, count(*) AS bars,
       CAST(coalesce(any_value(m.n), 0) AS BIGINT) AS missing_sessions,
       CAST(count(*) FILTER (WHERE least(c.open, c.high, c.low, c.close) <= 0) AS BIGINT) AS nonpositive_bars,
       CAST(coalesce(any_value(r.n), 0) AS BIGINT) AS rejected_rows
FROM clean c
LEFT JOIN (SELECT symbol, count(*) AS n FROM missing GROUP BY symbol) m USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS n FROM flagged WHERE NOT is_valid GROUP BY symbol) r USING (symbol)
GROUP BY c.symbol"""

SYMBOL_SNAPSHOT_SQL = f"""WITH {GOLD_CTE},
ch AS (SELECT symbol, date, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS change,
              lag(close, 10) OVER (PARTITION BY symbol ORDER BY date) AS prev10 FROM clean),
gl AS (SELECT symbol, date, prev10,
         avg(greatest(change, 0)) OVER w AS g, avg(greatest(-change, 0)) OVER w AS l, count(change) OVER w AS k
       FROM ch WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
last AS (SELECT * FROM gold QUALIFY date = max(date) OVER (PARTITION BY symbol))
SELECT last.symbol, last.date, last.close, daily_return_pct, sma_20, sma_50, volatility_20d_pct,
       CASE WHEN k >= 14 THEN (CASE WHEN g + l = 0 THEN 50.0 ELSE 100.0 * g / (g + l) END) END AS rsi_14,
       (last.close / NULLIF(prev10, 0) - 1) * 100 AS momentum_pct_10
FROM last JOIN gl USING (symbol, date)"""

_ROLL = ",\n".join(
    f"CASE WHEN count(adj_close) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n} "
    f"THEN avg(adj_close) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END AS roll_mean_{n},\n"
    f"CASE WHEN count(adj_close) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n} "
    f"THEN stddev_samp(adj_close) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END AS roll_std_{n}"
    for n in (5, 10, 20, 50)
)
_LAGS = ",\n".join(f"lag(adj_close, {k}) OVER w AS lag_close_{k}" for k in (1, 2, 3, 5, 10, 20))
FEATURES_CTE = CONFORMED_CTE + f""",
series AS (SELECT symbol, date, close, coalesce(adj_close, close) AS adj_close, volume FROM clean),
feat AS (
  SELECT symbol, date, close, adj_close, volume,
    lead(close) OVER w AS target,
    {_LAGS},
    adj_close / NULLIF(lag(adj_close, 1) OVER w, 0) - 1 AS ret_1,
    adj_close / NULLIF(lag(adj_close, 5) OVER w, 0) - 1 AS ret_5,
    {_ROLL},
    CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(month(date) AS INTEGER) AS month,
    ln(1 + volume) AS log_volume
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
train AS (SELECT * FROM feat WHERE target IS NOT NULL AND lag_close_1 IS NOT NULL AND lag_close_2 IS NOT NULL
  AND lag_close_3 IS NOT NULL AND lag_close_5 IS NOT NULL AND lag_close_10 IS NOT NULL
  AND lag_close_20 IS NOT NULL AND ret_1 IS NOT NULL AND ret_5 IS NOT NULL
  AND roll_mean_5 IS NOT NULL AND roll_std_5 IS NOT NULL AND roll_mean_10 IS NOT NULL
  AND roll_std_10 IS NOT NULL AND roll_mean_20 IS NOT NULL AND roll_std_20 IS NOT NULL
  AND roll_mean_50 IS NOT NULL AND roll_std_50 IS NOT NULL AND dow IS NOT NULL AND month IS NOT NULL
  AND log_volume IS NOT NULL),
idx AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS i,
               count(*) OVER (PARTITION BY symbol) AS n FROM train),
seg AS (SELECT *, n // 6 AS m FROM idx WHERE n >= 250),
val AS (SELECT *, CAST((i - (n - 5 * m)) // m AS INTEGER) AS fold FROM seg WHERE i >= n - 5 * m),
oof AS (
  SELECT symbol, 'persistence' AS model_name, fold, date, target, adj_close AS prediction,
         target - adj_close AS residual FROM val
  UNION ALL
  SELECT symbol, 'lag1_plus_2', fold, date, target, lag_close_1 + 2, target - (lag_close_1 + 2) FROM val
),
fold_mae AS (SELECT symbol, model_name, fold, avg(abs(residual)) AS mae, count(*) AS rows
             FROM oof GROUP BY ALL),
cv AS (SELECT symbol, model_name, avg(mae) AS cv_mae FROM fold_mae GROUP BY ALL),
sel AS (SELECT symbol, model_name AS selected_model, cv_mae AS best_cv_mae FROM cv
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY cv_mae,
          CASE model_name WHEN 'persistence' THEN 0 ELSE 1 END) = 1)"""

TRAINING_SERIES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM series"
FORECAST_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM feat"
TRAINING_ROWS_SQL = f"WITH {FEATURES_CTE} SELECT * FROM train"
SERIES_CHECK_SQL = f"""WITH {FEATURES_CTE},
r AS (
  SELECT symbol, 'date_null' AS rule, count(*) FILTER (WHERE date IS NULL) AS rows FROM series GROUP BY 1
  UNION ALL SELECT symbol, 'close_null', count(*) FILTER (WHERE close IS NULL) FROM series GROUP BY 1
  UNION ALL SELECT symbol, 'adj_close_null', count(*) FILTER (WHERE adj_close IS NULL) FROM series GROUP BY 1
  UNION ALL SELECT symbol, 'volume_null', count(*) FILTER (WHERE volume IS NULL) FROM series GROUP BY 1
  UNION ALL SELECT symbol, 'close_nonpositive', count(*) FILTER (WHERE close <= 0) FROM series GROUP BY 1
  UNION ALL SELECT symbol, 'volume_negative', count(*) FILTER (WHERE volume < 0) FROM series GROUP BY 1)
SELECT symbol, rule, CAST(rows AS BIGINT) AS rows FROM r WHERE rows > 0"""
HISTORY_LENGTH_CHECK_SQL = f"""WITH {FEATURES_CTE}
SELECT s.symbol, CAST(coalesce(t.n, 0) AS BIGINT) AS train_rows
FROM (SELECT DISTINCT symbol FROM clean) s
LEFT JOIN (SELECT symbol, count(*) AS n FROM train GROUP BY symbol) t USING (symbol)
WHERE coalesce(t.n, 0) < 250"""
TIME_SERIES_FOLDS_SQL = f"""WITH {FEATURES_CTE}
SELECT symbol, CAST(j AS INTEGER) AS fold, date, CAST(i AS BIGINT) AS row_index,
       CASE WHEN i < n - (5 - j) * m THEN 'train' ELSE 'validate' END AS role
FROM seg, range(0, 5) r(j) WHERE i < n - (4 - j) * m"""
BASELINE_FOLD_MAE_SQL = f"WITH {FEATURES_CTE} SELECT * FROM fold_mae"
BASELINE_CV_MAE_SQL = f"WITH {FEATURES_CTE} SELECT * FROM cv"
BASELINE_ERROR_METRICS_SQL = f"""WITH {FEATURES_CTE}
SELECT symbol, model_name, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
       100 * avg(abs(residual / target)) FILTER (WHERE target <> 0) AS mape, count(*) AS rows
FROM oof GROUP BY ALL"""
SELECT_MODEL_SQL = f"WITH {FEATURES_CTE} SELECT * FROM sel"
RESIDUAL_BAND_SQL = f"""WITH {FEATURES_CTE}
SELECT o.symbol, o.model_name, count(*) AS residuals,
       CASE WHEN count(*) < 30 THEN -any_value(best_cv_mae) ELSE quantile_cont(residual, 0.1) END AS q10,
       CASE WHEN count(*) < 30 THEN any_value(best_cv_mae) ELSE quantile_cont(residual, 0.9) END AS q90
FROM oof o JOIN sel s ON o.symbol = s.symbol AND o.model_name = s.selected_model
GROUP BY o.symbol, o.model_name"""

SESSIONS_CTE = FEATURES_CTE + """,
last_bar AS (SELECT symbol, max(date) AS last_date FROM clean GROUP BY symbol),
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(
          (SELECT min(last_date) FROM last_bar) + 1,
          (SELECT max(last_date) FROM last_bar) + 400, INTERVAL 1 DAY) g(d)),
sessions AS (SELECT day FROM cal WHERE isodow(day) <= 5
             AND day NOT IN (SELECT holiday_date FROM exchange_holidays)),
future AS (
  SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY day) AS BIGINT) AS horizon_day,
         day AS forecast_date
  FROM last_bar JOIN sessions ON sessions.day > last_bar.last_date
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY day) <= 30
)"""
FUTURE_SESSIONS_SQL = f"WITH {SESSIONS_CTE} SELECT * FROM future"

# Closed form of the recursion with the model lag_close_1 + 2 when the last
# bar's features are complete: odd steps continue from the second-last
# adjusted close, even steps from the last, each adding 2 per two steps.
BASELINE_PATH_CTE = SESSIONS_CTE + """,
eligible AS (SELECT symbol, count(*) AS train_rows FROM train GROUP BY symbol HAVING count(*) >= 250),
tail AS (SELECT symbol,
           arg_max(adj_close, date) AS p_last,
           (SELECT s2.adj_close FROM series s2 WHERE s2.symbol = series.symbol
            ORDER BY s2.date DESC LIMIT 1 OFFSET 1) AS p_prev
         FROM series WHERE symbol IN (SELECT symbol FROM eligible) GROUP BY symbol),
path AS (
  SELECT f.symbol, f.horizon_day, f.forecast_date,
    CASE WHEN f.horizon_day % 2 = 1
         THEN greatest(t.p_prev + 2, 0.01) + (f.horizon_day - 1)
         ELSE greatest(t.p_last + 2, 0.01) + (f.horizon_day - 2) END AS pred_close
  FROM future f JOIN tail t USING (symbol)
)"""
RECURSIVE_BASELINE_FORECAST_SQL = f"WITH {BASELINE_PATH_CTE} SELECT * FROM path"
FORECAST_METRICS_SQL = f"""WITH {BASELINE_PATH_CTE}
SELECT p.symbol, 'lag1_plus_2' AS selected_model, any_value(c.cv_mae) AS best_cv_mae,
       stddev_samp(p.pred_close) AS pred_std, CAST(any_value(e.train_rows) AS BIGINT) AS train_rows,
       '{REPORT.forecast_run_id}' AS pipeline_run_id
FROM path p JOIN cv c ON c.symbol = p.symbol AND c.model_name = 'lag1_plus_2'
JOIN eligible e ON e.symbol = p.symbol
GROUP BY p.symbol"""

_INVALID = ("(pred_close IS NULL OR pred_low_80 IS NULL OR pred_high_80 IS NULL OR pred_close <= 0 "
            "OR pred_low_80 > pred_high_80)")
SERVING_CTE = f"""
runs AS (SELECT DISTINCT * FROM model_forecasts),
ok_runs AS (SELECT symbol, pipeline_run_id, run_ts FROM runs GROUP BY ALL
            HAVING count(*) FILTER (WHERE {_INVALID}) = 0),
published AS (SELECT r.* FROM runs r SEMI JOIN ok_runs o USING (symbol, pipeline_run_id, run_ts)),
sums AS (SELECT DISTINCT * FROM forecast_summaries),
history AS (
  SELECT symbol, forecast_date, horizon_day, pred_close, pred_low_80, pred_high_80, model_name, cv_mae,
         run_ts AS forecast_ts, pipeline_run_id
  FROM published
  QUALIFY row_number() OVER (PARTITION BY symbol, forecast_date, horizon_day
    ORDER BY run_ts DESC, pipeline_run_id DESC, pred_close DESC, pred_low_80 DESC, pred_high_80 DESC,
             model_name DESC, cv_mae DESC) = 1
),
last_run AS (SELECT symbol, pipeline_run_id, run_ts FROM ok_runs
             QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY run_ts DESC, pipeline_run_id DESC) = 1),
next_day AS (
  SELECT symbol, forecast_date AS next_trading_day, pred_close AS predicted_close,
         pred_low_80 AS predicted_low_80, pred_high_80 AS predicted_high_80, model_name, cv_mae,
         run_ts AS exposed_ts, pipeline_run_id
  FROM runs
  QUALIFY row_number() OVER (PARTITION BY symbol, pipeline_run_id, run_ts
                             ORDER BY horizon_day, pred_close NULLS FIRST) = 1
),
latest AS (SELECT n.* FROM next_day n JOIN last_run l
           ON n.symbol = l.symbol AND n.pipeline_run_id = l.pipeline_run_id AND n.exposed_ts = l.run_ts),
metrics AS (SELECT s.* FROM sums s SEMI JOIN last_run l USING (symbol, pipeline_run_id, run_ts)),
status_rows AS (
  SELECT p.symbol, 'OK' AS status, p.pipeline_run_id, CAST(count(*) AS BIGINT) AS history_rows,
         CAST(coalesce(any_value(m.n), 0) AS BIGINT) AS metrics_rows, p.run_ts AS updated_ts
  FROM published p
  LEFT JOIN (SELECT symbol, pipeline_run_id, run_ts, count(*) AS n FROM sums GROUP BY ALL) m
    USING (symbol, pipeline_run_id, run_ts)
  GROUP BY p.symbol, p.pipeline_run_id, p.run_ts
),
status AS (SELECT * FROM status_rows
           QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_ts DESC, pipeline_run_id DESC) = 1),
counts AS (
  SELECT symbol,
    CAST(count(*) FILTER (WHERE t = 'latest') AS BIGINT) AS latest_rows,
    CAST(count(*) FILTER (WHERE t = 'history') AS BIGINT) AS history_rows,
    CAST(count(*) FILTER (WHERE t = 'metrics') AS BIGINT) AS metrics_rows,
    CAST(count(*) FILTER (WHERE t = 'status') AS BIGINT) AS status_rows
  FROM (SELECT symbol, 'latest' AS t FROM latest UNION ALL SELECT symbol, 'history' FROM history
        UNION ALL SELECT symbol, 'metrics' FROM metrics UNION ALL SELECT symbol, 'status' FROM status)
  GROUP BY symbol
)"""

INVALID_FORECASTS_SQL = f"SELECT * FROM model_forecasts WHERE {_INVALID}"
STAMP_PUBLICATION_SQL = f"""SELECT symbol, forecast_date, horizon_day, pred_close, pred_low_80, pred_high_80,
  model_name, cv_mae, {_RUN_TS} AS forecast_ts, '{REPORT.publish_run_id}' AS pipeline_run_id
FROM (SELECT DISTINCT * FROM model_forecasts)"""
FLAT_FORECAST_CHECK_SQL = """SELECT symbol, pipeline_run_id, run_ts, stddev_samp(pred_close) AS pred_std
FROM (SELECT DISTINCT * FROM model_forecasts) GROUP BY ALL HAVING stddev_samp(pred_close) < 0.0001"""
LOG_MODEL_RUNS_SQL = """WITH s AS (SELECT DISTINCT * FROM forecast_summaries)
SELECT pipeline_run_id, run_ts, symbol, 'metric' AS kind, 'best_cv_mae' AS key, best_cv_mae AS value_num,
       CAST(NULL AS VARCHAR) AS value_text FROM s
UNION ALL SELECT pipeline_run_id, run_ts, symbol, 'metric', 'pred_std', pred_std, NULL FROM s
UNION ALL SELECT pipeline_run_id, run_ts, symbol, 'metric', 'train_rows', CAST(train_rows AS DOUBLE), NULL FROM s
UNION ALL SELECT pipeline_run_id, run_ts, symbol, 'tag', 'selected_model', NULL, selected_model FROM s"""
NEXT_DAY_FORECAST_SQL = f"WITH {SERVING_CTE} SELECT * FROM next_day"
SERVING_STATUS_SQL = f"WITH {SERVING_CTE} SELECT * FROM status_rows"
UPSERT_FORECAST_HISTORY_SQL = f"WITH {SERVING_CTE} SELECT * FROM history"
UPSERT_SERVING_STATUS_SQL = f"WITH {SERVING_CTE} SELECT * FROM status"
PUBLISH_FORECASTS_SQL = f"WITH {SERVING_CTE} SELECT * FROM latest"
SERVING_COUNTS_SQL = f"WITH {SERVING_CTE} SELECT * FROM counts"
FORECAST_FRESHNESS_SQL = f"""WITH {SERVING_CTE}
SELECT symbol, max(exposed_ts) AS last_exposed_ts,
       (epoch_us({_RUN_TS}) - epoch_us(max(exposed_ts))) / 3600000000.0 AS age_hours,
       max(exposed_ts) IS NULL AS missing
FROM latest GROUP BY symbol"""
AUDIT_SERVING_SQL = f"""WITH {SERVING_CTE}
SELECT l.symbol, '{REPORT.audit_run_id}' AS pipeline_run_id, c.latest_rows, c.history_rows, c.metrics_rows,
       c.status_rows,
       CASE WHEN c.latest_rows > 0 AND c.history_rows > 0 AND c.metrics_rows > 0 AND c.status_rows > 0
                 AND max(l.exposed_ts) IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM history h WHERE h.symbol = l.symbol AND {_INVALID.replace(
                     'pred_', 'h.pred_')})
            THEN 'PASS' ELSE 'FAIL' END AS quality_status,
       {_RUN_TS} AS report_ts
FROM latest l JOIN counts c USING (symbol)
GROUP BY l.symbol, c.latest_rows, c.history_rows, c.metrics_rows, c.status_rows"""
QUERY_LATEST_SQL = f"""WITH {SERVING_CTE}
SELECT symbol, next_trading_day, predicted_close, predicted_low_80, predicted_high_80, model_name, cv_mae,
       exposed_ts FROM latest"""
QUERY_HISTORY_SQL = f"""WITH {SERVING_CTE}
SELECT symbol, forecast_date, horizon_day, pred_close, pred_low_80, pred_high_80, model_name, cv_mae,
       forecast_ts FROM history ORDER BY forecast_date, symbol, horizon_day"""
QUERY_METRICS_SQL = f"""WITH {SERVING_CTE}
SELECT symbol, selected_model, best_cv_mae, pred_std, train_rows FROM metrics"""
QUERY_FORECAST_SQL = f"""WITH r AS (SELECT DISTINCT * FROM model_forecasts WHERE symbol = '{REPORT.symbol}'),
l AS (SELECT pipeline_run_id, run_ts FROM r ORDER BY run_ts DESC, pipeline_run_id DESC LIMIT 1)
SELECT forecast_date, pred_close AS predicted_close, pred_low_80 AS confidence_lower,
       pred_high_80 AS confidence_upper
FROM r SEMI JOIN l USING (pipeline_run_id, run_ts) ORDER BY forecast_date"""

RAW_ORDER = ("date, adj_close, close, high, low, open, volume, source_symbol, source_system, "
             "source_interval, ingestion_run_id, ingestion_ts, ingestion_date")
RECENT_INGESTED_BARS_SQL = f"""SELECT {RAW_ORDER} FROM raw_bars
ORDER BY ingestion_ts DESC NULLS LAST, date DESC, source_symbol ASC, ingestion_run_id ASC LIMIT 20"""
QUERY_RAW_SQL = f"""SELECT {RAW_ORDER} FROM raw_bars
WHERE source_symbol = '{REPORT.symbol}' AND ingestion_date >= DATE '{REPORT.raw_since.isoformat()}'
ORDER BY date DESC, ingestion_ts DESC, ingestion_run_id ASC LIMIT 100"""
PRICE_WATERMARK_SQL = """SELECT source_symbol, max(CAST(timezone('UTC', date) AS DATE)) AS last_bar_date,
       CAST(max(CAST(timezone('UTC', date) AS DATE)) - INTERVAL 7 DAY AS DATE) AS fetch_start
FROM raw_bars GROUP BY source_symbol"""
INCREMENTAL_SLICE_SQL = """WITH m AS (SELECT source_symbol, max(CAST(timezone('UTC', date) AS DATE)) AS mark
                                FROM raw_bars GROUP BY source_symbol)
SELECT f.date, f.adj_close, f.close, f.high, f.low, f.open, f.volume, f.symbol
FROM feed_bars f LEFT JOIN m ON f.symbol = m.source_symbol
WHERE f.symbol IS NOT NULL
  AND CAST(timezone('UTC', f.date) AS DATE) >= coalesce(CAST(m.mark - INTERVAL 7 DAY AS DATE), DATE '1999-01-01')"""
NORMALIZE_FEED_COLUMNS_SQL = """SELECT date, adj_close, close, high, low, open, volume, symbol AS source_symbol
FROM feed_bars"""

FORECAST_ACCURACY_SQL = f"""WITH {CONFORMED_CTE},
f AS (SELECT DISTINCT * FROM model_forecasts WHERE pred_close IS NOT NULL),
m AS (SELECT f.*, c.close FROM f JOIN clean c ON c.symbol = f.symbol AND c.date = f.forecast_date)
SELECT symbol, model_name, horizon_day, count(*) AS rows, avg(abs(close - pred_close)) AS mae,
       avg(close - pred_close) AS bias,
       100 * avg(abs((close - pred_close) / close)) FILTER (WHERE close <> 0) AS mape,
       avg(CASE WHEN pred_low_80 IS NOT NULL AND pred_high_80 IS NOT NULL
                THEN CAST(close BETWEEN pred_low_80 AND pred_high_80 AS DOUBLE) END) AS band_coverage
FROM m GROUP BY symbol, model_name, horizon_day"""

FEATURES_AS_KNOWN_SQL = f"""WITH {CONFORMED_CTE},
dated AS (SELECT * FROM valid WHERE ingestion_ts IS NOT NULL),
bars AS (SELECT symbol, date AS bar, min(ingestion_ts) AS known_at FROM dated GROUP BY ALL),
seen AS (
  SELECT b.*, d.date, d.close, d.volume FROM bars b
  JOIN dated d ON b.symbol = d.symbol AND d.date <= b.bar AND d.ingestion_ts <= b.known_at
  QUALIFY row_number() OVER (PARTITION BY b.symbol, b.bar, d.date
    ORDER BY d.ingestion_ts DESC, d.ingestion_run_id DESC, d.close DESC, d.open DESC, d.high DESC, d.low DESC) = 1
),
changes AS (SELECT *, (close / NULLIF(lag(close) OVER w, 0) - 1) * 100 AS daily_return_pct
            FROM seen WINDOW w AS (PARTITION BY symbol, bar ORDER BY date)),
averages AS (
  SELECT symbol, bar, date, known_at, close, daily_return_pct, avg(close) OVER w20 AS sma_20, avg(close) OVER w50 AS sma_50,
         avg(volume) OVER w20 AS avg_volume_20, stddev_samp(daily_return_pct) OVER w20 AS volatility_20d_pct
  FROM changes
  WINDOW w20 AS (PARTITION BY symbol, bar ORDER BY date ROWS 19 PRECEDING),
         w50 AS (PARTITION BY symbol, bar ORDER BY date ROWS 49 PRECEDING)
)
SELECT * EXCLUDE (bar) FROM averages WHERE date = bar"""

CALIBRATE_BANDS_SQL = f"""WITH {CONFORMED_CTE}, {SERVING_CTE},
newest AS (SELECT p.*, CAST(timezone('UTC', run_ts) AS DATE) AS run_day
           FROM published p SEMI JOIN last_run l USING (symbol, pipeline_run_id, run_ts)),
errors AS (SELECT p.horizon_day, p.forecast_date, c.close / p.pred_close AS error
           FROM published p JOIN clean c ON c.symbol = p.symbol AND c.date = p.forecast_date WHERE c.close > 0),
known AS (SELECT d.horizon_day, d.run_day, count(*) AS errors, quantile_cont(error, 0.1) AS q10, quantile_cont(error, 0.9) AS q90
          FROM (SELECT DISTINCT horizon_day, run_day FROM newest) d
          JOIN errors e ON e.horizon_day = d.horizon_day AND e.forecast_date < d.run_day GROUP BY ALL)
SELECT symbol, forecast_date, horizon_day, pred_close, coalesce(errors, 0) AS errors,
       CASE WHEN errors >= 30 THEN pred_close * q10 ELSE pred_low_80 END AS low_80,
       CASE WHEN errors >= 30 THEN pred_close * q90 ELSE pred_high_80 END AS high_80
FROM newest LEFT JOIN known USING (horizon_day, run_day)"""

CHECKS = {
    "forecast_accuracy": FORECAST_ACCURACY_SQL,
    "conform_bars": CONFORMED_BARS_SQL,
    "classify_bar_quality": CLASSIFIED_BARS_SQL,
    "quality_rejects": QUALITY_REJECTS_SQL,
    "validation_counts": VALIDATION_COUNTS_SQL,
    "latest_bar_versions": CLEAN_PRICES_SQL,
    "refine_prices": CLEAN_PRICES_SQL,
    "cluster_prices": CLEAN_PRICES_SQL,
    "refine_rerun": QUALITY_REJECTS_SQL,
    "stream_refine_prices": CLEAN_PRICES_SQL,
    "revision_counts": REVISION_COUNTS_SQL,
    "late_revisions": LATE_REVISIONS_SQL,
    "upsert_prices": UPSERT_PRICES_SQL,
    "query_prices": QUERY_PRICES_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "average_volume": AVERAGE_VOLUME_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "refresh_gold": DAILY_FEATURES_SQL,
    "stream_gold_features": DAILY_FEATURES_SQL,
    "query_features": QUERY_FEATURES_SQL,
    "monthly_bars": MONTHLY_BARS_SQL,
    "monthly_extremes": MONTHLY_EXTREMES_SQL,
    "extended_calendar": EXTENDED_CALENDAR_SQL,
    "rsi_14": RSI_14_SQL,
    "momentum_10": MOMENTUM_10_SQL,
    "rolling_vwap_20": ROLLING_VWAP_20_SQL,
    "volume_anomalies": VOLUME_ANOMALIES_SQL,
    "nonpositive_prices": NONPOSITIVE_PRICES_SQL,
    "missing_sessions": MISSING_SESSIONS_SQL,
    "data_gaps_report": DATA_GAPS_REPORT_SQL,
    "symbol_snapshot": SYMBOL_SNAPSHOT_SQL,
    "training_series": TRAINING_SERIES_SQL,
    "series_check": SERIES_CHECK_SQL,
    "forecast_features": FORECAST_FEATURES_SQL,
    "training_rows": TRAINING_ROWS_SQL,
    "history_length_check": HISTORY_LENGTH_CHECK_SQL,
    "time_series_folds": TIME_SERIES_FOLDS_SQL,
    "baseline_fold_mae": BASELINE_FOLD_MAE_SQL,
    "baseline_cv_mae": BASELINE_CV_MAE_SQL,
    "baseline_error_metrics": BASELINE_ERROR_METRICS_SQL,
    "select_model": SELECT_MODEL_SQL,
    "residual_band": RESIDUAL_BAND_SQL,
    "future_sessions": FUTURE_SESSIONS_SQL,
    "recursive_baseline_forecast": RECURSIVE_BASELINE_FORECAST_SQL,
    "forecast_metrics": FORECAST_METRICS_SQL,
    "invalid_forecasts": INVALID_FORECASTS_SQL,
    "stamp_publication": STAMP_PUBLICATION_SQL,
    "flat_forecast_check": FLAT_FORECAST_CHECK_SQL,
    "log_model_runs": LOG_MODEL_RUNS_SQL,
    "next_day_forecast": NEXT_DAY_FORECAST_SQL,
    "serving_status": SERVING_STATUS_SQL,
    "upsert_forecast_history": UPSERT_FORECAST_HISTORY_SQL,
    "upsert_serving_status": UPSERT_SERVING_STATUS_SQL,
    "publish_forecasts": PUBLISH_FORECASTS_SQL,
    "serving_counts": SERVING_COUNTS_SQL,
    "forecast_freshness": FORECAST_FRESHNESS_SQL,
    "audit_serving": AUDIT_SERVING_SQL,
    "query_latest": QUERY_LATEST_SQL,
    "query_history": QUERY_HISTORY_SQL,
    "query_metrics": QUERY_METRICS_SQL,
    "query_forecast": QUERY_FORECAST_SQL,
    "recent_ingested_bars": RECENT_INGESTED_BARS_SQL,
    "query_raw": QUERY_RAW_SQL,
    "price_watermark": PRICE_WATERMARK_SQL,
    "incremental_slice": INCREMENTAL_SLICE_SQL,
    "normalize_feed_columns": NORMALIZE_FEED_COLUMNS_SQL,
    "features_as_known": FEATURES_AS_KNOWN_SQL,
    "calibrate_bands": CALIBRATE_BANDS_SQL,
}
