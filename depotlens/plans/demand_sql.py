"""Equivalent SQL (DuckDB) for the demand forecasting jobs."""

from __future__ import annotations

from depotlens.operators.sales import DAILY_PRODUCT_DEMAND_SQL

DEMAND_FEATURES_SQL = f"""
WITH d AS ({DAILY_PRODUCT_DEMAND_SQL})
SELECT date, product_id, CAST(demand AS DOUBLE) AS demand,
  CAST(LAG(demand, 1) OVER w AS DOUBLE) AS lag_1, CAST(LAG(demand, 7) OVER w AS DOUBLE) AS lag_7,
  AVG(demand) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
  COALESCE(STDDEV_SAMP(demand) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0.0) AS rolling_std_7,
  AVG(demand) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    - AVG(demand) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trend_7,
  CAST(ISODOW(date) - 1 AS INTEGER) AS dow, CAST(MONTH(date) AS INTEGER) AS month,
  COALESCE(AVG(demand) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS product_frequency
FROM d WINDOW w AS (PARTITION BY product_id ORDER BY date)
"""

SUPERVISED_DEMAND_ROWS_SQL = f"""
SELECT * FROM (SELECT *, CAST(LEAD(demand, 1) OVER (PARTITION BY product_id ORDER BY date) AS DOUBLE) AS target
               FROM ({DEMAND_FEATURES_SQL}))
WHERE target IS NOT NULL AND lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND rolling_mean_7 IS NOT NULL
  AND rolling_std_7 IS NOT NULL AND trend_7 IS NOT NULL AND dow IS NOT NULL AND month IS NOT NULL
  AND product_frequency IS NOT NULL
"""

_SPLIT = f"""
WITH s AS ({SUPERVISED_DEMAND_ROWS_SQL}),
dd AS (SELECT date, ROW_NUMBER() OVER (ORDER BY date) - 1 AS i FROM (SELECT DISTINCT date FROM s)),
c AS (SELECT date AS cutoff_date FROM dd
      WHERE i = LEAST(GREATEST(FLOOR((SELECT COUNT(*) FROM dd) * 0.8), 1), (SELECT COUNT(*) FROM dd) - 1)),
sp AS (SELECT s.*, c.cutoff_date, CASE WHEN s.date < c.cutoff_date THEN 'train' ELSE 'validation' END AS split
       FROM s, c),
tr AS (SELECT * FROM sp WHERE split = 'train'),
va AS (SELECT date, product_id, target AS actual FROM sp WHERE split = 'validation')
"""

DEMAND_TEMPORAL_SPLIT_SQL = _SPLIT + "SELECT date, product_id, split, cutoff_date FROM sp"

_NAIVE = """
SELECT va.date, va.product_id, va.actual,
       GREATEST(COALESCE(p.p, (SELECT demand FROM tr ORDER BY product_id DESC, date DESC LIMIT 1)), 0.0) AS prediction
FROM va LEFT JOIN (SELECT product_id, ARG_MAX(demand, date) AS p FROM tr GROUP BY 1) p ON va.product_id = p.product_id
"""

_MOVING = """
SELECT va.date, va.product_id, va.actual,
       GREATEST(COALESCE(p.p, (SELECT AVG(demand) FROM (SELECT demand FROM tr ORDER BY product_id DESC, date DESC
                                                        LIMIT 7))), 0.0) AS prediction
FROM va LEFT JOIN (SELECT product_id, AVG(demand) AS p FROM (
    SELECT product_id, demand, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY date DESC) AS rn FROM tr)
  WHERE rn <= 7 GROUP BY 1) p ON va.product_id = p.product_id
"""

NAIVE_BASELINE_FORECAST_SQL = _SPLIT + _NAIVE
MOVING_AVERAGE_FORECAST_SQL = _SPLIT + _MOVING


def _metrics(name: str, rows: str) -> str:
    return f"""SELECT '{name}' AS model, COUNT(*) AS rows, AVG(ABS(actual - prediction)) AS mae,
       SQRT(AVG((actual - prediction) * (actual - prediction))) AS rmse,
       CASE WHEN COALESCE(SUM(ABS(actual)), 0) = 0 THEN 0.0 ELSE SUM(ABS(actual - prediction)) / SUM(ABS(actual)) END
         AS wape,
       AVG(CASE WHEN ABS(actual) + ABS(prediction) = 0 THEN 0.0
                ELSE 2.0 * ABS(actual - prediction) / (ABS(actual) + ABS(prediction)) END) AS smape,
       GREATEST(0.0, 1.0 - CASE WHEN COALESCE(SUM(ABS(actual)), 0) = 0 THEN 0.0
                                ELSE SUM(ABS(actual - prediction)) / SUM(ABS(actual)) END) AS accuracy
FROM ({rows})"""


FORECAST_ACCURACY_SQL = _SPLIT + _metrics("Naive", _NAIVE) + " UNION ALL " + _metrics("Moving Average", _MOVING)

BASELINE_HORIZON_FORECAST_SQL = f"""
WITH d AS ({DAILY_PRODUCT_DEMAND_SQL}),
b AS (SELECT product_id, GREATEST(AVG(demand) FILTER (WHERE rn <= 7), 0.0) AS forecast, MAX(date) AS last_date
      FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY date DESC) AS rn FROM d) GROUP BY 1),
h AS (SELECT * FROM (VALUES (7), (30), (90)) t(h))
SELECT b.product_id, CAST(h.h AS INTEGER) AS horizon_days, CAST(k.k AS INTEGER) AS step,
       CAST(b.last_date + CAST(k.k AS INTEGER) AS DATE) AS forecast_date, CAST(b.forecast AS DOUBLE) AS forecast
FROM b CROSS JOIN h CROSS JOIN LATERAL (SELECT UNNEST(RANGE(1, h.h + 1)) AS k) k
"""

HORIZON_FORECAST_BACKTEST_SQL = f"""
WITH d AS ({DAILY_PRODUCT_DEMAND_SQL}),
b AS (SELECT MIN(date) AS first_date, MAX(date) AS last_date FROM d),
o AS (SELECT CAST(UNNEST(generate_series(date_trunc('month', first_date) + INTERVAL 1 MONTH, last_date, INTERVAL 1 MONTH)) AS DATE) AS origin
      FROM b),
h AS (SELECT origin, days FROM o, b, (VALUES (7), (30), (90)) t(days) WHERE origin + days <= last_date + 1),
k AS (SELECT origin, product_id, date, demand, ROW_NUMBER() OVER (PARTITION BY origin, product_id ORDER BY date DESC) AS rn
      FROM o JOIN d ON date < origin),
f AS (SELECT h.origin, days, product_id, days * AVG(demand) FILTER (WHERE rn <= days) AS observation_mean,
             days * AVG(demand) FILTER (WHERE rn <= 7) AS moving_average,
             days / 30.0 * COALESCE(SUM(demand) FILTER (WHERE date >= h.origin - 30), 0) AS daily_rate
      FROM k JOIN h ON h.origin = k.origin GROUP BY h.origin, days, product_id),
a AS (SELECT origin, days, product_id, SUM(demand) AS actual FROM h JOIN d ON date >= origin AND date < origin + days GROUP BY ALL),
m AS (UNPIVOT (SELECT f.origin, f.days, COALESCE(actual, 0) AS actual, CAST(observation_mean AS DOUBLE) AS observation_mean,
                      CAST(moving_average AS DOUBLE) AS moving_average, CAST(daily_rate AS DOUBLE) AS daily_rate
               FROM f LEFT JOIN a ON a.origin = f.origin AND a.days = f.days AND a.product_id = f.product_id)
      ON observation_mean, moving_average, daily_rate INTO NAME method VALUE forecast)
SELECT method, CAST(days AS INTEGER) AS horizon_days, origin, COUNT(*) AS products, CAST(SUM(actual) AS BIGINT) AS actual_units,
       SUM(forecast) AS forecast_units, SUM(ABS(forecast - actual)) / NULLIF(SUM(actual), 0) AS wape,
       (SUM(forecast) - SUM(actual)) / NULLIF(SUM(actual), 0) AS bias
FROM m GROUP BY method, days, origin
"""
