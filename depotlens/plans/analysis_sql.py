"""Equivalent SQL (DuckDB) for the analyzer jobs."""

from __future__ import annotations

from depotlens.operators.profile import KPI_ID_PARTS
from depotlens.plans.analysis import (CATEGORY_COLUMNS, KPI_TABLES, MEASURE_COLUMNS, PRODUCT_ATTRIBUTES,
                                      TEXT_TABLES)
from depotlens.sources.tables import RAW_TABLES, schema_of

_NUMERIC = ("int", "bigint", "double")
_TIME = ("date", "timestamp")


def _profile_row(t: str, f) -> str:
    ty = f.dataType.simpleString()
    c = f.name
    num = ty in _NUMERIC
    tm = ty in _TIME
    x = f"CAST({c} AS DOUBLE)"
    stats = (f"MIN({x}), MAX({x}), AVG({x}), STDDEV_SAMP({x}), QUANTILE_CONT({x}, 0.5), QUANTILE_CONT({x}, 0.25), "
             f"QUANTILE_CONT({x}, 0.75), SUM({x})" if num else ", ".join(["CAST(NULL AS DOUBLE)"] * 8))
    times = (f"MIN(CAST({c} AS TIMESTAMP)), MAX(CAST({c} AS TIMESTAMP))" if tm
             else "CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP)")
    distinct = "CAST(NULL AS BIGINT)" if ty.startswith("map") else f"COUNT(DISTINCT {c})"
    return (f"SELECT '{t}', '{c}', COUNT(*) - COUNT({c}), CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT({c})) "
            f"/ COUNT(*) ELSE 0.0 END, {distinct}, {stats}, {times} FROM {t}")


COLUMN_PROFILE_SQL = ("SELECT * FROM (" + " UNION ALL ".join(
    _profile_row(t, f) for t in RAW_TABLES for f in schema_of(t).fields) + ") AS p(table_name, column_name, "
    "null_count, null_pct, distinct_count, min, max, mean, std, median, q25, q75, sum, min_time, max_time)")


def _strings(t: str) -> list[str]:
    return [f.name for f in schema_of(t).fields if f.dataType.simpleString() == "string"]


CATEGORY_TOP_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {c} COLLATE "binary") AS INTEGER) AS rank, {c} AS value,
       COUNT(*) AS count, COUNT(*) / (SELECT COUNT({c}) FROM {t}) AS share
       FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) WHERE rank <= 50"""
    for t in TEXT_TABLES for c in _strings(t))


def _distinct_count(t: str) -> str:
    cols = [("list_sort(map_entries(payload))" if f.name == "payload" else f.name) for f in schema_of(t).fields]
    return f"(SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {t}))"


OVERVIEW_KPIS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows, CAST({len(schema_of(t).fields)} AS INTEGER) AS columns, "
    f"CASE WHEN COUNT(*) > 0 THEN 100.0 * ({' + '.join(f'(COUNT(*) - COUNT({f.name}))' for f in schema_of(t).fields)})"
    f" / (COUNT(*) * {len(schema_of(t).fields)}) ELSE 0.0 END AS missing_pct, "
    f"COUNT(*) - {_distinct_count(t)} AS duplicate_rows FROM {t}"
    for t in RAW_TABLES)

NUMERIC_KPIS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT({f.name}) AS count, "
    f"SUM(CAST({f.name} AS DOUBLE)) AS sum, AVG({f.name}) AS mean, QUANTILE_CONT(CAST({f.name} AS DOUBLE), 0.5) "
    f"AS median, MIN(CAST({f.name} AS DOUBLE)) AS min, MAX(CAST({f.name} AS DOUBLE)) AS max FROM {t}"
    for t in KPI_TABLES for f in schema_of(t).fields
    if f.dataType.simpleString() in _NUMERIC and not any(p in f.name.lower() for p in KPI_ID_PARTS))

_VALUES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM {t} WHERE {c} IS NOT NULL"
    for t, c in MEASURE_COLUMNS)

DESCRIPTIVE_STATISTICS_SQL = f"""
WITH v AS ({_VALUES}),
m AS (SELECT table_name, column_name, ARG_MIN(x, (-c, x)) AS mode
      FROM (SELECT table_name, column_name, x, COUNT(*) AS c FROM v GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT v.table_name, v.column_name, COUNT(*) AS n, VAR_SAMP(x) AS variance, MAX(x) - MIN(x) AS range,
       QUANTILE_CONT(x, 0.75) - QUANTILE_CONT(x, 0.25) AS iqr,
       CASE WHEN STDDEV_POP(x) > 0 AND COUNT(*) >= 3 THEN SKEWNESS(x) END AS skewness,
       CASE WHEN STDDEV_POP(x) > 0 AND COUNT(*) >= 4 THEN KURTOSIS(x) END AS kurtosis, ANY_VALUE(m.mode) AS mode
FROM v JOIN m ON v.table_name = m.table_name AND v.column_name = m.column_name
GROUP BY 1, 2
"""

OUTLIER_SUMMARY_SQL = f"""
WITH v AS ({_VALUES}),
b AS (SELECT table_name, column_name, COUNT(*) AS n, QUANTILE_CONT(x, 0.25) AS q1, QUANTILE_CONT(x, 0.5) AS m,
             QUANTILE_CONT(x, 0.75) AS q3, AVG(x) AS mu, STDDEV_SAMP(x) AS sd FROM v GROUP BY 1, 2 HAVING COUNT(*) >= 3),
d AS (SELECT v.table_name, v.column_name, QUANTILE_CONT(ABS(v.x - b.m), 0.5) AS mad
      FROM v JOIN b USING (table_name, column_name) GROUP BY 1, 2),
j AS (SELECT v.*, b.*, d.mad FROM v JOIN b USING (table_name, column_name) JOIN d USING (table_name, column_name))
SELECT table_name, column_name, 'iqr' AS method, ANY_VALUE(q1 - 1.5 * (q3 - q1)) AS lower,
       ANY_VALUE(q3 + 1.5 * (q3 - q1)) AS upper,
       COUNT(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers, COUNT(*) AS values
FROM j GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'robust_z', ANY_VALUE(m - 3.5 * mad / 0.6745), ANY_VALUE(m + 3.5 * mad / 0.6745),
       COUNT(*) FILTER (WHERE mad > 0 AND 0.6745 * ABS(x - m) / mad > 3.5), COUNT(*)
FROM j GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'standard_z', ANY_VALUE(mu - 3.0 * sd), ANY_VALUE(mu + 3.0 * sd),
       COUNT(*) FILTER (WHERE sd > 0 AND ABS(x - mu) / sd > 3.0), COUNT(*)
FROM j GROUP BY 1, 2
"""

_SERIES = """
s AS (SELECT shipping_limit_date AS t, price AS y FROM order_lines
      WHERE shipping_limit_date IS NOT NULL AND price IS NOT NULL),
g AS (SELECT (epoch_us(t) - epoch_us(LAG(t) OVER (ORDER BY t))) / 1e6 AS gap FROM (SELECT DISTINCT t FROM s)),
c AS (SELECT QUANTILE_CONT(gap, 0.5) / 86400.0 AS m,
             (SELECT (epoch_us(MAX(t)) - epoch_us(MIN(t))) / 86400000000.0 FROM s) AS span FROM g),
p AS (SELECT CASE WHEN m <= 1.5 THEN CASE WHEN span >= 60 THEN 'W' ELSE 'D' END
                  WHEN m <= 8 THEN CASE WHEN span >= 365 THEN 'M' ELSE 'W' END
                  WHEN m <= 31 THEN CASE WHEN span >= 730 THEN 'Q' ELSE 'M' END
                  ELSE CASE WHEN span >= 1000 THEN 'Y' WHEN span >= 365 THEN 'Q' ELSE 'M' END END AS period FROM c),
tp AS (SELECT p.period, CAST(CASE p.period WHEN 'D' THEN date_trunc('day', s.t) WHEN 'W' THEN date_trunc('week', s.t)
                   WHEN 'M' THEN date_trunc('month', s.t) WHEN 'Q' THEN date_trunc('quarter', s.t)
                   ELSE date_trunc('year', s.t) END AS DATE) AS period_start, COUNT(*) AS count, SUM(s.y) AS sum,
              AVG(s.y) AS mean
       FROM s, p GROUP BY 1, 2)
"""

TREND_PERIODS_SQL = f"WITH {_SERIES} SELECT * FROM tp"

TREND_FIT_SQL = f"""
WITH {_SERIES},
pts AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY period_start) - 1 AS DOUBLE) AS x, mean AS y FROM tp),
a AS (SELECT COUNT(*) AS periods, REGR_SLOPE(y, x) AS slope, REGR_INTERCEPT(y, x) AS intercept, AVG(y) AS mean_value,
             STDDEV_POP(y) AS std_value, ARG_MIN(y, x) AS start_value, ARG_MAX(y, x) AS end_value FROM pts),
f AS (SELECT SUM(POW(y - (intercept + slope * x), 2)) AS ss_res, SUM(POW(y - mean_value, 2)) AS ss_tot FROM pts, a)
SELECT periods >= 3 AS available, periods,
       CASE WHEN periods >= 3 THEN slope END AS slope, CASE WHEN periods >= 3 THEN intercept END AS intercept,
       CASE WHEN periods >= 3 THEN CASE WHEN ss_tot = 0 THEN 0.0 ELSE 1 - ss_res / ss_tot END END AS r_squared,
       CASE WHEN periods >= 3 THEN CASE WHEN ABS(slope) < 1e-10 THEN 'stable' WHEN slope > 0 THEN 'increasing'
            ELSE 'decreasing' END END AS direction,
       CASE WHEN periods >= 3 THEN start_value END AS start_value, CASE WHEN periods >= 3 THEN end_value END AS end_value,
       CASE WHEN periods >= 3 AND start_value <> 0 THEN 100.0 * (end_value - start_value) / start_value END AS pct_change,
       CASE WHEN periods >= 3 THEN mean_value END AS mean_value, CASE WHEN periods >= 3 THEN std_value END AS std_value
FROM a, f
"""

STATE_ROUTES_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers), l AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT UPPER(TRIM(m.seller_state)) AS origin, UPPER(TRIM(s.customer_state)) AS destination, l.order_id, l.price
      FROM l JOIN o ON l.order_id = o.order_id JOIN shoppers s ON o.customer_id = s.customer_id
      JOIN merchants m ON l.seller_id = m.seller_id
      WHERE UPPER(TRIM(m.seller_state)) <> '' AND UPPER(TRIM(s.customer_state)) <> ''),
g AS (SELECT origin, destination, origin || ' -> ' || destination AS route, COUNT(*) AS lines,
             COUNT(DISTINCT order_id) AS orders, SUM(price) AS total_price FROM r GROUP BY 1, 2)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY lines DESC, route COLLATE "binary") AS INTEGER) AS rank FROM g
"""

GEO_GRID_HISTOGRAM_SQL = """
WITH v AS (SELECT geolocation_lat AS lat, geolocation_lng AS lng FROM zip_geo
           WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
             AND NOT (geolocation_lat = 0 AND geolocation_lng = 0)),
b AS (SELECT MIN(lat) AS la0, MAX(lat) AS la1, MIN(lng) AS lo0, MAX(lng) AS lo1 FROM v),
c AS (SELECT CAST(CASE WHEN la1 = la0 THEN 0 ELSE LEAST(FLOOR((lat - la0) / ((la1 - la0) / 10)), 9) END AS INTEGER)
               AS lat_bin,
             CAST(CASE WHEN lo1 = lo0 THEN 0 ELSE LEAST(FLOOR((lng - lo0) / ((lo1 - lo0) / 10)), 9) END AS INTEGER)
               AS lng_bin, la0, la1, lo0, lo1 FROM v, b)
SELECT lat_bin, lng_bin, ANY_VALUE(la0 + lat_bin * (la1 - la0) / 10) AS lat_from,
       ANY_VALUE(la0 + (lat_bin + 1) * (la1 - la0) / 10) AS lat_to, ANY_VALUE(lo0 + lng_bin * (lo1 - lo0) / 10) AS lng_from,
       ANY_VALUE(lo0 + (lng_bin + 1) * (lo1 - lo0) / 10) AS lng_to, COUNT(*) AS rows
FROM c GROUP BY 1, 2 ORDER BY rows DESC, lat_bin, lng_bin LIMIT 50
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_price DESC, product_id COLLATE "binary") AS INTEGER) AS rank, *
FROM (SELECT product_id, COUNT(*) AS lines, SUM(price) AS revenue, AVG(price) AS mean_price
      FROM (SELECT DISTINCT * FROM order_lines) WHERE product_id IS NOT NULL AND price IS NOT NULL
      GROUP BY 1 HAVING COUNT(*) >= 1)
QUALIFY rank <= 10
"""

TOP_BOTTOM_SELLERS_SQL = """
WITH s AS (SELECT seller_id, AVG(price) AS mean_price, COUNT(*) AS lines FROM order_lines
           WHERE seller_id IS NOT NULL AND price IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT 'top' AS list, CAST(ROW_NUMBER() OVER (ORDER BY mean_price DESC, seller_id COLLATE "binary")
                      AS INTEGER) AS rank, * FROM s) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bottom', CAST(ROW_NUMBER() OVER (ORDER BY mean_price ASC, seller_id COLLATE "binary")
                      AS INTEGER) AS rank, * FROM s) WHERE rank <= 10
"""

GROUPBY_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS group_column, CAST({g} AS VARCHAR) AS group_value, '{m}' AS measure, COUNT({m}) AS count, "
    f"AVG({m}) AS mean, SUM(CAST({m} AS DOUBLE)) AS sum, MIN(CAST({m} AS DOUBLE)) AS min, "
    f"MAX(CAST({m} AS DOUBLE)) AS max FROM po_lines WHERE {g} IS NOT NULL GROUP BY {g}"
    for g in ("status", "supplier_id") for m in ("quantity", "unit_cost"))

CATEGORY_FREQUENCY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, COUNT(*) AS count, "
    f"100.0 * COUNT(*) / (SELECT COUNT(*) FROM {t}) AS pct FROM {t} GROUP BY {c}"
    for t, c in CATEGORY_COLUMNS)

_PAIRS = [(i, j) for i in range(len(PRODUCT_ATTRIBUTES)) for j in range(i + 1, len(PRODUCT_ATTRIBUTES))]
NUMERIC_CORRELATIONS_SQL = f"""
WITH c AS (SELECT * FROM catalog_products WHERE {' AND '.join(f'{a} IS NOT NULL' for a in PRODUCT_ATTRIBUTES)}),
p AS ({' UNION ALL '.join(
    f"SELECT {i * len(PRODUCT_ATTRIBUTES) + j} AS ord, '{PRODUCT_ATTRIBUTES[i]}' AS column_a, "
    f"'{PRODUCT_ATTRIBUTES[j]}' AS column_b, CORR({PRODUCT_ATTRIBUTES[i]}, {PRODUCT_ATTRIBUTES[j]}) AS r, "
    f"COUNT(*) AS n, STDDEV_POP({PRODUCT_ATTRIBUTES[i]}) > 0 AND STDDEV_POP({PRODUCT_ATTRIBUTES[j]}) > 0 AS ok FROM c"
    for i, j in _PAIRS)})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ABS(r) DESC, ord) AS INTEGER) AS rank, column_a, column_b, r, n
FROM p WHERE n >= 10 AND ok QUALIFY rank <= 20
"""

SUPPLIER_DOMAIN_METRICS_SQL = """
WITH s AS (SELECT supplier_id, COUNT(*) AS n FROM po_lines WHERE supplier_id IS NOT NULL GROUP BY 1)
SELECT COUNT(DISTINCT supplier_id) AS suppliers, COUNT(DISTINCT po_id) AS purchase_orders, COUNT(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS total_units,
       (SELECT supplier_id FROM s ORDER BY n DESC, supplier_id COLLATE "binary" LIMIT 1) AS top_supplier,
       (SELECT MAX(n) FROM s) / (SELECT SUM(n) FROM s) AS top_supplier_share,
       COUNT(DISTINCT status) AS status_values
FROM po_lines
"""

FEATURE_DRIFT_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feature, AVG({f}) FILTER (WHERE y = 2023) AS baseline_mean,
       AVG({f}) FILTER (WHERE y = 2024) AS current_mean,
       ABS(AVG({f}) FILTER (WHERE y = 2024) - AVG({f}) FILTER (WHERE y = 2023))
         / GREATEST(ABS(AVG({f}) FILTER (WHERE y = 2023)), 1e-9) * 100 AS mean_shift_pct,
       ABS(AVG({f}) FILTER (WHERE y = 2024) - AVG({f}) FILTER (WHERE y = 2023))
         / GREATEST(ABS(AVG({f}) FILTER (WHERE y = 2023)), 1e-9) * 100 >= 20 AS drift
    FROM (SELECT l.*, YEAR(o.order_purchase_timestamp) AS y FROM (SELECT DISTINCT * FROM order_lines) l
          JOIN (SELECT DISTINCT * FROM order_headers) o ON l.order_id = o.order_id)"""
    for f in ("price", "freight_value", "order_item_id"))


def entity_search_sql(q: str = "ab") -> str:
    kinds = [("SKU", "stock_snapshots", "product_id", "warehouse_id"),
             ("Supplier", "supplier_master", "supplier_id", "supplier_name"),
             ("Warehouse", "warehouse_sites", "warehouse_id", "city"),
             ("Shipment", "order_headers", "order_id", "order_status")]
    parts = []
    for kind, t, a, b in kinds:
        ident = f"{a} || '@' || {b}" if kind == "SKU" else a
        parts.append(f"""SELECT * FROM (SELECT '{kind}' AS kind, {ident} AS id, {b} AS label FROM (
            SELECT DISTINCT {a}, {b} FROM {t} WHERE CONTAINS(LOWER({a}), '{q}') OR CONTAINS(LOWER({b}), '{q}'))
            ORDER BY {a} COLLATE "binary", {b} COLLATE "binary" LIMIT 20)""")
    return " UNION ALL ".join(parts)


ENTITY_SEARCH_SQL = entity_search_sql()
