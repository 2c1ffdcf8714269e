"""Equivalent SQL (DuckDB, over the raw tables as views) for the quality jobs."""

from __future__ import annotations

from depotlens.operators.quality import GEO_NAME_PARTS, ORDER_DATE_PAIRS
from depotlens.plans.quality import NON_NEGATIVE_COLUMNS
from depotlens.sources.tables import CORE_TABLES, RAW_TABLES, schema_of


def _cols(table: str) -> list[str]:
    return [f.name for f in schema_of(table).fields]


def _distinct_expr(table: str) -> str:
    # maps compare by content: sort their entries
    cols = ["list_sort(map_entries(payload)) AS payload" if c == "payload" else c for c in _cols(table)]
    return f"SELECT DISTINCT {', '.join(cols)} FROM {table}"


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS table_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM ({_distinct_expr(t)})) AS duplicate_rows, "
    f"(SELECT COUNT(*) FROM ({_distinct_expr(t)})) AS distinct_rows"
    for t in RAW_TABLES)

NULL_SHARE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) - COUNT({c}) AS null_count, "
    f"CASE WHEN COUNT(*) > 0 THEN (COUNT(*) - COUNT({c})) / COUNT(*) ELSE 0.0 END AS null_share, "
    f"CASE WHEN COUNT(*) > 0 THEN (COUNT(*) - COUNT({c})) / COUNT(*) ELSE 0.0 END > 0.95 AS above_threshold "
    f"FROM {t}"
    for t in RAW_TABLES for c in _cols(t))


def _dict_row(t: str, f) -> str:
    lname = f.name.lower()
    groupable = f.dataType.typeName() not in ("map", "array")
    key = (f"(COUNT(*) - COUNT({f.name}) = 0 AND COUNT(DISTINCT {f.name}) = COUNT(*))" if groupable else "FALSE")
    geo = "TRUE" if any(p in lname for p in GEO_NAME_PARTS) else "FALSE"
    return (f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
            f"COUNT(*) AS table_rows, (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM ({_distinct_expr(t)})) "
            f"AS duplicate_rows, COUNT(*) - COUNT({f.name}) AS null_count, {key} AS is_candidate_key, "
            f"{'TRUE' if 'date' in lname else 'FALSE'} AS is_date_column, {geo} AS is_geo_column FROM {t}")


DATA_DICTIONARY_SQL = " UNION ALL ".join(_dict_row(t, f) for t in RAW_TABLES for f in schema_of(t).fields)

NEGATIVE_VALUE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} < 0) AS negative_count, "
    f"COUNT(*) - COUNT({c}) AS null_count, COUNT(*) FILTER (WHERE {c} < 0) = 0 AS passed FROM {t}"
    for t, cols in NON_NEGATIVE_COLUMNS.items() for c in cols)

ORDER_DATE_ORDER_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS start_column, '{b}' AS end_column, "
    f"COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS rows_checked, "
    f"COUNT(*) FILTER (WHERE {b} < {a}) AS violations FROM (SELECT DISTINCT * FROM order_headers)"
    for a, b in ORDER_DATE_PAIRS)


def _pk(name: str, table: str, keys: list[str]) -> str:
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    kl = ", ".join(keys)
    return (f"SELECT '{name}' AS check_name, (SELECT COUNT(*) FROM {table}) AS checked_rows, "
            f"(SELECT COUNT(*) FROM {table} WHERE {nulls}) + (SELECT COUNT(*) FROM (SELECT {kl} FROM {table} "
            f"WHERE NOT ({nulls}) GROUP BY {kl} HAVING COUNT(*) > 1)) AS violations")


def _fk(name: str, child: str, ck: str, parent: str, pk: str) -> str:
    return (f"SELECT '{name}' AS check_name, COUNT(*) AS checked_rows, "
            f"COUNT(*) FILTER (WHERE {ck} IS NULL OR {ck} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)) "
            f"AS violations FROM {child}")


KEY_INTEGRITY_REPORT_SQL = " UNION ALL ".join([
    _pk("pk_order_headers", "order_headers", ["order_id"]),
    _pk("pk_order_lines", "order_lines", ["order_id", "order_item_id"]),
    _pk("pk_shoppers", "shoppers", ["customer_id"]),
    _pk("pk_merchants", "merchants", ["seller_id"]),
    _pk("pk_catalog_products", "catalog_products", ["product_id"]),
    _fk("fk_orders_shoppers", "order_headers", "customer_id", "shoppers", "customer_id"),
    _fk("fk_lines_orders", "order_lines", "order_id", "order_headers", "order_id"),
    _fk("fk_lines_products", "order_lines", "product_id", "catalog_products", "product_id"),
    _fk("fk_lines_merchants", "order_lines", "seller_id", "merchants", "seller_id"),
])


def _cov(step: str, left: str, lk: str, right: str, rk: str) -> str:
    return (f"SELECT '{step}' AS step, COUNT(*) AS left_rows, "
            f"COUNT(*) FILTER (WHERE {lk} IN (SELECT {rk} FROM {right} WHERE {rk} IS NOT NULL)) AS matched_rows, "
            f"CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE {lk} IN (SELECT {rk} FROM {right} "
            f"WHERE {rk} IS NOT NULL)) / COUNT(*) END AS coverage FROM {left}")


JOIN_COVERAGE_SQL = " UNION ALL ".join([
    _cov("lines_to_orders", "order_lines", "order_id", "order_headers", "order_id"),
    _cov("lines_to_products", "order_lines", "product_id", "catalog_products", "product_id"),
    _cov("lines_to_merchants", "order_lines", "seller_id", "merchants", "seller_id"),
    _cov("orders_to_shoppers", "order_headers", "customer_id", "shoppers", "customer_id"),
    _cov("shoppers_to_geo", "shoppers", "customer_zip_code_prefix", "zip_geo", "geolocation_zip_code_prefix"),
    _cov("merchants_to_geo", "merchants", "seller_zip_code_prefix", "zip_geo", "geolocation_zip_code_prefix"),
])

LINES_PER_ORDER_SQL = """
WITH n AS (SELECT order_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IS NOT NULL
           GROUP BY order_id)
SELECT COUNT(*) AS orders_with_lines, MIN(n) AS min_lines, MAX(n) AS max_lines, AVG(n) AS mean_lines,
       COUNT(*) FILTER (WHERE n > 1) AS multi_line_orders,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE n > 1) / COUNT(*) END AS multi_line_share
FROM n
"""

COORDINATE_SANITY_SQL = """
WITH z AS (SELECT geolocation_zip_code_prefix AS zip, COUNT(*) AS n, COUNT(DISTINCT geolocation_lat) AS nlat,
                  COUNT(DISTINCT geolocation_lng) AS nlng FROM zip_geo GROUP BY 1)
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE geolocation_lat IS NULL OR geolocation_lng IS NULL) AS null_coordinate_rows,
       COUNT(*) FILTER (WHERE geolocation_lat = 0 AND geolocation_lng = 0) AS zero_coordinate_rows,
       COUNT(*) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL AND NOT
            (geolocation_lat BETWEEN -34 AND 5 AND geolocation_lng BETWEEN -75 AND -30)) AS out_of_region_rows,
       (SELECT COUNT(*) FROM z WHERE n > 1 AND zip IS NOT NULL) AS zips_with_several_rows,
       (SELECT COUNT(*) FROM z WHERE (nlat > 1 OR nlng > 1) AND zip IS NOT NULL) AS zips_with_several_coordinates,
       MIN(geolocation_lat) AS min_lat, MAX(geolocation_lat) AS max_lat,
       MIN(geolocation_lng) AS min_lng, MAX(geolocation_lng) AS max_lng
FROM zip_geo
"""

INGEST_CORE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_read, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows_dropped"
    for t in CORE_TABLES)
