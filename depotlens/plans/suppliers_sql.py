"""Equivalent SQL (DuckDB) for the supplier jobs."""

from __future__ import annotations

PURCHASE_AGGREGATES_SQL = """
SELECT s.supplier_id, CAST(COALESCE(p.f, 0) AS BIGINT) AS order_frequency, COALESCE(p.c, 0.0) AS procurement_cost,
       CAST(COALESCE(p.u, 0) AS DOUBLE) AS units_ordered
FROM supplier_master s LEFT JOIN (
  SELECT supplier_id, COUNT(DISTINCT po_id) AS f, SUM(COALESCE(quantity * unit_cost, 0)) AS c,
         SUM(COALESCE(quantity, 0)) AS u FROM po_lines GROUP BY 1) p ON s.supplier_id = p.supplier_id
"""

_SCORES = """
WITH m AS (SELECT MAX(reliability) AS mr FROM supplier_master),
b AS (SELECT supplier_id,
             LEAST(GREATEST(COALESCE(CASE WHEN (SELECT mr FROM m) > 1 THEN reliability / 100.0 ELSE reliability END,
                                     0.5), 0.0), 1.0) AS r,
             GREATEST(COALESCE(lead_time_days, 0.0), 0.0) AS lt, GREATEST(COALESCE(lead_time_std_days, 0.0), 0.0) AS ls,
             GREATEST(COALESCE(unit_cost, 0.0), 0.0) AS uc FROM supplier_master),
mm AS (SELECT MIN(lt) AS lt0, MAX(lt) AS lt1, MIN(ls) AS ls0, MAX(ls) AS ls1, MIN(uc) AS uc0, MAX(uc) AS uc1 FROM b),
s AS (SELECT b.supplier_id, b.r,
        CASE WHEN lt1 = lt0 THEN 0.5 ELSE 1.0 - LEAST(GREATEST((lt - lt0) / (lt1 - lt0), 0.0), 1.0) END AS lts,
        CASE WHEN ls1 = ls0 THEN 0.5 ELSE 1.0 - LEAST(GREATEST((ls - ls0) / (ls1 - ls0), 0.0), 1.0) END AS lvs,
        CASE WHEN uc1 = uc0 THEN 0.5 ELSE 1.0 - LEAST(GREATEST((uc - uc0) / (uc1 - uc0), 0.0), 1.0) END AS cs
      FROM b, mm),
sc AS (SELECT *, LEAST(GREATEST(100.0 * (0.30 * r + 0.20 * r + 0.15 * lts + 0.10 * lvs + 0.15 * r + 0.10 * cs),
                                0.0), 100.0) AS score FROM s),
lv AS (SELECT *, LEAST(GREATEST(100.0 - score, 0.0), 100.0) AS risk,
              CASE WHEN 100.0 - score < 25 THEN 'Low' WHEN 100.0 - score < 50 THEN 'Medium'
                   WHEN 100.0 - score < 75 THEN 'High' ELSE 'Critical' END AS risk_level FROM sc)
"""

SUPPLIER_RISK_COUNTS_SQL = _SCORES + """
SELECT COUNT(*) AS suppliers, COUNT(*) FILTER (WHERE risk_level = 'High') AS high_risk_suppliers,
       COUNT(*) FILTER (WHERE risk_level = 'Critical') AS critical_risk_suppliers,
       (SELECT COUNT(DISTINCT TRIM(product_id)) FROM supplier_links WHERE product_id IS NOT NULL AND supplier_id IN
          (SELECT supplier_id FROM lv WHERE risk_level IN ('High', 'Critical'))) AS exposed_products
FROM lv
"""

SUPPLIER_SCORES_SQL = _SCORES + """
SELECT supplier_id, r AS reliability, lts AS lead_time_score, lvs AS lead_time_variability_score, cs AS cost_score,
       score AS supplier_score, risk AS risk_score, risk_level,
       CAST(ROW_NUMBER() OVER (ORDER BY score DESC, supplier_id) AS INTEGER) AS supplier_rank,
       LEAST(GREATEST(1.0 - (ROW_NUMBER() OVER (ORDER BY score DESC, supplier_id) - 1)
             / GREATEST(COUNT(*) OVER () - 1, 1), 0.0), 1.0) AS supplier_rank_percentile
FROM lv
"""

_LINKS = """
links AS (SELECT DISTINCT TRIM(supplier_id) AS supplier_id, TRIM(product_id) AS product_id FROM supplier_links
          WHERE TRIM(supplier_id) IS NOT NULL AND TRIM(product_id) IS NOT NULL
            AND TRIM(supplier_id) IN (SELECT TRIM(supplier_id) FROM supplier_master WHERE supplier_id IS NOT NULL))
"""

SUPPLIER_OFFERS_SQL = f"""
WITH {_LINKS},
t AS (SELECT TRIM(supplier_id) AS supplier_id, CAST(GREATEST(COALESCE(unit_cost, 0), 0) AS DOUBLE) AS unit_cost,
             LEAST(GREATEST(COALESCE(reliability, 0.5), 0.0), 1.0) AS reliability,
             CAST(GREATEST(COALESCE(capacity_units, 0), 0) AS BIGINT) AS capacity_units,
             CAST(GREATEST(COALESCE(moq, 0), 0) AS BIGINT) AS moq,
             CAST(GREATEST(COALESCE(lead_time_days, 0), 0) AS DOUBLE) AS lead_time_days FROM supplier_master)
SELECT links.supplier_id, links.product_id, t.unit_cost, t.reliability, t.capacity_units, t.moq, t.lead_time_days,
       t.unit_cost + 25.0 * (1.0 - t.reliability) AS risk_adjusted_unit_cost, t.moq <= t.capacity_units AS eligible
FROM links JOIN t ON links.supplier_id = t.supplier_id
"""

PRODUCT_SUPPLIER_ATTRIBUTES_SQL = f"""
WITH {_LINKS},
p AS (SELECT DISTINCT TRIM(product_id) AS product_id FROM stock_snapshots WHERE TRIM(product_id) IS NOT NULL),
a AS (SELECT links.product_id, QUANTILE_CONT(s.lead_time_days, 0.5) AS lead, MAX(s.reliability) AS rel
      FROM links JOIN supplier_master s ON links.supplier_id = TRIM(s.supplier_id) GROUP BY 1)
SELECT p.product_id, COALESCE(a.lead, (SELECT QUANTILE_CONT(lead_time_days, 0.5) FROM supplier_master)) AS lead_time_days,
       COALESCE(a.rel, (SELECT QUANTILE_CONT(reliability, 0.5) FROM supplier_master)) AS supplier_reliability,
       p.product_id IN (SELECT product_id FROM links) AS has_supplier
FROM p LEFT JOIN a ON p.product_id = a.product_id
"""
