"""Reference SQL for items ordered together, in DuckDB's dialect."""

from ledgerlake.plans.layers_sql import LAYERS_CTE_SQL

ITEMS_BOUGHT_TOGETHER_SQL = LAYERS_CTE_SQL + """,
items AS (
  SELECT DISTINCT substr(upper(trim(invoice_line_no)), 1, 14) AS invoice, itemno
  FROM silver WHERE regexp_full_match(upper(trim(invoice_line_no)), 'INV-[0-9]{13}')
),
each_item AS (SELECT itemno, count(*) AS n FROM items GROUP BY itemno)
SELECT a.itemno AS item_a, b.itemno AS item_b, count(*) AS invoices_together,
       any_value(x.n) AS invoices_a, any_value(y.n) AS invoices_b,
       count(*) * (SELECT count(DISTINCT invoice) FROM items)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.invoice = b.invoice AND a.itemno < b.itemno
JOIN each_item x ON x.itemno = a.itemno JOIN each_item y ON y.itemno = b.itemno
GROUP BY a.itemno, b.itemno
"""
