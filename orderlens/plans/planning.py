"""Reports that buyers and planners act on, and the order tables for SQL users, over a folder's
cleaned order lines.

Each function takes a SparkSession and the folder holding `order_lines`, `status_map` and
`revenue_brackets`. The `*_SQL` constants state the results in DuckDB SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import baskets, drivers, stock, warehouse
from orderlens.plans.cleaned_sql import CLEANED_LINES_SQL as _W
from orderlens.plans.common import cleaned_lines
from orderlens.sources.tables import bounded_tasks, read_table, scratch_dir


def cancellation_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributes, alone and in pairs, under which more lines are cancelled than elsewhere."""
    return drivers.cancellation_drivers(cleaned_lines(spark, base_dir, amounts=False))


_ATTRIBUTES = ", ".join(f"{{'i': {i}, 'a': '{name}', 'v': {name}}}" for i, name in enumerate(drivers.ATTRIBUTES))

CANCELLATION_DRIVERS_SQL = _W + f"""
, numbered AS MATERIALIZED (SELECT row_number() OVER () AS r, * FROM cleaned),
parts AS MATERIALIZED (SELECT r, status_group = 'CANCELLED' AS c, unnest([{_ATTRIBUTES}], recursive := true) FROM numbered),
singles AS (SELECT a, v, count(*) AS n, count_if(c) AS k, 100.0 * k / n AS rate FROM parts GROUP BY a, v),
segments AS (
  SELECT a AS attribute_1, v AS value_1, NULL AS attribute_2, NULL AS value_2, n AS lines, k AS cancelled_lines, rate AS cancellation_rate,
         (SELECT 100.0 * count_if(status_group = 'CANCELLED') / count(*) FROM numbered) AS base_rate FROM singles
  UNION ALL
  SELECT x.a, x.v, y.a, y.v, count(*), count_if(x.c), 100.0 * count_if(x.c) / count(*), greatest(any_value(s.rate), any_value(t.rate))
  FROM parts x JOIN parts y ON x.r = y.r AND x.i < y.i JOIN singles s ON s.a = x.a AND s.v = x.v JOIN singles t ON t.a = y.a AND t.v = y.v
  GROUP BY x.a, x.v, y.a, y.v)
SELECT *, cancelled_lines >= 5 AND cancelled_lines - lines * base_rate / 100 > 3 * sqrt(lines * base_rate / 100 * (1 - base_rate / 100)) AS driver
FROM segments"""


def revenue_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's revenue change per category, split into units, prices, new and lost products."""
    return drivers.revenue_change_drivers(cleaned_lines(spark, base_dir))


REVENUE_CHANGE_DRIVERS_SQL = _W + """
, sold AS (SELECT category, sku, date_trunc('month', order_date) AS m, sum(qty) AS u, sum(amount) AS r
           FROM delivered WHERE order_date <> DATE '1970-01-01' GROUP BY ALL),
before AS (SELECT * REPLACE (m + INTERVAL 1 MONTH AS m) FROM sold),
products AS (SELECT coalesce(n.m, b.m) AS m, coalesce(n.category, b.category) AS category, n.u, n.r, b.u AS pu, b.r AS pr
             FROM sold n FULL JOIN before b ON n.m = b.m AND n.category = b.category AND n.sku = b.sku)
SELECT strftime(m, '%Y-%m') AS period, category, coalesce(sum(r), 0) AS revenue, coalesce(sum(pr), 0) AS previous_revenue,
       coalesce(sum((u - pu) * (pr / pu)), 0) AS volume_effect, coalesce(sum((r / u - pr / pu) * u), 0) AS price_effect,
       coalesce(sum(r) FILTER (pu IS NULL), 0) AS new_products, -coalesce(sum(pr) FILTER (u IS NULL), 0) AS lost_products
FROM products WHERE m > (SELECT min(m) FROM sold) AND m <= (SELECT max(m) FROM sold) GROUP BY m, category"""


def product_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of products found in the same delivered order, with support, confidence and lift."""
    return baskets.product_bundles(cleaned_lines(spark, base_dir, amounts=False))


PRODUCT_BUNDLES_SQL = _W + """
, bought AS (SELECT DISTINCT order_id, sku FROM delivered),
total AS (SELECT count(DISTINCT order_id) AS n FROM bought),
products AS (SELECT sku, count(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS shared_orders FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL)
SELECT sku_a, sku_b, shared_orders, 100.0 * shared_orders / t.n AS support_percent, 100.0 * shared_orders / a.n AS confidence_a_b,
       100.0 * shared_orders / b.n AS confidence_b_a, shared_orders * t.n / (a.n * b.n) AS lift
FROM pairs JOIN products a ON a.sku = sku_a JOIN products b ON b.sku = sku_b, total t"""


def stock_plan(spark: SparkSession, base_dir: str, lead_days: int = 14, service_percent: float = 95) -> DataFrame:
    """Per product and calendar month, the units to hold until new stock arrives."""
    lines = warehouse.latest_lines(cleaned_lines(spark, base_dir, amounts=False), "sku", "order_date", "status_group", "qty")
    return stock.stock_plan(lines, lead_days, service_percent)


_LATEST = _W + ", latest AS MATERIALIZED (SELECT DISTINCT ON (line_index) * FROM cleaned ORDER BY line_index, exported_at DESC)"

STOCK_PLAN_SQL = _LATEST + """
, wanted AS (SELECT sku, order_date AS day, qty FROM latest WHERE status_group <> 'CANCELLED' AND order_date <> DATE '1970-01-01'),
starts AS (SELECT CAST(unnest(generate_series(min(day), max(day) - 13, INTERVAL 1 DAY)) AS DATE) AS start FROM wanted),
found AS (SELECT sku, start, sum(qty) AS units FROM wanted JOIN starts ON day >= start AND day < start + 14 GROUP BY ALL),
demand AS (SELECT sku, month(start) AS month, coalesce(units, 0) AS units
           FROM (SELECT DISTINCT sku FROM wanted) CROSS JOIN starts LEFT JOIN found USING (sku, start))
SELECT sku, CAST(month AS INTEGER) AS month, avg(units) AS mean_units, CAST(max(units) AS BIGINT) AS peak_units,
       CAST(list_sort(list(units))[CAST(ceil(count(*) * 95 / 100) AS INTEGER)] AS BIGINT) AS stock_level FROM demand GROUP BY sku, month"""


def sales_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes linked tables of orders, products and order lines, and returns the orders."""
    folder = scratch_dir(spark, "warehouse")
    # a line is grouped once for each of its details, so tasks get fewer lines
    with bounded_tasks(spark, read_table(spark, base_dir, "order_lines").count(), most=100_000):
        warehouse.write_sales_warehouse(cleaned_lines(spark, base_dir), folder)
    return warehouse.read_warehouse_table(spark, folder, "orders")


def _usual_sql(name: str) -> str:
    return f"""usual_{name} AS (SELECT order_id, {name} FROM latest WHERE CAST({name} AS VARCHAR) NOT IN ('UNKNOWN', '1970-01-01')
  GROUP BY order_id, {name} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, {name}) = 1)"""


SALES_WAREHOUSE_SQL = _LATEST + f"""
, {", ".join(map(_usual_sql, warehouse.ORDER_DETAILS))},
totals AS (SELECT order_id, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS units, count_if(status_group = 'DELIVERED') AS delivered_lines,
                  coalesce(sum(amount) FILTER (status_group = 'DELIVERED'), 0) AS delivered_revenue FROM latest GROUP BY order_id)
SELECT order_id, {", ".join(warehouse.ORDER_DETAILS)}, lines, units, delivered_lines, delivered_revenue
FROM totals {" ".join(f"LEFT JOIN usual_{name} USING (order_id)" for name in warehouse.ORDER_DETAILS)}"""
