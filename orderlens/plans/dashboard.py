"""Dashboard queries: filter choices, default range, slice KPIs, slice charts, preview,
CSV export, and the whole dashboard refresh for one slice.

Slice parameters are date_from, date_to, status_group, category and state; with none
given the slice is the whole cleaned table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import revenue
from orderlens.operators import breakdowns, distributions, kpis, ranking, trends
from orderlens.operators.cleaning import CLEANED_COLUMNS, delivered_only
from orderlens.operators.filters import Slice, apply_slice, date_bounds as bounds_of, filter_options as options_of, preview_rows as preview_of
from orderlens.plans.cleaned_sql import CLEANED_LINES_SQL as _W
from orderlens.plans.common import cleaned_lines, stack, to_long
from orderlens.sources.cleaned_store import export_csv, reload_cleaned
from orderlens.sources.tables import scratch_dir, staged


def _slice(spark, base_dir, date_from=None, date_to=None, status_group=None, category=None, state=None) -> DataFrame:
    return apply_slice(cleaned_lines(spark, base_dir), Slice(date_from, date_to, status_group, category, state))


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct status groups, categories and states of the whole cleaned table."""
    return options_of(cleaned_lines(spark, base_dir, amounts=False)).select("dimension", "value", "position")


FILTER_OPTIONS_SQL = _W + """
, v AS (SELECT DISTINCT 'status_group' AS dimension, status_group AS value FROM cleaned WHERE status_group IS NOT NULL
        UNION SELECT DISTINCT 'category', category FROM cleaned WHERE category IS NOT NULL
        UNION SELECT DISTINCT 'ship_state', ship_state FROM cleaned WHERE ship_state IS NOT NULL)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "C") AS INTEGER) AS position FROM v"""


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest order date, and how many lines have a date."""
    return bounds_of(cleaned_lines(spark, base_dir, amounts=False))


DATE_BOUNDS_SQL = _W + "SELECT min(order_date) AS min_date, max(order_date) AS max_date, count(order_date) AS dated_lines FROM cleaned"


def dashboard_slice_kpis(spark: SparkSession, base_dir: str, **slice_args) -> DataFrame:
    """KPI cards of a slice (the whole table by default)."""
    return kpis.slice_kpis(_slice(spark, base_dir, **slice_args))


DASHBOARD_SLICE_KPIS_SQL = _W + """
SELECT coalesce(CAST(sum(CASE WHEN status_group = 'DELIVERED' THEN CAST(amount AS DECIMAL(38,6)) END) AS DOUBLE), 0.0) AS total_revenue,
       count_if(status_group = 'DELIVERED') AS total_orders,
       CAST(sum(CASE WHEN status_group = 'DELIVERED' THEN CAST(amount AS DECIMAL(38,6)) END) AS DOUBLE) / nullif(count(CASE WHEN status_group = 'DELIVERED' THEN amount END), 0) AS avg_order_value,
       count_if(status_group = 'DELIVERED') * 100.0 / nullif(count(*), 0) AS delivery_rate,
       count(DISTINCT sku) AS unique_products, count(DISTINCT ship_state) AS unique_states, count(DISTINCT ship_city) AS unique_cities
FROM cleaned"""


def slice_monthly_trend(spark: SparkSession, base_dir: str, **slice_args) -> DataFrame:
    """Delivered revenue per month of a slice."""
    months = trends.monthly_trend(_slice(spark, base_dir, **slice_args))
    return months.select("period", "total_revenue")


SLICE_MONTHLY_TREND_SQL = _W + "SELECT strftime(order_date, '%Y-%m') AS period, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue FROM delivered WHERE order_date IS NOT NULL GROUP BY 1"


def slice_top_products(spark: SparkSession, base_dir: str, **slice_args) -> DataFrame:
    """Top 10 SKUs by delivered revenue within a slice."""
    return ranking.top_by_revenue(_slice(spark, base_dir, **slice_args), "sku", 10)


SLICE_TOP_PRODUCTS_SQL = _W + """
, t AS (SELECT sku, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue FROM delivered GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, sku) AS INTEGER) AS rank, sku, total_revenue FROM t ORDER BY total_revenue DESC, sku LIMIT 10"""


def preview_rows(spark: SparkSession, base_dir: str, **slice_args) -> DataFrame:
    """The first hundred lines of a slice in the fixed display order."""
    return preview_of(_slice(spark, base_dir, **slice_args))


_ORDER = ", ".join(f"{c} ASC NULLS FIRST" if c not in ("order_id", "status", "status_group", "fulfilment", "sales_channel", "ship_service_level", "sku", "category", "size", "ship_city", "ship_state", "revenue_category") else f'{c} COLLATE "C" ASC NULLS FIRST' for c in CLEANED_COLUMNS)
PREVIEW_ROWS_SQL = _W + f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS row_number, line_index, order_id, order_date, status_group, sku, category, ship_state, qty, amount
FROM cleaned ORDER BY {_ORDER} LIMIT 100"""


def export_filtered_csv(spark: SparkSession, base_dir: str, export_date: dt.date | None = None, **slice_args) -> DataFrame:
    """Writes a slice as CSV into a fresh folder named with the export date and returns
    the rows read back from the files."""
    root = scratch_dir(spark, "export")
    folder = export_csv(_slice(spark, base_dir, **slice_args).select(*CLEANED_COLUMNS), root, export_date or dt.date.today())
    return reload_cleaned(spark, folder, fmt="csv")


EXPORT_FILTERED_CSV_SQL = _W + "SELECT * FROM cleaned"


def dashboard_panels(sliced: DataFrame) -> DataFrame:
    """Every panel of the dashboard for one slice's lines, in long form
    (panel, key, rank, metric, value, text)."""
    panels = [
        to_long("kpis", kpis.slice_kpis(sliced), None, ["total_revenue", "total_orders", "avg_order_value", "delivery_rate", "unique_products", "unique_states", "unique_cities"]),
        to_long("monthly_trend", trends.monthly_trend(sliced), "period", ["total_revenue", "avg_order_value", "order_count"]),
        to_long("top_products", ranking.top_by_revenue(sliced, "sku", 10), "sku", ["total_revenue"], "rank"),
        to_long("category_share", ranking.category_share(sliced, 8), "category", ["total_revenue", "share_percent"], "rank"),
        to_long("top_states", ranking.top_states(sliced, 10), "ship_state", ["total_revenue", "avg_order_value", "order_count"], "rank"),
        to_long("status_mix", breakdowns.status_distribution(sliced), "status_group", ["lines", "percent"], "rank"),
        to_long("weekday_sales", trends.weekday_sales(sliced), "day_of_week", ["total_revenue", "avg_order_value", "order_count"], "weekday_number"),
        to_long("fulfilment", ranking.fulfilment_share(sliced), "fulfilment", ["total_revenue", "share_percent"]),
        to_long("price_histogram", distributions.price_histogram(sliced), "bin", ["bin_start", "bin_end", "lines", "mean_amount", "median_amount"], "bin"),
    ]
    return stack(panels).withColumnRenamed("section", "panel")


def dashboard_refresh(spark: SparkSession, base_dir: str, **slice_args) -> DataFrame:
    """Every dashboard panel for one slice of the folder's cleaned export. The cleaned
    lines are staged once as Parquet, so each panel reads only the columns it needs."""
    return dashboard_panels(staged(_slice(spark, base_dir, **slice_args).select(*PANEL_COLUMNS), "dashboard"))


PANEL_COLUMNS = ("order_id", "order_date", "status_group", "fulfilment", "sku", "category", "ship_city", "ship_state", "qty", "amount")


def refresh_from_store(spark: SparkSession, cleaned_dir: str, **slice_args) -> DataFrame:
    """Every dashboard panel for one slice of a stored cleaned table (as the cleaning
    job writes it); a date range reads only the order-month partitions it covers."""
    lines = reload_cleaned(spark, cleaned_dir, keep_partitions=True)
    return dashboard_panels(apply_slice(lines, Slice(**slice_args)))
