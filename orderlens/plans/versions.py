"""Queries over the raw export's line versions: latest versions, export lag, restated revenue,
promotions, SKU categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import sku_prefix
from orderlens.operators.promotions import promotion_effectiveness as effect_of_promotions
from orderlens.operators.versions import export_lag_profile as lag_profile_of
from orderlens.operators.versions import graded_versions, latest_versions, merge_latest_versions, read_latest_versions
from orderlens.operators.versions import revenue_restatement as restated
from orderlens.plans.cleaned_sql import RAW_LINES_SQL, _date, _num, _std
from orderlens.plans.common import exported_lines, raw_lines
from orderlens.sources.tables import read_table, scratch_dir

_RAW = f"WITH {RAW_LINES_SQL.strip()} "


def latest_line_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the whole export into a fresh keyed table (twice, to show that a rerun
    changes nothing) and returns the table."""
    table = scratch_dir(spark, "latest-lines")
    rows = exported_lines(spark, base_dir)
    merge_latest_versions(rows, table)
    merge_latest_versions(rows, table)
    return read_latest_versions(spark, table)


LATEST_LINE_VERSION_SQL = _RAW + """
, v AS (SELECT line_index, order_id, status, exported_at,
               row_number() OVER (PARTITION BY line_index ORDER BY exported_at DESC, status COLLATE "C" DESC NULLS LAST, order_id COLLATE "C" DESC NULLS LAST) AS rn,
               count(DISTINCT exported_at) OVER (PARTITION BY line_index) AS versions,
               min(exported_at) OVER (PARTITION BY line_index) AS first_exported_at FROM order_lines)
SELECT line_index, order_id, status, exported_at, versions, first_exported_at FROM v WHERE rn = 1"""


def export_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from order to export per order month, with late-line counts and quantiles."""
    return lag_profile_of(raw_lines(spark, base_dir))


def category_from_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category derived from each distinct SKU's text, with its line count."""
    rows = exported_lines(spark, base_dir)
    return rows.groupBy("sku").agg(F.count(F.lit(1)).alias("lines")).select("sku", sku_prefix("sku").alias("category_extracted"), "lines")


CATEGORY_FROM_SKU_SQL = _RAW + "SELECT sku, CASE WHEN strpos(sku, '-') = 0 THEN sku ELSE substr(sku, 1, strpos(sku, '-') - 1) END AS category_extracted, count(*) AS lines FROM order_lines GROUP BY sku"


def _lag_sql() -> str:
    return _RAW + f"""
, d AS (SELECT {_date('order_date')} AS d, exported_at FROM raw_lines),
l AS (SELECT strftime(d, '%Y-%m') AS period, datediff('day', d, CAST(exported_at AS DATE)) AS lag_days FROM d WHERE d IS NOT NULL)
SELECT period, count(*) AS lines, CAST(max(lag_days) AS INTEGER) AS max_lag_days, count_if(lag_days > 7) AS late_lines,
       count_if(lag_days > 7) * 100.0 / count(*) AS late_percent,
       quantile_cont(lag_days, 0.5) AS p50_lag_days, quantile_cont(lag_days, 0.99) AS p99_lag_days FROM l GROUP BY 1"""


EXPORT_LAG_PROFILE_SQL = _lag_sql()


_VERSIONS = _RAW + f"""
, versions AS (
  SELECT DISTINCT r.line_index, r.exported_at, r.status, r.order_id, strftime({_date('r.order_date')}, '%Y-%m') AS period,
         coalesce(m.status_group, 'OTHER') AS status_group, coalesce({_num('r.amount')}, 0) AS amount
  FROM raw_lines r LEFT JOIN status_map m ON m.raw_status = {_std('r.status')}),
latest AS (SELECT DISTINCT ON (line_index) * FROM versions ORDER BY line_index, exported_at DESC, status DESC NULLS LAST),
first AS (SELECT DISTINCT ON (line_index) * FROM versions ORDER BY line_index, exported_at, status NULLS FIRST)
"""


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly delivered revenue as first reported against the latest exports."""
    return restated(graded_versions(raw_lines(spark, base_dir), read_table(spark, base_dir, "status_map")))


REVENUE_RESTATEMENT_SQL = _VERSIONS + """
, lines AS (SELECT line_index, f.period AS fp, l.period AS lp, f.amount AS fa, l.amount AS la,
                   f.status_group = 'DELIVERED' AS fd, l.status_group = 'DELIVERED' AS ld
            FROM first f JOIN latest l USING (line_index)),
months AS (SELECT fp AS period FROM lines UNION SELECT lp FROM lines),
totals AS (
  SELECT period, coalesce(sum(fa) FILTER (fp = period AND fd), 0) AS first_revenue, coalesce(sum(la) FILTER (lp = period AND ld), 0) AS latest_revenue,
         count(*) FILTER (lp = period AND ld AND NOT (fd AND coalesce(fp = period, false))) AS lines_gained,
         count(*) FILTER (fp = period AND fd AND NOT (ld AND coalesce(lp = period, false))) AS lines_lost
  FROM months JOIN lines ON fp = period OR lp = period GROUP BY period)
SELECT period, first_revenue, latest_revenue, 100 * (latest_revenue - first_revenue) / nullif(first_revenue, 0) AS change_percent,
       lines_gained, lines_lost FROM totals"""


def promotion_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, discounts, delivery and returns per promotion, each line at its latest version."""
    versions = graded_versions(raw_lines(spark, base_dir), read_table(spark, base_dir, "status_map"))
    return effect_of_promotions(latest_versions(versions), read_table(spark, base_dir, "promotion_discounts"))


PROMOTION_EFFECTIVENESS_SQL = _VERSIONS + """
, granted AS (SELECT DISTINCT line_index, promotion_id, CASE WHEN isnan(discount) OR discount IS NULL THEN 0 ELSE discount END AS discount FROM promotion_discounts),
totals AS (
  SELECT promotion_id, count(*) AS lines, count_if(status_group = 'DELIVERED') AS delivered_lines,
         coalesce(sum(amount) FILTER (status_group = 'DELIVERED'), 0) AS delivered_revenue,
         coalesce(sum(discount) FILTER (status_group = 'DELIVERED'), 0) AS discount_total, count_if(status_group = 'RETURNED') AS returned
  FROM latest LEFT JOIN granted USING (line_index) GROUP BY promotion_id)
SELECT promotion_id, lines, delivered_lines, delivered_revenue, discount_total,
       100 * discount_total / nullif(delivered_revenue + discount_total, 0) AS discount_percent,
       delivered_revenue / nullif(delivered_lines, 0) AS avg_line_value,
       100.0 * delivered_lines / lines AS delivery_rate, 100.0 * returned / lines AS return_rate FROM totals"""
