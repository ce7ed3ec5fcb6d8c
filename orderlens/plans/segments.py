"""Customer and product segmentation and revenue forecasting over a folder's
cleaned order lines.

Each function takes a SparkSession and the folder holding `order_lines`,
`status_map` and `revenue_brackets`. The `*_SQL` constants state the exactly
defined results in DuckDB SQL over those tables; tests compare the two. Clustering
has no single right answer and is checked by its invariants instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import customers, forecasting, segmentation
from orderlens.plans.cleaned_sql import CLEANED_LINES_SQL as _W
from orderlens.plans.common import cleaned_lines
from orderlens.sources.tables import staged

# --- customers -------------------------------------------------------------------


def rfm_scores(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 quintile scores."""
    return segmentation.rfm_scores(cleaned_lines(spark, base_dir), as_of)


def rfm_segments(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Named customer segment from each customer's RFM scores."""
    return segmentation.rfm_segments(segmentation.rfm_scores(cleaned_lines(spark, base_dir), as_of))


_RFM = """
, base AS (SELECT * FROM delivered WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
per AS (SELECT customer_id, CAST(datediff('day', max(order_date), (SELECT max(order_date) + INTERVAL 1 DAY FROM base)) AS INTEGER) AS recency_days,
               count(DISTINCT order_id) AS frequency, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS monetary
        FROM base GROUP BY customer_id),
cuts AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
                quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m FROM per),
scored AS (
  SELECT p.*,
    CAST(1 + (recency_days < r[1])::INT + (recency_days < r[2])::INT + (recency_days < r[3])::INT + (recency_days < r[4])::INT AS INTEGER) AS r_score,
    CAST(1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT + (frequency > f[4])::INT AS INTEGER) AS f_score,
    CAST(1 + (monetary > m[1])::INT + (monetary > m[2])::INT + (monetary > m[3])::INT + (monetary > m[4])::INT AS INTEGER) AS m_score
  FROM per p, cuts)
"""

RFM_SCORES_SQL = _W + _RFM + "SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score FROM scored"

RFM_SEGMENTS_SQL = _W + _RFM + """
SELECT customer_id, r_score, f_score, m_score,
  CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
       WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal Customers'
       WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
       WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
       ELSE 'Regular Customers' END AS segment
FROM scored"""


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention, repeat purchases and lifetime value per month of first purchase."""
    return customers.customer_cohorts(cleaned_lines(spark, base_dir))


CUSTOMER_COHORTS_SQL = _W + """
, bought AS (SELECT customer_id, order_id, amount, CAST(date_trunc('month', order_date) AS DATE) AS month
             FROM delivered WHERE customer_id IS NOT NULL AND order_date <> DATE '1970-01-01'),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY 1),
grid AS (SELECT DISTINCT cohort, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS month FROM cohorts),
people AS (SELECT g.cohort, g.month, c.customer_id, count(*) FILTER (b.month = g.month) AS lines, coalesce(sum(b.amount) FILTER (b.month = g.month), 0) AS spent,
                  sum(b.amount) AS value, count(DISTINCT b.order_id) AS orders
           FROM grid g JOIN cohorts c USING (cohort) JOIN bought b ON b.customer_id = c.customer_id AND b.month <= g.month GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS customers,
       count_if(lines > 0) AS active_customers, 100.0 * count_if(lines > 0) / count(*) AS retention_percent, sum(spent) AS revenue,
       sum(value) / count(*) AS lifetime_value, 100.0 * count_if(orders > 1) / count(*) AS repeat_percent
FROM people GROUP BY people.cohort, month"""


def product_recommendations(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per customer, the products most similar by shared buyers to one they have bought."""
    return customers.product_recommendations(cleaned_lines(spark, base_dir, amounts=False), n)


PRODUCT_RECOMMENDATIONS_SQL = _W + """
, bought AS (SELECT DISTINCT customer_id, sku FROM delivered WHERE customer_id IS NOT NULL AND sku IS NOT NULL),
buyers AS (SELECT sku, count(*) AS n FROM bought GROUP BY 1),
alike AS (SELECT a.sku, b.sku AS other, count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS score
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.sku <> b.sku
          JOIN buyers x ON x.sku = a.sku JOIN buyers y ON y.sku = b.sku GROUP BY ALL),
candidates AS (SELECT c.customer_id, other AS sku, max(score) AS score FROM bought c JOIN alike USING (sku) GROUP BY ALL),
open AS (SELECT * FROM candidates ANTI JOIN bought USING (customer_id, sku)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, sku) AS INTEGER) AS rank FROM open)
SELECT customer_id, rank, r.sku, r.score, min(c.sku) AS because_sku
FROM ranked r JOIN bought c USING (customer_id) JOIN alike a ON a.sku = c.sku AND a.other = r.sku AND a.score = r.score
WHERE rank <= 10 GROUP BY ALL"""


# --- products ---------------------------------------------------------------------


def product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per SKU: delivered revenue, mean price, units sold and distinct orders."""
    return segmentation.product_features(cleaned_lines(spark, base_dir))


def _scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    # scaling and clustering read the products many times, so the lines are grouped once
    return segmentation.scale_features(staged(product_features(spark, base_dir), "product-features"))


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-scores of the product features across all SKUs."""
    return _scaled(spark, base_dir)


def product_clusters(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """k-means cluster of every SKU on its standardized features."""
    return segmentation.product_clusters(_scaled(spark, base_dir), k=k, seed=seed)


def cluster_elbow(spark: SparkSession, base_dir: str, ks=range(2, 9), seed: int = 42) -> DataFrame:
    """Within-cluster squared error for each k, with the elbow marked."""
    return segmentation.cluster_elbow(_scaled(spark, base_dir), ks=ks, seed=seed)


_FEATURES = """
, pf AS (SELECT sku, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
                CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / count(amount) AS avg_price,
                CAST(sum(qty) AS BIGINT) AS units_sold, count(DISTINCT order_id) AS order_frequency
         FROM delivered GROUP BY sku)
"""

PRODUCT_FEATURES_SQL = _W + _FEATURES + "SELECT sku, revenue, avg_price, units_sold, order_frequency FROM pf"


def _z(c: str) -> str:
    return f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () ELSE 0.0 END AS {c}_z"


SCALE_FEATURES_SQL = _W + _FEATURES + f"SELECT sku, {_z('revenue')}, {_z('avg_price')}, {_z('units_sold')}, {_z('order_frequency')} FROM pf"


# --- monthly series ------------------------------------------------------------------


def forecast_linear(spark: SparkSession, base_dir: str, by: str | None = None, horizon: int = 3) -> DataFrame:
    """Least-squares linear forecast of monthly delivered revenue per series."""
    return forecasting.forecast_linear(cleaned_lines(spark, base_dir), by, horizon)


def forecast_holt_winters(spark: SparkSession, base_dir: str, by: str | None = None, horizon: int = 3) -> DataFrame:
    """Additive Holt-Winters forecast of monthly delivered revenue per series, season 12."""
    return forecasting.forecast_holt_winters(cleaned_lines(spark, base_dir), by, horizon=horizon)


def forecast_backtest(spark: SparkSession, base_dir: str, by: str | None = "sku", holdout: int = 3) -> DataFrame:
    """Errors of both forecasts on the last known months per series, and which one to trust."""
    return forecasting.forecast_backtest(cleaned_lines(spark, base_dir), by, holdout)


def revenue_moving_average(spark: SparkSession, base_dir: str, by: str | None = None, months: int = 3) -> DataFrame:
    """Trailing moving average of zero-filled monthly delivered revenue per series."""
    return forecasting.revenue_moving_average(cleaned_lines(spark, base_dir), by, months)


def _series_sql(by: str | None) -> str:
    key = "CAST(NULL AS VARCHAR)" if by is None else f"CAST({by} AS VARCHAR)"
    keep = "" if by is None else f" AND {by} IS NOT NULL"
    keys = "SELECT CAST(NULL AS VARCHAR) AS series_key FROM delivered HAVING count(*) > 0" if by is None else f"SELECT DISTINCT {key} AS series_key FROM delivered WHERE {by} IS NOT NULL"
    return f"""
, span AS (SELECT date_trunc('month', min(order_date)) AS lo,
                  datediff('month', date_trunc('month', min(order_date)), date_trunc('month', max(order_date))) + 1 AS m
           FROM delivered WHERE order_date <> DATE '1970-01-01'),
keys AS ({keys}),
grid AS (SELECT k.series_key, CAST(t.t AS INTEGER) AS t FROM keys k, span, range(span.m) t(t)),
sparse AS (SELECT {key} AS series_key, CAST(datediff('month', span.lo, date_trunc('month', order_date)) AS INTEGER) AS t,
                  sum(CAST(amount AS DECIMAL(38,6))) AS revenue
           FROM delivered, span WHERE order_date <> DATE '1970-01-01'{keep} GROUP BY 1, 2),
dense AS (SELECT g.series_key, g.t, coalesce(s.revenue, CAST(0 AS DECIMAL(38,6))) AS revenue
          FROM grid g LEFT JOIN sparse s ON s.series_key IS NOT DISTINCT FROM g.series_key AND s.t = g.t)
"""


def _linear_sql(by: str | None = None, horizon: int = 3) -> str:
    return _W + _series_sql(by) + f"""
, fit AS (SELECT series_key, CASE WHEN count(*) > 1 THEN regr_slope(CAST(revenue AS DOUBLE), t) ELSE 0.0 END AS slope,
                 avg(CAST(revenue AS DOUBLE)) AS ybar, avg(t) AS tbar FROM dense GROUP BY series_key)
SELECT f.series_key, strftime(span.lo + to_months(CAST(span.m + h.h AS INTEGER)), '%Y-%m') AS period,
       f.ybar + f.slope * (span.m + h.h - f.tbar) AS forecast
FROM fit f, span, range({horizon}) h(h)"""


FORECAST_LINEAR_SQL = _linear_sql()


def _moving_average_sql(by: str | None = None, months: int = 3) -> str:
    return _W + _series_sql(by) + f"""
SELECT series_key, strftime(span.lo + to_months(t), '%Y-%m') AS period, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER w AS DOUBLE) / count(*) OVER w AS moving_average
FROM dense, span WINDOW w AS (PARTITION BY series_key ORDER BY t ROWS BETWEEN {months - 1} PRECEDING AND CURRENT ROW)"""


REVENUE_MOVING_AVERAGE_SQL = _moving_average_sql()
