"""Sales reports over a folder's cleaned order lines, one function per report.

Each function takes a SparkSession and the folder holding `order_lines`,
`status_map` and `revenue_brackets`, cleans the export and returns the report as a
DataFrame. The `*_SQL` constants state the same reports in DuckDB SQL over those
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import breakdowns, distributions, kpis, ranking, trends
from orderlens.operators.cleaning import add_date_features
from orderlens.plans.cleaned_sql import CLEANED_LINES_SQL as _W
from orderlens.plans.common import cleaned, cleaned_amounts, cleaned_lines
from orderlens.sources.tables import read_table, staged

# --- time ------------------------------------------------------------------


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered revenue, mean amount and line count per calendar month with sales."""
    return trends.monthly_trend(cleaned_lines(spark, base_dir))


_STATS = "CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / count(amount) AS avg_order_value, count(amount) AS order_count"

MONTHLY_TREND_SQL = _W + f"SELECT strftime(order_date, '%Y-%m') AS period, {_STATS} FROM delivered WHERE order_date IS NOT NULL GROUP BY 1"


def category_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered revenue, mean amount and line count per category and month with sales:
    the series behind the dashboard's category filter, for all categories at once."""
    return trends.monthly_trend_by(cleaned_lines(spark, base_dir), "category")


CATEGORY_MONTHLY_TREND_SQL = _W + f"SELECT category, strftime(order_date, '%Y-%m') AS period, {_STATS} FROM delivered WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2"


def weekday_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven weekday rows, Monday first, NULL measures on days without sales."""
    return trends.weekday_sales(cleaned_lines(spark, base_dir))


WEEKDAY_SALES_SQL = _W + f"""
, days AS (SELECT CAST(i AS INTEGER) AS weekday_number, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][i] AS day_of_week FROM range(1, 8) t(i)),
by_day AS (SELECT CAST(isodow(order_date) AS INTEGER) AS weekday_number, {_STATS} FROM delivered WHERE order_date IS NOT NULL GROUP BY 1)
SELECT d.weekday_number, d.day_of_week, b.total_revenue, b.avg_order_value, b.order_count
FROM days d LEFT JOIN by_day b USING (weekday_number)"""


def quarterly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered revenue per quarter number, years pooled."""
    return trends.quarterly_revenue(cleaned_lines(spark, base_dir))


QUARTERLY_REVENUE_SQL = _W + "SELECT CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue FROM delivered WHERE order_date IS NOT NULL GROUP BY 1"


def monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month growth against the previous month with sales."""
    return trends.monthly_growth(cleaned_lines(spark, base_dir))


_MONTHS = "months AS (SELECT strftime(order_date, '%Y-%m') AS period, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue, count(*) AS cnt FROM delivered WHERE order_date IS NOT NULL GROUP BY 1)"
_GROWTH = "growth AS (SELECT period, total_revenue, CASE WHEN lag(total_revenue) OVER (ORDER BY period) <> 0 THEN (total_revenue / lag(total_revenue) OVER (ORDER BY period) - 1) * 100 END AS growth_percent FROM months)"
MONTHLY_GROWTH_SQL = _W + f", {_MONTHS}, {_GROWTH} SELECT period, total_revenue, growth_percent FROM growth"


def latest_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth of the latest month with sales, when there are two months or more."""
    return trends.latest_growth(cleaned_lines(spark, base_dir))


LATEST_GROWTH_SQL = _W + f", {_MONTHS}, {_GROWTH} SELECT period AS latest_period, growth_percent FROM growth WHERE (SELECT count(*) FROM growth) > 1 ORDER BY period DESC LIMIT 1"


def best_worst_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best and worst month of delivered revenue (earliest wins ties)."""
    return trends.best_worst_month(cleaned_lines(spark, base_dir))


BEST_WORST_MONTH_SQL = _W + f""", {_MONTHS},
b AS (SELECT * FROM months ORDER BY total_revenue DESC, period LIMIT 1),
w AS (SELECT * FROM months ORDER BY total_revenue ASC, period LIMIT 1)
SELECT b.period AS best_period, b.total_revenue AS best_revenue, b.cnt AS best_order_count,
       w.period AS worst_period, w.total_revenue AS worst_revenue, w.cnt AS worst_order_count FROM b, w"""


def best_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekday with most delivered revenue (Monday first on ties)."""
    return trends.best_weekday(cleaned_lines(spark, base_dir))


BEST_WEEKDAY_SQL = _W + """
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday_number, dayname(min(order_date)) AS day_of_week,
       CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
FROM delivered WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY total_revenue DESC, weekday_number LIMIT 1"""


# --- breakdowns ----------------------------------------------------------------


def fulfilment_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return breakdowns.fulfilment_breakdown(cleaned_lines(spark, base_dir))


def channel_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return breakdowns.channel_breakdown(cleaned_lines(spark, base_dir))


def service_level_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return breakdowns.service_level_breakdown(cleaned_lines(spark, base_dir))


FULFILMENT_BREAKDOWN_SQL = _W + f"SELECT fulfilment, {_STATS} FROM delivered GROUP BY 1"
CHANNEL_BREAKDOWN_SQL = _W + f"SELECT sales_channel, {_STATS} FROM delivered GROUP BY 1"
SERVICE_LEVEL_BREAKDOWN_SQL = _W + f"SELECT ship_service_level, {_STATS} FROM delivered GROUP BY 1"


def status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and percent share per status group, most frequent first."""
    return breakdowns.status_distribution(cleaned_lines(spark, base_dir, amounts=False))


STATUS_DISTRIBUTION_SQL = _W + """
, g AS (SELECT status_group, count(*) AS lines FROM cleaned GROUP BY 1)
SELECT status_group, lines, lines * 100.0 / sum(lines) OVER () AS percent,
       CAST(row_number() OVER (ORDER BY lines DESC, status_group) AS INTEGER) AS rank FROM g"""


def bracket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per revenue bracket, most frequent first."""
    c = cleaned(spark, base_dir)
    return breakdowns.bracket_counts(c.lines, c.brackets)


BRACKET_COUNTS_SQL = _W + """
, g AS (SELECT revenue_category, count(*) AS lines FROM cleaned WHERE revenue_category IS NOT NULL GROUP BY 1)
SELECT g.revenue_category, g.lines, b.ordinal, CAST(row_number() OVER (ORDER BY g.lines DESC, b.ordinal) AS INTEGER) AS rank
FROM g JOIN revenue_brackets b ON b.label = g.revenue_category"""


# --- KPIs --------------------------------------------------------------------------


def revenue_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.revenue_kpis(cleaned_lines(spark, base_dir))


REVENUE_KPIS_SQL = _W + """
SELECT coalesce(CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS total_revenue, count(*) AS total_orders,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS total_units_sold,
       CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / count(amount) AS average_order_value,
       quantile_cont(amount, 0.5) AS median_order_value FROM delivered"""


def distinct_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.distinct_kpis(cleaned_lines(spark, base_dir, amounts=False))


DISTINCT_KPIS_SQL = _W + """
SELECT count(DISTINCT sku) AS unique_products, count(DISTINCT order_id) AS unique_customers,
       count(DISTINCT ship_state) AS unique_states, count(DISTINCT ship_city) AS unique_cities FROM cleaned"""


def approx_distinct_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimates of the distinct counts, for very large tables."""
    return kpis.approx_distinct_kpis(cleaned_lines(spark, base_dir, amounts=False))


def status_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.status_rates(cleaned_lines(spark, base_dir, amounts=False))


_RATES = """count_if(status_group = 'DELIVERED') * 100.0 / nullif(count(*), 0) AS delivery_rate,
       count_if(status_group = 'CANCELLED') * 100.0 / nullif(count(*), 0) AS cancellation_rate,
       count_if(status_group = 'RETURNED') * 100.0 / nullif(count(*), 0) AS return_rate"""
STATUS_RATES_SQL = _W + f"SELECT {_RATES} FROM cleaned"


def b2b_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.b2b_kpis(cleaned_lines(spark, base_dir))


B2B_KPIS_SQL = _W + """
SELECT count_if(b2b) AS b2b_orders,
       coalesce(CAST(sum(CASE WHEN b2b AND status_group = 'DELIVERED' THEN CAST(amount AS DECIMAL(38,6)) END) AS DOUBLE), 0.0) AS b2b_revenue,
       count_if(b2b) * 100.0 / nullif(count(*), 0) AS b2b_share_percent FROM cleaned"""


def kpi_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status rates against the folder's `kpi_targets`."""
    return kpis.kpi_scorecard(cleaned_lines(spark, base_dir, amounts=False), read_table(spark, base_dir, "kpi_targets"))


KPI_SCORECARD_SQL = _W + f"""
, r AS (SELECT {_RATES} FROM cleaned),
v AS (UNPIVOT r ON delivery_rate, cancellation_rate, return_rate INTO NAME metric VALUE value)
SELECT t.metric, v.value, t.target_percent, t.direction,
       CASE WHEN v.value IS NULL THEN NULL WHEN t.direction = 'at_least' THEN v.value >= t.target_percent
            WHEN t.direction = 'below' THEN v.value < t.target_percent END AS met
FROM kpi_targets t LEFT JOIN v ON v.metric = t.metric"""


# --- rankings and shares ---------------------------------------------------------


def top_products(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return ranking.top_products(cleaned_lines(spark, base_dir), n)


_SKU = "sku_totals AS (SELECT sku, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / count(amount) AS avg_price, count(amount) AS units_sold FROM delivered GROUP BY 1)"
TOP_PRODUCTS_SQL = _W + f", {_SKU} SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, sku) AS INTEGER) AS rank, sku, total_revenue, avg_price, units_sold FROM sku_totals ORDER BY total_revenue DESC, sku LIMIT 10"


def bottom_products(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return ranking.bottom_products(cleaned_lines(spark, base_dir), n)


BOTTOM_PRODUCTS_SQL = _W + f", {_SKU}, r AS (SELECT row_number() OVER (ORDER BY total_revenue DESC, sku) AS position, * FROM sku_totals) SELECT position, sku, total_revenue, avg_price, units_sold FROM r WHERE position > (SELECT count(*) FROM r) - 10"


def _top_sql(key: str, stats: bool = False) -> str:
    extra = ", CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / count(amount) AS avg_order_value, count(amount) AS order_count" if stats else ""
    cols = ", avg_order_value, order_count" if stats else ""
    return _W + (
        f", t AS (SELECT {key}, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue{extra} FROM delivered GROUP BY 1) "
        f"SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, {key}) AS INTEGER) AS rank, {key}, total_revenue{cols} "
        f"FROM t ORDER BY total_revenue DESC, {key} LIMIT 10"
    )


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.top_categories(cleaned_lines(spark, base_dir))


def top_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.top_sizes(cleaned_lines(spark, base_dir))


def top_states(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return ranking.top_states(cleaned_lines(spark, base_dir), n)


def top_cities(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return ranking.top_cities(cleaned_lines(spark, base_dir), n)


TOP_CATEGORIES_SQL = _top_sql("category")
TOP_SIZES_SQL = _top_sql("size")
TOP_STATES_SQL = _top_sql("ship_state", stats=True)
TOP_CITIES_SQL = _top_sql("ship_city")


def product_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.product_concentration(cleaned_lines(spark, base_dir))


PRODUCT_CONCENTRATION_SQL = _W + """
, s AS (SELECT sku, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS rev FROM delivered GROUP BY 1),
r AS (SELECT rev, row_number() OVER (ORDER BY rev DESC, sku) AS rk FROM s),
k AS (SELECT count(*) AS n, CAST(floor(count(*) * 0.01) AS BIGINT) AS k1, CAST(floor(count(*) * 0.05) AS BIGINT) AS k5,
             CAST(sum(CAST(rev AS DECIMAL(38,6))) AS DOUBLE) AS total FROM r)
SELECT k.n AS sku_count, k.k1 AS top_1_percent_skus,
       CASE WHEN k.total > 0 AND k.k1 > 0 THEN CAST(sum(CASE WHEN r.rk <= k.k1 THEN CAST(r.rev AS DECIMAL(38,6)) END) AS DOUBLE) * 100.0 / k.total ELSE 0.0 END AS top_1_percent_share,
       k.k5 AS top_5_percent_skus,
       CASE WHEN k.total > 0 AND k.k5 > 0 THEN CAST(sum(CASE WHEN r.rk <= k.k5 THEN CAST(r.rev AS DECIMAL(38,6)) END) AS DOUBLE) * 100.0 / k.total ELSE 0.0 END AS top_5_percent_share
FROM k LEFT JOIN r ON true GROUP BY k.n, k.k1, k.k5, k.total"""


def state_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.state_concentration(cleaned_lines(spark, base_dir))


STATE_CONCENTRATION_SQL = _W + """
, s AS (SELECT ship_state, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS rev FROM delivered GROUP BY 1),
r AS (SELECT rev, row_number() OVER (ORDER BY rev DESC, ship_state) AS rk FROM s),
a AS (SELECT CAST(sum(CAST(rev AS DECIMAL(38,6))) AS DOUBLE) AS t,
             CAST(sum(CASE WHEN rk <= 3 THEN CAST(rev AS DECIMAL(38,6)) END) AS DOUBLE) AS s3,
             CAST(sum(CASE WHEN rk <= 5 THEN CAST(rev AS DECIMAL(38,6)) END) AS DOUBLE) AS s5 FROM r)
SELECT CASE WHEN t > 0 THEN coalesce(s3, 0.0) * 100.0 / t ELSE 0.0 END AS top_3_share,
       CASE WHEN t > 0 THEN coalesce(s5, 0.0) * 100.0 / t ELSE 0.0 END AS top_5_share FROM a"""


def category_share(spark: SparkSession, base_dir: str, top_n: int | None = None) -> DataFrame:
    """Revenue share of every category (top_n keeps only the first categories)."""
    return ranking.category_share(cleaned_lines(spark, base_dir), top_n)


CATEGORY_SHARE_SQL = _W + """
, s AS (SELECT category, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue FROM delivered GROUP BY 1)
SELECT category, CAST(row_number() OVER (ORDER BY total_revenue DESC, category) AS INTEGER) AS rank, total_revenue,
       total_revenue * 100.0 / nullif(CAST(sum(CAST(total_revenue AS DECIMAL(38,6))) OVER () AS DOUBLE), 0) AS share_percent FROM s"""


def fulfilment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.fulfilment_share(cleaned_lines(spark, base_dir))


FULFILMENT_SHARE_SQL = _W + """
, s AS (SELECT fulfilment, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue FROM delivered GROUP BY 1)
SELECT fulfilment, total_revenue,
       total_revenue * 100.0 / nullif(CAST(sum(CAST(total_revenue AS DECIMAL(38,6))) OVER () AS DOUBLE), 0) AS share_percent FROM s"""


# --- distributions ------------------------------------------------------------------


def price_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.price_statistics(cleaned_amounts(spark, base_dir))


PRICE_STATISTICS_SQL = _W + """
SELECT CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / count(amount) AS mean, quantile_cont(amount, 0.5) AS median,
       stddev_samp(amount) AS std, min(amount) AS min, max(amount) AS max,
       quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM cleaned"""


def price_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.price_percentiles(cleaned_amounts(spark, base_dir))


PRICE_PERCENTILES_SQL = _W + """
, q AS (SELECT quantile_cont(amount, [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS v, count(amount) AS n FROM cleaned)
SELECT CAST(unnest([10, 25, 50, 75, 90, 95, 99]) AS INTEGER) AS percentile, unnest(v) AS value FROM q WHERE n > 0"""


def approx_price_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based percentiles with rank error under 1 % of the lines."""
    return distributions.price_percentiles(cleaned_amounts(spark, base_dir), approximate=True)


def price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.price_histogram(cleaned_amounts(spark, base_dir))


PRICE_HISTOGRAM_SQL = _W + """
, r AS (SELECT CASE WHEN min(amount) = max(amount) THEN min(amount) - 0.5 ELSE min(amount) END AS lo,
               CASE WHEN min(amount) = max(amount) THEN max(amount) + 0.5 ELSE max(amount) END AS hi,
               CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / count(amount) AS mean,
               quantile_cont(amount, 0.5) AS median, count(amount) AS n FROM cleaned),
b AS (SELECT CAST(least(floor((amount - r.lo) / (r.hi - r.lo) * 50.0), 49) AS INTEGER) AS bin, count(*) AS lines
      FROM cleaned, r WHERE amount IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(50) t(i))
SELECT g.bin, r.lo + g.bin * (r.hi - r.lo) / 50.0 AS bin_start, r.lo + (g.bin + 1) * (r.hi - r.lo) / 50.0 AS bin_end,
       CAST(coalesce(b.lines, 0) AS BIGINT) AS lines, r.mean AS mean_amount, r.median AS median_amount
FROM g CROSS JOIN r LEFT JOIN b ON b.bin = g.bin WHERE r.n > 0"""


def price_boxplot(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.price_boxplot(cleaned_amounts(spark, base_dir))


PRICE_BOXPLOT_SQL = _W + """
, q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q3 FROM cleaned)
SELECT q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(CASE WHEN amount >= q.q1 - 1.5 * (q.q3 - q.q1) THEN amount END) AS lower_whisker,
       max(CASE WHEN amount <= q.q3 + 1.5 * (q.q3 - q.q1) THEN amount END) AS upper_whisker,
       count_if(amount < q.q1 - 1.5 * (q.q3 - q.q1)) AS outliers_below,
       count_if(amount > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers_above
FROM cleaned, q GROUP BY q.q1, q.median, q.q3"""


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.correlation_matrix(cleaned_lines(spark, base_dir)).select("column_x", "column_y", "r")


_CORR_COLS = ["qty", "amount", "total_value", "year", "month", "day", "week_number", "quarter"]
_FEATURES = """features AS (SELECT CAST(qty AS DOUBLE) AS qty, amount, total_value, CAST(year(order_date) AS DOUBLE) AS year,
  CAST(month(order_date) AS DOUBLE) AS month, CAST(day(order_date) AS DOUBLE) AS day, CAST(weekofyear(order_date) AS DOUBLE) AS week_number,
  CAST(quarter(order_date) AS DOUBLE) AS quarter FROM cleaned)"""


def _pairs_sql() -> str:
    parts = []
    for i, a in enumerate(_CORR_COLS):
        for j, b in enumerate(_CORR_COLS):
            parts.append(
                f"SELECT {i} AS i, {j} AS j, '{a}' AS column_x, '{b}' AS column_y, "
                f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM features"
            )
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _W + f", {_FEATURES}, pairs AS ({_pairs_sql()}) SELECT column_x, column_y, r FROM pairs"
STRONG_CORRELATIONS_SQL = _W + (
    f", {_FEATURES}, pairs AS ({_pairs_sql()}) "
    "SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, i, j) AS INTEGER) AS rank, column_x, column_y, r "
    "FROM pairs WHERE i < j AND r IS NOT NULL AND abs(r) > 0.3 ORDER BY abs(r) DESC, i, j LIMIT 10"
)


def strong_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.strong_correlations(cleaned_lines(spark, base_dir))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.numeric_summary(staged(cleaned_lines(spark, base_dir).select(*distributions.NUMERIC_SUMMARY_COLUMNS), "numbers"))


def _summary_sql() -> str:
    parts = []
    for c in ["line_index", "qty", "amount", "total_value", "customer_id"]:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({c}) AS count, CAST(sum(CAST({x} AS DECIMAL(38,6))) AS DOUBLE) / nullif(count({c}), 0) AS mean, "
            f"stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
            f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM cleaned"
        )
    return " UNION ALL ".join(parts)


NUMERIC_SUMMARY_SQL = _W + _summary_sql()


def date_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar features of every cleaned line's order date."""
    lines = add_date_features(cleaned_lines(spark, base_dir))
    return lines.select(
        "line_index",
        "order_date",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "month_name",
        F.col("day").cast("int"),
        "day_of_week",
        F.col("week_number").cast("int"),
        F.col("quarter").cast("int"),
    )


DATE_FEATURES_SQL = _W + """
SELECT line_index, order_date, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       monthname(order_date) AS month_name, CAST(day(order_date) AS INTEGER) AS day, dayname(order_date) AS day_of_week,
       CAST(weekofyear(order_date) AS INTEGER) AS week_number, CAST(quarter(order_date) AS INTEGER) AS quarter FROM cleaned"""


def remove_outliers_iqr(spark: SparkSession, base_dir: str, multiplier: float = 1.5) -> DataFrame:
    """Cleaned lines inside the interquartile fences of the amount."""
    from orderlens.operators.cleaning import remove_outliers_iqr as keep_inside

    kept = keep_inside(cleaned_lines(spark, base_dir), "amount", multiplier)
    return kept.select("line_index", "order_id", "sku", "amount", "lower_fence", "upper_fence")


REMOVE_OUTLIERS_IQR_SQL = _W + """
, q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM cleaned)
SELECT line_index, order_id, sku, amount, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM cleaned, q WHERE amount BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)"""
