"""The analysis job: the stored cleaned table in, one report of all analyses out.

Seven groups, as the sales team reads them: KPIs, trends, products, regions, operations, prices and
correlations. Every section reads only its own columns of the stored lines and is a small result;
together they are one JSON document. No table rows reach the driver; only one-row statistics that
some operators need (quantile ranges, histogram edges) do.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import breakdowns, distributions, kpis, ranking, trends
from orderlens.operators.cleaning import Bracket
from orderlens.plans.cleaning_job import run_cleaning_job
from orderlens.plans.common import cleaned, stack, to_long
from orderlens.sources.cleaned_store import reload_cleaned
from orderlens.sources.tables import scratch_dir, staged


#: Sections of the analysis report: group, section, key columns, and the result from lines and brackets.
REPORT_SECTIONS: list[tuple[str, str, tuple[str, ...], Callable[[DataFrame, list[Bracket]], DataFrame]]] = [
    ("kpis", "revenue_kpis", (), lambda lines, _: kpis.revenue_kpis(lines)),
    ("kpis", "distinct_kpis", (), lambda lines, _: kpis.distinct_kpis(lines)),
    ("kpis", "status_rates", (), lambda lines, _: kpis.status_rates(lines)),
    ("kpis", "b2b_kpis", (), lambda lines, _: kpis.b2b_kpis(lines)),
    ("sales_trends", "monthly_trend", ("period",), lambda lines, _: trends.monthly_trend(lines)),
    ("sales_trends", "best_worst_month", (), lambda lines, _: trends.best_worst_month(lines)),
    ("sales_trends", "monthly_growth", ("period",), lambda lines, _: trends.monthly_growth(lines)),
    ("sales_trends", "latest_growth", (), lambda lines, _: trends.latest_growth(lines)),
    ("sales_trends", "weekday_sales", ("weekday_number",), lambda lines, _: trends.weekday_sales(lines)),
    ("sales_trends", "best_weekday", (), lambda lines, _: trends.best_weekday(lines)),
    ("sales_trends", "quarterly_revenue", ("quarter",), lambda lines, _: trends.quarterly_revenue(lines)),
    ("product_performance", "top_products", ("sku",), lambda lines, _: ranking.top_products(lines)),
    ("product_performance", "bottom_products", ("sku",), lambda lines, _: ranking.bottom_products(lines)),
    ("product_performance", "product_concentration", (), lambda lines, _: ranking.product_concentration(lines)),
    ("product_performance", "top_categories", ("category",), lambda lines, _: ranking.top_categories(lines)),
    ("product_performance", "top_sizes", ("size",), lambda lines, _: ranking.top_sizes(lines)),
    ("regional_performance", "top_states", ("ship_state",), lambda lines, _: ranking.top_states(lines)),
    ("regional_performance", "state_concentration", (), lambda lines, _: ranking.state_concentration(lines)),
    ("regional_performance", "top_cities", ("ship_city",), lambda lines, _: ranking.top_cities(lines)),
    ("operational_metrics", "fulfilment_breakdown", ("fulfilment",), lambda lines, _: breakdowns.fulfilment_breakdown(lines)),
    ("operational_metrics", "channel_breakdown", ("sales_channel",), lambda lines, _: breakdowns.channel_breakdown(lines)),
    ("operational_metrics", "service_level_breakdown", ("ship_service_level",), lambda lines, _: breakdowns.service_level_breakdown(lines)),
    ("price_distribution", "price_statistics", (), lambda lines, _: distributions.price_statistics(lines)),
    ("price_distribution", "price_percentiles", ("percentile",), lambda lines, _: distributions.price_percentiles(lines)),
    ("price_distribution", "bracket_counts", ("revenue_category",), breakdowns.bracket_counts),
    ("correlations", "correlation_matrix", ("column_x", "column_y"), lambda lines, _: distributions.correlation_matrix(lines).drop("i", "j")),
    ("correlations", "strong_correlations", ("rank",), lambda lines, _: distributions.strong_correlations(lines)),
]


def report_rows(group: str, section: str, keys: Sequence[str], result: DataFrame) -> DataFrame:
    """One row per row and non-key column of a result: group, section, key (its key values joined by
    slashes, empty without any), metric, and the content as value if numeric, else as text."""
    rows = to_long(section, result.withColumn("_key", F.concat_ws("/", *keys)), "_key", [c for c in result.columns if c not in keys])
    return rows.select(F.lit(group).alias("group"), "section", "key", "metric", "value", "text")


def write_report_document(rows: DataFrame, report_dir: str) -> DataFrame:
    """Writes report rows as one JSON document, sections within groups, and returns what it holds."""
    cells = rows.groupBy("group", "section").agg(F.collect_list(F.struct("key", "metric", "value", "text")).alias("rows"))
    groups = cells.groupBy("group").agg(F.collect_list(F.struct("section", "rows")).alias("sections"))
    document = groups.agg(F.collect_list(F.struct("group", "sections")).alias("groups"))
    document.coalesce(1).write.mode("overwrite").json(report_dir)
    read = rows.sparkSession.read.schema(document.schema).json(report_dir)
    sections = read.select(F.explode("groups").alias("g")).select("g.group", F.explode("g.sections").alias("s"))
    return sections.select("group", "s.section", F.explode("s.rows").alias("r")).select("group", "section", "r.*")


def analysis_rows(lines: DataFrame, brackets: list[Bracket]) -> DataFrame:
    """The rows of all sections, from lines that are cheap to read by column."""
    return stack([report_rows(group, section, keys, build(lines, brackets)) for group, section, keys, build in REPORT_SECTIONS])


def run_analysis_job(spark: SparkSession, cleaned_dir: str, report_dir: str, brackets: list[Bracket]) -> DataFrame:
    """Reads the stored cleaned table, computes every analysis and writes the report to `report_dir`
    as one JSON document, replaced whole. Returns the document's rows."""
    return write_report_document(analysis_rows(reload_cleaned(spark, cleaned_dir), brackets), report_dir)


def complete_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the cleaning job on the folder's export into a fresh folder, then the analysis job on the
    stored table, and returns its report."""
    out = scratch_dir(spark, "analysis")
    result = run_cleaning_job(spark, base_dir, out)
    return run_analysis_job(spark, os.path.join(out, "lines"), os.path.join(out, "analysis_report"), result.brackets)


def write_analysis_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analysis report of the folder's export alone, without storing the cleaned table: one JSON
    document in a fresh folder, returned as rows."""
    result = cleaned(spark, base_dir)
    rows = analysis_rows(staged(result.lines, "cleaned-lines"), result.brackets)
    return write_report_document(rows, os.path.join(scratch_dir(spark, "analysis"), "report"))
