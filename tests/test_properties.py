"""Properties that hold for any input: shares add up, group revenues add up to the
KPI, versions do not depend on row order, sketches stay within their error bound."""

import numpy as np
from pyspark.sql import functions as F

from orderlens.operators import breakdowns, distributions, kpis, ranking, trends
from orderlens.operators.versions import latest_line_version
from orderlens.plans.common import cleaned_lines, raw_lines


def test_group_revenues_add_up(spark, odd_dir):
    lines = cleaned_lines(spark, odd_dir)
    total = kpis.revenue_kpis(lines).first()["total_revenue"]
    for df in (breakdowns.fulfilment_breakdown(lines), breakdowns.channel_breakdown(lines), ranking.category_share(lines)):
        assert abs(sum(r["total_revenue"] for r in df.collect()) - total) < 1e-6 * max(1, total)
    dated = lines.where("status_group = 'DELIVERED' AND order_date IS NOT NULL").agg(F.sum("amount")).first()[0]
    assert abs(sum(r["total_revenue"] for r in trends.monthly_trend(lines).collect()) - dated) < 1e-6 * dated


def test_shares_sum_to_100(spark, odd_dir):
    lines = cleaned_lines(spark, odd_dir)
    for df, col in ((ranking.category_share(lines), "share_percent"), (ranking.fulfilment_share(lines), "share_percent"), (breakdowns.status_distribution(lines), "percent")):
        assert abs(sum(r[col] for r in df.collect()) - 100.0) < 1e-9


def test_latest_version_ignores_row_order(spark, odd_dir):
    rows = raw_lines(spark, odd_dir).select("line_index", "order_id", "status", "exported_at")
    a = latest_line_version(rows)
    b = latest_line_version(rows.orderBy(F.rand(11)).repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approximate_percentiles_within_rank_error(spark, odd_dir):
    lines = cleaned_lines(spark, odd_dir)
    amounts = np.sort(np.array([r[0] for r in lines.select("amount").collect()], dtype=float))
    n = len(amounts)
    for r in distributions.price_percentiles(lines, approximate=True, accuracy=1000).collect():
        rank = np.searchsorted(amounts, r["value"], side="left")
        assert abs(rank - r["percentile"] / 100 * n) <= n / 1000 + 1 or amounts[min(rank, n - 1)] == r["value"]


def test_results_ignore_partitioning(spark, odd_dir):
    lines = cleaned_lines(spark, odd_dir)
    one = ranking.top_products(lines.repartition(1)).collect()
    many = ranking.top_products(lines.repartition(13, "order_id")).collect()
    assert [(r["sku"], round(r["total_revenue"], 6)) for r in one] == [(r["sku"], round(r["total_revenue"], 6)) for r in many]
