"""Cohorts, recommendations, filling, validation, backtests and the analysis report on small rows."""

import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F

from orderlens.operators.cleaning import fill_missing_values
from orderlens.operators.customers import customer_cohorts, product_recommendations
from orderlens.operators.forecasting import forecast_backtest, holt_winters, linear_line
from orderlens.operators.promotions import promotion_effectiveness
from orderlens.operators.validation import line_problems, read_accepted, read_quarantine, write_validated
from orderlens.plans import analysis_job, sales_reports
from orderlens.plans.common import exported_lines
from orderlens.sources.cleaned_store import reload_cleaned, write_cleaned


def test_recommendations_equal_brute_force(spark):
    """One product is bought by a third of all customers, and one customer buys most products."""
    rng = random.Random(8)
    bought = {(c, f"p{rng.randrange(40):02d}") for c in range(120) for _ in range(rng.randrange(1, 5))}
    bought |= {(c, "p00") for c in range(0, 120, 3)} | {(7, f"p{i:02d}") for i in range(30)}
    rows = [(c, p, "DELIVERED") for c, p in bought] * 2 + [(1, "p99", "PENDING"), (None, "p01", "DELIVERED")]
    lines = spark.createDataFrame(rows, "customer_id long, sku string, status_group string")
    buyers: dict = {}
    for customer, product in bought:
        buyers.setdefault(product, set()).add(customer)
    expected = []
    for customer in range(120):
        own = sorted(p for c, p in bought if c == customer)
        found = []
        for product in sorted(buyers.keys() - set(own)):
            score, because = max((len(buyers[product] & buyers[p]) / len(buyers[product] | buyers[p]), -i) for i, p in enumerate(own))
            if score:
                found.append((-score, product, own[-because]))
        expected += [(customer, rank, product, -below, because) for rank, (below, product, because) in enumerate(sorted(found)[:4], 1)]
    for share in (5, 100_000):
        assert sorted(map(tuple, product_recommendations(lines, 4, buyers_per_share=share).collect())) == expected


def test_cohorts_keep_months_without_purchases(spark):
    rows = [(1, "a", "2022-01-05", 10.0), (1, "b", "2022-04-01", 5.0), (2, "c", "2022-01-09", 1.0), (2, "c", "2022-01-09", 1.0), (3, "d", "2022-03-01", None)]
    rows += [(4, "e", "1970-01-01", 9.0), (None, "f", "2022-07-01", 9.0)]
    lines = spark.createDataFrame([(c, o, dt.date.fromisoformat(d), a, "DELIVERED") for c, o, d, a in rows], "customer_id long, order_id string, order_date date, amount double, status_group string")
    found = [tuple(r) for r in customer_cohorts(lines).orderBy("cohort", "months_since").collect()]
    assert found == [
        ("2022-01", 0, 2, 2, 100.0, 12.0, 6.0, 0.0),
        ("2022-01", 1, 2, 0, 0.0, 0.0, 6.0, 0.0),
        ("2022-01", 2, 2, 0, 0.0, 0.0, 6.0, 0.0),
        ("2022-01", 3, 2, 1, 50.0, 5.0, 8.5, 50.0),
        ("2022-03", 0, 1, 1, 100.0, 0.0, 0.0, 0.0),
        ("2022-03", 1, 1, 0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert customer_cohorts(lines.limit(0)).count() == 0


def test_backtest_equals_each_series_alone(spark):
    rng = np.random.default_rng(9)
    months = 30
    revenue = {"a": rng.random(months) * 100, "b": np.arange(months) * 2.0, "c": np.zeros(months), "d": np.r_[np.zeros(months - 1), 50.0]}
    rows = [(sku, dt.date(2021 + m // 12, m % 12 + 1, 3), float(y), "DELIVERED") for sku, series in revenue.items() for m, y in enumerate(series) if y]
    rows.append(("c", None, 5.0, "DELIVERED"))
    lines = spark.createDataFrame(rows, "sku string, order_date date, amount double, status_group string")
    for holdout in (3, 10):
        found = {(r.series_key, r.model): r for r in forecast_backtest(lines, holdout=holdout).collect()}
        assert len(found) == 8
        for sku, series in revenue.items():
            seen, hidden = series[:-holdout], series[-holdout:]
            line = linear_line(seen, holdout)
            smoothed = holt_winters(seen, 12, holdout, 0.3, 0.1, 0.1) if len(seen) >= 24 else line
            errors = [np.abs(forecast - hidden).mean() for forecast in (line, smoothed)]
            for model, error in zip(("linear", "holt_winters"), errors):
                row = found[sku, model]
                assert np.isclose(row.mean_abs_error, error)
                assert row.error_percent is None if not hidden.sum() else np.isclose(row.error_percent, 100 * holdout * error / hidden.sum())
            assert found[sku, "linear"].chosen == (errors[0] <= errors[1] + 1e-6 * max(errors)) != found[sku, "holt_winters"].chosen
    assert forecast_backtest(lines, holdout=months).count() == 0


def test_filling_strategies(spark):
    rows = [("1", "x", "a"), ("2.5", "x", None), ("1,000", "y", None), (None, None, None), ("9", "y", None)]
    lines = spark.createDataFrame(rows, "amount string, size string, sparse string")
    fill = lambda **options: fill_missing_values(lines, numeric=["amount"], keep=[], **options)
    usual = fill()
    assert usual.dropped == ["sparse"] and usual.fills == {"amount": 2.5, "size": "x"}
    assert sorted(tuple(r) for r in usual.lines.collect()) == [(1.0, "x", None), (2.5, "x", None), (2.5, "x", None), (2.5, "y", None), (9.0, "y", None)]
    assert fill(numeric_strategy="mean", categorical_strategy="constant", threshold=0.9).fills == {"amount": 12.5 / 3, "size": "UNKNOWN", "sparse": "UNKNOWN"}
    assert fill(numeric_strategy="zero").fills["amount"] == 0.0
    assert fill_missing_values(lines.limit(0), numeric=["amount"], keep=[]).lines.count() == 0


def test_no_line_is_lost_or_in_both_tables(spark, odd_dir, tmp_path):
    rows = exported_lines(spark, odd_dir)
    status_map = spark.read.parquet(os.path.join(odd_dir, "status_map.parquet"))
    checked, table = line_problems(rows, status_map), str(tmp_path / "checked")
    write_validated(checked, table)
    (tmp_path / "checked" / "snapshot-00000002").mkdir()  # as a stopped run leaves it
    bad, good = read_quarantine(spark, table), read_accepted(spark, table)
    assert bad.count() and good.count()
    assert good.columns == rows.columns
    both = bad.select(*rows.columns).unionAll(good)
    assert both.exceptAll(rows.distinct()).count() == rows.distinct().exceptAll(both).count() == 0


def test_promotions_ignore_copies_and_missing_discounts(spark):
    lines = spark.createDataFrame([(1, "DELIVERED", 90.0), (2, "RETURNED", 5.0), (3, "PENDING", 7.0)], "line_index long, status_group string, amount double")
    rows = [(1, "A", 10.0), (1, "A", 10.0), (1, "B", None), (2, "A", float("nan")), (99, "C", 1.0)]
    found = promotion_effectiveness(lines, spark.createDataFrame(rows, "line_index long, promotion_id string, discount double"))
    assert {r.promotion_id: tuple(r)[1:] for r in found.collect()} == {
        "A": (2, 1, 90.0, 10.0, 10.0, 90.0, 50.0, 50.0),
        "B": (1, 1, 90.0, 0.0, 0.0, 90.0, 100.0, 0.0),
        None: (1, 0, 0.0, 0.0, None, None, 0.0, 0.0),
    }


def test_report_document_holds_the_reports(spark, small_dir):
    found = {(r.section, r.key, r.metric): (r.value, r.text) for r in analysis_job.write_analysis_report(spark, small_dir).collect()}
    assert {section for section, _, _ in found} == {section for _, section, _, _ in analysis_job.REPORT_SECTIONS}
    for row in sales_reports.correlation_matrix(spark, small_dir).collect():
        value, text = found["correlation_matrix", f"{row.column_x}/{row.column_y}", "r"]
        assert text is None and (value == row.r or np.isclose(value, row.r))
    top = sales_reports.top_products(spark, small_dir).where("rank = 1").first()
    assert found["top_products", top.sku, "rank"] == (1.0, None) and np.isclose(found["top_products", top.sku, "total_revenue"][0], top.total_revenue)
    assert found["best_weekday", "", "day_of_week"][1] == sales_reports.best_weekday(spark, small_dir).first().day_of_week


def test_csv_keeps_padding_line_breaks_and_quotes(spark, tmp_path):
    texts = [" AB-C ", "a\nb", 'say "x"', "", None, "a,b", "\t", "\\"]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_index long, sku string")
    write_cleaned(lines, str(tmp_path / "csv"), "csv")
    assert [r.sku for r in reload_cleaned(spark, str(tmp_path / "csv"), "csv").orderBy("line_index").collect()] == texts


def test_empty_tables_read_back_empty(spark, tmp_path):
    lines = spark.createDataFrame([], "line_index long, order_date date, sku string")
    for fmt in ("csv", "parquet"):
        write_cleaned(lines, str(tmp_path / fmt), fmt)
        assert reload_cleaned(spark, str(tmp_path / fmt), fmt).count() == 0


def test_one_extreme_amount_stops_no_report(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "order_lines.parquet"))
    changed = F.when(F.col("line_index") == lines.first().line_index, "-1e40").otherwise(F.col("amount"))
    lines.withColumn("amount", changed).write.parquet(str(tmp_path / "order_lines.parquet"))
    for name in ("status_map", "revenue_brackets"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    for report in (sales_reports.price_statistics, sales_reports.price_histogram, sales_reports.category_share, sales_reports.product_concentration):
        assert report(spark, str(tmp_path)).count()
