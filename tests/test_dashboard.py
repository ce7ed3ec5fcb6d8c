"""Dashboard slices: each filter, the 'All' choice, empty slices and partition pruning."""

import os

import pandas as pd

from orderlens.operators.filters import Slice, apply_slice
from orderlens.operators.kpis import slice_kpis
from orderlens.plans import dashboard
from orderlens.plans.cleaning_job import run_cleaning_job
from orderlens.plans.common import cleaned_lines


def _expected(pdf, date_from=None, date_to=None, status_group=None, category=None, state=None):
    out = pdf
    if date_from and date_to:
        d = pd.to_datetime(out["order_date"])
        out = out[(d >= pd.Timestamp(date_from)) & (d <= pd.Timestamp(date_to))]
    for col, v in (("status_group", status_group), ("category", category), ("ship_state", state)):
        if v not in (None, "", "All"):
            out = out[out[col] == v]
    return out


def test_slices_match_pandas(spark, odd_dir):
    lines = cleaned_lines(spark, odd_dir)
    pdf = lines.toPandas()
    top_category = pdf["category"].value_counts().index[0]
    top_state = pdf["ship_state"].value_counts().index[0]
    cases = [
        {},
        {"date_from": "2022-01-01", "date_to": "2022-06-30"},
        {"status_group": "DELIVERED", "category": top_category},
        {"state": top_state, "category": "All", "status_group": ""},
        {"date_from": "2023-01-01", "date_to": "2023-03-31", "state": top_state},
    ]
    for case in cases:
        want = _expected(pdf, **case)
        got = slice_kpis(apply_slice(lines, Slice(**case))).first()
        delivered = want[want["status_group"] == "DELIVERED"]
        assert got["total_orders"] == len(delivered), case
        assert abs(got["total_revenue"] - delivered["amount"].sum()) < 1e-6 * max(1.0, delivered["amount"].sum()), case
        assert got["unique_products"] == want["sku"].nunique(), case


def test_empty_slice(spark, odd_dir):
    lines = cleaned_lines(spark, odd_dir)
    empty = apply_slice(lines, Slice(state="NO SUCH STATE"))
    kpi = slice_kpis(empty).first()
    assert kpi["total_revenue"] == 0.0 and kpi["total_orders"] == 0 and kpi["avg_order_value"] is None and kpi["delivery_rate"] is None
    panels = dashboard.dashboard_panels(empty).toPandas()
    assert set(panels["panel"]) <= {"kpis", "weekday_sales"}


def test_stored_table_slice_prunes_partitions(spark, odd_dir, tmp_path):
    out = str(tmp_path / "job")
    run_cleaning_job(spark, odd_dir, out)
    stored = os.path.join(out, "lines")
    sliced = dashboard.refresh_from_store(spark, stored, date_from="2022-03-01", date_to="2022-04-30")
    whole = dashboard.dashboard_refresh(spark, odd_dir, date_from="2022-03-01", date_to="2022-04-30")
    key = ["panel", "key", "metric"]
    a = sliced.toPandas().sort_values(key).reset_index(drop=True)
    b = whole.toPandas().sort_values(key).reset_index(drop=True)
    assert len(a) == len(b) and (a["key"].fillna("") == b["key"].fillna("")).all()
    assert ((a["value"] - b["value"]).abs().fillna(0) <= 1e-6 * b["value"].abs().clip(lower=1).fillna(1)).all()
    from orderlens.sources.cleaned_store import reload_cleaned

    plan = apply_slice(reload_cleaned(spark, stored, keep_partitions=True), Slice("2022-03-01", "2022-04-30"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "month" in plan.split("PartitionFilters")[1]
