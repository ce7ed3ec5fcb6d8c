"""Cleaning steps and the pipeline on made-up export rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.operators.cleaning import (
    brackets_from_edges,
    cap_outliers,
    clean_order_lines,
    drop_sparse_columns,
    impute_categorical,
    impute_numeric,
    remove_duplicates,
    status_groups,
)
from orderlens.sources.raw import RAW_COLUMNS

STATUS_MAP = {
    "SHIPPED": "SHIPPED",
    "SHIPPED - DELIVERED TO BUYER": "DELIVERED",
    "SHIPPED - DELIVERED": "DELIVERED",
    "CANCELLED": "CANCELLED",
    "SHIPPED - RETURNED TO SELLER": "RETURNED",
    "SHIPPED - REJECTED BY BUYER": "REJECTED",
    "SHIPPED - LOST IN TRANSIT": "LOST",
    "UNSHIPPED": "PENDING",
}


def _raw(spark, rows):
    names = [n for n, _ in RAW_COLUMNS]
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in RAW_COLUMNS)
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def _line(i, **kw):
    base = dict(
        line_index=i, order_id=f"100-000-{i:07d}", order_date="1-5-22", status="Shipped - Delivered to Buyer",
        fulfilment="Merchant", sales_channel="Online", ship_service_level="Standard", style="ST1", sku="ST1-RED-M",
        category="Kurta", size="M", qty="1", currency="KDR", amount="500.00", ship_city="Lako", ship_state="Dora",
        b2b="False", customer_id=7, exported_at=dt.datetime(2022, 5, 2, 10, 0, 0),
    )
    base.update(kw)
    return base


def test_remove_duplicates_counts_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a INT, b STRING")
    assert remove_duplicates(df).count() == 2


def test_status_groups_after_standardizing(spark):
    df = spark.createDataFrame([("SHIPPED - DELIVERED TO BUYER",), ("CANCELLED",), ("ODD",)], "status STRING")
    got = [r[0] for r in status_groups(df, STATUS_MAP).select("status_group").collect()]
    assert got == ["DELIVERED", "CANCELLED", "OTHER"]


def test_impute_numeric_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,)], "x DOUBLE")
    assert [r[0] for r in impute_numeric(df, ["x"]).collect()] == [1.0, 2.0, 1.5]


def test_impute_categorical_mode_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c STRING")
    assert [r[0] for r in impute_categorical(df, ["c"]).collect()][-1] == "a"


def test_cap_outliers_uses_exact_quantile_and_keeps_nulls(spark):
    df = spark.createDataFrame([(float(v),) for v in [100, 200, 300, 400, 500, 600, 700, 800, 900, 10000]] + [(None,)], "x DOUBLE")
    capped, cap = cap_outliers(df, "x", 0.9)
    assert abs(cap - 1810.0) < 1e-9
    vals = [r[0] for r in capped.collect()]
    assert max(v for v in vals if v is not None) == cap and vals[-1] is None


def test_drop_sparse_columns_strictly_above_half(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, 1), (3, 1, 1), (4, 1, None)], "a INT, b INT, c INT")
    kept, dropped = drop_sparse_columns(df.withColumn("d", F.lit(None).cast("int")))
    assert dropped == ["d"] and kept.columns == ["a", "b", "c"]


def test_bracket_labels_from_edges():
    assert [b.label for b in brackets_from_edges()] == ["<250", "250-500", "500-1000", "1000-2500", "2500-5000", "5000+"]


def test_pipeline_on_odd_rows(spark):
    rows = [
        _line(1),
        _line(1),  # an exact copy
        _line(2, amount=None, status=" cancelled ", qty="0", b2b="TRUE"),
        _line(3, amount="1,234.50", order_date="31-02-22", ship_state="\tdora  ", category=None),
        _line(4, amount="700.00", qty="2.0", status="UNSHIPPED"),
        _line(5, amount="900.00", order_date="2022-05-01"),
        _line(1, status="Shipped", exported_at=dt.datetime(2022, 6, 1)),  # a later re-export
    ]
    result = clean_order_lines(_raw(spark, rows), STATUS_MAP, brackets_from_edges(), dedupe_keys=("line_index", "exported_at"))
    got = {(r["line_index"], r["exported_at"].month): r for r in result.lines.collect()}
    assert len(got) == 6
    assert result.stats["amount_median"] == 600.0
    assert got[(2, 5)]["amount"] == 600.0 and got[(2, 5)]["status_group"] == "CANCELLED" and got[(2, 5)]["qty"] == 1 and got[(2, 5)]["b2b"]
    assert got[(3, 5)]["order_date"] is None and got[(3, 5)]["ship_state"] == "DORA" and got[(3, 5)]["category"] == "UNKNOWN"
    assert got[(4, 5)]["qty"] == 2 and got[(4, 5)]["total_value"] == 2 * got[(4, 5)]["amount"]
    assert got[(5, 5)]["order_date"] is None
    assert got[(1, 6)]["status_group"] == "SHIPPED"
    assert "unnamed_22" not in result.lines.columns
    audit = result.audit().first()
    assert audit["rows_in"] == 7 and audit["duplicates_removed"] == 1 and audit["invalid_amounts"] == 2


def test_cleaning_report_counts_match_separate_profiles(spark, odd_dir):
    from orderlens.operators.profiling import duplicate_count
    from orderlens.plans.cleaning_job import cleaning_report
    from orderlens.plans.common import cleaned

    result = cleaned(spark, odd_dir)
    report = cleaning_report(result)
    raw = result.raw
    assert report["exploration"]["rows"] == raw.count()
    assert report["exploration"]["columns"] == len(raw.columns)
    assert report["exploration"]["duplicate_rows"] == duplicate_count(raw).first()["duplicate_rows"]
    assert report["exploration"]["duplicate_rows"] > 0
    assert report["audit"]["rows_out"] == result.lines.count()
