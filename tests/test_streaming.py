"""Streaming jobs on export files the tests land themselves, stopped and restarted."""

import datetime as dt
import os

from orderlens.operators.cleaning import brackets_from_edges
from orderlens.operators.versions import latest_line_version
from orderlens.sources.raw import RAW_SCHEMA, null_tokens_to_null
from orderlens.streaming.clean_stream import read_cleaned_stream_output, start_clean_stream
from orderlens.streaming.latest_status import read_latest_status, start_latest_status_stream
from orderlens.streaming.monthly_revenue import batch_monthly_revenue, read_monthly_revenue, start_monthly_revenue_stream

STATUS_MAP = {"SHIPPED - DELIVERED TO BUYER": "DELIVERED", "CANCELLED": "CANCELLED", "SHIPPED": "SHIPPED"}
NAMES = [f.name for f in RAW_SCHEMA.fields]


def _row(i, status, exported, amount="100.00", order_date="1-5-22"):
    r = dict.fromkeys(NAMES)
    r.update(line_index=i, order_id=f"1-{i}", order_date=order_date, status=status, sku=f"S{i % 3}-A-M", qty="1", amount=amount, exported_at=exported)
    return tuple(r[n] for n in NAMES)


def _waves():
    t = lambda d: dt.datetime(2022, 5, d, 12)
    first = [
        [_row(1, "Shipped", t(2)), _row(2, "Shipped - Delivered to Buyer", t(2), "250.50"), _row(2, "Shipped - Delivered to Buyer", t(2), "250.50")],
        [_row(3, "Cancelled", t(3), None), _row(4, "NA", t(3), "n/a", "31-02-22")],
    ]
    second = [
        [_row(1, "Shipped - Delivered to Buyer", t(20)), _row(5, "Shipped - Delivered to Buyer", t(20), "1,000.00", "2-4-22")],
        [_row(3, "Shipped - Delivered to Buyer", t(25), None), _row(1, "Cancelled", t(25))],  # a late status change
    ]
    return first, second


def _run(spark, tmp_path, start, waves=None):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    checkpoint = str(tmp_path / "checkpoint")
    every = []
    n = 0
    for wave in waves or _waves():
        for rows in wave:
            df = spark.createDataFrame(rows, RAW_SCHEMA)
            every += rows
            staged = str(tmp_path / f"staged-{n}")
            df.coalesce(1).write.parquet(staged)
            part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
            os.rename(os.path.join(staged, part), os.path.join(landing, f"export-{n:03d}.parquet"))
            n += 1
        query = start(landing, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return spark.createDataFrame(every, RAW_SCHEMA)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_status_stream_equals_batch(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = _run(spark, tmp_path, lambda landing, cp: start_latest_status_stream(spark, landing, table, checkpoint_dir=cp, max_files_per_trigger=1))
    assert _sorted(read_latest_status(spark, table)) == _sorted(latest_line_version(rows))


def test_monthly_revenue_stream_equals_batch(spark, tmp_path):
    changes = str(tmp_path / "changes")
    rows = _run(spark, tmp_path, lambda landing, cp: start_monthly_revenue_stream(spark, landing, changes, STATUS_MAP, checkpoint_dir=cp, max_files_per_trigger=1))
    got = _sorted(read_monthly_revenue(spark, changes))
    assert got == _sorted(batch_monthly_revenue(null_tokens_to_null(rows), STATUS_MAP))
    assert got == [("2022-04", 0.0, 1, 1), ("2022-05", 250.5, 2, 3)]


def test_clean_stream_drops_copies_and_keeps_versions(spark, tmp_path):
    out = str(tmp_path / "cleaned")
    _run(spark, tmp_path, lambda landing, cp: start_clean_stream(spark, landing, out, STATUS_MAP, brackets_from_edges(), 100.0, 5000.0, checkpoint_dir=cp, max_files_per_trigger=1))
    got = read_cleaned_stream_output(spark, out).collect()
    assert len(got) == 8
    by = {(r["line_index"], r["exported_at"].day): r for r in got}
    assert by[(3, 3)]["amount"] == 100.0 and by[(4, 3)]["order_date"] is None and by[(4, 3)]["status"] == "UNKNOWN"
    assert by[(5, 20)]["amount"] == 100.0


def test_clean_stream_keeps_lines_exported_weeks_before_the_newest(spark, tmp_path):
    out = str(tmp_path / "cleaned")
    day = lambda d: dt.datetime(2022, 5, d, 12)
    waves = ([[_row(1, "Shipped", day(21))], [_row(2, "Shipped", day(22))]], [[_row(3, "Shipped", day(2)), _row(1, "Shipped", day(21))]])
    start = lambda landing, cp: start_clean_stream(spark, landing, out, STATUS_MAP, brackets_from_edges(), 100.0, 5000.0, checkpoint_dir=cp)
    _run(spark, tmp_path, start, waves)
    assert sorted(r["line_index"] for r in read_cleaned_stream_output(spark, out).collect()) == [1, 2, 3]
