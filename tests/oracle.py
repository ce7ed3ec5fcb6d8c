"""Runs reference SQL in DuckDB over a folder's tables and compares results."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "status_map", "revenue_brackets", "kpi_targets", "promotion_discounts")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = v.to_pydatetime() if isinstance(v, pd.Timestamp) else v
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "tolist") and getattr(v, "ndim", 0):
        return str(v.tolist())
    if isinstance(v, list):
        return str(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)  # an array counts as present
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(x, y) -> bool:
    if x == y:
        return True
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    return False


def assert_same(spark_df, sql: str, folder: str) -> None:
    got = spark_df.toPandas()
    exp = duck(folder).execute(sql).df()
    assert list(got.columns) == list(exp.columns)
    a, b = rows(got), rows(exp)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), (x, y)
