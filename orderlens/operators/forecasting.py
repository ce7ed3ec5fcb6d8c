"""Monthly revenue series per key (overall, SKU, category or state) and forecasts.

A series' revenue is zero-filled over the common month span of all delivered dated
lines. The linear fit needs no dense grid: with months 0..m-1 the sums of t and t^2
are known in closed form, so per key only sum(y) and sum(t * y) over months with
sales are aggregated. Holt-Winters is a sequential recursion over one series' months
(bounded by the span, not by the data), run per key with `applyInPandas`.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import revenue
from orderlens.operators.cleaning import delivered_only

# Executors need not have this package installed: its task functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACEHOLDER_DATE = dt.date(1970, 1, 1)
SERIES_KEYS = (None, "sku", "category", "ship_state")


def _key(by: str | None) -> Column:
    if by is None:
        return F.lit(None).cast("string")
    if by not in SERIES_KEYS:
        raise ValueError(f"series key must be one of {SERIES_KEYS}")
    return F.col(by).cast("string")


def _dated(lines: DataFrame) -> DataFrame:
    """Delivered lines with a date; the exports' placeholder for a missing one is none."""
    return delivered_only(lines).where(F.col("order_date") != F.lit(PLACEHOLDER_DATE))


def month_span(lines: DataFrame) -> tuple[dt.date, int] | None:
    """First month and number of months from the earliest to the latest delivered dated line."""
    row = _dated(lines).agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    if row["lo"] is None:
        return None
    lo, hi = row["lo"], row["hi"]
    return dt.date(lo.year, lo.month, 1), (hi.year - lo.year) * 12 + hi.month - lo.month + 1


def _month_index(start: dt.date) -> Column:
    d = F.col("order_date")
    return ((F.year(d) - start.year) * 12 + F.month(d) - start.month).cast("int")


def _period(start: dt.date, t: Column) -> Column:
    return F.date_format(F.add_months(F.lit(start), t.cast("int")), "yyyy-MM")


def monthly_series(lines: DataFrame, by: str | None, start: dt.date) -> DataFrame:
    """Sparse (series_key, t, revenue) for months with sales, t counted from `start`."""
    delivered = _dated(lines)
    if by is not None:
        delivered = delivered.where(F.col(by).isNotNull())
    return delivered.groupBy(_key(by).alias("series_key"), _month_index(start).alias("t")).agg(
        revenue().alias("revenue")
    )


def series_keys(lines: DataFrame, by: str | None) -> DataFrame:
    """One row per series: each non-null key among delivered lines, or one NULL key."""
    delivered = delivered_only(lines)
    if by is None:
        return delivered.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).select(F.lit(None).cast("string").alias("series_key"))
    return delivered.where(F.col(by).isNotNull()).select(_key(by).alias("series_key")).distinct()


def _empty(lines: DataFrame) -> DataFrame:
    return lines.sparkSession.createDataFrame([], "series_key STRING, period STRING, forecast DOUBLE")


def forecast_linear(lines: DataFrame, by: str | None = None, horizon: int = 3) -> DataFrame:
    """Least-squares line of zero-filled monthly revenue on month number, per series,
    extended `horizon` months past the span (one month: a flat line)."""
    span = month_span(lines)
    if span is None or horizon < 1:
        return _empty(lines)
    start, m = span
    sums = monthly_series(lines, by, start).groupBy("series_key").agg(
        F.sum("revenue").cast("double").alias("sy"), F.sum(F.col("revenue") * F.col("t")).cast("double").alias("sty")
    )
    keyed = _left(series_keys(lines, by), sums)
    sy, sty = F.coalesce(F.col("sy"), F.lit(0.0)), F.coalesce(F.col("sty"), F.lit(0.0))
    st = float(m * (m - 1) / 2)
    stt = float((m - 1) * m * (2 * m - 1) / 6)
    denom = m * stt - st * st
    slope = (F.lit(float(m)) * sty - F.lit(st) * sy) / F.lit(denom) if denom != 0 else F.lit(0.0)
    intercept = (sy - slope * F.lit(st)) / F.lit(float(m))
    fitted = keyed.select("series_key", slope.alias("slope"), intercept.alias("intercept"))
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(m), F.lit(m + horizon - 1))).alias("t"))
    return ahead.select("series_key", _period(start, F.col("t")).alias("period"), (F.col("intercept") + F.col("slope") * F.col("t")).alias("forecast"))


def _left(keys: DataFrame, values: DataFrame) -> DataFrame:
    """Keys left-joined to per-key values, the NULL key matching itself."""
    v = values.withColumnRenamed("series_key", "_vkey")
    return keys.join(v, keys["series_key"].eqNullSafe(v["_vkey"]), "left").drop("_vkey")


def holt_winters(y: np.ndarray, season: int, horizon: int, alpha: float, beta: float, gamma: float) -> np.ndarray:
    """Additive Holt-Winters forecasts h = 1..horizon, started from the first season's
    mean and offsets and the per-step change between the first two seasons' means.
    `y` is one series, or many side by side with a row per month."""
    s, n = season, len(y)
    level = y[:s].mean(axis=0)
    trend = (y[s : 2 * s].mean(axis=0) - level) / s
    seasonal = list(y[:s] - level)
    for t in range(s, n):
        new_level = alpha * (y[t] - seasonal[t - s]) + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        seasonal.append(gamma * (y[t] - new_level) + (1 - gamma) * seasonal[t - s])
        level = new_level
    return np.array([level + h * trend + seasonal[n - s + ((h - 1) % s)] for h in range(1, horizon + 1)])


def linear_line(y: np.ndarray, horizon: int) -> np.ndarray:
    """The least-squares line of `y`, one series or many side by side, at the months that follow."""
    m = len(y)
    if m == 1:
        return np.repeat(y, horizon, axis=0)
    t = np.arange(m) - (m - 1) / 2
    slope = t @ y / (t @ t)
    return np.array([y.mean(axis=0) + slope * (m + h - (m - 1) / 2) for h in range(horizon)])


def forecast_holt_winters(
    lines: DataFrame,
    by: str | None = None,
    season: int = 12,
    horizon: int = 3,
    alpha: float = 0.3,
    beta: float = 0.1,
    gamma: float = 0.1,
) -> DataFrame:
    """Additive Holt-Winters forecast per series; under two seasons of months, the
    linear forecast. Each group is one series' months, never its lines."""
    span = month_span(lines)
    if span is None or horizon < 1:
        return _empty(lines)
    start, m = span
    if m < 2 * season:
        return forecast_linear(lines, by, horizon)
    sparse = monthly_series(lines, by, start).select("series_key", "t", F.col("revenue").cast("double").alias("revenue"))
    keys = series_keys(lines, by).select("series_key", F.lit(-1).alias("t"), F.lit(0.0).alias("revenue"))
    rows = sparse.unionByName(keys)
    labels = [(start.year * 12 + start.month - 1 + t) for t in range(m, m + horizon)]
    periods = [f"{v // 12:04d}-{v % 12 + 1:02d}" for v in labels]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = np.zeros(m)
        got = pdf[pdf["t"] >= 0]
        y[got["t"].to_numpy()] = got["revenue"].to_numpy()
        f = holt_winters(y, season, horizon, alpha, beta, gamma)
        key = pdf["series_key"].iloc[0]
        return pd.DataFrame({"series_key": [key] * horizon, "period": periods, "forecast": f})

    return rows.groupBy("series_key").applyInPandas(run, "series_key STRING, period STRING, forecast DOUBLE")


def revenue_moving_average(lines: DataFrame, by: str | None = None, months: int = 3) -> DataFrame:
    """Zero-filled monthly revenue per series over the span and its trailing mean over
    the month and the months-1 before it that lie in the span. The window runs per
    series over its months only."""
    span = month_span(lines)
    schema = "series_key STRING, period STRING, revenue DOUBLE, moving_average DOUBLE"
    if span is None:
        return lines.sparkSession.createDataFrame([], schema)
    start, m = span
    grid = series_keys(lines, by).select("series_key", F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("t"))
    sparse = monthly_series(lines, by, start).withColumnRenamed("series_key", "_vkey").withColumnRenamed("t", "_vt")
    dense = grid.join(sparse, grid["series_key"].eqNullSafe(sparse["_vkey"]) & (grid["t"] == sparse["_vt"]), "left").select(
        "series_key", "t", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )
    w = Window.partitionBy("series_key").orderBy("t").rowsBetween(-(months - 1), 0)
    avg = (F.sum("revenue").over(w) / F.count(F.lit(1)).over(w)).cast("double")
    return dense.select("series_key", _period(start, F.col("t")).alias("period"), F.col("revenue").cast("double").alias("revenue"), avg.alias("moving_average"))


def forecast_backtest(lines: DataFrame, by: str | None = "sku", holdout: int = 3, season: int = 12) -> DataFrame:
    """How far both forecasts miss the last `holdout` months when they see only the earlier ones.

    Per series and model: mean_abs_error, error_percent of the revenue in those months, and chosen,
    true for the model with the smaller error (the line, if they agree to a millionth). Each series
    travels as one short list of its months, and a task computes many series at once.
    """
    schema = "series_key STRING, model STRING, mean_abs_error DOUBLE, error_percent DOUBLE, chosen BOOLEAN"
    span = month_span(lines)
    if span is None or span[1] <= holdout:
        return lines.sparkSession.createDataFrame([], schema)
    start, m = span
    sparse = monthly_series(lines, by, start).groupBy("series_key").agg(
        F.collect_list("t").alias("months"), F.collect_list(F.col("revenue").cast("double")).alias("revenue")
    )
    series = _left(series_keys(lines, by), sparse)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            y = np.zeros((m, len(batch)))
            for column, (months, revenue) in enumerate(zip(batch["months"], batch["revenue"])):
                if months is not None:
                    y[months, column] = revenue
            seen, hidden = y[:-holdout], y[-holdout:]
            line = linear_line(seen, holdout)
            smoothed = line if len(seen) < 2 * season else holt_winters(seen, season, holdout, 0.3, 0.1, 0.1)
            errors = [np.abs(forecast - hidden).sum(axis=0) for forecast in (line, smoothed)]
            total = np.abs(hidden).sum(axis=0)
            prefers_line = errors[0] - errors[1] <= 1e-6 * np.maximum(*errors)
            for model, error, chosen in zip(("linear", "holt_winters"), errors, (prefers_line, ~prefers_line)):
                percent = np.divide(100 * error, total, out=np.full(len(total), np.nan), where=total > 0)
                values = {"model": model, "mean_abs_error": error / holdout, "error_percent": percent, "chosen": chosen}
                yield pd.DataFrame({"series_key": batch["series_key"], **values})

    judged = series.mapInPandas(judge, schema)
    return judged.withColumn("error_percent", F.nanvl("error_percent", F.lit(None).cast("double")))
