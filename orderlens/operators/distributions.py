"""Distribution figures of amounts and numeric columns: statistics, percentiles,
histogram, box plot and correlations. Quantiles are exact (distributed selection)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import mean_amount
from orderlens.functions.quantiles import column_ranges, exact_quantiles
from orderlens.operators.cleaning import add_date_features

PERCENTILES = (10, 25, 50, 75, 90, 95, 99)

# Numeric columns of the correlation report, in report order.
CORRELATION_COLUMNS = ("qty", "amount", "total_value", "year", "month", "day", "week_number", "quarter")


def price_statistics(lines: DataFrame, column: str = "amount") -> DataFrame:
    """Mean, median, sample deviation, extremes and quartiles of the amounts (one row)."""
    row = lines.agg(
        F.count(column).alias("n"), mean_amount(column).alias("mean"), F.stddev_samp(column).alias("std"), F.min(column).alias("min"), F.max(column).alias("max")
    ).first()
    q1, median, q3 = exact_quantiles(lines, [0.25, 0.5, 0.75], column, ranges={column: (row["n"], row["min"], row["max"])})[column]
    std = row["std"] if row["n"] and row["n"] > 1 and row["std"] is not None and not math.isnan(row["std"]) else None
    schema = "mean DOUBLE, median DOUBLE, std DOUBLE, min DOUBLE, max DOUBLE, q1 DOUBLE, q3 DOUBLE"
    return lines.sparkSession.createDataFrame([(row["mean"], median, std, row["min"], row["max"], q1, q3)], schema)


def price_percentiles(lines: DataFrame, column: str = "amount", percentiles: Sequence[int] = PERCENTILES, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row per percentile. `approximate` uses Spark's Greenwald-Khanna sketch, whose
    rank error is at most n / accuracy, for tables too large for exact selection."""
    spark = lines.sparkSession
    schema = "percentile INT, value DOUBLE"
    if approximate:
        probs = [p / 100 for p in percentiles]
        agg = lines.where(F.col(column).isNotNull()).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx(column, probs, accuracy).alias("v")
        )
        return agg.where(F.col("n") > 0).select(
            F.posexplode("v").alias("i", "value")
        ).select(F.element_at(F.array(*[F.lit(p) for p in percentiles]), F.col("i") + 1).alias("percentile"), F.col("value").cast("double"))
    values = exact_quantiles(lines, [p / 100 for p in percentiles], column)[column]
    rows = [] if values[0] is None else [(p, v) for p, v in zip(percentiles, values)]
    return spark.createDataFrame(rows, schema)


def price_histogram(lines: DataFrame, column: str = "amount", bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max (the last bin closed), with counts; the mean and
    exact median of all amounts repeat on every row. A constant column is widened by 0.5."""
    row = lines.agg(F.count(column).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"), mean_amount(column).alias("mean")).first()
    spark = lines.sparkSession
    if not row["n"]:
        return spark.createDataFrame([], "bin INT, bin_start DOUBLE, bin_end DOUBLE, lines BIGINT, mean_amount DOUBLE, median_amount DOUBLE")
    median = exact_quantiles(lines, [0.5], column, ranges={column: (row["n"], row["lo"], row["hi"])})[column][0]
    lo, hi = row["lo"], row["hi"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    x = F.col(column)
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    counts = lines.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("lines"))
    width = F.lit(hi - lo)
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * width / F.lit(float(bins))).alias("bin_start"),
        (F.lit(lo) + (F.col("bin") + 1) * width / F.lit(float(bins))).alias("bin_end"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.lit(row["mean"]).cast("double").alias("mean_amount"),
        F.lit(median).cast("double").alias("median_amount"),
    )


def price_boxplot(lines: DataFrame, column: str = "amount", whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest amounts within whisker * IQR, and counts beyond."""
    spark = lines.sparkSession
    schema = "q1 DOUBLE, median DOUBLE, q3 DOUBLE, iqr DOUBLE, lower_whisker DOUBLE, upper_whisker DOUBLE, outliers_below BIGINT, outliers_above BIGINT"
    q1, median, q3 = exact_quantiles(lines, [0.25, 0.5, 0.75], column)[column]
    if q1 is None:
        return spark.createDataFrame([(None, None, None, None, None, None, 0, 0)], schema)
    iqr = q3 - q1
    lo, hi = q1 - whisker * iqr, q3 + whisker * iqr
    x = F.col(column)
    return lines.agg(
        F.lit(q1).alias("q1"),
        F.lit(median).alias("median"),
        F.lit(q3).alias("q3"),
        F.lit(iqr).alias("iqr"),
        F.min(F.when(x >= F.lit(lo), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.lit(hi), x)).alias("upper_whisker"),
        F.count_if(x < F.lit(lo)).alias("outliers_below"),
        F.count_if(x > F.lit(hi)).alias("outliers_above"),
    )


def with_correlation_columns(lines: DataFrame) -> DataFrame:
    features = add_date_features(lines)
    return features.select(*[F.col(c).cast("double").alias(c) for c in CORRELATION_COLUMNS])


MAX_NULL_PATTERNS = 4096


def correlation_matrix(
    lines: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS, prepared: bool = False, max_patterns: int = MAX_NULL_PATTERNS
) -> DataFrame:
    """Pearson r of every ordered pair (diagonal included) over rows where both values
    exist; NULL under two such rows or when either side is constant.

    Two aggregate passes of plain sums, which stay in generated code at any width: the
    column means, then, per pattern of missing values, the count, the sums and the sums
    of products of the values shifted by those means. Shifting keeps the co-moments
    accurate (no large squares cancelling). A pair combines the patterns in which both
    of its columns exist; minimum and maximum per pattern tell a constant side exactly.
    There are at most 2^k patterns, usually two or three; when more than `max_patterns`
    appear, one aggregate of per-pair conditional sums is used instead.
    """
    df = lines if prepared else with_correlation_columns(lines)
    cols = list(columns)
    k = len(cols)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    means = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = [means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(k)]
    xs = [F.col(c) - F.lit(shift[i]) for i, c in enumerate(cols)]
    sums = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        sums += [F.sum(xs[i]).alias(f"s{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        sums += [F.sum(xs[i] * xs[j]).alias(f"p{i}_{j}") for j in range(i, k)]
    patterns = df.groupBy(*[F.col(c).isNotNull().alias(f"has{i}") for i, c in enumerate(cols)]).agg(*sums).limit(max_patterns + 1).collect()

    totals: dict[tuple[int, int], tuple] = {}
    if len(patterns) <= max_patterns:
        for i, j in pairs:
            rows = [g for g in patterns if g[f"has{i}"] and g[f"has{j}"]]
            totals[(i, j)] = (
                sum(g["n"] for g in rows),
                sum(g[f"s{i}"] for g in rows),
                sum(g[f"s{j}"] for g in rows),
                sum(g[f"p{i}_{i}"] for g in rows),
                sum(g[f"p{j}_{j}"] for g in rows),
                sum(g[f"p{i}_{j}"] for g in rows),
                min((g[f"lo{i}"] for g in rows), default=None),
                max((g[f"hi{i}"] for g in rows), default=None),
                min((g[f"lo{j}"] for g in rows), default=None),
                max((g[f"hi{j}"] for g in rows), default=None),
            )
    else:
        aggs = []
        for i, j in pairs:
            both = F.col(cols[i]).isNotNull() & F.col(cols[j]).isNotNull()
            aggs += [
                F.count_if(both),
                F.sum(F.when(both, xs[i])),
                F.sum(F.when(both, xs[j])),
                F.sum(F.when(both, xs[i] * xs[i])),
                F.sum(F.when(both, xs[j] * xs[j])),
                F.sum(F.when(both, xs[i] * xs[j])),
                F.min(F.when(both, F.col(cols[i]))),
                F.max(F.when(both, F.col(cols[i]))),
                F.min(F.when(both, F.col(cols[j]))),
                F.max(F.when(both, F.col(cols[j]))),
            ]
        one = df.agg(*aggs).first()
        for p, pair in enumerate(pairs):
            totals[pair] = tuple(one[10 * p + x] for x in range(10))

    def pearson(i: int, j: int) -> float | None:
        n, sa, sb, saa, sbb, sab, loa, hia, lob, hib = totals[(min(i, j), max(i, j))]
        if not n or n < 2 or loa == hia or lob == hib:
            return None
        cxx = saa - sa * sa / n
        cyy = sbb - sb * sb / n
        cxy = sab - sa * sb / n
        if cxx <= 0 or cyy <= 0:
            return None
        return max(-1.0, min(1.0, cxy / math.sqrt(cxx * cyy)))

    out = [(i, j, a, b, pearson(i, j)) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(out, "i INT, j INT, column_x STRING, column_y STRING, r DOUBLE")


def strong_correlations(lines: DataFrame, threshold: float = 0.3, n: int = 10) -> DataFrame:
    """The n strongest pairs of distinct columns (x before y in report order) with |r| above the threshold."""
    m = correlation_matrix(lines).where((F.col("i") < F.col("j")) & F.col("r").isNotNull() & (F.abs("r") > threshold))
    order = [F.desc(F.abs("r")), F.asc("i"), F.asc("j")]
    top = m.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "column_x", "column_y", "r")


NUMERIC_SUMMARY_COLUMNS = ("line_index", "qty", "amount", "total_value", "customer_id")


def numeric_summary(lines: DataFrame, columns: Sequence[str] = NUMERIC_SUMMARY_COLUMNS) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    cols = [c for c in columns if c in lines.columns]
    df = lines.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), mean_amount(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    ranges = {c: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}
    q = exact_quantiles(df, {c: [0.25, 0.5, 0.75] for c in cols}, ranges=ranges)
    out = []
    for i, c in enumerate(cols):
        n = row[f"n{i}"]
        std = row[f"s{i}"] if n > 1 else None
        if std is not None and math.isnan(std):
            std = None
        p25, p50, p75 = q[c]
        out.append((c, n, row[f"m{i}"] if n else None, std, row[f"lo{i}"], p25, p50, p75, row[f"hi{i}"]))
    schema = "column_name STRING, count BIGINT, mean DOUBLE, std DOUBLE, min DOUBLE, p25 DOUBLE, p50 DOUBLE, p75 DOUBLE, max DOUBLE"
    return lines.sparkSession.createDataFrame(out, schema)
