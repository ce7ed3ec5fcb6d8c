"""Exact quantiles of very large columns without gathering values in one task.

`F.percentile` merges a map of every distinct value into a single task, which does
not scale for near-unique columns. Here exact order statistics are found by
distributed selection instead: each pass splits the current value interval of every
wanted rank into equal-width buckets and counts rows per bucket with one partially
aggregated `groupBy`; the interval then shrinks to the bucket holding the rank. Once
an interval holds few rows, its distinct values are counted and the rank is read off.
Running counts and the search for each rank's bucket or value run in Spark, so one
row per wanted rank reaches the driver. Hot values collapse into one bucket whose
minimum equals its maximum, which ends the search.

Quantiles interpolate linearly between order statistics at position (n - 1) * p,
as `lo + (hi - lo) * frac`.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096
DEFAULT_FINISH_ROWS = 50_000


_LARGEST = sys.float_info.max


def _clean(col: str) -> Column:
    """The value as a finite DOUBLE: NaN is missing, infinities count as the largest numbers."""
    c = F.col(col).cast("double")
    return F.when(c.isNotNull() & ~F.isnan(c), F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), c)))


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[int, float | None, float | None]]:
    """(count, min, max) of the non-null, non-NaN values of each column, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = _clean(c)
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def order_statistics(
    df: DataFrame,
    wanted: Mapping[str, Iterable[int]],
    ranges: Mapping[str, tuple[int, float | None, float | None]] | None = None,
    *,
    buckets: int = DEFAULT_BUCKETS,
    finish_rows: int = DEFAULT_FINISH_ROWS,
) -> dict[str, dict[int, float]]:
    """Values at the given 0-based ranks (ascending, nulls and NaN ignored) per column.

    `df` should be cheap to rescan (persisted or a pruned Parquet scan): each pass
    reads only the columns with ranks still unresolved.
    """
    columns = list(wanted)
    if ranges is None:
        ranges = column_ranges(df, columns)
    result: dict[str, dict[int, float]] = {c: {} for c in columns}
    # open[(column, rank)] = [lo, hi, rows below lo, rows within [lo, hi]]
    open_: dict[tuple[str, int], list] = {}
    for c in columns:
        n, lo, hi = ranges[c]
        for r in sorted(set(wanted[c])):
            if not 0 <= r < n:
                raise ValueError(f"rank {r} outside 0..{n - 1} for column {c}")
            if r == 0 or lo == hi:
                result[c][r] = lo
            elif r == n - 1:
                result[c][r] = hi
            else:
                open_[(c, r)] = [lo, hi, 0, n]

    while open_:
        intervals: dict[tuple, list[tuple[str, int]]] = {}
        for (c, r), (lo, hi, below, cnt) in open_.items():
            intervals.setdefault((c, lo, hi, below, cnt), []).append((c, r))
        small = [iv for iv in intervals if iv[4] <= finish_rows]
        large = [iv for iv in intervals if iv[4] > finish_rows]
        if small:
            _finish(df, small, intervals, open_, result)
        if large:
            _narrow(df, large, intervals, open_, result, buckets)
    return result


def _tagged(df: DataFrame, intervals: list[tuple], value_of) -> DataFrame:
    """One row per (interval id, value expression) for rows inside each interval."""
    tags = []
    for i, (c, lo, hi, _below, _cnt) in enumerate(intervals):
        v = _clean(c)
        tags.append(F.when(v.between(F.lit(lo), F.lit(hi)), F.struct(F.lit(i).alias("i"), value_of(v, lo, hi).alias("b"), v.alias("v"))))
    cols = sorted({iv[0] for iv in intervals})
    pruned = df.select(*cols)
    if len(tags) == 1:
        t = tags[0]
        return pruned.select(t.alias("t")).where(F.col("t").isNotNull()).select("t.*")
    return pruned.select(F.explode(F.array(*tags)).alias("t")).where(F.col("t").isNotNull()).select("t.*")


def _locate(counts: DataFrame, order: str, targets: list[tuple[int, int, int]]) -> list:
    """The row of `counts` (columns i, `order`, n, ...) holding each target rank.

    `targets` are (interval id, slot, rank offset within the interval). Running counts
    per interval come from a window over that interval's buckets or values only (at most
    `buckets` or `finish_rows` rows), and a broadcast join of the targets keeps one row
    per target, so what reaches the driver grows with the ranks asked for, not the data.
    """
    spark = counts.sparkSession
    wanted = spark.createDataFrame(targets, "ti INT, slot INT, offset BIGINT")
    upto = F.sum("n").over(Window.partitionBy("i").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = counts.withColumn("_upto", upto).withColumn("_from", F.col("_upto") - F.col("n"))
    inside = (F.col("i") == F.col("ti")) & (F.col("_from") <= F.col("offset")) & (F.col("offset") < F.col("_upto"))
    return running.join(F.broadcast(wanted), inside).collect()


def _targets(group: list[tuple], intervals) -> tuple[list[tuple[int, int, int]], list[tuple[str, int]]]:
    targets, slots = [], []
    for i, iv in enumerate(group):
        below = iv[3]
        for c, r in intervals[iv]:
            targets.append((i, len(slots), r - below))
            slots.append((c, r))
    return targets, slots


def _finish(df, small, intervals, open_, result):
    counts = _tagged(df, small, lambda v, lo, hi: v).groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    targets, slots = _targets(small, intervals)
    hits = _locate(counts, "v", targets)
    for row in hits:
        c, r = slots[row["slot"]]
        result[c][r] = row["v"]
        del open_[(c, r)]
    if len(hits) != len(slots):
        raise RuntimeError("rank not found in its interval")


def _scale(lo: float, hi: float):
    """A rising function that spreads lo to hi over buckets: the value itself, or its
    logarithm (with the sign) where the interval spans orders of magnitude. Each pass then
    shrinks an interval by about the number of buckets, however extreme its ends are."""
    if hi - lo <= 16 * max(1.0, min(abs(lo), abs(hi))):
        return (lambda v: v), lo, hi
    log = lambda x: math.copysign(math.log1p(abs(x)), x)
    return (lambda v: F.signum(v) * F.log1p(F.abs(v))), log(lo), log(hi)


def _narrow(df, large, intervals, open_, result, buckets):
    def bucket_of(v, lo, hi):
        scaled, low, high = _scale(lo, hi)
        position = F.floor((scaled(v) - F.lit(low)) / F.lit(high - low) * F.lit(float(buckets)))
        return F.greatest(F.least(position, F.lit(buckets - 1)), F.lit(0))

    counts = (
        _tagged(df, large, bucket_of)
        .groupBy("i", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    )
    targets, slots = _targets(large, intervals)
    hits = _locate(counts, "b", targets)
    if len(hits) != len(slots):
        raise RuntimeError("rank not found in its interval")
    for row in hits:
        c, r = slots[row["slot"]]
        below = large[row["i"]][3]
        if row["lo"] == row["hi"]:
            result[c][r] = row["lo"]
            del open_[(c, r)]
        else:
            open_[(c, r)] = [row["lo"], row["hi"], below + row["_from"], row["n"]]


def quantile_ranks(n: int, p: float) -> tuple[int, int, float]:
    pos = (n - 1) * p
    lo = math.floor(pos)
    hi = math.ceil(pos)
    return lo, hi, pos - lo


def interpolate(values: Mapping[int, float], n: int, p: float) -> float:
    lo, hi, frac = quantile_ranks(n, p)
    if lo == hi:
        return values[lo]
    a, b = values[lo], values[hi]
    if a == b:
        return a
    return a + (b - a) * frac


def exact_quantiles(
    df: DataFrame,
    probs: Mapping[str, Sequence[float]] | Sequence[float],
    column: str | None = None,
    *,
    ranges: Mapping[str, tuple[int, float | None, float | None]] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    finish_rows: int = DEFAULT_FINISH_ROWS,
) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles per column; None where a column has no values.

    Call as `exact_quantiles(df, {"amount": [.25, .5]})` or `exact_quantiles(df, [.5], "amount")`.
    """
    if column is not None:
        probs = {column: list(probs)}
    probs = {c: list(ps) for c, ps in probs.items()}
    if ranges is None:
        ranges = column_ranges(df, list(probs))
    wanted = {}
    for c, ps in probs.items():
        n = ranges[c][0]
        if n:
            wanted[c] = sorted({k for p in ps for k in quantile_ranks(n, p)[:2]})
    stats = order_statistics(df, wanted, ranges, buckets=buckets, finish_rows=finish_rows) if wanted else {}
    out = {}
    for c, ps in probs.items():
        n = ranges[c][0]
        out[c] = [interpolate(stats[c], n, p) if n else None for p in ps]
    return out


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Exact interpolated quantiles of `value` per group, as columns named by `probs`.

    Counts rows per (group, distinct value) first, so each window sorts the distinct
    values of one group, never its rows. Meant for values that repeat, such as day
    counts; a group's distinct values must fit one task.
    """
    keys = list(keys)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(*keys).orderBy(value)
    whole = Window.partitionBy(*keys)
    ranked = (
        counted.withColumn("_upto", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_total", F.sum("_n").over(whole))
        .withColumn("_from", F.col("_upto") - F.col("_n"))
    )
    aggs = []
    for name, p in probs.items():
        pos = (F.col("_total") - 1).cast("double") * F.lit(float(p))
        k0 = F.floor(pos)
        k1 = F.ceil(pos)
        v0 = F.max(F.when((F.col("_from") <= k0) & (k0 < F.col("_upto")), F.col(value).cast("double")))
        v1 = F.max(F.when((F.col("_from") <= k1) & (k1 < F.col("_upto")), F.col(value).cast("double")))
        frac = F.max(pos - k0)
        aggs.append(F.when(v0 == v1, v0).otherwise(v0 + (v1 - v0) * frac).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)
