"""Customer RFM scoring and SKU clustering over delivered lines.

Per-customer and per-SKU tables come from partially aggregated group-bys, so a hot
customer or SKU never gathers its lines in one task. Quintile cut points are exact
quantiles found by distributed selection over the per-customer table, then applied
as literals. Clustering starts from the centres that MLlib's k-means picks and moves those of all
starts and all k together, one pass over the products a step.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import mean_amount, revenue
from orderlens.functions.quantiles import exact_quantiles
from orderlens.operators.cleaning import delivered_only

RFM_CUTS = (0.2, 0.4, 0.6, 0.8)
FEATURES = ("revenue", "avg_price", "units_sold", "order_frequency")


def _score(value: Column, cuts: Sequence[float | None], lower_is_better: bool = False) -> Column:
    """1 plus the number of cut points beaten (strictly above, or strictly below when
    lower is better); equal values get equal scores."""
    beaten = [F.when(value < F.lit(c) if lower_is_better else value > F.lit(c), 1).otherwise(0) for c in cuts if c is not None]
    total = F.lit(1)
    for b in beaten:
        total = total + b
    return total.cast("int")


def rfm_table(lines: DataFrame, as_of: dt.date | str | None = None) -> tuple[DataFrame, object]:
    """Per customer: days since the latest order to `as_of`, distinct orders, revenue."""
    base = delivered_only(lines).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    if as_of is None:
        latest = base.agg(F.max("order_date")).first()[0]
        as_of = latest + dt.timedelta(days=1) if latest is not None else None
    per = base.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        revenue().alias("monetary"),
    )
    per = per.select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    return per, as_of


def rfm_scores(lines: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 quintile scores."""
    per, _ = rfm_table(lines, as_of)
    per = per.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts = exact_quantiles(per, {c: list(RFM_CUTS) for c in ("recency_days", "frequency", "monetary")})
    finally:
        per.unpersist()
    return per.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("recency_days"), cuts["recency_days"], lower_is_better=True).alias("r_score"),
        _score(F.col("frequency"), cuts["frequency"]).alias("f_score"),
        _score(F.col("monetary"), cuts["monetary"]).alias("m_score"),
    )


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """First matching rule: Champions, Loyal Customers, At Risk, New Customers, else Regular Customers."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 4), "Loyal Customers")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r >= 4) & (f <= 2), "New Customers")
        .otherwise("Regular Customers")
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.select(
        "customer_id", "r_score", "f_score", "m_score", rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment")
    )


def product_features(lines: DataFrame) -> DataFrame:
    """Per SKU: delivered revenue, mean amount, units (sum of qty) and distinct orders."""
    return delivered_only(lines).groupBy("sku").agg(
        revenue().alias("revenue"),
        mean_amount().alias("avg_price"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.count_distinct("order_id").alias("order_frequency"),
    )


def scale_features(features: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """z-scores with the population deviation; 0 for a constant column."""
    stats = features.agg(*[x for c in columns for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    out = [F.col("sku")]
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
        out.append(z.alias(f"{c}_z"))
    return features.select(*out)


Z_COLUMNS = tuple(f"{c}_z" for c in FEATURES)


def _fit(points: DataFrame, ks: Sequence[int], seeds: Sequence[int], columns: Sequence[str], steps: int = 100) -> dict[int, tuple[float, np.ndarray]]:
    """Per k, the lowest squared error of any seed's clustering, and its centres.

    Each step assigns all points to the nearest centres of every clustering still moving, in one pass.
    """
    runs = [(k, seed) for k in ks for seed in seeds]
    start = lambda k, seed: KMeans(k=k, seed=seed, maxIter=0, featuresCol="features").fit(points).clusterCenters()
    centres = [np.array(start(*run)) for run in runs]
    costs = [math.inf] * len(runs)
    moving = list(range(len(runs)))
    for _ in range(steps):
        sums = _sums_by_centre(points, {run: centres[run] for run in moving}, columns)
        for run in list(moving):
            found = {centre: values for (r, centre), values in sums.items() if r == run}
            costs[run] = math.fsum(values[0] for values in found.values())
            moved = centres[run].copy()
            for centre, (_, count, *total) in found.items():
                moved[centre] = np.array(total) / count
            if np.array_equal(moved, centres[run]):
                moving.remove(run)
            centres[run] = moved
        if not moving:
            break
    best = {}
    for (k, _), cost, found in zip(runs, costs, centres):
        if k not in best or cost < best[k][0]:
            best[k] = (cost, found)
    return best


def _sums_by_centre(points: DataFrame, centres: dict[int, np.ndarray], columns: Sequence[str]) -> dict[tuple[int, int], list[float]]:
    """For each run and centre with points nearest to it: their squared error, count and column sums.

    The sums are exact sums of what the tasks found, so their order does not matter.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {run: np.zeros((len(found), 2 + len(columns))) for run, found in centres.items()}
        for batch in batches:
            x = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(columns))])
            for run, found in centres.items():
                away = np.stack([((x - centre) ** 2).sum(axis=1) for centre in found], axis=1)
                nearest = away.argmin(axis=1)
                values = [away.min(axis=1), np.ones(len(x)), *x.T]
                sums[run] += np.stack([np.bincount(nearest, v, len(found)) for v in values], axis=1)
        rows = [(run, centre, row.tolist()) for run, found in sums.items() for centre, row in enumerate(found) if row[1]]
        arrays = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.list_(pa.float64())))]
        yield pa.RecordBatch.from_arrays(arrays, names=["run", "centre", "sums"])

    parts: dict[tuple[int, int], list] = {}
    for run, centre, sums in points.select(*columns).mapInArrow(add, "run int, centre int, sums array<double>").collect():
        parts.setdefault((run, centre), []).append(sums)
    return {key: [math.fsum(values) for values in zip(*found)] for key, found in parts.items()}


def _nearest(centres: np.ndarray, columns: Sequence[str]) -> Column:
    """The number of the centre nearest to a row, the lowest of several."""
    away = F.array(*(sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(columns, centre)), F.lit(0.0)) for centre in centres))
    return (F.array_position(away, F.array_min(away)) - 1).cast("int")


def _points(scaled: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(scaled.na.drop(subset=list(columns)))


def product_clusters(scaled: DataFrame, k: int = 4, seed: int = 42, starts: int = 3, columns: Sequence[str] = Z_COLUMNS) -> DataFrame:
    """A cluster per SKU (0..k-1, numbered by the members' mean revenue_z ascending) and
    its squared distance to the cluster mean. Several seeded starts; the lowest cost wins.
    Only the k centroids are broadcast back to the points."""
    points = _points(scaled, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        distinct = points.select(*columns).distinct().count()
        if distinct < 2:
            return points.select("sku", F.lit(0).alias("cluster"), F.lit(0.0).alias("squared_distance"))
        k = min(k, distinct)
        _, centres = _fit(points, [k], [seed + i for i in range(starts)], columns)[k]
    finally:
        points.unpersist()
    assigned = points.select("sku", *columns, _nearest(centres, columns).alias("cluster"))
    centroids = assigned.groupBy("cluster").agg(*[F.avg(c).alias(f"c_{c}") for c in columns])
    number = F.row_number().over(Window.orderBy(F.col(f"c_{columns[0]}"), "cluster")) - 1
    centroids = centroids.withColumn("_number", number.cast("int"))
    joined = assigned.join(F.broadcast(centroids), "cluster")
    sq = None
    for c in columns:
        d = (F.col(c) - F.col(f"c_{c}")) * (F.col(c) - F.col(f"c_{c}"))
        sq = d if sq is None else sq + d
    return joined.select("sku", F.col("_number").alias("cluster"), sq.alias("squared_distance"))


def cluster_elbow(scaled: DataFrame, ks: Sequence[int] = range(2, 9), seed: int = 42, starts: int = 2, columns: Sequence[str] = Z_COLUMNS) -> DataFrame:
    """Within-cluster squared error per k, with the elbow (the point furthest from the
    chord between the first and last rows after scaling both axes to [0, 1]) marked."""
    points = _points(scaled, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        distinct = points.select(*columns).distinct().count()
        fits = _fit(points, [int(k) for k in ks if k <= distinct], [seed + i for i in range(starts)], columns)
        rows = [(k, float(cost)) for k, (cost, _) in fits.items()]
    finally:
        points.unpersist()
    chosen = elbow_choice(rows)
    data = [(k, sse, k == chosen) for k, sse in rows]
    return scaled.sparkSession.createDataFrame(data, "k INT, sse DOUBLE, chosen BOOLEAN")


def elbow_choice(rows: Sequence[tuple[int, float]]) -> int | None:
    """The k furthest from the straight line through the first and last (k, sse) points,
    both scaled to [0, 1]; the smallest k on ties."""
    if not rows:
        return None
    ks = [k for k, _ in rows]
    ss = [s for _, s in rows]
    kmin, kmax, smin, smax = min(ks), max(ks), min(ss), max(ss)
    norm = [((k - kmin) / (kmax - kmin) if kmax > kmin else 0.0, (s - smin) / (smax - smin) if smax > smin else 0.0) for k, s in rows]
    (x1, y1), (x2, y2) = norm[0], norm[-1]
    dx, dy = x2 - x1, y2 - y1
    length = (dx * dx + dy * dy) ** 0.5
    best_k, best_d = None, -1.0
    for (x, y), k in zip(norm, ks):
        d = abs(dy * (x - x1) - dx * (y - y1)) / length if length > 0 else 0.0
        if d > best_d + 1e-12:
            best_k, best_d = k, d
    return best_k
