"""Clustering by its invariants and Holt-Winters against a direct computation."""

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from orderlens.operators import forecasting, segmentation
from orderlens.plans import segments
from orderlens.plans.common import cleaned_lines


def test_scaled_features_have_zero_mean_unit_deviation(spark, odd_dir):
    z = segments.scale_features(spark, odd_dir).toPandas()
    for c in segmentation.Z_COLUMNS:
        assert abs(z[c].mean()) < 1e-9
        assert abs(z[c].std(ddof=0) - 1) < 1e-9 or abs(z[c].std(ddof=0)) < 1e-12


def test_clusters_are_a_local_optimum(spark, odd_dir):
    scaled = segments.scale_features(spark, odd_dir)
    got = segmentation.product_clusters(scaled, k=4).toPandas()
    pts = scaled.toPandas().set_index("sku").loc[got["sku"], list(segmentation.Z_COLUMNS)].to_numpy()
    labels = got["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    centroids = np.array([pts[labels == c].mean(axis=0) for c in range(4)])
    dist = ((pts[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assert np.allclose(got["squared_distance"], dist[np.arange(len(pts)), labels])
    assert np.all(dist[np.arange(len(pts)), labels] <= dist.min(axis=1) + 1e-9)
    revenue_z = [pts[labels == c, 0].mean() for c in range(4)]
    assert revenue_z == sorted(revenue_z)
    # within 10 % of the best of ten independent starts
    vec = VectorAssembler(inputCols=list(segmentation.Z_COLUMNS), outputCol="features").transform(scaled)
    best = min(KMeans(k=4, seed=s, maxIter=100, tol=0.0).fit(vec).summary.trainingCost for s in range(100, 110))
    assert got["squared_distance"].sum() <= 1.1 * best + 1e-9


def test_order_lines_are_grouped_once_for_clustering(spark, odd_dir):
    for result in (segments.scale_features(spark, odd_dir), segments.product_clusters(spark, odd_dir)):
        assert result.inputFiles() and not any("order_lines" in file for file in result.inputFiles())


def test_elbow_marks_exactly_one_k(spark, odd_dir):
    got = segments.cluster_elbow(spark, odd_dir).toPandas()
    assert list(got["k"]) == list(range(2, 9))
    assert got["chosen"].sum() == 1


def test_elbow_choice_is_farthest_from_chord():
    assert segmentation.elbow_choice([(2, 100.0), (3, 40.0), (4, 30.0), (5, 25.0)]) == 3
    assert segmentation.elbow_choice([(2, 10.0), (3, 10.0)]) == 2


def _direct_holt_winters(y, s=12, h=3, a=0.3, b=0.1, g=0.1):
    level = sum(y[:s]) / s
    trend = (sum(y[s : 2 * s]) / s - level) / s
    season = [y[i] - level for i in range(s)]
    for t in range(s, len(y)):
        new = a * (y[t] - season[t - s]) + (1 - a) * (level + trend)
        trend = b * (new - level) + (1 - b) * trend
        season.append(g * (y[t] - new) + (1 - g) * season[t - s])
        level = new
    n = len(y)
    return [level + k * trend + season[n - s + ((k - 1) % s)] for k in range(1, h + 1)]


def test_holt_winters_per_series_matches_direct_recursion(spark, odd_dir):
    lines = cleaned_lines(spark, odd_dir)
    got = forecasting.forecast_holt_winters(lines, by="category").toPandas()
    pdf = lines.where("status_group = 'DELIVERED' AND order_date <> DATE '1970-01-01'").select("category", "order_date", "amount").toPandas()
    pdf["month"] = pd.to_datetime(pdf["order_date"]).dt.to_period("M")
    months = pd.period_range(pdf["month"].min(), pdf["month"].max(), freq="M")
    assert len(months) >= 24
    for key, group in pdf.groupby("category"):
        y = group.groupby("month")["amount"].sum().reindex(months, fill_value=0.0).to_list()
        want = _direct_holt_winters(y)
        have = got[got["series_key"] == key].sort_values("period")["forecast"].to_list()
        assert np.allclose(have, want, rtol=1e-9, atol=1e-6), key
    assert set(got["period"]) == {str(months[-1] + k) for k in (1, 2, 3)}


def test_short_series_fall_back_to_linear(spark):
    rows = [("DELIVERED", "2022-01-15", 10.0), ("DELIVERED", "2022-02-15", 20.0), ("DELIVERED", "2022-03-15", 30.0)]
    lines = spark.createDataFrame(rows, "status_group STRING, order_date STRING, amount DOUBLE").selectExpr(
        "status_group", "to_date(order_date) AS order_date", "amount"
    )
    got = forecasting.forecast_holt_winters(lines).orderBy("period").toPandas()
    assert list(got["period"]) == ["2022-04", "2022-05", "2022-06"]
    assert np.allclose(got["forecast"], [40.0, 50.0, 60.0])


def test_rfm_segments_rules(spark):
    rows = [(1, 5, 5, 5), (2, 3, 4, 1), (3, 2, 3, 5), (4, 4, 2, 1), (5, 3, 3, 3)]
    scores = spark.createDataFrame(rows, "customer_id BIGINT, r_score INT, f_score INT, m_score INT")
    got = dict((r[0], r[1]) for r in segmentation.rfm_segments(scores).select("customer_id", "segment").collect())
    assert got == {1: "Champions", 2: "Loyal Customers", 3: "At Risk", 4: "New Customers", 5: "Regular Customers"}


def test_all_clusterings_move_together(spark):
    """One pass over the products moves the centres of every k, so passes do not add up over k."""
    rng = np.random.default_rng(1)
    rows = [(str(i), *map(float, rng.normal(size=4))) for i in range(300)]
    scaled = spark.createDataFrame(rows, ["sku", *segmentation.Z_COLUMNS])
    spark.sparkContext.setJobGroup("elbow", "all clusterings")
    got = segmentation.cluster_elbow(scaled).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("elbow"))
    spark.sparkContext.setJobGroup("", "")
    assert [r.k for r in got] == list(range(2, 9))
    assert all(a.sse > b.sse for a, b in zip(got, got[1:]))
    print("jobs", jobs)
    assert jobs < 250
