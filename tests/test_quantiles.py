"""Exact distributed quantiles against NumPy, including a value holding a third of all rows."""

import numpy as np
import pytest

from orderlens.functions.quantiles import exact_quantiles, grouped_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]


@pytest.mark.parametrize("kind", ["uniform", "hot", "ties", "tiny"])
def test_exact_quantiles_match_numpy(spark, kind):
    rng = np.random.default_rng(7)
    if kind == "uniform":
        values = rng.normal(600, 250, 20_000)
    elif kind == "hot":
        values = np.concatenate([rng.exponential(500, 14_000), np.full(7_000, 605.0)])
    elif kind == "ties":
        values = rng.integers(0, 20, 9_999).astype(float)
    else:
        values = np.array([3.0])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x DOUBLE")
    got = exact_quantiles(df, PROBS, "x", buckets=64, finish_rows=500)["x"]
    want = np.quantile(values, PROBS)
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_empty_column_gives_none(spark):
    df = spark.createDataFrame([(None,)], "x DOUBLE")
    assert exact_quantiles(df, [0.5], "x")["x"] == [None]


def test_grouped_quantiles(spark):
    rng = np.random.default_rng(3)
    rows = [(g, int(v)) for g in ("a", "b", "c") for v in rng.integers(0, 200, 300 if g != "c" else 1)]
    df = spark.createDataFrame(rows, "g STRING, v INT")
    got = {r["g"]: (r["p50"], r["p99"]) for r in grouped_quantiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g], dtype=float)
        assert np.allclose(got[g], np.quantile(vals, [0.5, 0.99]))


@pytest.mark.parametrize("nulls", [0, 1, 50, 5_000])
@pytest.mark.parametrize("p", [0.5, 0.9, 0.99, 1.0])
def test_median_and_filled_quantile_match_numpy(spark, nulls, p):
    from orderlens.operators.cleaning import median_and_filled_quantile

    rng = np.random.default_rng(nulls)
    values = np.concatenate([np.round(rng.exponential(600, 3_000), 2), np.full(1_500, 605.0)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)] * nulls, "x DOUBLE")
    rows = len(values) + nulls
    median, q = median_and_filled_quantile(df, "x", rows, len(values), float(values.min()), float(values.max()), p)
    filled = np.concatenate([values, np.full(nulls, np.median(values))])
    assert median == pytest.approx(np.median(values), abs=1e-9)
    assert q == pytest.approx(np.quantile(filled, p), abs=1e-9)


def test_several_columns_in_one_search(spark):
    rng = np.random.default_rng(11)
    a = rng.normal(0, 1, 6_000)
    b = np.concatenate([rng.integers(0, 5, 3_000), rng.uniform(-1e6, 1e6, 3_000)])
    rows = [(float(x), float(y)) for x, y in zip(a, b)] + [(None, 1.5), (2.5, None)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE")
    probs = {"a": [0.1, 0.5, 0.9], "b": [0.25, 0.5, 0.75, 0.999]}
    got = exact_quantiles(df, probs, buckets=32, finish_rows=200)
    a_all = np.append(a, 2.5)
    b_all = np.append(b, 1.5)
    assert np.allclose(got["a"], np.quantile(a_all, probs["a"]), rtol=0, atol=1e-9)
    assert np.allclose(got["b"], np.quantile(b_all, probs["b"]), rtol=0, atol=1e-6)
