"""Pairwise-complete Pearson correlation against a brute-force computation, on made-up
rows with missing values in different patterns, a constant column and a large offset."""

import math
import random

import numpy as np
import pytest

from orderlens.operators.distributions import correlation_matrix

COLUMNS = ("a", "b", "c", "flat", "far", "rare")


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a = rnd.gauss(0, 1)
        b = 2 * a + rnd.gauss(0, 0.5) if i % 7 else None
        c = rnd.uniform(-3, 3) if i % 5 else None
        far = 1e9 + a * 1e-3 + rnd.gauss(0, 1e-4)
        rare = float(i) if i == 3 else None
        rows.append((a, b, c, 4.25, far, rare))
    return rows


def _brute(rows, x, y):
    pairs = [(r[x], r[y]) for r in rows if r[x] is not None and r[y] is not None]
    if len(pairs) < 2:
        return None
    xs, ys = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
    if xs.min() == xs.max() or ys.min() == ys.max():
        return None
    return float(np.corrcoef(xs, ys)[0, 1])


@pytest.mark.parametrize("max_patterns", [4096, 1])
def test_matches_brute_force(spark, max_patterns):
    rows = _rows()
    df = spark.createDataFrame(rows, ", ".join(f"{c} DOUBLE" for c in COLUMNS))
    result = correlation_matrix(df, COLUMNS, prepared=True, max_patterns=max_patterns)
    got = {(r["column_x"], r["column_y"]): r["r"] for r in result.collect()}
    assert len(got) == len(COLUMNS) ** 2
    for i, x in enumerate(COLUMNS):
        for j, y in enumerate(COLUMNS):
            want = _brute(rows, i, j)
            have = got[(x, y)]
            if want is None:
                assert have is None, (x, y, have)
            else:
                assert have is not None and math.isclose(have, want, rel_tol=1e-6, abs_tol=1e-9), (x, y, have, want)
    assert got[("a", "a")] == 1.0
    assert got[("a", "far")] > 0.99


def test_empty_input_gives_nulls(spark):
    df = spark.createDataFrame([], "a DOUBLE, b DOUBLE")
    got = correlation_matrix(df, ("a", "b"), prepared=True).collect()
    assert len(got) == 4 and all(r["r"] is None for r in got)
