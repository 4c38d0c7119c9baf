"""Splits and regression jobs: reference SQL, worked cases and numpy cross-checks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.operators import splits
from panelcast.sources.panel import largest_country


def test_fold_sizes_worked_case(spark):
    df = spark.createDataFrame([("a", 1950 + i) for i in range(74)], "k string, t int")
    folds = splits.expanding_folds(df, ["k"], "t").groupBy("fold", "role").agg(F.count("*").alias("n"), F.min("t").alias("first"))
    got = {(r.fold, r.role): (r.n, r.first) for r in folds.collect()}
    assert [got[(i, "train")][0] for i in range(1, 6)] == [14, 26, 38, 50, 62]
    assert [got[(i, "test")] for i in range(1, 6)] == [(12, 1964), (12, 1976), (12, 1988), (12, 2000), (12, 2012)]


def test_random_split_sizes_and_stability(spark):
    parts = spark.createDataFrame([(k, t) for k in ("a", "b") for t in range(74 if k == "a" else 3)], "k string, t int")
    one = splits.random_split(parts, ["k"], "t")
    counts = {(r.k, r.role): r.n for r in one.groupBy("k", "role").agg(F.count("*").alias("n")).collect()}
    assert counts[("a", "test")] == 15 and counts[("a", "train")] == 59
    assert counts[("b", "test")] == 1
    # The same rows are chosen whatever the partitioning and whatever other series exist.
    other = splits.random_split(parts.where("k = 'a'").repartition(7), ["k"], "t")
    a = {(r.t, r.role) for r in one.where("k = 'a'").collect()}
    assert a == {(r.t, r.role) for r in other.collect()}


def plain_predictions(train, rows):
    """Least squares by NumPy on year, emp and hc; None if the features are collinear."""
    def design(g):
        return np.column_stack([np.ones(len(g)), (g.year - 1985) / 20, g.emp, g.hc])

    x = design(train)
    if np.linalg.matrix_rank(x / np.maximum(abs(x).max(axis=0), 1e-300), tol=1e-6) < 4:
        return None
    return design(rows) @ np.linalg.lstsq(x, train.rgdpo.to_numpy(), rcond=None)[0]


def check_scores(found, split, panel):
    """Predictions for 2023-2028, r2 and rmse of each region against NumPy."""
    compared = 0
    for region, g in found.groupby("region_id"):
        own = split[split.region_id == region]
        train, test = own[own.role == "train"], own[own.role == "test"]
        want = plain_predictions(train, test) if len(train) > 5 else None
        if want is None:
            continue
        compared += 1
        squares = (test.rgdpo - want) ** 2
        scale = abs(own.rgdpo).max()
        assert np.allclose(g.rmse, math.sqrt(squares.mean()), rtol=1e-4, atol=1e-5 * scale)
        if len(test) > 1:
            assert np.allclose(g.r2, 1 - squares.sum() / ((test.rgdpo - test.rgdpo.mean()) ** 2).sum(), rtol=1e-4, atol=1e-4)
        last = panel[(panel.region_id == region) & (panel.year == 2023)]
        if len(last) and last[["emp", "hc"]].notna().all(axis=None):
            future = g[g.year.between(2023, 2028) & g.actual.isna()].sort_values("year")
            assert future.year.tolist() == list(range(2023, 2029)) and (future.emp == last.emp.iloc[0]).all()
            assert np.allclose(future.prediction, plain_predictions(train, future), rtol=1e-5, atol=1e-5 * scale)
        else:
            assert g[g.actual.isna()].prediction.isna().all()
    assert compared >= 0.8 * found.region_id.nunique() > 0
