"""Diagnostics: worked cases, and checks of the per-series routines against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions import sequences as sq


def _series(spark, values, key="a", start=1950):
    rows = [(key, start + i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, t int, v double")


def plain_acf(x, lags):
    c = x - x.mean()
    return np.array([c[k:] @ c[: len(c) - k] for k in range(lags + 1)]) / (c @ c)


def plain_kpss(x):
    m, e = len(x), x - x.mean()
    lags = int(4 * (m / 100) ** 0.25)
    spread = e @ e + 2 * sum((1 - j / (lags + 1)) * (e[j:] @ e[:-j]) for j in range(1, lags + 1))
    return (np.cumsum(e) ** 2).sum() / (m * spread)


def test_kpss_worked_case(spark):
    x = F.array(*map(F.lit, np.arange(1, 21.0).tolist()))
    eta, d = spark.range(1).select(sq.kpss_eta(x), sq.differencing_order(x)).first()
    assert eta == pytest.approx(0.770857, abs=1e-6) and d == 1


def test_series_statistics_match_plain_versions(spark):
    rng = np.random.default_rng(4)
    walks = [np.cumsum(np.cumsum(rng.normal(size=n)) if i % 3 == 0 else rng.normal(size=n)) if i % 3 < 2 else rng.normal(size=n) for i, n in enumerate(range(4, 90, 3))]
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(walks)], "i int, x array<double>")
    x = F.col("x")
    lags = F.floor(F.size(x) / 2).cast("int")
    found = rows.select("i", sq.kpss_eta(x).alias("eta"), sq.differencing_order(x).alias("d"), sq.autocorrelations(x, lags).alias("r"))
    for r in found.withColumn("pacf", sq.partial_autocorrelations(F.col("r"))).collect():
        values = walks[r.i]
        assert r.eta == pytest.approx(plain_kpss(values))
        etas = [plain_kpss(values), plain_kpss(np.diff(values))]
        assert r.d == (0 if etas[0] <= 0.463 else 1 if etas[1] <= 0.463 else 2)
        acf = plain_acf(values, len(values) // 2)
        assert r.r == pytest.approx(acf.tolist())
        # The last coefficient of the autoregression of each order.
        for k in range(1, len(acf)):
            system = acf[np.abs(np.subtract.outer(np.arange(k), np.arange(k)))]
            assert r.pacf[k] == pytest.approx(np.linalg.solve(system, acf[1 : k + 1])[-1], abs=1e-6)
