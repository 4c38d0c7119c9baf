"""Estimates of missing values, and national series built from regions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import arima as ar
from panelcast.operators import arima_core as ac
from panelcast.operators.totals import linked_totals
from panelcast.plans import forecasting, national
from tests.conftest import data_dir


def test_expected_value_between_two_neighbours():
    found, variance = ac.expected_values(np.array([4.0, np.nan, 4.0]), 0.0, [0.5], [], 1.0)
    assert found.tolist() == pytest.approx([4, 3.2, 4]) and np.sqrt(variance[1]) == pytest.approx(0.894427, abs=1e-6)


def test_likelihood_with_gaps_is_the_density_of_the_known_values():
    random = np.random.default_rng(4)
    z = random.normal(size=(3, 20))
    z[0, [3, 4, 11]] = z[1, 7] = np.nan
    n = np.array([20, 15, 20])
    z[1, 15:] = 0
    gamma = ac.arma_acov(np.array([[0.6, -0.2]] * 3), np.array([[0.5]] * 3), 20)
    found, sigma2 = ac.concentrated_loglik(gamma, z, n)
    for i in range(3):
        at = np.flatnonzero(~np.isnan(z[i, : n[i]]))
        covariance = gamma[i][np.abs(np.subtract.outer(at, at))] * sigma2[i]
        x = z[i, at]
        dense = -0.5 * (len(at) * np.log(2 * np.pi) + np.linalg.slogdet(covariance)[1] + x @ np.linalg.solve(covariance, x))
        assert found[i] == pytest.approx(dense)
    assert found[2] == pytest.approx(ac.concentrated_loglik(gamma[2:], z[2:], n[2:])[0][0])


def test_missing_gdp_is_the_same_with_years_reversed_and_other_regions_gone(spark):
    source = data_dir("sf0.001")
    rows = forecasting.estimate_missing_gdp(spark, source).collect()
    series = forecasting.gdp_series(spark, source)
    known = {}
    for r in series.collect():
        known.setdefault(r.region_id, set()).add(r.year)
    gaps = {(region, year) for region, years in known.items() for year in range(min(years), max(years)) if year not in years}
    assert gaps and {(r.region_id, r.year) for r in rows} == gaps and len(rows) == len(gaps)
    ok = {(r.region_id, r.year): r for r in rows if r.status == "ok"}
    assert ok and all(r.estimate is None for r in rows if r.status != "ok")
    some = sorted({region for region, _ in ok})[:5]
    turned = series.where(F.col("region_id").isin(some)).withColumn("year", -F.col("year"))
    back = ar.estimate_gaps(turned, 3, 1, True, ["region_id"], "year", "rgdpe").collect()
    assert {r.region_id for r in back} == set(some)
    for r in back:
        before = ok[r.region_id, -r.year]
        assert r.estimate == pytest.approx(before.estimate, rel=1e-3) and r.std_err == pytest.approx(before.std_err, rel=1e-2)


def test_hidden_values_lie_in_their_intervals(spark):
    random = np.random.default_rng(6)
    rows = []
    for k in range(60):
        x = 0.0
        for t in range(80):
            x = 0.8 * x + random.normal()
            rows.append((k, t, 50 + x))
    hidden = {(k, t): v for k, t, v in rows if t % 9 == 5}
    series = spark.createDataFrame([r for r in rows if r[:2] not in hidden], "k int, t int, v double")
    found = ar.estimate_gaps(series, 1, 0, True, ["k"], "t", "v").collect()
    assert {(r.k, r.t) for r in found} == set(hidden)
    inside = np.mean([r.lower <= hidden[r.k, r.t] <= r.upper for r in found])
    assert 0.91 < inside < 0.98


def test_odd_series_with_gaps(spark):
    rows = [("short", 1, 1.0), ("short", 3, 2.0), ("twice", 1, 1.0), ("twice", 1, 2.0), ("twice", 4, 2.0), ("whole", 1, 1.0), ("whole", 2, 1.0)]
    rows += [("flat", t, 5.0) for t in range(20) if t != 7]
    found = ar.estimate_gaps(spark.createDataFrame(rows, "k string, t int, v double"), 1, 0, True, ["k"], "t", "v").collect()
    assert sorted((r.k, r.t, r.estimate, r.status) for r in found) == [
        ("flat", 7, None, "not_converged"), ("short", 2, None, "too_short"), ("twice", 2, None, "irregular"), ("twice", 3, None, "irregular")
    ]


def linked_by_loops(regions: dict[str, dict[int, float]]) -> dict[int, float]:
    """The same series from plain loops over years and regions."""
    last = max(max(years) for years in regions.values())
    filled = {}
    for name, years in regions.items():
        value = None
        for t in range(min(years), last + 1):
            value = years.get(t, value)
            filled[name, t] = value
    x = {last: sum(filled[name, last] for name in regions)}
    for t in range(last - 1, 0, -1):
        old = [name for name, years in regions.items() if min(years) <= t]
        after = sum(filled[name, t + 1] for name in old)
        if not old or after == 0:
            break
        x[t] = x[t + 1] * sum(filled[name, t] for name in old) / after
    return x


def test_national_series_against_loops(spark):
    countries = {
        "A": {"a": {1: 100.0, 2: 110.0, 3: 121.0}, "b": {2: 50.0, 3: 55.0}},
        "B": {"c": {2: 4.0, 5: 6.0}, "d": {4: 1.0}},
        "C": {"e": {1: 3.0, 2: 0.0, 3: 2.0}, "f": {3: 1.0}},
        "D": {"g": {7: 2.0}},
    }
    rows = [(c, r, t, v) for c, regions in countries.items() for r, years in regions.items() for t, v in years.items()]
    series = spark.createDataFrame([*rows, ("E", "h", 1, None), ("A", "b", 1, None)], "c string, r string, t int, v double")
    found = {(r.c, r.t): r.v for r in linked_totals(series, ["c"], "r", "t", "v").collect()}
    assert found == pytest.approx({(c, t): v for c, regions in countries.items() for t, v in linked_by_loops(regions).items()})
    assert [found["A", t] for t in (1, 2, 3)] == pytest.approx([145.4545, 160, 176], abs=1e-4)


def test_national_forecasts(spark, tmp_path):
    rows = national.national_forecasts(spark, data_dir("sf0.001"), out=str(tmp_path)).collect()
    last = {}
    for r in rows:
        if r.kind == "observed":
            assert r.lower is None and r.upper is None
            last[r.countrycode] = max(r.year, last.get(r.countrycode, 0))
    models = {(m.countrycode, m.model): m.status for m in spark.read.parquet(f"{tmp_path}/models").collect()}
    assert set(models) == {(c, m) for c in last for m in ("arma31", "auto")}
    expected = {(c, y, m) for (c, m), status in models.items() if status == "ok" for y in range(last[c] + 1, 2029)}
    assert {(r.countrycode, r.year, r.kind) for r in rows if r.kind != "observed"} == expected
    assert all(r.lower < r.value < r.upper for r in rows if r.kind != "observed")
