"""ARIMA: the likelihood against a dense normal density, recovery, forecasts and the search law."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions import sequences as sq
from panelcast.operators import arima as ar
from panelcast.operators import arima_core as ac
from panelcast.plans import forecasting as fj
from tests.conftest import data_dir


def _simulate(rng, phi, theta, n, mu=0.0, burn=300):
    e = rng.normal(size=n + burn)
    x = np.zeros(n + burn)
    for t in range(n + burn):
        x[t] = e[t] + sum(a * x[t - i - 1] for i, a in enumerate(phi) if t - i - 1 >= 0) + sum(
            b * e[t - j - 1] for j, b in enumerate(theta) if t - j - 1 >= 0
        )
    return x[burn:] + mu


def test_exact_likelihood_matches_dense_normal():
    rng = np.random.default_rng(2)
    x = _simulate(rng, [0.5, 0.2, -0.1], [0.4], 35)
    phi, theta = np.array([[0.5, 0.2, -0.1]]), np.array([[0.4]])
    gam = ac.arma_acov(phi, theta, 35)[0]
    cov = np.array([[gam[abs(i - j)] for j in range(35)] for i in range(35)]) * 2.5
    _, logdet = np.linalg.slogdet(cov)
    dense = -0.5 * (35 * np.log(2 * np.pi) + logdet + x @ np.linalg.solve(cov, x))
    pred, var, _ = ac.innovations(ac.arma_acov(phi, theta, 35), x[None, :], np.array([35]))
    e, v = x - pred[0, :35], var[0, :35] * 2.5
    assert -0.5 * np.sum(np.log(2 * np.pi * v) + e * e / v) == pytest.approx(dense, rel=1e-10)


@pytest.mark.parametrize("p, q, with_mean", [(3, 1, True), (0, 2, False), (5, 5, True), (2, 0, True)])
def test_likelihood_and_its_slope(p, q, with_mean):
    rng = np.random.default_rng(8)
    series = [rng.standard_normal(n) for n in (30, 45, 45)]
    series[1][[4, 5, 20]] = np.nan
    likelihood, rows = ac.Likelihood(series, p, q, with_mean), np.arange(3)
    x = rng.uniform(-1, 1, (3, p + q))
    f, slope, mu, sigma2 = likelihood(x, rows)
    for b, z in enumerate(series):
        r, known = np.tanh(x[b])[:, None], ~np.isnan(z)
        phi, theta = ac.partial_models(r[:p])[p].T, -ac.partial_models(r[p:])[q].T
        gamma = ac.arma_acov(phi, theta, len(z))[0]
        covariance = sigma2[b] * gamma[np.abs(np.subtract.outer(np.arange(len(z)), np.arange(len(z))))][np.ix_(known, known)]
        e = z[known] - mu[b]
        dense = 0.5 * (np.log(2 * np.pi) * len(e) + np.linalg.slogdet(covariance)[1] + e @ np.linalg.solve(covariance, e))
        assert f[b] * len(e) == pytest.approx(dense, rel=1e-9)
        assert not with_mean or np.linalg.solve(covariance, e).sum() == pytest.approx(0, abs=1e-6)
    for j in range(p + q):
        step = 1e-5 * np.eye(p + q)[j]
        change = (likelihood(x + step, rows)[0] - likelihood(x - step, rows)[0]) / 2e-5
        assert slope[:, j] == pytest.approx(change, abs=1e-6)


def test_work_of_a_fit_grows_with_the_length_of_a_series():
    steps = []
    for n in (400, 1600):
        likelihood = ac.Likelihood([np.random.default_rng(1).standard_normal(n)] * 60, 3, 1, True)
        x, rows = np.full((60, 4), 0.3), np.arange(60)
        likelihood(x, rows)
        start = time.process_time()
        for _ in range(5):
            likelihood(x, rows)
        steps.append(time.process_time() - start)
    assert steps[1] < 9 * steps[0]


def test_parameter_recovery():
    rng = np.random.default_rng(5)
    xs = [_simulate(rng, [0.6, -0.3], [], 400, mu=10) for _ in range(4)]
    fits = ac.fit_many(xs, [(2, 0, 0, True)] * 4)
    est = np.array([f.ar for f in fits])
    assert all(f.status == "ok" for f in fits)
    assert np.allclose(est.mean(axis=0), [0.6, -0.3], atol=0.08)
    assert np.mean([f.mean for f in fits]) == pytest.approx(10, abs=0.3)


def test_forecast_worked_case(spark):
    models = spark.createDataFrame(
        [("a", "ar1", 1, 0, 0, 10.0, [0.5], [], 4.0, 1952, "ok")],
        "k string, model string, p int, d int, q int, mean double, ar array<double>, ma array<double>, sigma2 double, last_year int, status string",
    )
    series = spark.createDataFrame([("a", 1950, 9.0), ("a", 1951, 11.0), ("a", 1952, 14.0)], "k string, t int, v double")
    fc = ar.arima_predict(models, series, ["k"], "t", "v", end=1955).where("step >= 1").orderBy("step").collect()
    assert [r.prediction for r in fc] == pytest.approx([12, 11, 10.5])
    assert [r.std_err for r in fc] == pytest.approx([2, 2.236068, 2.291288], abs=1e-6)
    assert [r.year for r in fc] == [1953, 1954, 1955]


def test_interval_coverage():
    rng = np.random.default_rng(11)
    hits, total = 0, 0
    xs = [_simulate(rng, [0.7], [], 81, mu=3) for _ in range(200)]
    fits = ac.fit_many([x[:80] for x in xs], [(1, 0, 0, True)] * 200)
    models = [(1, 0, 0, f.mean, f.ar, f.ma, f.sigma2) for f in fits]
    preds = ac.predict_many([x[:80] for x in xs], models, [1] * 200)
    for x, (predicted, variance) in zip(xs, preds):
        total += 1
        hits += abs(x[80] - predicted[80]) <= 1.959964 * np.sqrt(variance[80])
    assert 0.88 <= hits / total <= 0.99


def test_auto_search_law(spark):
    cands = fj.auto_arima_candidates(spark, data_dir("sf0.001")).collect()
    by_region = {}
    for r in cands:
        by_region.setdefault(r.region_id, []).append(r)
    for rows in by_region.values():
        assert len({r.d for r in rows}) == 1
        chosen = [r for r in rows if r.chosen]
        if any(r.status == "ok" for r in rows):
            assert len(chosen) == 1
            c = chosen[0]
            ok = {(r.p, r.q, r.with_mean): r.aic for r in rows if r.status == "ok"}
            for (p, q, wm), aic in ok.items():
                near = abs(p - c.p) <= 1 and abs(q - c.q) <= 1 and ((p, q) != (c.p, c.q) or wm != c.with_mean)
                if near and (wm == c.with_mean or (p, q) == (c.p, c.q)):
                    assert aic >= c.aic - 1e-9
        starts = {(2, 2), (0, 0), (1, 0), (0, 1)}
        assert starts <= {(r.p, r.q) for r in rows}


def test_select_model_worked_case(spark):
    scores = spark.createDataFrame(
        [(1, f, m, v) for f, (a, b) in enumerate([(1.0, 3.0), (1.0, 3.0), (4.0, 3.0)], start=1) for m, v in (("arma31", a), ("auto", b))],
        "region_id int, fold int, model string, mse double",
    )
    r = fj.choose_model(scores).collect()[0]
    assert r.winner == "arma31" and r.winner_last == "auto" and r.n_folds == 3 and r.last_fold == 3


def test_fit_statuses_and_recovery_on_panel(spark):
    models = fj.fixed_models(spark, data_dir("sf0.001")).collect()
    assert {m.status for m in models} <= {"ok", "irregular", "too_short", "not_converged"}
    for m in models:
        if m.status == "ok":
            k = m.p + m.q + (1 if m.model in ("ar2", "ar3", "arma31") else 0) + 1
            assert m.aic == pytest.approx(-2 * m.loglik + 2 * k)
            assert ac.max_inverse_root(m.ar, True) < 1 and ac.max_inverse_root(m.ma, False) <= 1


def test_summary_identities(spark):
    rows = fj.model_summary(spark, data_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        if r.std_err:
            assert r.z == pytest.approx(r.estimate / r.std_err)
            assert r.lower == pytest.approx(r.estimate - 1.959964 * r.std_err, rel=1e-6)


def test_fitting_in_small_chunks_gives_the_same_models(spark, monkeypatch):
    series = fj.gdp_series(spark, data_dir("sf0.001"), 1950, 2010)
    orders = fj.fixed_orders(spark, data_dir("sf0.001"), fj.FIXED_MODEL)

    def fitted():
        rows = ar.fit_arima(series, orders, ["region_id"], "year", "rgdpe", n_partitions=2).collect()
        return {r.region_id: (r.status, r.aic) for r in rows}

    whole = fitted()
    monkeypatch.setattr(ar, "CHUNK", 2)
    chunked = fitted()
    assert chunked.keys() == whole.keys()
    for k, (status, aic) in whole.items():
        assert chunked[k][0] == status
        assert (aic is None and chunked[k][1] is None) or chunked[k][1] == pytest.approx(aic, rel=1e-9)


def test_fits_reach_the_best_of_many_restarts(spark, monkeypatch):
    series = fj.gdp_series(spark, data_dir("sf0.001")).toPandas().sort_values(["region_id", "year"])
    values = [g["rgdpe"].to_numpy() for _, g in series.groupby("region_id")][:12]
    found = ac.fit_many(values, [(3, 0, 1, True)] * len(values))
    random = np.random.default_rng(5)
    monkeypatch.setattr(ac, "SPREAD", 0)
    monkeypatch.setattr(ac, "STAGES", [((25, 15), (3, 200))] * 3)
    monkeypatch.setattr(ac, "_starts", lambda zs, p, q: list(random.uniform(-0.95, 0.95, (25, p + q))))
    for own, other in zip(found, ac.fit_many(values, [(3, 0, 1, True)] * len(values))):
        if other.status == "ok":
            assert own.status == "ok" and own.loglik > other.loglik - 0.01


def test_fits_with_one_ma_term_take_few_steps(monkeypatch):
    random, rows, evaluated = np.random.default_rng(4), [], ac.Likelihood.__call__
    monkeypatch.setattr(ac.Likelihood, "__call__", lambda self, x, owner: rows.append(len(x)) or evaluated(self, x, owner))
    fits = ac.fit_many([np.cumsum(random.standard_normal(70)) for _ in range(40)], [(3, 0, 1, True)] * 40)
    assert all(fit.status == "ok" for fit in fits) and sum(rows) < 120 * 40


def test_a_search_that_gains_nothing_ends():
    calls = []

    def flat(x, owner):
        calls.append(len(x))
        return np.ones(len(x)), np.full(x.shape, 0.01)

    _, _, converged, _ = ac.minimise(np.zeros((1, 2)), flat, np.arange(1))
    assert not converged[0] and len(calls) < 50


def test_tasks_of_a_search_get_few_orders(spark):
    series = spark.range(40).select("id", F.transform(F.sequence(F.lit(1), F.lit(25)), lambda t: F.sin(t * t + F.col("id"))).alias("values"))
    orders = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("p")
    rows = series.select("*", orders, F.lit(0).alias("d"), F.lit(0).alias("q"), F.lit(True).alias("with_mean"))
    found = ar.fitted(rows, ["id"], n_partitions=8, by_order=True)
    assert found.where("fit.status is not null").count() == 320
    assert found.select(F.spark_partition_id(), "p").distinct().count() <= 16


def test_standard_errors_of_many_fits_side_by_side(monkeypatch):
    random, passes, filtered = np.random.default_rng(6), [], ac.innovations
    series = [_simulate(random, [0.6], [], n, mu=5) for n in [200, 150, 200] * 10]
    orders = [(1, 0, 0, True)] * 30
    fits = ac.fit_many(series, orders)
    alone = [ac.opg_std_errors([x], orders[:1], [fit])[0] for x, fit in zip(series, fits)]
    monkeypatch.setattr(ac, "innovations", lambda *args: passes.append(1) or filtered(*args))
    together = ac.opg_std_errors(series, orders, fits)
    assert len(passes) < 5
    for x, fit, one, errors in zip(series, fits, alone, together):
        assert errors == pytest.approx(one)
        assert errors[1] == pytest.approx(np.sqrt((1 - fit.ar[0] ** 2) / len(x)), rel=0.5)
    assert ac.opg_std_errors(series[:1], orders[:1], [ac.Fit("not_converged")]) == [None]


def test_long_series_and_high_order():
    random = np.random.default_rng(3)
    shocks = random.standard_normal(6000)
    x = np.zeros(6000)
    for t in range(1, 6000):
        x[t] = 0.7 * x[t - 1] + shocks[t]
    short, long = ac.fit_many([x[:400], x], [(6, 0, 0, True), (1, 0, 0, True)])
    assert short.status == "ok" and len(short.ar) == 6
    assert abs(long.ar[0] - 0.7) < 0.03 and abs(long.sigma2 - 1) < 0.05
    # The settled filter gives the likelihood of the plain AR(1) formula.
    z = x - long.mean
    e = z[1:] - long.ar[0] * z[:-1]
    v0 = 1 / (1 - long.ar[0] ** 2)
    exact = -0.5 * (6000 * np.log(2 * np.pi * long.sigma2) + np.log(v0) + (z[0] ** 2 / v0 + e @ e) / long.sigma2)
    assert abs(exact - long.loglik) < 1e-6


@pytest.mark.parametrize("d", [0, 1, 2])
def test_forecast_variance_from_the_values_there_are(d):
    # The errors of the best predictions from the past, by the whole covariance matrix of past and future.
    phi, theta, n, h = [0.5, 0.3], [0.8], 4, 6
    gamma = ac.arma_acov(np.array([phi]), np.array([theta]), n + h)[0]
    covariance = gamma[np.abs(np.subtract.outer(np.arange(n + h), np.arange(n + h)))]
    past, both, future = covariance[:n, :n], covariance[:n, n:], covariance[n:, n:]
    left = future - both.T @ np.linalg.solve(past, both)
    sums = np.linalg.matrix_power(np.tri(h), d)
    x = np.arange(n + d, dtype=float) ** 2
    _, variance = ac.predict_many([x], [(2, d, 1, 0.0, phi, theta, 2.0)], [h])[0]
    assert np.allclose(variance[n + d :], 2 * np.diag(sums @ left @ sums.T))


def test_constant_series_is_not_differenced(spark):
    rows = spark.createDataFrame([([value] * 61,) for value in (0.1, 1 / 3, 1e9 + 0.7)], "x array<double>")
    assert {tuple(r) for r in rows.select(sq.kpss_eta(F.col("x")), sq.differencing_order(F.col("x"))).collect()} == {(None, 0)}


def test_forecast_of_all_series_resumes_and_follows_the_source(spark, tmp_path, monkeypatch):
    source, out = tmp_path / "data", tmp_path / "out"
    panel = spark.read.parquet(f"{data_dir('sf0.001')}/econ_panel.parquet")
    few = panel.where(F.col("region_id").isin([r[0] for r in panel.select("region_id").distinct().orderBy("region_id").limit(4).collect()]))
    few.write.parquet(f"{source}/econ_panel.parquet")
    written = []
    write = fj.write_table

    def stop(df, path, *rest):
        if len(written) == 7:
            raise RuntimeError("stopped within the search")
        written.append(path)
        return write(df, path, *rest)

    monkeypatch.setattr(fj, "write_table", stop)
    with pytest.raises(RuntimeError):
        fj.forecast_all_series(spark, str(source), str(out))
    before = set(written)
    assert any("round_1" in path for path in before)
    written = [""] * 8  # no stop any more
    first = fj.forecast_all_series(spark, str(source), str(out))
    # Only the table that was cut off by the stop may be written again.
    assert len(before & set(written)) <= 1 and first.select("region_id").distinct().count() == 4
    written = [""] * 8
    assert fj.forecast_all_series(spark, str(source), str(out)).count() == first.count() and len(written) == 8
    whole = fj.forecast_all_series(spark, str(source), str(tmp_path / "other"))
    assert sorted(map(str, whole.collect())) == sorted(map(str, first.collect()))
    before = {(r.region_id, r.year): r.prediction for r in first.collect()}
    few.withColumn("rgdpe", F.col("rgdpe") * 2).write.parquet(f"{tmp_path}/more/econ_panel.parquet")
    second = fj.forecast_all_series(spark, f"{tmp_path}/more", str(out))
    after = {(r.region_id, r.year): r.prediction for r in second.collect()}
    assert set(after) == set(before)
    assert all(v is None or abs(after[k] / v - 2) < 0.05 for k, v in before.items())
    assert first.count() == len(before)  # the earlier result is still there


def test_forecast_of_one_region(spark):
    region = fj.gdp_series(spark, data_dir("sf0.001")).agg(F.min("region_id")).first()[0]
    one = fj.gdp_series(spark, data_dir("sf0.001"), region=region)
    assert f"EqualTo(region_id,{region})" in one._jdf.queryExecution().toString()
    forecasts = fj.arima_forecast(spark, data_dir("sf0.001"), region=region)
    assert {r.region_id for r in forecasts.collect()} == {region}


def test_select_model_from_given_scores(spark):
    rows = [(1, 1, "arma31", 1.0), (1, 1, "auto", 2.0), (2, 1, "arma31", 2.0), (2, 1, "auto", 2.0)]
    scores = spark.createDataFrame(rows, "region_id bigint, fold int, model string, mse double")
    assert {r.region_id: r.winner for r in fj.select_model(spark, "unused", scores).collect()} == {1: "arma31", 2: "auto"}


def test_a_round_of_the_search_is_not_read_again_by_later_ones(spark):
    rng = np.random.default_rng(5)
    values = {i: _simulate(rng, [0.6, -0.5, 0.4], [0.5 * (i % 2)], 60, mu=10.0) for i in range(6)}
    series = spark.createDataFrame([(i, 1950 + t, float(x)) for i, xs in values.items() for t, x in enumerate(xs)], "id int, year int, v double")
    read, rounds, sizes = spark.sparkContext.accumulator(0), [], []

    @F.udf("int")
    def counted(number):
        read.add(1)
        return number

    def keep(rows, name):
        saved = ar.checkpointed(rows)
        if name == "round_0":
            sizes.append(saved.count())
            return saved.withColumn("round", counted.asNondeterministic()("round"))
        rounds.append(name)
        return saved

    models = ar.auto_arima(series, ["id"], "year", "v", keep=keep).collect()
    assert {m.status for m in models} == {"ok"} and len(rounds) > 4
    # Once each for whether it is empty, for the best orders and for the chosen models.
    assert read.value <= 3 * sizes[0]
