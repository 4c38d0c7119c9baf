"""ARIMA over many series: fitting, the automatic order search, and prediction.

Series come as long rows (keys, time, value) and are gathered into one row each, as
arrays. A fit is one row too: a series with the order to fit. Rows are dealt out by
series and order, so the fits of a series are shared by many tasks, and each task
fits its rows in vectorised batches (see :mod:`panelcast.operators.arima_core`).
Only a fit and the filter behind predictions run in Python; the search over orders,
differencing, shock weights and intervals are DataFrame work.

Model tables carry one row per series and model:
keys, model, p, d, q, with_mean, mean, ar, ma, sigma2, std_err, loglik, aic,
n_obs, last_year, status. ``status`` is 'ok', 'too_short',
'irregular' (repeated or skipped periods) or 'not_converged'; a bad series
gets a row with that status instead of failing the job.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sequences import differencing_order, running_sum, shock_weights
from panelcast.operators import arima_core as ac
from panelcast.session import checkpointed, ship_package

# Series or fits that are worked on side by side.
CHUNK = 1024
# Fits of a search that a task gets, if there are more than enough for all cores.
TASK_FITS = 256
Z95 = 1.959963984540054
# Fits with a root this close to one, seen from inside, are not chosen.
LARGEST_ROOT = 0.99

ORDER = ("p", "d", "q", "with_mean")
FIT = "mean double, ar array<double>, ma array<double>, sigma2 double, std_err array<double>, loglik double, aic double, root double, status string"
FITTED = ("mean", "ar", "ma", "sigma2", "std_err", "loglik", "aic")
CANDIDATE = "struct<p: int, q: int, with_mean: boolean>"


def default_partitions(df: DataFrame) -> int:
    """Partitions for the fitting stage: two for each core, as fits cost less the more of them a task works on side by side."""
    return 2 * df.sparkSession.sparkContext.defaultParallelism


def series_rows(series: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """One row per series: keys, years and values in order, n_obs, last_year, and a status if it can't be fitted."""
    points = F.array_sort(F.collect_list(F.struct(F.col(time).cast("int").alias("t"), F.col(value).cast("double").alias("v"))))
    rows = series.groupBy(*keys).agg(points.alias("points")).select(*keys, F.col("points")["t"].alias("years"), F.col("points")["v"].alias("values"))
    n, span = F.size("years"), F.array_max("years") - F.array_min("years") + 1
    regular = (span == n) & (F.size(F.array_distinct("years")) == n)
    return rows.select("*", n.cast("bigint").alias("n_obs"), F.array_max("years").alias("last_year"), F.when(~regular, "irregular").alias("status"))


def _fits(values: pd.Series, p: pd.Series, d: pd.Series, q: pd.Series, with_mean: pd.Series, with_std_err: pd.Series) -> pd.DataFrame:
    """One fit per row; nothing where there are no values."""
    found = []
    rows = list(zip(values, p, d, q, with_mean, with_std_err))
    for start in range(0, len(rows), CHUNK):
        part = [row for row in rows[start : start + CHUNK] if row[0] is not None]
        series, orders = [row[0] for row in part], [row[1:5] for row in part]
        fits = ac.fit_many(series, orders) if part else []
        deviations = ac.opg_std_errors(series, orders, fits) if part and part[0][5] else [None] * len(part)
        each = iter(zip(fits, deviations))
        for x, *_ in rows[start : start + CHUNK]:
            fit, errors = next(each) if x is not None else (ac.Fit(None), None)
            ok = fit.status == "ok"
            root = max(ac.max_inverse_root(fit.ar, True), ac.max_inverse_root(fit.ma, False)) if ok else None
            found.append((fit.mean, fit.ar, fit.ma, fit.sigma2, errors, fit.loglik, fit.aic, root, fit.status))
    return pd.DataFrame(found, columns=["mean", "ar", "ma", "sigma2", "std_err", "loglik", "aic", "root", "status"])


def once(function: Callable, schema: str, *columns: str | Column) -> Column:
    """``function`` as a column that filters and projections after it don't work out again."""
    return F.pandas_udf(function, schema).asNondeterministic()(*columns)


def fitted(rows: DataFrame, keys: Sequence[str], with_std_err: bool = False, n_partitions: int | None = None, by_order: bool = False) -> DataFrame:
    """Fit each row's order (p, d, q, with_mean) to its ``values``, and replace these by ``fit``.

    Only fits of one order are worked on side by side. With many different orders, ``by_order`` gives each task as few of them as possible.
    """
    ship_package()
    tasks = n_partitions or default_partitions(rows)
    dealt = rows.repartitionByRange(tasks, "p", "q", "with_mean", F.xxhash64(*keys)) if by_order else rows.repartition(tasks, *keys, *ORDER)
    # Orders of one size share a batch, where every row has room for the largest.
    dealt = dealt.sortWithinPartitions("p", "q", *keys)
    return dealt.withColumn("fit", once(_fits, FIT, "values", *ORDER, F.lit(with_std_err))).drop("values")


# ---------------------------------------------------------------- fixed orders

def model_orders(orders: DataFrame | Sequence[dict], size: int = 1000) -> Iterator[list[dict]]:
    """The candidate orders (model, p, d, q, with_mean) with p set, in lists of at most ``size``."""
    if isinstance(orders, DataFrame):
        rows = (r.asDict() for r in orders.where(F.col("p").isNotNull()).select("model", "p", "d", "q", "with_mean").toLocalIterator())
    else:
        rows = iter(map(dict, orders))
    while part := list(islice(rows, size)):
        yield part


def fit_arima(
    series: DataFrame,
    orders: DataFrame | Sequence[dict],
    keys: Sequence[str],
    time: str,
    value: str,
    with_std_err: bool = False,
    n_partitions: int | None = None,
) -> DataFrame:
    """Fit every candidate order (model, p, d, q, with_mean) to every series.

    ``series`` holds (keys, time, value) with value present. The mean is
    estimated only when d = 0 and with_mean is true. One model row per series
    and order; see the module docstring for the columns.
    """
    rows = series_rows(series, keys, time, value)

    def fits(part: list[dict]) -> DataFrame:
        listed = [
            F.struct(
                F.lit(str(o["model"])).alias("model"), *(F.lit(int(o[k])).alias(k) for k in ("p", "d", "q")),
                F.lit(bool(o.get("with_mean")) and int(o["d"]) == 0).alias("with_mean"),
            )
            for o in part
        ]
        each = rows.withColumn("order", F.explode(F.array(*listed))).select(
            *keys, "order.*", "n_obs", "last_year", "status", F.when(F.col("status").isNull(), F.col("values")).alias("values")
        )
        found = fitted(each, keys, with_std_err, n_partitions)
        return found.select(*keys, "model", *ORDER, *(f"fit.{c}" for c in FITTED), "n_obs", "last_year", F.coalesce("status", "fit.status").alias("status"))

    none = [{"model": "", "p": 0, "d": 0, "q": 0}]
    return reduce(DataFrame.unionByName, list(map(fits, model_orders(orders))) or [fits(none).limit(0)])


# ------------------------------------------------------------- automatic order

def candidate(p, q, with_mean) -> Column:
    return F.struct(*(F.lit(x).alias(name) if isinstance(x, int) else x.alias(name) for name, x in zip(("p", "q", "with_mean"), (p, q, with_mean)))).cast(CANDIDATE)


def first_orders(max_p: int, max_q: int) -> Column:
    """Where a search starts: four orders, with a constant if d is 0 or 1, and then white noise without one."""
    constant = F.col("d") <= 1
    starts = [candidate(min(p, max_p), min(q, max_q), constant) for p, q in ((2, 2), (0, 0), (1, 0), (0, 1))]
    return F.array_distinct(F.array(*starts, candidate(0, 0, F.lit(False))))


def neighbours(best: Column, max_p: int, max_q: int) -> Column:
    """Orders with p, q or both changed by one, and the same order with the constant toggled."""
    moves = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1) if a or b]
    around = F.array(*(candidate(best["p"] + a, best["q"] + b, best["with_mean"]) for a, b in moves))
    inside = F.filter(around, lambda o: o["p"].between(0, max_p) & o["q"].between(0, max_q))
    toggled = F.array(candidate(best["p"], best["q"], ~best["with_mean"]))
    return F.when(F.col("d") <= 1, F.concat(inside, toggled)).otherwise(inside)


def auto_arima(
    series: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    max_p: int = 5,
    max_q: int = 5,
    trace: bool = False,
    n_partitions: int | None = None,
    keep: Callable[[DataFrame, str], DataFrame] = lambda df, _: checkpointed(df),
) -> DataFrame:
    """Stepwise AIC order search (Hyndman and Khandakar 2008) and fit per series.

    Repeated KPSS tests choose d. Each round fits, for all series together, the
    orders that are next to the best ones so far and weren't tried yet; a series
    whose best order no longer changes is done. A round's fits are saved by
    ``keep(rows, name)``, which may also give back what an earlier run saved under
    the name, so that a stopped search goes on where it was.

    Without ``trace``: one model row per series (model 'auto'): the chosen
    model, or a row with the failing status. With ``trace``: one row per series
    and candidate fitted (p, d, q, with_mean, loglik, aic, status, chosen).
    """
    keys = list(keys)
    rows = series_rows(series, keys, time, value)
    status = F.coalesce("status", F.when(F.col("n_obs") < 3, "too_short"))
    rows = rows.drop("years").withColumn("status", status).withColumn("d", F.when(F.col("status").isNull(), differencing_order(F.col("values"))))
    rows = keep(rows.repartition(*keys), "series")
    searched = rows.where("status is null").select(*keys, "d", "values")
    order = ("p", "q", "with_mean")
    key = F.struct(*order)
    ok = F.col("status") == "ok"
    tried = None
    # Only series that still move on stay here: the best order so far, those that were tried, and those to try next.
    best = f"struct<aic: double, round: int, {CANDIDATE[7:-1]}>"
    state = searched.select(*keys, "d", F.lit(None).cast(best).alias("best"), F.array().cast(f"array<{CANDIDATE}>").alias("known"), first_orders(max_p, max_q).alias("todo"))
    for number in range(2 * (max_p + 1) * (max_q + 1) + 1):
        state = checkpointed(state)
        todo = state.select(*keys, F.explode("todo").alias("order"))
        tasks = n_partitions or max(default_partitions(rows), todo.count() // TASK_FITS)
        found = fitted(searched.join(todo, keys).select(*keys, "d", "order.*", "values"), keys, n_partitions=tasks, by_order=True)
        rejected = (F.col("fit.status") == "ok") & (F.col("fit.root") > LARGEST_ROOT)
        usable = F.when(rejected, "rejected").when(F.col("fit.status") == "ok", "ok").otherwise("not_converged")
        found = keep(found.select(*keys, *ORDER, *(f"fit.{c}" for c in FITTED), usable.alias("status"), F.lit(number).alias("round")), f"round_{number}")
        if found.isEmpty():
            tried = found if tried is None else tried
            break
        tried = found if tried is None else tried.unionByName(found)
        lowest = found.where(ok).groupBy(*keys).agg(F.min(F.struct("aic", "round", *order)).cast(best).alias("lowest"))
        moved = state.join(lowest, keys).where("best is null or lowest.aic < best.aic")
        moved = moved.select(*keys, "d", F.col("lowest").alias("best"), F.concat("known", "todo").alias("known"))
        state = moved.withColumn("todo", F.array_except(neighbours(F.col("best"), max_p, max_q), F.col("known")))
    if trace:
        chosen = F.min(F.when(ok, F.struct("aic", "round", *order))).over(Window.partitionBy(*keys))
        fit_known = F.col("status") != "not_converged"
        return tried.withColumn("best", chosen).select(
            *keys, *ORDER, *(F.when(fit_known, F.col(c)).alias(c) for c in ("loglik", "aic")), "status",
            F.coalesce(key.eqNullSafe(F.struct(*(F.col("best")[c].alias(c) for c in order))), F.lit(False)).alias("chosen"),
        )
    model = F.struct("aic", "round", *order, *(c for c in FITTED if c != "aic"))
    best = tried.where(ok).groupBy(*keys).agg(F.min(model).alias("best"))
    joined = rows.join(best, keys, "left")
    return joined.select(
        *keys, F.lit("auto").alias("model"), "best.p", "d", "best.q", "best.with_mean", *(f"best.{c}" for c in FITTED),
        "n_obs", "last_year", F.coalesce("status", F.when(F.col("best").isNull(), "not_converged").otherwise("ok")).alias("status"),
    )


# ------------------------------------------------------------------ prediction

def _filtered(values: pd.Series, p: pd.Series, d: pd.Series, q: pd.Series, mean: pd.Series, ar: pd.Series, ma: pd.Series, sigma2: pd.Series, horizon: pd.Series) -> pd.DataFrame:
    """Predictions over each series and then its horizon, and their variances."""
    models, found = list(zip(p, d, q, mean, ar, ma, sigma2)), []
    for start in range(0, len(values), CHUNK):
        part = slice(start, start + CHUNK)
        found += ac.predict_many(list(values[part]), models[part], horizon[part].tolist())
    return pd.DataFrame(found, columns=["prediction", "variance"])


def arima_predict(
    models: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    end: int | None = None,
    horizon: str | None = None,
    in_sample: bool = True,
    n_partitions: int | None = None,
    filter_variance: bool = False,
) -> DataFrame:
    """Predictions of fitted models: one-step in sample (step 0), forecasts after it.

    In sample, each series value from position d on gets its one-step
    prediction given all earlier values, with the filter's standard error.
    After ``last_year`` come forecasts for steps 1..h, where h is the model
    row's ``horizon`` column when given, else ``end - last_year``; their
    standard error is sqrt(sigma2 * sum psi_j^2) over the integrated model's
    psi weights, or with ``filter_variance`` the filter's own. Only series values
    up to ``last_year`` are used. lower/upper are the 95% band. Models whose status
    isn't 'ok' give nothing.
    """
    ship_package()
    keys = list(keys)
    ahead = F.lit(0) if end is None else F.lit(end) - F.col("last")
    steps = F.greatest(F.coalesce(F.col(horizon), ahead) if horizon else ahead, F.lit(0)).cast("int")
    fits = models.where(F.col("status") == "ok").withColumnRenamed("last_year", "last").select(
        *keys, "model", "p", "d", "q", F.coalesce("mean", F.lit(0.0)).alias("mean"), "ar", "ma", "sigma2", "last", steps.alias("h")
    )
    rows = series_rows(series, keys, time, value).select(*keys, "years", "values").join(fits, keys)
    rows = rows.withColumn("n", F.size(F.filter("years", lambda year: year <= F.col("last")))).where("n > 0")
    rows = rows.withColumns({c: F.slice(c, F.lit(1), F.col("n")) for c in ("years", "values")})
    found = rows.repartition(n_partitions or default_partitions(series), *keys, "model").withColumn(
        "found", once(_filtered, "prediction array<double>, variance array<double>", "values", "p", "d", "q", "mean", "ar", "ma", "sigma2", "h")
    )
    variance = F.col("found.variance")
    if not filter_variance:
        squares = F.transform(shock_weights(F.col("ar"), F.col("ma"), F.col("d"), F.col("h")), lambda w: w * w * F.col("sigma2"))
        variance = F.concat(F.slice(variance, F.lit(1), F.col("n")), F.when(F.col("h") > 0, running_sum(squares)).otherwise(F.array().cast("array<double>")))
    each = found.select(
        *keys, "model", "n", "years", F.posexplode(F.arrays_zip(F.col("found.prediction").alias("prediction"), variance.alias("variance"))).alias("at", "out")
    )
    step = F.greatest(F.col("at") - F.col("n") + 1, F.lit(0))
    prediction, std_err = (F.nanvl(x, F.lit(None).cast("double")) for x in (F.col("out.prediction"), F.sqrt("out.variance")))
    each = each.select(*keys, "model", (F.element_at("years", 1) + F.col("at")).alias("year"), step.alias("step"), prediction.alias("prediction"), std_err.alias("std_err"))
    band = Z95 * F.col("std_err")
    each = each.withColumns({"lower": F.col("prediction") - band, "upper": F.col("prediction") + band})
    return each if in_sample else each.where("step > 0")


# ------------------------------------------------------------------------ gaps

def _expected(values: pd.Series, mean: pd.Series, ar: pd.Series, ma: pd.Series, sigma2: pd.Series) -> pd.DataFrame:
    """Expected values and variances of each series; nothing where there is no model."""
    rows = zip(values, mean, ar, ma, sigma2)
    return pd.DataFrame([(None, None) if row[2] is None else ac.expected_values(*row) for row in rows], columns=["estimate", "variance"])


def estimate_gaps(series: DataFrame, p: int, q: int, with_mean: bool, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Estimate the values that are missing between the first and the last one of each series.

    An ARMA(p, q) model is fitted to the known values, each at its own time. A missing
    value's ``estimate`` is its expected value given all known ones, earlier and
    later; ``std_err`` doesn't count the uncertainty of the model. One row per series and
    missing period: keys, time, estimate, std_err, lower, upper (the 95% band) and status,
    which is 'irregular' for a series with a repeated period. Estimates are NULL
    unless it is 'ok'. Series without gaps give nothing.
    """
    keys = list(keys)
    rows = series_rows(series, keys, time, value).drop("status")
    status = F.when(F.size(F.array_distinct("years")) < F.size("years"), "irregular")
    span = F.sequence(F.array_min("years"), F.array_max("years"))
    missing = F.array_except(span, F.col("years"))
    placed = F.transform(span, lambda year: F.coalesce(F.try_element_at(F.map_from_arrays("years", "values"), year), F.lit(math.nan)))
    gapped = rows.where(F.size(missing) > 0).withColumn("status", status)
    order = {"p": p, "d": 0, "q": q, "with_mean": with_mean}
    gapped = gapped.select(
        *keys, "status", F.array_min("years").alias("start"), missing.alias("missing"), F.when(F.col("status").isNull(), placed).alias("known"),
        *(F.lit(x).alias(name) for name, x in order.items()),
    )
    fits = fitted(gapped.withColumn("values", F.col("known")), keys)
    found = fits.withColumn("found", once(_expected, "estimate array<double>, variance array<double>", "known", *(f"fit.{c}" for c in ("mean", "ar", "ma", "sigma2"))))
    each = found.select(*keys, F.explode("missing").alias(time), "start", "found", F.coalesce("status", "fit.status").alias("status"))
    estimate, variance = (F.get(f"found.{c}", F.col(time) - F.col("start")) for c in ("estimate", "variance"))
    each = each.select(*keys, time, estimate.alias("estimate"), F.sqrt(variance).alias("std_err"), "status")
    band = Z95 * F.col("std_err")
    return each.select(*keys, time, "estimate", "std_err", (F.col("estimate") - band).alias("lower"), (F.col("estimate") + band).alias("upper"), "status")
