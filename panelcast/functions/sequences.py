"""Statistics of a series held in an array column, as column expressions.

An array holds one series in time order, without NULLs. All sums run inside Spark;
no value is sent to Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once and not wherever the body names it."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + x)


def dot(a: Column, b: Column) -> Column:
    return total(F.zip_with(a, b, lambda x, y: x * y))


def centred(values: Column) -> Column:
    """``values`` less their mean."""
    return let(total(values) / F.size(values), lambda mean: F.transform(values, lambda x: x - mean))


def differenced(values: Column) -> Column:
    """Changes from one value to the next; one value fewer."""
    rest = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, 2, rest), F.slice(values, 1, rest), lambda x, y: x - y)


def running_sum(values: Column) -> Column:
    start = F.array().cast("array<double>")
    return F.aggregate(values, start, lambda sums, x: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0.0)) + x)))


def lag_product(values: Column, lag: Column) -> Column:
    """Sum of the products of each value and the one ``lag`` places before it."""
    rest = F.size(values) - lag
    return dot(F.slice(values, lag + 1, rest), F.slice(values, F.lit(1), rest))


def autocorrelations(values: Column, lags: Column) -> Column:
    """r_0..r_lags, with one mean and one denominator for all lags."""

    def ratios(e: Column) -> Column:
        return let(dot(e, e), lambda whole: F.transform(F.sequence(F.lit(0), lags), lambda lag: lag_product(e, lag) / whole))

    return let(centred(values), ratios)


def partial_autocorrelations(r: Column) -> Column:
    """Partial autocorrelations from autocorrelations r_0..r_L, by Durbin and Levinson's recursion."""
    none = F.array().cast("array<double>")

    def step(state: Column, lag: Column) -> Column:
        phi, before = state["phi"], F.slice(r, F.lit(2), lag - 1)
        last = (F.element_at(r, lag + 1) - dot(phi, F.reverse(before))) / (1 - dot(phi, before))
        return let(last, lambda k: F.struct(
            F.concat(F.zip_with(phi, F.reverse(phi), lambda x, y: x - k * y), F.array(k)).alias("phi"), F.concat(state["found"], F.array(k)).alias("found")
        ))

    start = F.struct(none.alias("phi"), F.array(F.lit(1.0)).alias("found"))
    lags = F.when(F.size(r) > 1, F.sequence(F.lit(1), F.size(r) - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(lags, start, step, lambda state: state["found"])


def kpss_eta(values: Column) -> Column:
    """KPSS statistic of a constant level; NULL for a constant series and for less than two values.

    The long-run variance has Bartlett weights up to lag floor(4 (m / 100) ** 0.25).
    """
    m = F.size(values)

    def statistic(e: Column) -> Column:
        lags = F.floor(4 * F.pow(m / 100, F.lit(0.25))).cast("int")
        near = F.when(lags > 0, F.sequence(F.lit(1), lags)).otherwise(F.array().cast("array<int>"))
        spread = dot(e, e) + 2 * total(F.transform(near, lambda lag: (1 - lag / (lags + 1.0)) * lag_product(e, lag)))
        sums = F.aggregate(
            e,
            F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares")),
            lambda s, x: F.struct((s["sum"] + x).alias("sum"), (s["squares"] + (s["sum"] + x) * (s["sum"] + x)).alias("squares")),
            lambda s: s["squares"],
        )
        return let(spread, lambda s: F.when(s > 0, sums / (m * s)))

    return F.when((m >= 2) & (F.array_min(values) < F.array_max(values)), let(centred(values), statistic))


def differencing_order(values: Column, critical: float = 0.463) -> Column:
    """0, 1 or 2: how often to difference until the KPSS statistic is no longer above its 5% value."""
    def above(x: Column) -> Column:
        return F.coalesce(kpss_eta(x) > critical, F.lit(False))

    return F.when(~above(values), 0).when(~let(differenced(values), above), 1).otherwise(2)


def shock_weights(ar: Column, ma: Column, d: Column, steps: Column) -> Column:
    """What a shock adds to the values 0..steps-1 periods later, under an ARIMA model with ``d`` up to 2."""

    def following(weights: Column, lag: Column) -> Column:
        reach = F.least(lag, F.size(ar))
        past = F.slice(F.reverse(weights), F.lit(1), reach)
        return F.concat(weights, F.array(F.coalesce(F.get(ma, lag - 1), F.lit(0.0)) + dot(F.slice(ar, F.lit(1), reach), past)))

    lags = F.when(steps > 1, F.sequence(F.lit(1), steps - 1)).otherwise(F.array().cast("array<int>"))
    plain = F.aggregate(lags, F.array(F.lit(1.0)), following)
    return let(plain, lambda w: F.when(d == 0, w).when(d == 1, running_sum(w)).otherwise(running_sum(running_sum(w))))
