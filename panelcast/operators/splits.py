"""Train/test labelling of series: by period, seeded at random, and expanding folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import year_start

Keys = Sequence[str]


def temporal_split(df: DataFrame, time: str, train_end: int, test_start: int | None = None) -> DataFrame:
    """Add ``role``: 'train' up to ``train_end``, 'test' from ``test_start`` (default train_end + 1).

    With ``test_start <= train_end`` the shared periods appear once per role.
    """
    test_start = train_end + 1 if test_start is None else test_start
    roles = F.array_compact(
        F.array(
            F.when(F.col(time) <= F.lit(train_end), F.lit("train")),
            F.when(F.col(time) >= F.lit(test_start), F.lit("test")),
        )
    )
    return df.withColumn("role", F.explode(roles))


def random_split(df: DataFrame, keys: Keys, time: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``role``: exactly ceil(test_size * n) rows of each series go to 'test'.

    Rows are ranked within their series by a seeded hash of key and period, so
    the choice depends only on the seed and the row's own identity, never on
    row order, partitioning or other series.
    """
    w = Window.partitionBy(*keys)
    ranked = df.withColumns(
        {
            "_n": F.count(F.lit(1)).over(w),
            "_r": F.row_number().over(w.orderBy(F.xxhash64(F.lit(seed), *keys, time), time)),
        }
    )
    n_test = F.ceil(F.col("_n") * F.lit(test_size))
    return ranked.withColumn("role", F.when(F.col("_r") <= n_test, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_n", "_r"
    )


def expanding_folds(df: DataFrame, keys: Keys, time: str, n_splits: int = 5) -> DataFrame:
    """One row per (series row, fold) that the row takes part in, with ``fold`` and ``role``.

    For n rows and k splits, size = n // (k + 1); fold i (1..k) trains on the
    first n - (k - i + 1) * size rows and tests on the next size rows. Series
    with size 0 give nothing.
    """
    w = Window.partitionBy(*keys)
    k = n_splits
    pos = df.withColumns(
        {"_n": F.count(F.lit(1)).over(w), "_pos": F.row_number().over(w.orderBy(time))}
    ).withColumn("_size", F.floor(F.col("_n") / F.lit(k + 1)))
    folded = pos.where(F.col("_size") > 0).withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    train_end = F.col("_n") - (F.lit(k + 1) - F.col("fold")) * F.col("_size")
    role = F.when(F.col("_pos") <= train_end, F.lit("train")).when(
        F.col("_pos") <= train_end + F.col("_size"), F.lit("test")
    )
    return folded.withColumn("role", role).where(F.col("role").isNotNull()).drop("_n", "_pos", "_size")


def holdout_counts(df: DataFrame, keys: Keys, time: str, train_end: int, test_start: int | None = None, extra: int = 5) -> DataFrame:
    """Per series: training rows, holdout rows, the last training period and horizon = holdout + extra."""
    test_start = train_end + 1 if test_start is None else test_start
    return df.groupBy(*keys).agg(
        F.count_if(F.col(time) <= F.lit(train_end)).alias("n_train"),
        F.count_if(F.col(time) >= F.lit(test_start)).alias("n_test"),
        F.max(F.when(F.col(time) <= F.lit(train_end), F.col(time))).alias("last_year"),
    ).withColumn("horizon", (F.col("n_test") + F.lit(extra)).cast("int"))


def future_periods(horizons: DataFrame, last: str = "last_year", horizon: str = "horizon") -> DataFrame:
    """One row per step 1..horizon after ``last``: step, year and the year's start date."""
    return (
        horizons.where(F.col(last).isNotNull() & (F.col(horizon) >= 1))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.col(horizon))))
        .withColumn("year", (F.col(last) + F.col("step")).cast("int"))
        .withColumn("period_start", year_start("year"))
    )


def scenario_grid(base_values: DataFrame, base: int, end: int, time: str = "year") -> DataFrame:
    """Rows base..end inclusive per entity, features frozen at their base-period values."""
    return base_values.withColumn(time, F.explode(F.sequence(F.lit(base), F.lit(end))))
