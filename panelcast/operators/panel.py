"""Projections, filters and lookups on a panel.

A panel has entity key columns (``keys``) and an integer period column
(``time``). Every operator is lazy and keeps Catalyst free to push filters and
column selections into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import bounded_broadcast

Keys = Sequence[str]


def series_window(keys: Keys, time: str):
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(time)


def filter_entity(df: DataFrame, key: str, value) -> DataFrame:
    """Rows of one entity, exact match."""
    return df.where(F.col(key) == F.lit(value))


def value_at(df: DataFrame, cols: Sequence[str], keys: Keys, time: str, period: int) -> DataFrame:
    """Per entity with any row, the values of ``cols`` at ``period``; NULL if absent.

    One grouped aggregate with map-side partial aggregation; no join.
    """
    hit = F.col(time) == F.lit(period)
    return df.groupBy(*keys).agg(*[F.max(F.when(hit, F.col(c))).alias(c) for c in cols])


def head_rows(df: DataFrame, keys: Keys, time: str, n: int = 5, name: str = "position") -> DataFrame:
    """The first ``n`` rows of each series, numbered from 1 in time order."""
    pos = F.row_number().over(series_window(keys, time))
    return df.withColumn(name, pos).where(F.col(name) <= n)


def tail_rows(df: DataFrame, keys: Keys, time: str, n: int = 5, name: str = "position_from_end") -> DataFrame:
    """The last ``n`` rows of each series, numbered from 1 at the latest period."""
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(time).desc()))
    return df.withColumn(name, pos).where(F.col(name) <= n)


def tag_episodes(df: DataFrame, episodes: DataFrame, time: str, name: str = "episode") -> DataFrame:
    """One row per row and episode with lo <= time <= hi; rows in no episode keep one row with NULL.

    Each episode is spelled out as one row per period, so that the range condition
    becomes an equality join. These rows are sent to all tasks if they are few.
    Episodes may overlap; one without a first or last period, or with the last before
    the first, holds no row.
    """
    periods = episodes.where("lo <= hi").select(F.col("episode").alias(name), F.explode(F.sequence("lo", "hi")).alias(time))
    return df.join(bounded_broadcast(periods), time, "left").select(*df.columns, name)
