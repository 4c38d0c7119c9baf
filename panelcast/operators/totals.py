"""Totals over entities that don't all start in the same period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import bounded_broadcast


def carried_forward(series: DataFrame, groups: Sequence[str], entity: str, time: str, value: str) -> DataFrame:
    """A row for each period from an entity's first value to its group's last one, with the last known value.

    Adds ``first``, the entity's first period. ``series`` has one row per entity and
    period, with a value.
    """
    own = Window.partitionBy(*groups, entity)
    ends = bounded_broadcast(series.groupBy(*groups).agg(F.max(time).alias("end")))
    known = series.select(*groups, entity, time, value, F.min(time).over(own).alias("first"), (F.lead(time).over(own.orderBy(time)) - 1).alias("until"))
    spans = known.join(ends, list(groups)).withColumn(time, F.explode(F.sequence(F.col(time), F.coalesce("until", "end"))))
    return spans.select(*groups, entity, time, value, "first")


def _linked(periods: Column) -> Column:
    """Levels from the last period back to the first; ``periods`` come last first."""
    none = F.array().cast("array<struct<time: int, value: double>>")
    start = F.struct(none.alias("levels"), F.lit(None).cast("double").alias("level"), F.lit(None).cast("double").alias("base"), F.lit(True).alias("goes_on"))

    def step(state: Column, period: Column) -> Column:
        first = F.size(state["levels"]) == 0
        goes_on = first | (state["goes_on"] & (state["base"] != 0))
        level = F.when(first, period["total"]).otherwise(F.try_divide(state["level"] * period["total"], state["base"]))
        found = F.struct(period["time"].alias("time"), level.alias("value"))
        return F.struct(
            F.when(goes_on, F.concat(state["levels"], F.array(found))).otherwise(state["levels"]).alias("levels"),
            level.alias("level"), period["continuing"].alias("base"), goes_on.alias("goes_on"),
        )

    return F.aggregate(periods, start, step, lambda state: state["levels"])


def linked_totals(series: DataFrame, groups: Sequence[str], entity: str, time: str, value: str) -> DataFrame:
    """One series per group, (groups, time, value), that entities joining later don't make jump.

    In the group's last period the value is the sum over all entities. Earlier values
    follow from it by the growth, from each period to the next, of the entities
    that have started by then. Missing values count as the last known one. The series
    starts with the first entity, or after a period that such entities leave at zero.
    """
    filled = carried_forward(series.where(F.col(value).isNotNull()), groups, entity, time, value)
    totals = filled.groupBy(*groups, time).agg(
        F.sum(value).alias("total"), F.coalesce(F.sum(F.when(F.col(time) > F.col("first"), F.col(value))), F.lit(0.0)).alias("continuing")
    )
    periods = F.reverse(F.array_sort(F.collect_list(F.struct(F.col(time).cast("int").alias("time"), "total", "continuing"))))
    levels = totals.groupBy(*groups).agg(periods.alias("periods")).select(*groups, F.explode(_linked(F.col("periods"))).alias("level"))
    return levels.select(*groups, F.col("level.time").alias(time), F.col("level.value").alias(value))
