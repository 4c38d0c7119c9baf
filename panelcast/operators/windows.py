"""Per-series window operators: lags, growth, filling and differencing.

All measures share one window specification, so Spark evaluates them with one
sort per partition; on a panel already partitioned by its entity key no
further shuffle happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import pct_change as pct_expr

Keys = Sequence[str]


def _w(keys: Keys, time: str):
    return Window.partitionBy(*keys).orderBy(time)


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Keys, time: str) -> DataFrame:
    """Replace each NULL with the series' last earlier non-NULL value; leading NULLs stay."""
    w = _w(keys, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def pct_change(
    df: DataFrame,
    cols: Sequence[str],
    keys: Keys,
    time: str,
    fill: bool = False,
    suffix: str = "_pct_change",
) -> DataFrame:
    """Growth in percent against the series' previous row.

    ``fill=False`` compares raw values, so a missing value gives NULL growth on
    its own row and the next. ``fill=True`` first carries the last known value
    over missing ones, as pandas 2 did by default, so a gap reads as 0%.
    """
    w = _w(keys, time)
    out = {}
    for c in cols:
        x = F.col(c)
        if fill:
            x = F.last(x, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        prev = F.lag(x).over(w) if not fill else F.lag(F.col(f"_{c}_filled")).over(w)
        out[c] = (x, prev)
    if not fill:
        return df.withColumns({f"{c}{suffix}": pct_expr(x, prev) for c, (x, prev) in out.items()})
    filled = df.withColumns({f"_{c}_filled": x for c, (x, _) in out.items()})
    return filled.withColumns(
        {f"{c}{suffix}": pct_expr(F.col(f"_{c}_filled"), prev) for c, (_, prev) in out.items()}
    ).drop(*[f"_{c}_filled" for c in cols])


def difference(df: DataFrame, col: str, keys: Keys, time: str, name: str | None = None) -> DataFrame:
    """``col`` minus its value in the previous row; rows with a NULL result are dropped."""
    name = name or f"{col}_diff"
    return df.withColumn(name, F.col(col) - F.lag(F.col(col)).over(_w(keys, time))).where(F.col(name).isNotNull())
