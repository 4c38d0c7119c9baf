"""Jobs that prepare forecasting inputs: train/test labels, folds, horizons, future periods.

The series is a region's non-NULL rgdpe in year order from the current panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import splits
from panelcast.plans.panel_sql import CURRENT_PANEL_CTE
from panelcast.sources.panel import current_panel, read_table

TRAIN_END = 2010
EXTRA = 5
N_SPLITS = 5


def gdp_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(region_id, year, rgdpe) for every panel row with rgdpe present."""
    panel = current_panel(read_table(spark, data_dir, "econ_panel"), ["rgdpe"])
    return panel.where(F.col("rgdpe").isNotNull())


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each region's GDP rows 'train' (to 2010) or 'test' (from 2011)."""
    return splits.temporal_split(gdp_series(spark, data_dir), "year", TRAIN_END).select("region_id", "year", "role", "rgdpe")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding-window folds per region: growing training prefix, equal test blocks."""
    return splits.expanding_folds(gdp_series(spark, data_dir), ["region_id"], "year", N_SPLITS).select(
        "region_id", F.col("fold").cast("int"), "year", "role"
    )


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: training rows to 2010, holdout rows from 2011, and horizon = holdout + 5."""
    return splits.holdout_counts(gdp_series(spark, data_dir), ["region_id"], "year", TRAIN_END, extra=EXTRA).select(
        "region_id", "n_train", "n_test", "horizon"
    )


def future_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast years, and their 1 January dates, after each region's training data."""
    counts = splits.holdout_counts(gdp_series(spark, data_dir), ["region_id"], "year", TRAIN_END, extra=EXTRA)
    return splits.future_periods(counts).select("region_id", F.col("step").cast("int"), "year", "period_start")


_SERIES = f"""WITH {CURRENT_PANEL_CTE},
s AS (SELECT region_id, year, rgdpe FROM panel WHERE rgdpe IS NOT NULL)"""

TEMPORAL_SPLIT_SQL = _SERIES + """
SELECT region_id, year, CASE WHEN year <= 2010 THEN 'train' ELSE 'test' END AS role, rgdpe FROM s
"""

EXPANDING_FOLDS_SQL = _SERIES + """,
p AS (SELECT region_id, year, row_number() OVER (PARTITION BY region_id ORDER BY year) AS pos,
             count(*) OVER (PARTITION BY region_id) AS n FROM s),
f AS (SELECT p.*, n // 6 AS size, fold FROM p CROSS JOIN (SELECT unnest(range(1, 6)) AS fold) k)
SELECT region_id, CAST(fold AS INTEGER) AS fold, year,
       CASE WHEN pos <= n - (6 - fold) * size THEN 'train' ELSE 'test' END AS role
FROM f WHERE size > 0 AND pos <= n - (5 - fold) * size
"""

FORECAST_HORIZON_SQL = _SERIES + """
SELECT region_id, CAST(count(CASE WHEN year <= 2010 THEN 1 END) AS BIGINT) AS n_train,
       CAST(count(CASE WHEN year >= 2011 THEN 1 END) AS BIGINT) AS n_test,
       CAST(count(CASE WHEN year >= 2011 THEN 1 END) + 5 AS INTEGER) AS horizon
FROM s GROUP BY region_id
"""

FUTURE_PERIODS_SQL = _SERIES + """,
h AS (SELECT region_id, max(CASE WHEN year <= 2010 THEN year END) AS last_year,
             count(CASE WHEN year >= 2011 THEN 1 END) + 5 AS horizon
      FROM s GROUP BY region_id)
SELECT region_id, CAST(step AS INTEGER) AS step, CAST(last_year + step AS INTEGER) AS year,
       make_date(CAST(last_year + step AS INTEGER), 1, 1) AS period_start
FROM h CROSS JOIN LATERAL (SELECT unnest(range(1, horizon + 1)) AS step) t
WHERE last_year IS NOT NULL
"""
