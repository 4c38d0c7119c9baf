"""National GDP from the regions of each country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import arima as ar
from panelcast.operators.totals import linked_totals
from panelcast.plans.forecasting import FIXED_MODEL, PROJECT_TO, fixed_orders
from panelcast.session import table_dir, write_table
from panelcast.sources.panel import current_panel, read_table

KEYS = ["countrycode"]


def national_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(countrycode, year, rgdpe): GDP of each country, as if its regions had all been recorded from the start."""
    panel = current_panel(read_table(spark, data_dir, "econ_panel"), ["countrycode", "rgdpe"])
    return linked_totals(panel, KEYS, "region_id", "year", "rgdpe")


def national_forecasts(spark: SparkSession, data_dir: str, end: int = PROJECT_TO, out: str | None = None) -> DataFrame:
    """Each country's observed GDP, and its forecasts to ``end`` by the ARMA(3,1) and the automatic model.

    Written under one folder: ``series``; ``models``, with the status of fits that
    failed; and ``forecasts``, the result. Countries whose fit failed have
    observed rows only.
    """
    base = out or table_dir(spark, "national_forecasts")
    series = write_table(national_series(spark, data_dir), f"{base}/series")
    fixed = ar.fit_arima(series, fixed_orders(spark, data_dir, FIXED_MODEL), KEYS, "year", "rgdpe")
    models = write_table(fixed.unionByName(ar.auto_arima(series, KEYS, "year", "rgdpe")), f"{base}/models")
    forecasts = ar.arima_predict(models, series, KEYS, "year", "rgdpe", end=end, in_sample=False)
    rows = series.select(*KEYS, "year", F.lit("observed").alias("kind"), F.col("rgdpe").alias("value")).unionByName(
        forecasts.select(*KEYS, "year", F.col("model").alias("kind"), F.col("prediction").alias("value"), "lower", "upper"), allowMissingColumns=True
    )
    return write_table(rows, f"{base}/forecasts")
