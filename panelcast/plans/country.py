"""All models and checks for one country, or one region of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.panel import filter_entity
from panelcast.plans import diagnostics, forecasting
from panelcast.session import table_dir, write_table
from panelcast.sources.panel import largest_country, read_table, table_path

START, END = 2000, 2028


def country_analysis(
    spark: SparkSession, data_dir: str, country: str | None = None, region: int | None = None, out: str | None = None
) -> DataFrame:
    """Observed GDP from 2000 beside forecasts and predictions, for the regions of one country.

    ``country`` is a countrycode, by default that of the country with the most
    regions; a ``region`` chooses a single one instead. The chosen rows of the panel
    are written first, so no other series is ever fitted. Besides the result, these
    tables are written under one folder: ``stationarity``, ``models``,
    ``summary``, ``residuals`` (tests and points), ``backtest`` (training years to 2000),
    ``cross_validation`` and ``winner``.

    Per region and year: ``actual``; ``forecast`` of the model chosen on the
    years to 2000; and ``prediction`` of the ARMA(3,1) model of all years with its 95%
    interval. What a year lacks is NULL.
    """
    base = out or table_dir(spark, "country_analysis")
    chosen = f"{base}/source"
    panel = read_table(spark, data_dir, "econ_panel")
    if region is not None:
        panel = filter_entity(panel, "region_id", region)
    else:
        panel = filter_entity(panel, "countrycode", country or largest_country(read_table(spark, data_dir, "regions")))
    write_table(panel, table_path(chosen, "econ_panel"))
    write_table(read_table(spark, data_dir, "model_orders"), table_path(chosen, "model_orders"))

    diagnostics.stationarity_report(spark, chosen, f"{base}/stationarity")
    diagnostics.arima_residual_check(spark, chosen, f"{base}/residuals")
    models = write_table(forecasting.fixed_models(spark, chosen, with_std_err=True), f"{base}/models")
    write_table(forecasting.summary_rows(models), f"{base}/summary")
    scores = forecasting.cross_validate(spark, chosen, f"{base}/cross_validation")
    write_table(forecasting.select_model(spark, chosen, scores), f"{base}/winner")
    forecasting.holdout_backtest_2000(spark, chosen, f"{base}/backtest")

    key = ["region_id", "year"]
    actual = forecasting.gdp_series(spark, chosen).select(*key, F.col("rgdpe").alias("actual"))
    forecast = spark.read.parquet(f"{base}/backtest/forecasts").select(*key, F.col("prediction").alias("forecast"))
    predicted = forecasting.arima_predict_intervals(spark, chosen, START, END).select(*key, "prediction", "lower", "upper")
    rows = actual.join(forecast, key, "full").join(predicted, key, "full").where(F.col("year").between(START, END))
    return write_table(rows.where("coalesce(actual, forecast, prediction) is not null"), f"{base}/timeline")
