"""Forecasting jobs: ARIMA fits, the automatic search, forecasts, backtests, cross-validation.

The ARIMA notebooks modelled one country at a time. These jobs fit every
region's GDP series (expenditure-side real GDP, ``rgdpe``) in parallel and
keep models, forecasts and scores as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.distributions import normal_sf
from panelcast.operators import arima as ar
from panelcast.operators.arima import Z95
from panelcast.operators.metrics import score
from panelcast.operators.panel import filter_entity
from panelcast.operators.splits import expanding_folds, holdout_counts
from panelcast.session import checkpointed, path_exists, source_table_dir, table_dir, write_table
from panelcast.sources.panel import current_panel, read_table

KEYS = ["region_id"]
FIRST_YEAR = 1950
TRAIN_END = 2010
EXTRA = 5
PROJECT_TO = 2028
FIXED_MODEL = "arma31"

MODEL_COLUMNS = ["model", "p", "d", "q", "mean", "ar", "ma", "sigma2", "loglik", "aic", "n_obs", "last_year", "status"]
AUTO_COLUMNS = ["p", "d", "q", "with_mean", "mean", "ar", "ma", "sigma2", "loglik", "aic", "n_obs", "last_year", "status"]


def gdp_series(
    spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None, region: int | None = None
) -> DataFrame:
    """(region_id, year, rgdpe) for panel rows with rgdpe present, optionally within [start, end] and of one region."""
    loaded = read_table(spark, data_dir, "econ_panel")
    if region is not None:
        loaded = filter_entity(loaded, "region_id", region)
    panel = current_panel(loaded, ["rgdpe"])
    s = panel.where(F.col("rgdpe").isNotNull())
    if start is not None:
        s = s.where(F.col("year") >= F.lit(start))
    if end is not None:
        s = s.where(F.col("year") <= F.lit(end))
    return s


def fixed_orders(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    o = read_table(spark, data_dir, "model_orders").where(F.col("p").isNotNull())
    return o.where(F.col("model") == F.lit(model)) if model else o


# ---------------------------------------------------------------- fixed orders

def fixed_models(spark: SparkSession, data_dir: str, with_std_err: bool = False) -> DataFrame:
    return ar.fit_arima(gdp_series(spark, data_dir), fixed_orders(spark, data_dir), KEYS, "year", "rgdpe", with_std_err)


def arima_fit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every fixed-order candidate fitted to each region's full GDP series."""
    models = fixed_models(spark, data_dir).select(*KEYS, *MODEL_COLUMNS)
    return write_table(models, out or table_dir(spark, "arima_fit"))


def summary_rows(models: DataFrame) -> DataFrame:
    """Per model and term: estimate, standard error, z, p-value, 95% interval and criteria."""
    ok = models.where(F.col("status") == "ok")
    has_mean = F.coalesce(F.col("with_mean"), F.lit(False)) & (F.col("d") == 0)
    terms = F.concat(
        F.when(has_mean, F.array(F.lit("const"))).otherwise(F.array().cast("array<string>")),
        F.transform(F.col("ar"), lambda x, i: F.concat(F.lit("ar.L"), (i + 1).cast("string"))),
        F.transform(F.col("ma"), lambda x, i: F.concat(F.lit("ma.L"), (i + 1).cast("string"))),
        F.array(F.lit("sigma2")),
    )
    estimates = F.concat(
        F.when(has_mean, F.array(F.col("mean"))).otherwise(F.array().cast("array<double>")),
        F.col("ar"), F.col("ma"), F.array(F.col("sigma2")),
    )
    k = (F.size("ar") + F.size("ma") + has_mean.cast("int") + 1).cast("double")
    m = (F.col("n_obs") - F.col("d")).cast("double")
    per_model = ok.select(
        *KEYS, "model", "loglik",
        (F.lit(-2.0) * F.col("loglik") + 2.0 * k).alias("aic"),
        (F.lit(-2.0) * F.col("loglik") + k * F.log(m)).alias("bic"),
        (F.lit(-2.0) * F.col("loglik") + 2.0 * k * F.log(F.log(m))).alias("hqic"),
        F.posexplode(F.arrays_zip(terms.alias("term"), estimates.alias("estimate"), F.col("std_err").alias("se"))).alias("_i", "_t"),
    )
    se = F.col("_t.se")
    z = F.try_divide(F.col("_t.estimate"), se)
    return per_model.select(
        *KEYS, "model", F.col("_t.term").alias("term"), F.col("_t.estimate").alias("estimate"), se.alias("std_err"),
        z.alias("z"), (F.lit(2.0) * normal_sf(F.abs(z))).alias("p_value"),
        (F.col("_t.estimate") - F.lit(Z95) * se).alias("lower"), (F.col("_t.estimate") + F.lit(Z95) * se).alias("upper"),
        "loglik", "aic", "bic", "hqic",
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term-level estimates of every 'ok' fixed-order fit, with information criteria."""
    return summary_rows(fixed_models(spark, data_dir, with_std_err=True))


def arma_predictions(spark: SparkSession, data_dir: str, end: int | None = None) -> DataFrame:
    """In-sample one-step predictions (and forecasts to ``end``) of the ARMA(3,1) fit on the full series."""
    series = gdp_series(spark, data_dir)
    models = ar.fit_arima(series, fixed_orders(spark, data_dir, FIXED_MODEL), KEYS, "year", "rgdpe")
    return ar.arima_predict(models, series, KEYS, "year", "rgdpe", end=end, filter_variance=True)


def arima_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step residuals of each region's ARMA(3,1) fit, raw and standardised."""
    pred = arma_predictions(spark, data_dir).where(F.col("step") == 0)
    actual = gdp_series(spark, data_dir)
    joined = pred.join(actual, [*KEYS, "year"], "inner")
    resid = F.col("rgdpe") - F.col("prediction")
    return joined.select(
        *KEYS, "year", "rgdpe", "prediction", resid.alias("residual"), F.try_divide(resid, F.col("std_err")).alias("std_residual")
    )


def arima_predict_intervals(spark: SparkSession, data_dir: str, start: int = 2000, end: int = PROJECT_TO) -> DataFrame:
    """ARMA(3,1) predictions with 95% intervals from ``start`` to ``end``: in sample, then forecasts."""
    pred = arma_predictions(spark, data_dir, end=end)
    return pred.where((F.col("year") >= start) & (F.col("year") <= end)).select(
        *KEYS, "year", "step", "prediction", "std_err", "lower", "upper"
    )


def fixed_order_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample one-step errors for 2000-2023 of each region's ARMA(3,1) fit."""
    pred = arma_predictions(spark, data_dir).where((F.col("step") == 0) & F.col("year").between(2000, 2023))
    pairs = pred.join(gdp_series(spark, data_dir), [*KEYS, "year"], "inner")
    return score(pairs, KEYS, "rgdpe", "prediction", ["n", "n_zero", "mse", "rmse", "mape"])


def estimate_missing_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP in the years that each region's series leaves out, by the ARMA(3,1) model of its known years."""
    order = fixed_orders(spark, data_dir, FIXED_MODEL).first()
    if order is None or order.d:
        raise ValueError(f"model_orders needs a model {FIXED_MODEL} without differences")
    return ar.estimate_gaps(gdp_series(spark, data_dir), order.p, order.q, bool(order.with_mean), KEYS, "year", "rgdpe")


# ------------------------------------------------------------- automatic order

def auto_models(spark: SparkSession, data_dir: str, train_end: int = TRAIN_END, region: int | None = None) -> DataFrame:
    return ar.auto_arima(gdp_series(spark, data_dir, FIRST_YEAR, train_end, region), KEYS, "year", "rgdpe")


def auto_arima(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the stepwise-AIC model chosen per region on years 1950-2010."""
    return write_table(auto_models(spark, data_dir).select(*KEYS, *AUTO_COLUMNS), out or table_dir(spark, "auto_arima"))


def auto_arima_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate the stepwise search fitted per region, with its AIC and whether it was chosen."""
    return ar.auto_arima(gdp_series(spark, data_dir, FIRST_YEAR, TRAIN_END), KEYS, "year", "rgdpe", trace=True)


def _forecasts(models: DataFrame, series: DataFrame, horizons: DataFrame) -> DataFrame:
    with_h = models.join(horizons.select(*KEYS, "horizon"), KEYS, "left")
    pred = ar.arima_predict(with_h, series, KEYS, "year", "rgdpe", horizon="horizon")
    return pred.where(F.col("step") >= 1)


def auto_forecasts(
    spark: SparkSession, data_dir: str, models: DataFrame, train_end: int = TRAIN_END, region: int | None = None
) -> DataFrame:
    """Forecasts of the chosen models over the holdout plus five years."""
    full = gdp_series(spark, data_dir, region=region)
    horizons = holdout_counts(full, KEYS, "year", train_end, extra=EXTRA)
    return _forecasts(models, gdp_series(spark, data_dir, FIRST_YEAR, train_end, region), horizons)


def arima_forecast(spark: SparkSession, data_dir: str, out: str | None = None, region: int | None = None) -> DataFrame:
    """Write each region's forecasts from the automatically chosen model past 2010, or those of one ``region``."""
    fc = auto_forecasts(spark, data_dir, auto_models(spark, data_dir, region=region), region=region)
    cols = [*KEYS, "step", "year", "prediction", "std_err", "lower", "upper"]
    return write_table(fc.select(*cols), out or table_dir(spark, "arima_forecast"))


def backtest(spark: SparkSession, data_dir: str, train_end: int, name: str, out: str | None = None) -> DataFrame:
    """Choose models to ``train_end``, forecast the holdout plus five years, score against actuals.

    Writes the models, the forecasts and the scores under one folder; returns the scores.
    """
    base = out or table_dir(spark, name)
    models = write_table(auto_models(spark, data_dir, train_end), f"{base}/models")
    fc = write_table(auto_forecasts(spark, data_dir, models, train_end), f"{base}/forecasts")
    pairs = fc.join(gdp_series(spark, data_dir), [*KEYS, "year"], "inner")
    scores = score(pairs, KEYS, "rgdpe", "prediction", ["n", "n_zero", "mse", "rmse", "mape"])
    ok = models.where(F.col("status") == "ok").select(*KEYS, "p", "d", "q")
    result = ok.join(scores, KEYS, "left").select(
        *KEYS, "p", "d", "q",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.coalesce("n_zero", F.lit(0)).cast("bigint").alias("n_zero"),
        "mse", "rmse", "mape",
    )
    return write_table(result, f"{base}/scores")


def holdout_backtest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Backtest with training years to 2010."""
    return backtest(spark, data_dir, 2010, "holdout_backtest", out)


def holdout_backtest_2000(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Backtest with training years to 2000, as in the second modelling notebook."""
    return backtest(spark, data_dir, 2000, "holdout_backtest_2000", out)


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str, forecasts: DataFrame | None = None) -> DataFrame:
    """Error of the holdout forecasts of all regions by how many years ahead they look.

    ``forecasts``, a result of ``arima_forecast`` on the same panel, spares choosing the models again.
    """
    if forecasts is None:
        forecasts = auto_forecasts(spark, data_dir, auto_models(spark, data_dir))
    pairs = forecasts.join(gdp_series(spark, data_dir), [*KEYS, "year"], "inner")
    return score(pairs, ["step"], "rgdpe", "prediction", ["n", "n_zero", "mse", "rmse", "mape"]).where("n > 0")


def observed_and_forecast(spark: SparkSession, data_dir: str, start: int = 2000) -> DataFrame:
    """Observed GDP from ``start`` and the automatic model's forecasts, on one timeline."""
    observed = gdp_series(spark, data_dir).where(F.col("year") >= start).select(
        *KEYS, "year", F.lit("observed").alias("kind"), F.col("rgdpe").alias("value"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
    )
    fc = auto_forecasts(spark, data_dir, auto_models(spark, data_dir)).select(
        *KEYS, "year", F.lit("forecast").alias("kind"), F.col("prediction").alias("value"), "lower", "upper"
    )
    return observed.unionByName(fc)


# ------------------------------------------------------------- cross-validation

def cross_validation_scores(spark: SparkSession, data_dir: str, n_splits: int = 5) -> DataFrame:
    """Per (region, fold, model): test rows and the MSE of the 1..size step forecasts."""
    series = gdp_series(spark, data_dir)
    folds = expanding_folds(series, KEYS, "year", n_splits)
    fkeys = [*KEYS, "fold"]
    train = folds.where(F.col("role") == "train")
    test = folds.where(F.col("role") == "test").withColumn(
        "step", F.row_number().over(Window.partitionBy(*fkeys).orderBy("year"))
    )
    sizes = test.groupBy(*fkeys).agg(F.count(F.lit(1)).cast("int").alias("horizon"))
    fixed = ar.fit_arima(train, fixed_orders(spark, data_dir, FIXED_MODEL), fkeys, "year", "rgdpe")
    auto = ar.auto_arima(train, fkeys, "year", "rgdpe")
    # Both branches below read the models: fit once.
    models = checkpointed(fixed.unionByName(auto))
    with_h = models.join(sizes, fkeys, "left")
    pred = ar.arima_predict(with_h, train, fkeys, "year", "rgdpe", horizon="horizon").where(F.col("step") >= 1)
    pairs = pred.select(*fkeys, "model", "step", "prediction").join(
        test.select(*fkeys, "step", F.col("rgdpe").alias("actual")), [*fkeys, "step"], "inner"
    )
    mse = pairs.groupBy(*fkeys, "model").agg(F.avg((F.col("prediction") - F.col("actual")) ** 2).alias("mse"))
    out = (
        models.select(*fkeys, "model", "status")
        .join(sizes, fkeys, "left")
        .join(mse, [*fkeys, "model"], "left")
    )
    return out.select(
        *KEYS, F.col("fold").cast("int"), "model", F.coalesce("horizon", F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("status") == "ok", F.col("mse")).alias("mse"), "status",
    )


def cross_validate(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write expanding-window scores of the ARMA(3,1) model and the automatic search."""
    return write_table(cross_validation_scores(spark, data_dir), out or table_dir(spark, "cross_validate"))


def choose_model(scores: DataFrame, a: str = FIXED_MODEL, b: str = "auto") -> DataFrame:
    """Lower mean MSE over the folds both models scored; ties go to ``b``.

    Also the choice on the last such fold alone, as the notebook's loop made it.
    """
    wide = (
        scores.where(F.col("mse").isNotNull())
        .groupBy(*KEYS, "fold")
        .agg(F.max(F.when(F.col("model") == a, F.col("mse"))).alias("_a"), F.max(F.when(F.col("model") == b, F.col("mse"))).alias("_b"))
        .where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    )
    per = wide.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("_a").alias(f"mse_{a}"),
        F.avg("_b").alias(f"mse_{b}"),
        F.max("fold").cast("int").alias("last_fold"),
        F.max_by(F.struct("_a", "_b"), "fold").alias("_last"),
    )
    return per.select(
        *KEYS, "n_folds", f"mse_{a}", f"mse_{b}", "last_fold",
        F.when(F.col(f"mse_{a}") < F.col(f"mse_{b}"), F.lit(a)).otherwise(F.lit(b)).alias("winner"),
        F.when(F.col("_last._a") < F.col("_last._b"), F.lit(a)).otherwise(F.lit(b)).alias("winner_last"),
    )


def select_model(spark: SparkSession, data_dir: str, scores: DataFrame | None = None) -> DataFrame:
    """Per region, the model with the lower mean cross-validated error.

    ``scores``, a result of ``cross_validate`` on the same panel, spares fitting all folds again.
    """
    return choose_model(cross_validation_scores(spark, data_dir) if scores is None else scores)


# ------------------------------------------------------------- all series, resumable

def forecast_all_series(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit the automatic model for every region and forecast through 2028, resumably.

    Every round of the order search, the models and the forecasts are tables of their
    own, and a mark after each says that it is whole, so a rerun after a stop repeats
    none of them. All this lies in a folder named after the series' contents: with
    changed data the work starts anew. Regions without an 'ok' model get one row with
    their status.
    """
    series = gdp_series(spark, data_dir, FIRST_YEAR, TRAIN_END)
    regions = read_table(spark, data_dir, "econ_panel").select("region_id").distinct()
    content = series.unionByName(regions, allowMissingColumns=True).agg(F.count("*"), F.bit_xor(F.xxhash64(*KEYS, "year", "rgdpe"))).first()
    base = f"{out or source_table_dir(spark, 'forecast_all_series', data_dir)}/{content[0]}_{content[1] or 0}"

    def once(rows: DataFrame, name: str) -> DataFrame:
        """The table ``name``, written from ``rows`` unless its mark exists; the mark comes after the table."""
        if not path_exists(spark, f"{base}/done/{name}"):
            write_table(rows, f"{base}/{name}")
            write_table(spark.range(1), f"{base}/done/{name}")
        return spark.read.parquet(f"{base}/{name}")

    models = once(ar.auto_arima(series, KEYS, "year", "rgdpe", keep=once), "models")
    pred = ar.arima_predict(models, series, KEYS, "year", "rgdpe", end=PROJECT_TO, in_sample=False)
    fc = pred.select(*KEYS, "year", "step", "prediction", "std_err", "lower", "upper", F.lit("ok").alias("status"))
    ended = models.where((F.col("status") == "ok") & (F.col("last_year") < PROJECT_TO)).select(*KEYS)
    failed = regions.join(ended, KEYS, "left_anti").join(models.select(*KEYS, "status"), KEYS, "left")
    blank = failed.select(*KEYS, F.coalesce("status", F.lit("too_short")).alias("status"))
    return once(fc.unionByName(blank, allowMissingColumns=True), "forecasts")
