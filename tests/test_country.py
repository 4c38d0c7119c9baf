"""The analysis of one country against the jobs on all regions, and errors by horizon."""

import math

from pyspark.sql import functions as F

from panelcast.plans import country, forecasting
from tests.conftest import data_dir


def test_country_analysis_equals_the_jobs_on_all_regions(spark, tmp_path):
    source, out = data_dir("sf0.001"), str(tmp_path / "country")
    rows = country.country_analysis(spark, source, out=out).collect()
    code = country.largest_country(spark.read.parquet(f"{source}/regions.parquet"))
    panel = spark.read.parquet(f"{source}/econ_panel.parquet")
    regions = {r.region_id for r in panel.where(F.col("countrycode") == code).select("region_id").distinct().collect()}
    assert {r.region_id for r in rows} <= regions and len({(r.region_id, r.year) for r in rows}) == len(rows) > 0
    expected = {(r.region_id, r.year): (r.prediction, r.lower, r.upper) for r in forecasting.arima_predict_intervals(spark, source).collect() if r.region_id in regions}
    found = {(r.region_id, r.year): (r.prediction, r.lower, r.upper) for r in rows if r.prediction is not None}
    assert set(found) == set(expected)
    # Fits of moving averages on the unit circle end on a flat top: the likelihood agrees to 1e-7, the estimates to fewer digits.
    differences = [abs(a - b) / abs(b) for k in found for a, b in zip(found[k], expected[k])]
    assert max(differences) < 1e-3
    for name in ("stationarity", "models", "summary", "residuals/qq_points", "backtest/scores", "cross_validation", "winner"):
        assert set(r.region_id for r in spark.read.parquet(f"{out}/{name}").select("region_id").distinct().collect()) <= regions


def test_errors_by_horizon_add_up_to_the_backtest(spark, tmp_path):
    source = data_dir("sf0.001")
    scores = forecasting.holdout_backtest(spark, source, str(tmp_path / "backtest"))
    steps = forecasting.forecast_accuracy_by_horizon(spark, source, spark.read.parquet(f"{tmp_path}/backtest/forecasts"))
    total = [df.agg(F.sum("n"), F.sum("n_zero"), F.sum(F.col("n") * F.col("mse"))).first() for df in (scores, steps)]
    assert total[0][:2] == total[1][:2] and math.isclose(total[0][2], total[1][2], rel_tol=1e-9)
    assert sorted(r.step for r in steps.collect()) == list(range(1, steps.count() + 1))
