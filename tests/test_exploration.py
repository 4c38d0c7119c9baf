"""Exploration jobs against their reference SQL, plus worked cases."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators.panel import tag_episodes
from panelcast.operators.windows import pct_change
from panelcast.plans import exploration as ex
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("curate_panel", ex.curated_panel, ex.CURATE_PANEL_SQL, ["region_id", "year"]),
    ("derived_indicators", ex.derived_indicator_rows, ex.DERIVED_INDICATORS_SQL, ["region_id", "year"]),
    ("growth_report", ex.growth_report_rows, ex.GROWTH_REPORT_SQL, ["region_id", "year", "episode"]),
    ("episode_contraction_summary", ex.episode_contraction_summary, ex.EPISODE_CONTRACTION_SUMMARY_SQL, ["episode"]),
    ("bloc_membership", ex.bloc_membership, ex.BLOC_MEMBERSHIP_SQL, ["region_id"]),
    ("growth_rates_filled", ex.growth_rates_filled, ex.GROWTH_RATES_FILLED_SQL, ["region_id", "year"]),
    ("forward_fill", ex.forward_fill, ex.FORWARD_FILL_SQL, ["region_id", "year"]),
    ("first_difference", ex.first_difference, ex.FIRST_DIFFERENCE_SQL, ["region_id", "year"]),
    ("log_rgdpe", ex.log_rgdpe, ex.LOG_RGDPE_SQL, ["region_id", "year"]),
    ("values_at_year", ex.values_at_year, ex.VALUES_AT_YEAR_SQL, ["region_id"]),
    ("snapshot_report", ex.snapshot_report, ex.SNAPSHOT_REPORT_SQL, ["region_id"]),
    ("series_head", ex.series_head, ex.SERIES_HEAD_SQL, ["region_id", "year"]),
    ("series_tail", ex.series_tail, ex.SERIES_TAIL_SQL, ["region_id", "year"]),
    ("trend_table", ex.trend_table, ex.TREND_TABLE_SQL, ["countrycode", "year", "measure"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf, name, job, sql, key):
    assert_same(job(spark, data_dir(sf)), duck(sql, sf), key)


def test_pct_change_worked_case(spark):
    rows = [("a", i, v) for i, v in enumerate([100.0, 110.0, None, 121.0, 0.0, 5.0])]
    df = spark.createDataFrame(rows, "k string, t int, x double")
    plain = [r.x_pct_change for r in pct_change(df, ["x"], ["k"], "t").orderBy("t").collect()]
    filled = [r.x_pct_change for r in pct_change(df, ["x"], ["k"], "t", fill=True).orderBy("t").collect()]
    assert plain[:2] == [None, pytest.approx(10.0)] and plain[2:4] == [None, None]
    assert plain[4] == pytest.approx(-100.0) and plain[5] is None
    assert filled[0] is None and filled[5] is None
    assert filled[1:5] == [pytest.approx(10.0), pytest.approx(0.0), pytest.approx(10.0), pytest.approx(-100.0)]


def test_episodes_may_overlap(spark):
    rows = spark.createDataFrame([(i, y) for i, y in enumerate([1999, 2000, 2001, 2001, 2005, None])], "id int, year int")
    listed = [("a", 2000, 2001), ("b", 2001, 2001), ("backwards", 2005, 2000), ("open", None, 2010), ("later", 2030, 2031)]
    episodes = spark.createDataFrame(listed, "episode string, lo int, hi int")
    found = sorted(((r.id, r.year, r.episode) for r in tag_episodes(rows, episodes, "year").collect()), key=str)
    assert found == [(0, 1999, None), (1, 2000, "a"), (2, 2001, "a"), (2, 2001, "b"), (3, 2001, "a"), (3, 2001, "b"), (4, 2005, None), (5, None, None)]
    plan = tag_episodes(rows, episodes, "year")._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_growth_report_counts_are_consistent(spark):
    rows = ex.growth_report_rows(spark, data_dir("sf0.01"))
    bad = rows.where(
        (F.col("pct_change") < 0) & (F.col("direction") != "contraction")
        | (F.col("pct_change") >= 0) & (F.col("direction") != "expansion")
    )
    assert bad.count() == 0


def test_crisis_recovery_matches_plain_version(spark):
    sf = "odd"
    panel = duck(f"SELECT region_id, year, rgdpna / nullif(pop, 0) AS x FROM ({ex.CURATE_PANEL_SQL})", sf).dropna()
    episodes = duck("SELECT * FROM episodes", sf)
    expected = {}
    for region, g in panel.groupby("region_id"):
        x = dict(zip(g.year, g.x))
        for name, lo, hi in episodes[["episode", "lo", "hi"]].itertuples(index=False):
            before, inside = [y for y in x if y < lo], [y for y in x if lo <= y <= hi]
            if not before or not inside:
                continue
            base, trough = max(before), min(inside, key=lambda y: (x[y], y))
            later = [y for y in sorted(x) if y > trough and x[y] >= x[base]]
            change = (x[trough] / x[base] - 1) * 100 if x[base] else None
            if x[trough] >= x[base]:
                expected[region, name] = (base, trough, change, "no_fall", None, None)
            elif later:
                expected[region, name] = (base, trough, change, "recovered", later[0], later[0] - base)
            else:
                expected[region, name] = (base, trough, change, "not_recovered", None, None)
    found = {(r.region_id, r.episode): tuple(r)[2:] for r in ex.crisis_recovery(spark, data_dir(sf)).collect()}
    assert found.keys() == expected.keys() and len({r[3] for r in found.values()}) == 3
    for key, row in expected.items():
        assert found[key][:2] + found[key][3:] == row[:2] + row[3:] and found[key][2] == pytest.approx(row[2])
