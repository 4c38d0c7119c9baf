"""Profiling jobs against reference SQL, and the quartile worked case."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.bits import double_of, ordered_bits
from panelcast.operators import profile as prof
from panelcast.plans import profiling as pr
from panelcast.sources.panel import current_panel
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("describe_measures", pr.describe_measures, pr.DESCRIBE_MEASURES_SQL, ["measure"]),
    ("null_counts", pr.null_counts, pr.NULL_COUNTS_SQL, ["measure"]),
    ("most_incomplete_countries", pr.most_incomplete_countries, pr.MOST_INCOMPLETE_COUNTRIES_SQL, ["countrycode"]),
    ("column_info", pr.column_info, pr.COLUMN_INFO_SQL, ["column"]),
    ("year_coverage", pr.year_coverage, pr.YEAR_COVERAGE_SQL, ["year"]),
    ("series_index", pr.series_index, pr.SERIES_INDEX_SQL, ["region_id"]),
    ("profile_rows", pr.profile_rows, pr.PROFILE_REPORT_SQL, ["column"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf, name, job, sql, key):
    assert_same(job(spark, data_dir(sf)), duck(sql, sf), key, rel=1e-9)


def test_describe_worked_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    r = prof.describe(df, ["x"]).collect()[0]
    assert r["count"] == 4 and r["mean"] == pytest.approx(4.25) and r["std"] == pytest.approx(4.031129, abs=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == (pytest.approx(1.75), pytest.approx(3.0), pytest.approx(5.5))


def test_exact_quantiles(spark):
    rng = np.random.default_rng(11)
    n = 9000
    columns = {
        # A third of the values are one repeated number.
        "ties": np.concatenate([np.full(3000, 42.0), rng.normal(40.0, 5.0, 6000)]),
        "cycle": (np.arange(n) * 7919 % 1000).astype(float),
        "scales": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-320, 308, n),
        # Neighbouring doubles differ in their last bits only.
        "close": 1 + rng.integers(0, 4000, n) * 2.0**-52,
        "same": np.full(n, -0.1),
        "odd": rng.choice([0.0, -0.0, 5e-324, 1.0, np.inf, -np.inf], n),
    }
    rows = list(zip(*(map(float, c) for c in columns.values()), [None] * n, [7.5] + [None] * (n - 1)))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*columns, "empty", "single"]))
    probs = (0.0, 0.25, 0.37, 0.5, 0.75, 1.0)
    got = {(r.measure, r.p): r.value for r in prof.exact_quantiles(df, df.columns, probs).collect()}
    for name, values in columns.items():
        values = np.sort(values)
        for p in probs:
            whole, part = divmod((n - 1) * p, 1)
            low = values[int(whole)]
            want = low + (values[int(whole) + 1] - low) * part if part else low
            assert got[name, p] == want or np.isnan(want) and np.isnan(got[name, p]), (name, p)
    assert all(got["empty", p] is None and got["single", p] == 7.5 for p in probs)


def test_ordered_bits(spark):
    rng = np.random.default_rng(12)
    powers = 2.0 ** np.arange(-1074, 1024)
    values = np.concatenate([powers, np.nextafter(powers, 0), np.nextafter(powers, np.inf), 10.0 ** rng.uniform(-320, 308, 2000)])
    values = np.concatenate([values, -values, [np.inf, -np.inf, 0.0]])
    rows = spark.createDataFrame([(float(v),) for v in values], "x double").select("x", ordered_bits(F.col("x")).alias("bits")).collect()
    pattern = np.abs(values).view(np.int64) * np.sign(values).astype(np.int64)
    assert [r.bits for r in rows] == pattern.tolist()
    assert [double_of(r.bits) for r in rows] == values.tolist()


def test_describe_approx_within_rank_bound(spark):
    got = {r.measure: r for r in pr.describe_measures_approx(spark, data_dir("sf0.01")).collect()}
    exact = duck(pr.DESCRIBE_MEASURES_SQL)
    panel = current_panel(pr._raw(spark, data_dir("sf0.01"))).toPandas()
    for rec in exact.itertuples():
        g = got[rec.measure]
        assert g["count"] == rec.count and g["min"] == rec.min and g["max"] == rec.max
        assert g["mean"] == pytest.approx(rec.mean, rel=1e-9)
        values = np.sort(panel[rec.measure].dropna())
        for p, quartile in ((0.25, g.q25), (0.5, g.q50), (0.75, g.q75)):
            low, high = np.searchsorted(values, quartile, "left"), np.searchsorted(values, quartile, "right")
            assert low < high and low - 0.01 * len(values) <= p * len(values) <= high + 0.01 * len(values)


def test_coverage_of_two_deliveries_merges(spark):
    rows = [(y, r) for y in (2000, 2001) for r in (1, 5, 32_768, 32_769, 10**12)] + [(2002, None), (2001, 5)]
    first, second = (spark.createDataFrame(x, "year int, region_id bigint") for x in (rows, [(2001, 5), (2001, 6), (2003, 1)]))
    merged = prof.merged_bitmaps(*(prof.entity_bitmaps(df, "year", "region_id") for df in (first, second)))
    assert {r.year: r.n for r in prof.bitmap_coverage(merged, "n").collect()} == {2000: 5, 2001: 6, 2003: 1}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_year_coverage_approx_within_bound(spark, sf):
    exact = duck(pr.YEAR_COVERAGE_SQL, sf).set_index("year")
    got = pr.year_coverage_approx(spark, data_dir(sf)).toPandas().set_index("year")
    assert sorted(got.index) == sorted(exact.index)
    for col in ("n_countries", "n_regions"):
        for year, want in exact[col].items():
            have = got.loc[year, col]
            if want < 100:
                assert have == want
            else:
                assert abs(have - want) <= 0.05 * want


def test_exact_quantiles_search_all_values_when_a_bracket_misses(spark, monkeypatch):
    values = [(float(x), None if x % 3 else -1.5 * x) for x in range(1, 1001)]
    rows = spark.createDataFrame(values, "a double, b double")
    expected = {("a", p): 1 + 999 * p for p in (0.25, 0.5, 0.75)} | {("b", p): -1498.5 + 1494 * p for p in (0.25, 0.5, 0.75)}
    exact = {(r.measure, r.p): r.value for r in prof.exact_quantiles(rows, ["a", "b"]).collect()}
    assert exact == pytest.approx(expected)
    # Both ends of each bracket are far off the wanted rank.
    monkeypatch.setattr(prof.F, "percentile_approx", lambda c, ends, accuracy: F.transform(F.array(*map(F.lit, ends)), lambda x: x + 5000))
    missed = {(r.measure, r.p): r.value for r in prof.exact_quantiles(rows, ["a", "b"]).collect()}
    assert missed == exact


def test_current_rows_of_numbers_are_whole_and_found_without_sorting(spark):
    rows = spark.createDataFrame(
        [(1, 2000, 1, 1.0, 2.0), (1, 2000, 2, None, 3.0), (1, 2001, 2, float("nan"), 4.0), (1, 2001, 1, 5.0, None)],
        "region_id bigint, year int, loaded_at int, rgdpe double, pop double",
    )
    panel = current_panel(rows, ["rgdpe", "pop"])
    assert sorted(map(tuple, panel.collect())) == [(1, 2000, None, 3.0), (1, 2001, None, 4.0)]
    assert "SortAggregate" not in panel._jdf.queryExecution().executedPlan().toString()


def test_counts_of_many_conditions_compile_to_short_methods(spark, capsys):
    df = spark.range(100).select(*[(F.col("id") * (i + 1.5)).alias(f"c{i}") for i in range(20)]).localCheckpoint()
    conditions = [condition for c in df.columns for i in range(3) for condition in (F.col(c) < i + 0.5, F.col(c).between(i + 0.5, i + 9.5))]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        prof.counts_where(df, conditions).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM leaves longer methods uncompiled
    assert prof.counts_where(df, conditions[:2]).first()[:] == (1, 6)
