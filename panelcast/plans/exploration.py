"""Exploration jobs: the curated panel, derived indicators, growth and reports.

These rebuild the exploratory analysis of a country-by-year indicator table as
Spark jobs over every region at once: derived ratios, year-on-year growth,
bloc membership, crisis-episode tagging, and the tables behind its charts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import (
    apply_share,
    growth_direction,
    log_positive,
    pct_change as change_pct,
    per_capita,
    share_pct,
)
from panelcast.operators.panel import (
    head_rows,
    tag_episodes,
    tail_rows,
    value_at,
)
from panelcast.operators.windows import difference, forward_fill as fill_forward, pct_change
from panelcast.plans.panel_sql import CURRENT_PANEL_CTE, MEASURE_LIST, UNION_CODES_CTE
from panelcast.session import bounded_broadcast, table_dir, write_table
from panelcast.sources.panel import (
    ENTITY,
    MEASURES,
    TIME,
    bloc_countrycodes,
    current_panel,
    flag_bloc,
    read_table,
    with_canonical_country,
)

KEYS = [ENTITY]

# Bloc whose members the growth reports follow.
REPORT_BLOC = "union"


def _panel(spark: SparkSession, data_dir: str, columns=MEASURES) -> DataFrame:
    return current_panel(read_table(spark, data_dir, "econ_panel"), columns)


def _union_codes(spark: SparkSession, data_dir: str, bloc: str = REPORT_BLOC) -> DataFrame:
    return bloc_countrycodes(
        read_table(spark, data_dir, "countries"), read_table(spark, data_dir, "bloc_members"), bloc
    )


# ---------------------------------------------------------------- curated panel

CURATED_COLUMNS = ["countrycode", "country", "region", *MEASURES, "flag", "vintage", "loaded_at"]


def curated_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current panel with canonical country names, not yet written."""
    panel = _panel(spark, data_dir, CURATED_COLUMNS)
    named = with_canonical_country(panel, read_table(spark, data_dir, "countries"))
    return named.select(
        "region_id", "countrycode", "country", "region", "year", *MEASURES, "flag", "vintage", "loaded_at"
    )


def curate_panel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the curated panel: one current row per (region_id, year).

    The write replaces the table, so a rerun (or a restart after a stop) leaves
    the same table rather than a second copy.
    """
    return write_table(curated_panel(spark, data_dir), out or table_dir(spark, "curate_panel"), cluster_by=[*KEYS, TIME])


CURATE_PANEL_SQL = f"""
WITH {CURRENT_PANEL_CTE}
SELECT p.region_id, p.countrycode, c.country, p.region, p.year, {MEASURE_LIST},
       p.flag, p.vintage, CAST(p.loaded_at AS TIMESTAMP) AS loaded_at
FROM panel p LEFT JOIN countries c ON c.countrycode = p.countrycode
"""


# ----------------------------------------------------------- derived indicators

GROWTH_COLUMNS = ["rgdpna_per_capita", "rgdpe_per_capita", "rgdpe", "rgdpna"]


def derived_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bloc flag, employment rate, GDP per head, wage bill and four growth rates per panel row."""
    panel = _panel(spark, data_dir, ["countrycode", "pop", "emp", "labsh", "rgdpna", "rgdpe"])
    flagged = flag_bloc(panel, _union_codes(spark, data_dir), "is_union")
    derived = flagged.withColumns(
        {
            "emp_pct": share_pct("emp", "pop"),
            "rgdpna_per_capita": per_capita("rgdpna", "pop"),
            "rgdpe_per_capita": per_capita("rgdpe", "pop"),
            "national_total_wages": apply_share("labsh", "rgdpna"),
        }
    )
    grown = pct_change(derived, GROWTH_COLUMNS, KEYS, TIME)
    return grown.select(
        "region_id", "year", "is_union", "emp_pct", "rgdpna_per_capita", "rgdpe_per_capita",
        "national_total_wages", *[f"{c}_pct_change" for c in GROWTH_COLUMNS],
    )


def derived_indicators(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the feature table keyed by region and year."""
    return write_table(derived_indicator_rows(spark, data_dir), out or table_dir(spark, "derived_indicators"))


def _pct_sql(x: str) -> str:
    return f"({x} / nullif(lag({x}) OVER w, 0) - 1) * 100"


DERIVED_INDICATORS_SQL = f"""
WITH {CURRENT_PANEL_CTE}, {UNION_CODES_CTE},
d AS (
  SELECT region_id, year, countrycode IN (SELECT countrycode FROM union_codes) AS is_union,
         emp / nullif(pop, 0) * 100 AS emp_pct,
         rgdpna / nullif(pop, 0) AS rgdpna_per_capita,
         rgdpe / nullif(pop, 0) AS rgdpe_per_capita,
         labsh * rgdpna AS national_total_wages,
         rgdpe, rgdpna
  FROM panel
)
SELECT region_id, year, is_union, emp_pct, rgdpna_per_capita, rgdpe_per_capita, national_total_wages,
       {_pct_sql('rgdpna_per_capita')} AS rgdpna_per_capita_pct_change,
       {_pct_sql('rgdpe_per_capita')} AS rgdpe_per_capita_pct_change,
       {_pct_sql('rgdpe')} AS rgdpe_pct_change,
       {_pct_sql('rgdpna')} AS rgdpna_pct_change
FROM d
WINDOW w AS (PARTITION BY region_id ORDER BY year)
"""


# ---------------------------------------------------------------- growth report

def bloc_growth_rows(spark: SparkSession, data_dir: str, bloc: str = REPORT_BLOC) -> DataFrame:
    """Panel rows of bloc members with GDP per head and its unfilled growth."""
    panel = _panel(spark, data_dir, ["countrycode", "pop", "rgdpna"])
    codes = bounded_broadcast(_union_codes(spark, data_dir, bloc))
    members = panel.join(codes, "countrycode", "left_semi")
    with_pc = members.withColumn("rgdpna_per_capita", per_capita("rgdpna", "pop"))
    grown = pct_change(with_pc, ["rgdpna_per_capita"], KEYS, TIME, suffix="_g")
    return grown.withColumnRenamed("rgdpna_per_capita_g", "pct_change")


def growth_report_rows(spark: SparkSession, data_dir: str, bloc: str = REPORT_BLOC) -> DataFrame:
    rows = bloc_growth_rows(spark, data_dir, bloc).withColumn("direction", growth_direction("pct_change"))
    named = with_canonical_country(rows, read_table(spark, data_dir, "countries"))
    tagged = tag_episodes(named, read_table(spark, data_dir, "episodes"), TIME)
    return tagged.select("region_id", "country", "year", "rgdpna_per_capita", "pct_change", "direction", "episode")


def growth_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write yearly growth of GDP per head for bloc-member regions, with direction and episodes."""
    return write_table(growth_report_rows(spark, data_dir), out or table_dir(spark, "growth_report"))


_BLOC_GROWTH_SQL = f"""
WITH {CURRENT_PANEL_CTE}, {UNION_CODES_CTE},
m AS (
  SELECT region_id, countrycode, year, rgdpna / nullif(pop, 0) AS rgdpna_per_capita
  FROM panel WHERE countrycode IN (SELECT countrycode FROM union_codes)
),
g AS (
  SELECT *, (rgdpna_per_capita / nullif(lag(rgdpna_per_capita) OVER w, 0) - 1) * 100 AS pct_change
  FROM m WINDOW w AS (PARTITION BY region_id ORDER BY year)
)"""

GROWTH_REPORT_SQL = _BLOC_GROWTH_SQL + """
SELECT g.region_id, c.country, g.year, g.rgdpna_per_capita, g.pct_change,
       CASE WHEN g.pct_change < 0 THEN 'contraction' WHEN g.pct_change >= 0 THEN 'expansion' END AS direction,
       e.episode
FROM g LEFT JOIN countries c ON c.countrycode = g.countrycode
LEFT JOIN episodes e ON g.year BETWEEN e.lo AND e.hi
"""


def episode_contraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bloc-member region-years with growth, and those that shrank, per episode and outside all."""
    rows = bloc_growth_rows(spark, data_dir).where(F.col("pct_change").isNotNull())
    episodes = read_table(spark, data_dir, "episodes")
    tagged = tag_episodes(rows, episodes, TIME).withColumn("episode", F.coalesce("episode", F.lit("none")))
    counts = tagged.groupBy("episode").agg(
        F.count(F.lit(1)).alias("n_growth"), F.count_if(F.col("pct_change") < 0).alias("n_contractions")
    )
    names = episodes.select("episode").unionByName(
        episodes.sparkSession.range(1).select(F.lit("none").alias("episode"))
    )
    return (
        names.join(counts, "episode", "left")
        .select(
            "episode",
            F.coalesce("n_growth", F.lit(0)).cast("bigint").alias("n_growth"),
            F.coalesce("n_contractions", F.lit(0)).cast("bigint").alias("n_contractions"),
        )
        .withColumn("share", F.try_divide(F.col("n_contractions").cast("double"), F.col("n_growth").cast("double")))
    )


EPISODE_CONTRACTION_SUMMARY_SQL = _BLOC_GROWTH_SQL + """,
t AS (
  SELECT coalesce(e.episode, 'none') AS episode, g.pct_change
  FROM g LEFT JOIN episodes e ON g.year BETWEEN e.lo AND e.hi
  WHERE g.pct_change IS NOT NULL
),
names AS (SELECT episode FROM episodes UNION ALL SELECT 'none')
SELECT n.episode,
       CAST(count(t.pct_change) AS BIGINT) AS n_growth,
       CAST(count(CASE WHEN t.pct_change < 0 THEN 1 END) AS BIGINT) AS n_contractions,
       CAST(count(CASE WHEN t.pct_change < 0 THEN 1 END) AS DOUBLE) / nullif(count(t.pct_change), 0) AS share
FROM names n LEFT JOIN t ON t.episode = n.episode
GROUP BY n.episode
"""


def crisis_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far GDP per head fell in each region and crisis episode, and the year that regained its earlier level.

    The fall runs from the last known year before the episode to the lowest one
    within it; the recovery may come within the episode or at any time after it.
    """
    panel = _panel(spark, data_dir, ["pop", "rgdpna"]).select(*KEYS, TIME, per_capita("rgdpna", "pop").alias("x")).where("x is not null")
    episodes = read_table(spark, data_dir, "episodes")
    lowest = tag_episodes(panel, episodes, TIME).where("episode is not null").groupBy(*KEYS, "episode").agg(F.min(F.struct("x", TIME)).alias("trough"))
    series = panel.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct(TIME, "x"))).alias("series"))
    joined = lowest.join(bounded_broadcast(episodes.select("episode", "lo")), "episode").join(series, KEYS)
    base = F.try_element_at(F.filter("series", lambda p: p[TIME] < F.col("lo")), F.lit(-1))
    found = joined.withColumn("base", base).where("base is not null")
    regained = F.filter("series", lambda p: (p[TIME] > F.col("trough")[TIME]) & (p["x"] >= F.col("base")["x"]))[TIME]
    fell = F.col("trough.x") < F.col("base.x")
    recovery = F.when(fell, F.get(regained, F.lit(0)))
    return found.withColumn("recovery_year", recovery).select(
        *KEYS, "episode", F.col(f"base.{TIME}").alias("base_year"), F.col(f"trough.{TIME}").alias("trough_year"),
        change_pct("trough.x", "base.x").alias("change_pct"),
        F.when(~fell, "no_fall").when(F.col("recovery_year").isNotNull(), "recovered").otherwise("not_recovered").alias("outcome"),
        "recovery_year", (F.col("recovery_year") - F.col(f"base.{TIME}")).alias("years_to_recover"),
    )


# ---------------------------------------------------------------- membership

def bloc_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: whether its country is listed under 'union' and under 'trade_pact'."""
    countries = read_table(spark, data_dir, "countries")
    members = read_table(spark, data_dir, "bloc_members")
    regions = read_table(spark, data_dir, "regions").select("region_id", "countrycode")
    flagged = flag_bloc(regions, bloc_countrycodes(countries, members, "union"), "in_union")
    flagged = flag_bloc(flagged, bloc_countrycodes(countries, members, "trade_pact"), "in_trade_pact")
    return flagged.select("region_id", "countrycode", "in_union", "in_trade_pact")


BLOC_MEMBERSHIP_SQL = """
WITH codes AS (
  SELECT DISTINCT m.bloc, c.countrycode
  FROM countries c JOIN bloc_members m ON lower(trim(m.member)) = lower(trim(c.country))
)
SELECT r.region_id, r.countrycode,
       r.countrycode IN (SELECT countrycode FROM codes WHERE bloc = 'union') AS in_union,
       r.countrycode IN (SELECT countrycode FROM codes WHERE bloc = 'trade_pact') AS in_trade_pact
FROM regions r
"""


# ---------------------------------------------------------------- growth, filled

def growth_rates_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth after carrying the last known value over missing ones (the pandas 2 default)."""
    panel = _panel(spark, data_dir, ["pop", "rgdpna", "rgdpe"]).withColumn(
        "rgdpna_per_capita", per_capita("rgdpna", "pop")
    )
    grown = pct_change(panel, ["rgdpna", "rgdpe", "rgdpna_per_capita"], KEYS, TIME, fill=True)
    return grown.select("region_id", "year", "rgdpna_pct_change", "rgdpe_pct_change", "rgdpna_per_capita_pct_change")


def _filled_pct_sql(x: str) -> str:
    return f"({x}_f / nullif(lag({x}_f) OVER w, 0) - 1) * 100"


GROWTH_RATES_FILLED_SQL = f"""
WITH {CURRENT_PANEL_CTE},
b AS (SELECT region_id, year, rgdpna, rgdpe, rgdpna / nullif(pop, 0) AS pc FROM panel),
f AS (
  SELECT region_id, year,
         last_value(rgdpna IGNORE NULLS) OVER u AS rgdpna_f,
         last_value(rgdpe IGNORE NULLS) OVER u AS rgdpe_f,
         last_value(pc IGNORE NULLS) OVER u AS pc_f
  FROM b WINDOW u AS (PARTITION BY region_id ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT region_id, year, {_filled_pct_sql('rgdpna')} AS rgdpna_pct_change,
       {_filled_pct_sql('rgdpe')} AS rgdpe_pct_change,
       {_filled_pct_sql('pc')} AS rgdpna_per_capita_pct_change
FROM f WINDOW w AS (PARTITION BY region_id ORDER BY year)
"""


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure filled from the region's latest earlier known value."""
    return fill_forward(_panel(spark, data_dir), MEASURES, KEYS, TIME).select("region_id", "year", *MEASURES)


FORWARD_FILL_SQL = f"""
WITH {CURRENT_PANEL_CTE}
SELECT region_id, year,
  {", ".join(f"last_value({m} IGNORE NULLS) OVER u AS {m}" for m in MEASURES)}
FROM panel
WINDOW u AS (PARTITION BY region_id ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """rgdpe minus its previous panel row's value, per region; NULL results dropped."""
    diffed = difference(_panel(spark, data_dir, ["rgdpe"]), "rgdpe", KEYS, TIME)
    return diffed.select("region_id", "year", "rgdpe_diff")


FIRST_DIFFERENCE_SQL = f"""
WITH {CURRENT_PANEL_CTE},
d AS (SELECT region_id, year, rgdpe - lag(rgdpe) OVER (PARTITION BY region_id ORDER BY year) AS rgdpe_diff FROM panel)
SELECT * FROM d WHERE rgdpe_diff IS NOT NULL
"""


def log_rgdpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(rgdpe) per panel row; NULL for NULL, zero or negative values."""
    return _panel(spark, data_dir, ["rgdpe"]).select("region_id", "year", log_positive("rgdpe").alias("log_rgdpe"))


LOG_RGDPE_SQL = f"""
WITH {CURRENT_PANEL_CTE}
SELECT region_id, year, CASE WHEN rgdpe > 0 THEN ln(rgdpe) END AS log_rgdpe FROM panel
"""


# ---------------------------------------------------------------- lookups

BASE_YEAR = 2023


def values_at_year(spark: SparkSession, data_dir: str, year: int = BASE_YEAR) -> DataFrame:
    """Each region's emp and hc in the base year; NULL without a row or value."""
    return value_at(_panel(spark, data_dir, ["emp", "hc"]), ["emp", "hc"], KEYS, TIME, year)


VALUES_AT_YEAR_SQL = f"""
WITH {CURRENT_PANEL_CTE}
SELECT region_id, max(CASE WHEN year = 2023 THEN emp END) AS emp, max(CASE WHEN year = 2023 THEN hc END) AS hc
FROM panel GROUP BY region_id
"""


def snapshot_report(spark: SparkSession, data_dir: str, year: int = BASE_YEAR, min_population: float = 6.0) -> DataFrame:
    """Population and GDP per head of regions with pop >= min_population in one year."""
    panel = _panel(spark, data_dir, ["countrycode", "region", "pop", "rgdpe"])
    rows = (
        panel.where((F.col("year") == F.lit(year)) & (F.col("pop") >= F.lit(min_population)))
        .withColumn("rgdpe_per_capita", per_capita("rgdpe", "pop"))
        .where(F.col("rgdpe_per_capita").isNotNull())
    )
    named = with_canonical_country(rows, read_table(spark, data_dir, "countries"))
    return named.select("region_id", "region", "country", "pop", "rgdpe_per_capita")


SNAPSHOT_REPORT_SQL = f"""
WITH {CURRENT_PANEL_CTE}
SELECT p.region_id, p.region, c.country, p.pop, p.rgdpe / nullif(p.pop, 0) AS rgdpe_per_capita
FROM panel p LEFT JOIN countries c ON c.countrycode = p.countrycode
WHERE p.year = 2023 AND p.pop >= 6 AND p.rgdpe / nullif(p.pop, 0) IS NOT NULL
"""


# ---------------------------------------------------------------- head and tail

def series_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five panel rows of every region in year order."""
    return head_rows(_panel(spark, data_dir), KEYS, TIME, n).select("region_id", "year", "position", *MEASURES)


def series_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last five panel rows of every region, numbered from the latest year."""
    return tail_rows(_panel(spark, data_dir), KEYS, TIME, n).select(
        "region_id", "year", "position_from_end", *MEASURES
    )


SERIES_HEAD_SQL = f"""
WITH {CURRENT_PANEL_CTE},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region_id ORDER BY year) AS INTEGER) AS position FROM panel)
SELECT region_id, year, position, {MEASURE_LIST} FROM r WHERE position <= 5
"""

SERIES_TAIL_SQL = f"""
WITH {CURRENT_PANEL_CTE},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region_id ORDER BY year DESC) AS INTEGER) AS position_from_end FROM panel)
SELECT region_id, year, position_from_end, {MEASURE_LIST} FROM r WHERE position_from_end <= 5
"""


# ---------------------------------------------------------------- trend table

TREND_MEASURES = ["rgdpna_per_capita", "ccon", "cda", "national_total_wages", "pl_m", "pl_x", "pl_c", "rgdpe"]


def trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each charted measure per country and year, with the number of values averaged."""
    panel = _panel(spark, data_dir, ["countrycode", "pop", "labsh", "rgdpna", "ccon", "cda", "pl_m", "pl_x", "pl_c", "rgdpe"])
    derived = panel.withColumns(
        {"rgdpna_per_capita": per_capita("rgdpna", "pop"), "national_total_wages": apply_share("labsh", "rgdpna")}
    )
    long = derived.unpivot(["countrycode", "year"], TREND_MEASURES, "measure", "value").where(
        F.col("value").isNotNull()
    )
    return long.groupBy("countrycode", "year", "measure").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")
    )


TREND_TABLE_SQL = f"""
WITH {CURRENT_PANEL_CTE},
d AS (
  SELECT countrycode, year, rgdpna / nullif(pop, 0) AS rgdpna_per_capita, ccon, cda,
         labsh * rgdpna AS national_total_wages, pl_m, pl_x, pl_c, rgdpe
  FROM panel
),
l AS (UNPIVOT d ON {", ".join(TREND_MEASURES)} INTO NAME measure VALUE value)
SELECT countrycode, year, measure, avg(value) AS value, CAST(count(*) AS BIGINT) AS n
FROM l WHERE value IS NOT NULL GROUP BY countrycode, year, measure
"""


# ---------------------------------------------------------------- growth quantiles

def approx_growth_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of yearly growth in GDP per head across regions, per year.

    ``percentile_approx`` keeps a bounded sketch per year and merges partial
    sketches, so no year's values are ever gathered in one place.
    """
    panel = _panel(spark, data_dir, ["pop", "rgdpna"]).withColumn("pc", per_capita("rgdpna", "pop"))
    grown = pct_change(panel, ["pc"], KEYS, TIME, suffix="_g").where(F.col("pc_g").isNotNull())
    q = F.percentile_approx("pc_g", [0.25, 0.5, 0.75], accuracy)
    return (
        grown.groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("year", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )
