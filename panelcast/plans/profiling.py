"""Profiling jobs: what the indicator file holds, how complete it is, and its time axes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import profile as prof
from panelcast.plans.panel_sql import CURRENT_PANEL_CTE, MEASURE_LIST
from panelcast.session import checkpointed, table_dir, write_table
from panelcast.sources.panel import MEASURES, current_panel, read_table, with_canonical_country


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "econ_panel")


def _panel(spark: SparkSession, data_dir: str, columns=MEASURES) -> DataFrame:
    return current_panel(_raw(spark, data_dir), columns)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of every measure."""
    return prof.describe(_panel(spark, data_dir), MEASURES, exact=True)


def describe_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics with sketched quartiles: one pass, bounded memory per measure."""
    return prof.describe(_panel(spark, data_dir), MEASURES, exact=False, accuracy=10_000)


def _describe_sql(select_panel: str) -> str:
    parts = []
    for i, m in enumerate(MEASURES):
        parts.append(
            f"SELECT '{m}' AS measure, {i} AS _ord, CAST(count({m}) AS BIGINT) AS count, avg({m}) AS mean,"
            f" stddev_samp({m}) AS std, min({m}) AS min, quantile_cont({m}, 0.25) AS q25,"
            f" quantile_cont({m}, 0.5) AS q50, quantile_cont({m}, 0.75) AS q75, max({m}) AS max FROM panel"
        )
    return f"WITH {select_panel}\nSELECT measure, count, mean, std, min, q25, q50, q75, max FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


DESCRIBE_MEASURES_SQL = _describe_sql(CURRENT_PANEL_CTE)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows where each measure is NULL or NaN."""
    return prof.null_counts(_panel(spark, data_dir), MEASURES)


NULL_COUNTS_SQL = f"WITH {CURRENT_PANEL_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, CAST(count(*) - count({m}) AS BIGINT) AS n_missing FROM panel" for m in MEASURES
)


def most_incomplete_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by missing measure cells in their panel rows, most first."""
    per_country = prof.null_counts_by_entity(_panel(spark, data_dir, ["countrycode", *MEASURES]), ["countrycode"], MEASURES)
    named = with_canonical_country(per_country, read_table(spark, data_dir, "countries"))
    ranked = prof.rank_descending(named, "n_missing", "countrycode")
    return ranked.select("countrycode", "country", "n_rows", "n_missing", F.col("rank").cast("int"))


_missing_sum = " + ".join(f"CAST({m} IS NULL AS INTEGER)" for m in MEASURES)
MOST_INCOMPLETE_COUNTRIES_SQL = f"""
WITH {CURRENT_PANEL_CTE},
c AS (SELECT countrycode, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum({_missing_sum}) AS BIGINT) AS n_missing
      FROM panel GROUP BY countrycode)
SELECT c.countrycode, k.country, c.n_rows, c.n_missing,
       CAST(row_number() OVER (ORDER BY c.n_missing DESC, c.countrycode) AS INTEGER) AS rank
FROM c LEFT JOIN countries k ON k.countrycode = c.countrycode
"""


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the loaded file: position, type, non-missing cells and row count."""
    return prof.column_info(_raw(spark, data_dir))


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct countries (by code) and regions with a row in each year."""
    raw = _raw(spark, data_dir).select("year", "countrycode", "region_id")
    return prof.coverage(raw, "year", {"n_countries": "countrycode", "n_regions": "region_id"})


YEAR_COVERAGE_SQL = """
SELECT year, CAST(count(DISTINCT countrycode) AS BIGINT) AS n_countries,
       CAST(count(DISTINCT region_id) AS BIGINT) AS n_regions
FROM econ_panel GROUP BY year
"""


def year_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct counts per year, exact where counts are small."""
    raw = _raw(spark, data_dir).select("year", "countrycode", "region_id")
    return prof.coverage_approx(raw, "year", {"n_countries": "countrycode", "n_regions": "region_id"})


def series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's time axis over its raw rows: span, rows, repeated and skipped years."""
    return prof.time_axis(_raw(spark, data_dir), ["region_id"], "year")


SERIES_INDEX_SQL = """
WITH a AS (
  SELECT region_id, min(year) AS first_year, max(year) AS last_year, count(*) AS n_rows,
         count(DISTINCT year) AS n_years
  FROM econ_panel GROUP BY region_id
)
SELECT region_id, first_year, last_year, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_years AS BIGINT) AS n_years,
       CAST(n_rows - n_years AS BIGINT) AS n_repeated,
       CAST(last_year - first_year + 1 - n_years AS BIGINT) AS n_skipped,
       CASE WHEN last_year - first_year + 1 - n_years > 0 THEN 'gap' ELSE 'ok' END AS status
FROM a
"""


PROFILED_COLUMNS = ["region_id", "country", "countrycode", "region", "year", *MEASURES]


def profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column type, counts and summary statistics of the current panel."""
    raw = _raw(spark, data_dir)
    types = {f.name: f.dataType for f in raw.schema.fields}
    numeric = [c for c in PROFILED_COLUMNS if types[c].typeName() not in ("string",)]
    # Of a text only its presence counts; a flag spares carrying the text along.
    flags = [F.when(F.col(c).isNotNull(), True).alias(c) for c in PROFILED_COLUMNS if c not in numeric]
    panel = current_panel(raw.select(*numeric, *flags, "loaded_at"), PROFILED_COLUMNS)
    panel = checkpointed(panel.select(*[F.col(c).cast("double") if c in numeric else F.col(c) for c in PROFILED_COLUMNS]))
    stats = prof.describe(panel, numeric, exact=True, name="column", saved=True).drop("count")
    counts = panel.agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(c)).alias(f"_nn_{c}") for c in PROFILED_COLUMNS]
    )
    meta = spark.createDataFrame(
        [(c, i + 1, types[c].simpleString()) for i, c in enumerate(PROFILED_COLUMNS)],
        "column string, position int, type string",
    )
    non_null = F.col("_nn").cast("bigint")
    per_col = counts.select(
        "n_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_nn_{c}").alias("_nn")) for c in PROFILED_COLUMNS])
        ).alias("_c"),
    ).select("n_rows", "_c.column", "_c._nn")
    out = meta.join(per_col.withColumnRenamed("_nn", "_nn"), "column").join(stats, "column", "left")
    return out.select(
        "column", "position", "type", F.col("n_rows").cast("bigint").alias("n_rows"),
        non_null.alias("non_null"), (F.col("n_rows") - non_null).cast("bigint").alias("n_missing"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def profile_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the per-column profile with its two side tables; return the profile.

    Side tables: countries and regions per year, and countries ranked by
    missing cells, written beside the profile.
    """
    base = out or table_dir(spark, "profile_report")
    write_table(year_coverage(spark, data_dir), f"{base}/year_coverage")
    write_table(most_incomplete_countries(spark, data_dir), f"{base}/most_incomplete_countries")
    return write_table(profile_rows(spark, data_dir), f"{base}/columns")


_text = ("country", "countrycode", "region")
_type_names = {"region_id": "bigint", "year": "int"}
_profile_parts = []
for _i, _c in enumerate(PROFILED_COLUMNS):
    _t = "string" if _c in _text else _type_names.get(_c, "double")
    if _c in _text:
        _stats = "NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max"
    else:
        _v = f"CAST({_c} AS DOUBLE)"
        _stats = (
            f"avg({_v}) AS mean, stddev_samp({_v}) AS std, min({_v}) AS min, quantile_cont({_v}, 0.25) AS q25,"
            f" quantile_cont({_v}, 0.5) AS q50, quantile_cont({_v}, 0.75) AS q75, max({_v}) AS max"
        )
    _profile_parts.append(
        f"SELECT '{_c}' AS column, CAST({_i + 1} AS INTEGER) AS position, '{_t}' AS type,"
        f" CAST(count(*) AS BIGINT) AS n_rows, CAST(count({_c}) AS BIGINT) AS non_null,"
        f" CAST(count(*) - count({_c}) AS BIGINT) AS n_missing, {_stats} FROM panel"
    )
PROFILE_REPORT_SQL = f"WITH {CURRENT_PANEL_CTE}\n" + "\nUNION ALL\n".join(_profile_parts)

_info_parts = []
_raw_types = [
    ("region_id", "bigint"), ("country", "string"), ("countrycode", "string"), ("region", "string"), ("year", "int"),
    *[(m, "double") for m in MEASURES], ("flag", "string"), ("note", "string"), ("vintage", "int"), ("loaded_at", "timestamp"),
]
for _i, (_c, _t) in enumerate(_raw_types):
    _present = f"count(CASE WHEN NOT isnan({_c}) THEN 1 END)" if _t == "double" else f"count({_c})"
    _info_parts.append(
        f"SELECT CAST({_i + 1} AS INTEGER) AS position, '{_c}' AS column, '{_t}' AS type,"
        f" CAST({_present} AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS n_rows FROM econ_panel"
    )
COLUMN_INFO_SQL = "\nUNION ALL\n".join(_info_parts)
