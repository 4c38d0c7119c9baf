"""DuckDB SQL for the current panel, shared by the reference SQL of the jobs.

The reference SQL states what a job returns, independently of the Spark code; the
tests run it over the same tables (registered as views under their names) and
compare.
"""

from panelcast.sources.panel import MEASURES

_measures = ",\n    ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)

# The latest loaded row per (region_id, year), NaN measures as NULL.
CURRENT_PANEL_CTE = f"""
_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_id, year ORDER BY loaded_at DESC) AS _rn
  FROM econ_panel
),
panel AS (
  SELECT region_id, country, countrycode, region, year,
    {_measures},
    flag, vintage, loaded_at
  FROM _ranked WHERE _rn = 1
)"""

# Country codes whose canonical name is listed under bloc 'union'.
UNION_CODES_CTE = """
union_codes AS (
  SELECT DISTINCT c.countrycode
  FROM countries c JOIN bloc_members m
    ON lower(trim(m.member)) = lower(trim(c.country))
  WHERE m.bloc = 'union'
)"""

MEASURE_LIST = ", ".join(MEASURES)
