"""panelcast: panel analytics and forecasting on Spark.

Every operator takes a Spark DataFrame holding many series (one row per entity
and period), processes all of them in parallel, and returns a DataFrame.
"""

from panelcast.sources.panel import MEASURES, current_panel, read_table

__all__ = ["MEASURES", "current_panel", "read_table"]
