"""Ingest jobs: typed rows and quarantine from raw CSV deliveries, and the upsert into the panel."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.columns import pct_change
from panelcast.session import bounded_broadcast, checkpointed, source_table_dir, table_dir, write_table
from panelcast.sources import delivery as dv
from panelcast.sources.bucketed import newest_version, read_bucketed, read_log, replace_rows
from panelcast.sources.panel import MEASURES, current_panel, read_table

PANEL_COLUMNS = ["region_id", "countrycode", "country", "region", "year", *MEASURES, "vintage"]
DELIVERED_VINTAGE = 12
DELIVERY_LOG = (
    "file string, seq int, n_valid bigint, n_quarantined bigint, n_new bigint, n_revised bigint, n_unchanged bigint, n_panel bigint"
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_lines")


def ingest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every valid delivery line."""
    return dv.parse_rows(_lines(spark, data_dir))


def ingest_panel_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the typed rows and the quarantine of the deliveries; return the rows.

    Both tables are replaced whole by each run, so a restart after a stop
    neither loses nor repeats lines.
    """
    base = out or table_dir(spark, "ingest_panel_files")
    classified = write_table(dv.classify(_lines(spark, data_dir)), f"{base}/_classified")
    write_table(classified.where(F.col("kind") == "quarantined").select("file", "line_no", "line", "reason"), f"{base}/quarantine")
    return write_table(classified.where(F.col("kind") == "row").select(*dv.ROW_COLUMNS), f"{base}/rows")


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lines that fail validation, with the raw text and a reason."""
    return dv.quarantine(_lines(spark, data_dir))


def load_panel_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the typed rows of a CSV file, or of a folder of them, as a table."""
    rows = dv.read_panel_csv(spark, path).drop("vintage", "loaded_at")
    return write_table(rows, out or table_dir(spark, "load_panel_csv"))


# ------------------------------------------------------------------ upsert

def curated_for_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current panel with canonical names, in the columns the merged table keeps."""
    panel = current_panel(read_table(spark, data_dir, "econ_panel"), ["countrycode", "region", *MEASURES, "vintage"])
    names = bounded_broadcast(read_table(spark, data_dir, "countries").select("countrycode", "country"))
    return panel.join(names, "countrycode", "left").select(*PANEL_COLUMNS)


def delivered_panel_rows(latest: DataFrame, countries: DataFrame) -> DataFrame:
    """Delivered rows as the panel keeps them: vintage 12, and their country's canonical name."""
    names = bounded_broadcast(countries.select("countrycode", F.col("country").alias("_canon")))
    columns = {"country": F.col("_canon"), "vintage": F.lit(DELIVERED_VINTAGE)}
    return latest.join(names, "countrycode", "left").select(*[columns[c].alias(c) if c in columns else c for c in PANEL_COLUMNS])


def latest_delivered(delivered: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, the delivered row with the greatest (file, line_no)."""
    carried = [c for c in delivered.columns if c not in keys]
    row = F.max_by(F.struct(*carried), F.struct("file", "line_no")).alias("_row")
    return delivered.groupBy(*keys).agg(row).select(*keys, "_row.*")


def lasting_panel(spark: SparkSession, data_dir: str, base: str) -> str:
    """The panel table that deliveries update, under ``base``; made from the source on first use.

    Its folder is named for the contents of the loaded file and the country list, so
    that a changed source starts a table of its own.
    """
    content = []
    for name in ("econ_panel", "countries"):
        table = read_table(spark, data_dir, name)
        content += table.agg(F.count("*"), F.bit_xor(F.xxhash64(*table.columns))).first()
    table = f"{base}/panel_{'_'.join(str(x or 0) for x in content)}"
    if newest_version(spark, table) is None:
        replace_rows(spark, table, curated_for_merge(spark, data_dir), ["region_id", "year"])
    return table


def upsert_delivery(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the valid delivery rows into the lasting panel table, and quarantine the bad lines.

    Delivered rows replace the panel's rows of their (region_id, year), or are added;
    among those of one key, the greatest (file, line_no) wins. The delivery is parsed
    once. Only buckets with a row that really changes are written, so applying a
    delivery again leaves the table untouched. A stop leaves it as it was before or
    after the merge. The quarantine lies beside it.
    """
    base = out or source_table_dir(spark, "upsert_delivery", data_dir)
    table = lasting_panel(spark, data_dir, base)
    classified = write_table(dv.classify(_lines(spark, data_dir)), f"{base}/parsed/{uuid.uuid4().hex}")
    write_table(classified.where(F.col("kind") == "quarantined").select("file", "line_no", "line", "reason"), f"{base}/quarantine")
    delivered = classified.where(F.col("kind") == "row").select(*dv.ROW_COLUMNS)
    incoming = delivered_panel_rows(latest_delivered(delivered, "region_id", "year"), read_table(spark, data_dir, "countries"))
    rest = [c for c in PANEL_COLUMNS if c not in ("region_id", "year")]
    old = read_bucketed(spark, table).select("region_id", "year", F.struct(*rest).alias("_old"))
    changed = checkpointed(incoming.join(old, ["region_id", "year"], "left").where(~F.struct(*rest).eqNullSafe(F.col("_old"))).select(*PANEL_COLUMNS))
    if not changed.isEmpty():
        replace_rows(spark, table, changed, ["region_id", "year"])
    return read_bucketed(spark, table).select(*PANEL_COLUMNS)


def delivery_changes(panel: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per file, how many (region_id, year) its valid rows add, revise and leave as they are.

    Files are applied in the order of their names, each to what the ones before it
    left. A row is unchanged if all measures are equal, NULLs included.
    """
    measures = F.struct(*MEASURES)
    latest = latest_delivered(delivered, "file", "region_id", "year").select("file", "region_id", "year", measures.alias("_new"))
    known = panel.select("region_id", "year", measures.alias("_panel"))
    in_turn = Window.partitionBy("region_id", "year").orderBy("file")
    before = F.coalesce(F.lag("_new").over(in_turn), F.col("_panel"))
    judged = latest.join(known, ["region_id", "year"], "left").withColumn("_old", before)
    same = F.col("_old").eqNullSafe(F.col("_new"))
    return judged.groupBy("file").agg(
        F.count_if(F.col("_old").isNull()).alias("n_new"),
        F.count_if(F.col("_old").isNotNull() & ~same).alias("n_revised"),
        F.count_if(same).alias("n_unchanged"),
    )


def apply_deliveries(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the delivery files that are new to the lasting panel table, and return the log of all files.

    The changes of all files are worked out together, as if each were applied in
    turn, and the table and its log are switched in one step: after a stop, either
    both hold a file or neither. A file counts once, by its name. Malformed lines of
    the new files are written to the quarantine. The log has a row per file: its
    place, its lines of each sort, the keys it added, revised and left unchanged, and
    the table's rows after it.
    """
    base = out or source_table_dir(spark, "apply_deliveries", data_dir)
    table = lasting_panel(spark, data_dir, base)
    log, lines = read_log(spark, table), _lines(spark, data_dir)
    if log is not None:
        lines = lines.join(log.select("file"), "file", "left_anti")
    if lines.isEmpty():
        return log if log is not None else spark.createDataFrame([], DELIVERY_LOG)
    run = uuid.uuid4().hex
    classified = write_table(dv.classify(lines), f"{base}/parsed/{run}")
    write_table(classified.where(F.col("kind") == "quarantined").select("file", "line_no", "line", "reason"), f"{base}/quarantine/{run}")
    delivered = classified.where(F.col("kind") == "row").select(*dv.ROW_COLUMNS)
    panel = read_bucketed(spark, table)
    rows, applied = panel.count(), log.count() if log is not None else 0
    sorts = classified.groupBy("file").agg(F.count_if(F.col("kind") == "row").alias("n_valid"), F.count_if(F.col("kind") == "quarantined").alias("n_quarantined"))
    counts = sorts.join(delivery_changes(panel, delivered), "file", "left").fillna(0)
    in_turn = Window.orderBy("file")  # a row per file
    entries = counts.withColumns({"seq": F.row_number().over(in_turn) + applied, "n_panel": F.sum("n_new").over(in_turn) + rows})
    schema = StructType.fromDDL(DELIVERY_LOG)
    entries = checkpointed(entries.select(*[F.col(f.name).cast(f.dataType) for f in schema]))
    incoming = delivered_panel_rows(latest_delivered(delivered, "region_id", "year"), read_table(spark, data_dir, "countries"))
    replace_rows(spark, table, incoming, ["region_id", "year"], log=entries)
    return read_log(spark, table)


def delivery_impact(panel: DataFrame, delivered: DataFrame) -> DataFrame:
    """What merging ``delivered`` would change in GDP and its growth; see ``delivery_impact_report``.

    ``panel`` has one row per (region_id, year) with rgdpe, ``delivered`` the valid delivery rows.
    """
    latest = delivered.groupBy("region_id", "year").agg(F.max_by(F.struct("rgdpe"), F.struct("file", "line_no")).alias("_new"))
    old = panel.select("region_id", "year", F.struct("rgdpe").alias("_old"))
    after = F.when(F.col("_new").isNotNull(), F.col("_new.rgdpe")).otherwise(F.col("_old.rgdpe"))
    merged = old.join(latest, ["region_id", "year"], "full").withColumn("rgdpe_after", after)
    in_order = Window.partitionBy("region_id").orderBy("year")
    # The previous row that the panel has without the delivery.
    previous = F.last("_old", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    grown = merged.withColumns(
        {
            "growth_before": pct_change(F.col("_old.rgdpe"), previous["rgdpe"]),
            "growth_after": pct_change(F.col("rgdpe_after"), F.lag("rgdpe_after").over(in_order)),
            "_follows": F.coalesce(F.lag(F.col("_new").isNotNull()).over(in_order), F.lit(False)),
        }
    )
    change = F.when(F.col("_new").isNull(), "growth_only").when(F.col("_old").isNull(), "new").otherwise("revised")
    return grown.where(F.col("_new").isNotNull() | F.col("_follows")).select(
        "region_id", "year", change.alias("change"), F.col("_old.rgdpe").alias("rgdpe_before"), "rgdpe_after", "growth_before", "growth_after"
    )


def delivery_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP and growth before and after the delivery, for each year that it would change.

    These are the delivered years ('new' or 'revised') and the year after each,
    whose growth is measured against them ('growth_only'). Nothing is written.
    """
    return delivery_impact(current_panel(read_table(spark, data_dir, "econ_panel"), ["rgdpe"]), ingest_rows(spark, data_dir))

