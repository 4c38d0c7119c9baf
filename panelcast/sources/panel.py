"""The indicator panel: reading it and reducing it to its current rows.

The loaded file may hold several versions of one (region, year): revisions in a
later vintage, late corrections and exact copies. The *current panel* keeps, per
(region_id, year), the row with the latest ``loaded_at``; measures that are NaN
become NULL. Almost every job starts from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null
from panelcast.session import bounded_broadcast, is_folder

# The twelve measures of the indicator file, in the order reports list them.
MEASURES = ("pop", "emp", "hc", "labsh", "rgdpna", "rgdpe", "rgdpo", "ccon", "cda", "pl_c", "pl_m", "pl_x")

ENTITY = "region_id"
TIME = "year"
KEY = (ENTITY, TIME)
FIXED_WIDTH = {"boolean", "byte", "short", "integer", "long", "float", "double", "date", "timestamp", "timestamp_ntz"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def current_panel(
    raw: DataFrame,
    columns: Sequence[str] = MEASURES,
    order: str = "loaded_at",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """One row per (region_id, year): the one with the latest ``order`` value.

    ``columns`` are carried along (everything else is pruned from the scan);
    those among ``measures`` have NaN turned into NULL. The aggregate is partial
    on the map side, so copies and superseded versions of a key collapse before
    the shuffle: a key repeated many times never sends all its rows to one
    task. Later per-region windows shuffle the (much smaller) current rows
    again. Exact copies tie on ``order`` and are identical, so whichever wins
    gives the same row. Columns of fixed width are picked one by one, which Spark does
    by hashing; texts need a sort of all loaded rows.
    """
    carried = [c for c in columns if c not in KEY]
    if order not in carried:
        carried_with_order = carried + [order]
    else:
        carried_with_order = carried
    rows = raw.select(*KEY, *carried_with_order)
    if all(f.dataType.typeName() in FIXED_WIDTH for f in rows.schema.fields):
        picked = rows.groupBy(*KEY).agg(*[F.max_by(c, order).alias(c) for c in carried])
        values = {c: F.col(c) for c in carried}
    else:
        picked = rows.groupBy(*KEY).agg(F.max_by(F.struct(*carried_with_order), F.col(order)).alias("_row"))
        values = {c: F.col("_row")[c] for c in carried}
    return picked.select(*KEY, *((nan_to_null(v) if c in measures else v).alias(c) for c, v in values.items()))


def with_canonical_country(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country`` from the country list, matched by ``countrycode``.

    The country list is a small lookup; it is broadcast after a size check.
    """
    names = bounded_broadcast(countries.select("countrycode", "country"))
    base = panel.drop("country") if "country" in panel.columns else panel
    return base.join(names, "countrycode", "left")


def bloc_countrycodes(countries: DataFrame, members: DataFrame, bloc: str) -> DataFrame:
    """Country codes whose canonical name is listed under ``bloc``.

    A listed name matches a country after trimming blanks and ignoring case;
    names matching no country are ignored and a name listed twice counts once.
    """
    listed = (
        members.where(F.col("bloc") == F.lit(bloc))
        .select(F.lower(F.trim(F.col("member"))).alias("_name"))
        .distinct()
    )
    return (
        countries.select("countrycode", F.lower(F.trim(F.col("country"))).alias("_name"))
        .join(listed, "_name", "left_semi")
        .select("countrycode")
        .distinct()
    )


def flag_bloc(df: DataFrame, codes: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: whether the row's countrycode is among ``codes``; never NULL."""
    tagged = bounded_broadcast(codes.select("countrycode").distinct().withColumn(name, F.lit(True)))
    return df.join(tagged, "countrycode", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def largest_country(regions: DataFrame) -> str | None:
    """The countrycode with the most regions; of several, the first."""
    row = regions.where("countrycode is not null").groupBy("countrycode").count().orderBy(F.desc("count"), "countrycode").first()
    return row and row.countrycode


def read_stream(
    spark: SparkSession,
    folder: str,
    schema,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (those matching ``file_pattern``).

    The file source keeps the files it has seen in the query's checkpoint, so
    a restarted query reads each file once.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet`` read as a stream."""
    schema = read_table(spark, data_dir, name).schema
    if is_folder(spark, table_path(data_dir, name)):
        return read_stream(spark, table_path(data_dir, name), schema, "*.parquet", max_files_per_trigger)
    return read_stream(spark, data_dir.rstrip("/"), schema, f"{name}.parquet", max_files_per_trigger)
