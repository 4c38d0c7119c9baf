"""Raw CSV deliveries: parse lines into typed panel rows, quarantining the malformed.

Deliveries arrive as text lines (file, line_no, line). Each file's line 1 is
its header, and columns are bound by header name, so column order and extra
columns don't matter. Parsing and validation are native column expressions:
a quote-aware split, regular expressions for the checks, and a join with the
(small) table of headers. No line ever leaves the JVM.

Rules for a data line:
* fields follow CSV quoting (double quotes, doubled quotes inside);
* the field count equals the header's;
* region_id is an integer; year a whole number, written 1987 or 1987.0;
* every measure is a number (plain or exponent notation, point as decimal
  separator) or a missing token, which gives NULL.
Blank lines and lines equal to their file's header give nothing. Every other
line is quarantined with a reason naming one failed check.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.panel import MEASURES

# Tokens that stand for a missing value, matched exactly.
MISSING_TOKENS = ["", "NA", "NaN", "n/a", "NULL", "#N/A", "nan"]

TEXT_COLUMNS = ["country", "countrycode", "region"]

# Takes the place of commas that separate fields; it can't occur in a text file.
_MARK = "\u0000"
_INTEGER = r"^[+-]?[0-9]+$"
_WHOLE = r"^[0-9]+(\.0+)?$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

ROW_COLUMNS = ["file", "line_no", "region_id", "country", "countrycode", "region", "year", *MEASURES]


def split_fields(line: Column) -> Column:
    """CSV fields of a line, unquoted: surrounding quotes removed, doubled quotes halved."""
    # Parts between quote signs are by turns outside and inside of quotes.
    parts = F.transform(F.split(line, '"', -1), lambda x, i: F.when(i % 2 == 0, F.replace(x, F.lit(","), F.lit(_MARK))).otherwise(x))
    raw = F.split(F.array_join(parts, '"'), _MARK, -1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def _lookup(name: str) -> Column:
    pos = F.array_position(F.col("_header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))


def _field(name: str) -> Column:
    return F.col(f"_f_{name}")


def classify(lines: DataFrame) -> DataFrame:
    """Every line with ``kind`` ('header', 'blank', 'repeated_header', 'row', 'quarantined'),
    ``reason`` for quarantined lines, and the typed columns (meaningful for rows only)."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file", F.col("line").alias("_header_line"), F.transform(split_fields(F.col("line")), lambda h: F.trim(h)).alias("_header")
    )
    # One row per delivery file: few rows, joined by the planner's size check
    # (broadcast while small, a shuffle join beyond).
    joined = lines.join(headers, "file", "left")
    fields = split_fields(F.col("line"))
    staged = joined.withColumn("_fields", fields)
    # Bind each needed column by header name once; the checks then read plain columns.
    staged = staged.withColumns({f"_f_{c}": _lookup(c) for c in ["region_id", "year", *TEXT_COLUMNS, *MEASURES]})
    staged = staged.withColumns({f"_ok_{m}": F.col(f"_f_{m}").isNull() | F.col(f"_f_{m}").isin(MISSING_TOKENS) | F.col(f"_f_{m}").rlike(_NUMBER) for m in MEASURES})

    balanced = (F.length(F.col("line")) - F.length(F.regexp_replace("line", '"', ""))) % 2 == 0
    rid, yr = _field("region_id"), _field("year")
    measure_ok = F.lit(True)
    bad_measure = F.lit(None).cast("string")
    for m in reversed(MEASURES):
        ok = F.col(f"_ok_{m}")
        measure_ok = measure_ok & ok
        bad_measure = F.when(~ok, F.lit(f"measure {m} is not a number")).otherwise(bad_measure)
    reason = (
        F.when(F.col("_header").isNull(), F.lit("file has no header line"))
        .when(~balanced, F.lit("unbalanced quotes"))
        .when(F.size("_fields") != F.size("_header"), F.lit("field count differs from header"))
        .when(rid.isNull() | ~rid.rlike(_INTEGER) | (rid).try_cast("bigint").isNull(), F.lit("region_id is not an integer"))
        .when(yr.isNull() | ~yr.rlike(_WHOLE) | F.regexp_extract(yr, r"^([0-9]+)", 1).try_cast("int").isNull(), F.lit("year is not a whole number"))
        .when(~measure_ok, bad_measure)
    )
    classified = staged.withColumn("_reason", reason).withColumn(
        "kind",
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.trim(F.col("line")) == "", F.lit("blank"))
        .when(F.col("line") == F.col("_header_line"), F.lit("repeated_header"))
        .when(F.col("_reason").isNull(), F.lit("row"))
        .otherwise(F.lit("quarantined")),
    )
    # Typed values are computed for every line but only kept for rows; the
    # casts are the forgiving kind, so other lines just give NULLs.
    typed = {
        "region_id": rid.try_cast("bigint"),
        "year": F.regexp_extract(yr, r"^([0-9]+)", 1).try_cast("int"),
        **{c: _field(c) for c in TEXT_COLUMNS},
        **{m: F.when(~_field(m).isin(MISSING_TOKENS), _field(m).try_cast("double")) for m in MEASURES},
    }
    helpers = ["_fields", "_header", "_header_line", "_reason", *[c for c in staged.columns if c.startswith(("_f_", "_ok_"))]]
    return classified.withColumns(typed).withColumn(
        "reason", F.when(F.col("kind") == "quarantined", F.col("_reason"))
    ).drop(*helpers)


def csv_layouts(spark: SparkSession, path: str) -> list[tuple[str, list[str]]]:
    """(header line, files with it) for each different header of the CSV files in ``path``.

    The list grows with the number of files, as any plan that reads them does.
    """
    first = F.min_by("value", F.col("at")).alias("header")
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), "value"
    )
    headers = lines.where("start = 0").groupBy("file").agg(first)
    return [(r.header, sorted(r.files)) for r in headers.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()]


def read_panel_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The panel from a CSV file or a folder of them, in the types of the loaded table.

    Columns are bound by the names in each file's first line, so files may differ
    in the order of their columns. Those that a file lacks are NULL, others are left
    out. Missing tokens and cells that don't fit their column's type are NULL; text
    is kept as it is, and only an empty cell without quotes is a missing text.
    Without ``multi_line``, cells can't hold line breaks, but large files are split
    among tasks.
    """
    typed = {"region_id": "bigint", **dict.fromkeys(MEASURES, "double"), "vintage": "int", "loaded_at": "timestamp"}

    def rows(header: str, files: list[str]) -> DataFrame:
        names = [name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")]), [])]
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        cells = spark.read.schema(schema).csv(files, header=True, escape='"', multiLine=multi_line, emptyValue=_MARK)

        def text(name: str) -> Column:
            if name not in names:
                return F.lit(None).cast("string")
            cell = F.col(f"c{names.index(name)}")
            return F.when(cell == _MARK, "").otherwise(cell)

        def value(name: str) -> Column:
            return F.when(~text(name).isin(MISSING_TOKENS), text(name)).try_cast(typed[name]).alias(name)

        year = F.when(text("year").rlike(_WHOLE), text("year").try_cast("double")).try_cast("int").alias("year")
        return cells.select(value("region_id"), *(text(c).alias(c) for c in TEXT_COLUMNS), year, *(value(c) for c in [*MEASURES, "vintage", "loaded_at"]))

    return reduce(DataFrame.unionByName, [rows(*layout) for layout in csv_layouts(spark, path)] or [rows("region_id", [path])])


def parse_rows(lines: DataFrame) -> DataFrame:
    """The typed panel rows of valid data lines."""
    return classify(lines).where(F.col("kind") == "row").select(*ROW_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines failing validation, with their raw text and a reason."""
    return classify(lines).where(F.col("kind") == "quarantined").select("file", "line_no", "line", "reason")
