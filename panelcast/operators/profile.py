"""Profiling aggregates: summary statistics, missing cells, coverage, time axes.

Every aggregate here is partial on the map side and merges bounded buffers, so
no measure, year or entity is ever gathered whole into one task. Exact
quartiles are selected digit by digit, from counts alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.bits import double_of, ordered_bits
from panelcast.functions.columns import missing
from panelcast.session import bounded_broadcast, checkpointed

QUARTILES = (0.25, 0.5, 0.75)


# Leading bits of a value's number that each round fixes: sign and exponent, then the fraction.
DIGITS = (52, 39, 26, 13, 0)
# How far from a wanted quantile, as a share of all values, its bracket begins and ends.
BRACKET = 2e-4


def counts_where(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """One row: how many rows of ``df`` meet each condition.

    Spark compiles these counts to short methods. With ``count_if`` there is one that grows with
    the conditions, until the JVM leaves it uncompiled and counting takes many times as long.
    """
    return df.agg(*[F.count(F.when(condition, 1)).alias(f"n{i}") for i, condition in enumerate(conditions)])


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES, name: str = "measure") -> DataFrame:
    """Exact quantiles per column, interpolated linearly at zero-based rank (n - 1) p.

    Approximate quantiles a little to both sides give a bracket around each wanted
    value. Counts of the values below and inside tell whether it holds the wanted ranks,
    and what rank they have within; if not, all values are searched. Only the few values in
    brackets are then selected, by the digits of their bit patterns, which sort
    like the values. The first round counts them by their leading 12 bits; each further one
    counts, only within the range that holds a wanted rank, by the next 13. A range's
    smallest and largest value are known, so a rank at either end, or among equal
    values, is found at once, and after five rounds every range is a single value.
    Tasks send counts of at most 2**13 ranges per wanted rank, never values, and the
    driver reads one row per rank. Returns (name, p, value); NULL without values.
    """
    spark = df.sparkSession
    df = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    ends = [min(max(p + side * BRACKET, 0.0), 1.0) for p in probs for side in (-1, 1)]
    first = df.agg(*[F.struct(F.count(c), F.percentile_approx(c, ends, int(2 / BRACKET))) for c in cols]).first()
    counts = {c: n for c, (n, _) in zip(cols, first)}
    brackets = [(c, p, *near[2 * i : 2 * i + 2]) for c, (n, near) in zip(cols, first) if n for i, p in enumerate(probs)]
    inside = [F.col(c).between(low, high) for c, _, low, high in brackets]
    sizes = counts_where(df, [*[F.col(c) < low for c, _, low, _ in brackets], *inside]).first() if brackets else ()
    found: dict[tuple[int, int], float] = {}
    pending, cells = {}, []  # of each bracket and rank: the range so far, and the rank within it
    for i, (c, p, low, high) in enumerate(brackets):
        # Each quantile lies at or between two neighbouring ranks.
        rank = int((counts[c] - 1) * p)
        ranks, below, size = {rank, min(rank + 1, counts[c] - 1)}, sizes[i], sizes[len(brackets) + i]
        held = below <= min(ranks) and max(ranks) < below + size
        if held and low == high:
            found |= {(i, r): low for r in ranks}
            continue
        pending |= {(i, r): (0, r - below if held else r) for r in ranks}
        cells.append(F.when(inside[i] if held else F.col(c).isNotNull(), F.struct(F.lit(i).alias("bracket"), F.col(c).alias("value"))))
    if cells:
        few = df.select(F.explode(F.array_compact(F.array(*cells))).alias("cell")).select("cell.bracket", ordered_bits(F.col("cell.value")).alias("bits"))
        few = checkpointed(few)
    above = None
    for shift in DIGITS:
        if not pending:
            break
        targets = spark.createDataFrame([(*target, *state) for target, state in pending.items()], "bracket int, target bigint, range bigint, rank bigint")
        ranged = few.withColumn("range", (F.shiftright("bits", above) if above else F.lit(0)).cast("bigint"))
        wanted = ranged.join(F.broadcast(targets.select("bracket", "range").distinct()), ["bracket", "range"], "left_semi")
        digits = wanted.groupBy("bracket", "range", F.shiftright("bits", shift).alias("digit")).agg(
            F.count("*").alias("n"), F.min("bits").alias("low"), F.max("bits").alias("high")
        )
        before = F.sum("n").over(Window.partitionBy("bracket", "range").orderBy("digit")) - F.col("n")
        hits = digits.withColumn("before", before).join(F.broadcast(targets), ["bracket", "range"])
        for hit in hits.where("rank >= before and rank < before + n").collect():
            target, rank = (hit["bracket"], hit["target"]), hit["rank"] - hit["before"]
            if rank in (0, hit["n"] - 1) or hit["low"] == hit["high"]:
                found[target] = double_of(hit["low"] if rank == 0 else hit["high"])
                del pending[target]
            else:
                pending[target] = (hit["digit"], rank)
        above = shift
    places = {(c, p): i for i, (c, p, *_) in enumerate(brackets)}

    def quantile(column: str, p: float) -> float | None:
        if not counts[column]:
            return None
        whole, part = divmod((counts[column] - 1) * p, 1)
        bracket = places[column, p]
        low = found[bracket, int(whole)]
        return low + (found[bracket, int(whole) + 1] - low) * part if part else low

    return spark.createDataFrame([(c, float(p), quantile(c, p)) for c in cols for p in probs], f"{name} string, p double, value double")


def describe(
    df: DataFrame,
    cols: Sequence[str],
    exact: bool = True,
    accuracy: int = 100_000,
    name: str = "measure",
    saved: bool = False,
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column, one row per column.

    With ``exact=False`` the quartiles come straight from ``percentile_approx``
    (rank error at most n / accuracy), in the same pass as the rest. Exact ones take
    several passes, so ``df`` is computed once and saved for them, unless it is ``saved``
    already. Columns without values get count 0 and NULL elsewhere.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if exact and not saved:
        values = checkpointed(values)
    none = F.lit(None).cast("array<double>")
    rows = values.agg(*[
        F.struct(
            F.lit(c).alias(name), F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"), F.min(c).alias("min"), F.max(c).alias("max"),
            (none if exact else F.percentile_approx(c, list(QUARTILES), accuracy)).alias("quartiles"),
        ).alias(f"_{i}")
        for i, c in enumerate(cols)
    ])
    stats = rows.select(F.explode(F.array(*[f"_{i}" for i in range(len(cols))])).alias("_s")).select("_s.*")
    if exact:
        found = exact_quantiles(values, cols, QUARTILES, name).groupBy(name).agg(F.transform(F.array_sort(F.collect_list(F.struct("p", "value"))), lambda q: q["value"]).alias("quartiles"))
        stats = stats.drop("quartiles").join(F.broadcast(found), name)  # a row per column
    quartiles = [F.col("quartiles")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUARTILES)]
    return stats.select(name, "count", "mean", "std", "min", *quartiles, "max")


def null_counts(df: DataFrame, cols: Sequence[str], name: str = "measure") -> DataFrame:
    """Cells that are NULL or NaN in each column: (name, n_missing)."""
    counts = df.agg(*[F.count_if(missing(c)).alias(c) for c in cols])
    return counts.unpivot([], list(cols), name, "n_missing")


def missing_cells(cols: Sequence[str]) -> Column:
    """Number of NULL or NaN cells among ``cols`` in a row."""
    total = F.lit(0)
    for c in cols:
        total = total + missing(c).cast("int")
    return total


def null_counts_by_entity(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per entity: its rows and the NULL or NaN cells among ``cols``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(missing_cells(cols)).cast("bigint").alias("n_missing")
    )


def rank_descending(df: DataFrame, by: str, tie: str, name: str = "rank") -> DataFrame:
    """Rank 1..N by ``by`` descending, ties broken by ``tie`` ascending.

    A global ranking: meant for small aggregated inputs such as one row per
    country, never for row-level data.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(F.col(by).desc(), F.col(tie).asc())))


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type, non-missing cells and rows of every column."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~missing(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name).isNotNull()).alias(f"_c{i}")
          for i, f in enumerate(fields)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column"),
                    F.lit(f.dataType.simpleString()).alias("type"),
                    F.col(f"_c{i}").cast("bigint").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return counts.select(rows.alias("_r"), F.col("_rows").alias("n_rows")).select(
        "_r.position", "_r.column", "_r.type", "_r.non_null", F.col("n_rows").cast("bigint")
    )


def coverage(df: DataFrame, time: str, counted: dict[str, str]) -> DataFrame:
    """Exact distinct counts per period: {output name: column counted}."""
    return df.groupBy(time).agg(*[F.count_distinct(c).alias(n) for n, c in counted.items()])


def entity_bitmaps(df: DataFrame, time: str, entity: str) -> DataFrame:
    """The entities with a row in each period, as bitmaps: ``time``, bucket and bits.

    ``entity`` is a whole number, NULL counting for nothing; a bucket holds 32,768 of
    them in 4 KB. Such tables can be kept and merged, so that what a delivery adds
    is counted without reading earlier ones again.
    """
    ids = df.where(F.col(entity).isNotNull())
    return ids.groupBy(time, F.bitmap_bucket_number(entity).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(entity)).alias("bits"))


def merged_bitmaps(*bitmaps: DataFrame) -> DataFrame:
    """One table with the entities of all given ones."""
    first, *others = bitmaps
    for other in others:
        first = first.unionByName(other)
    time = first.columns[0]
    return first.groupBy(time, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def bitmap_coverage(bitmaps: DataFrame, name: str) -> DataFrame:
    """How many entities each period has."""
    return bitmaps.groupBy(bitmaps.columns[0]).agg(F.sum(F.bitmap_count("bits")).alias(name))


def coverage_approx(df: DataFrame, time: str, counted: dict[str, str], rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Approximate distinct counts per period, exact for small counts.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) give every
    count. Periods whose sketch reads under twice ``exact_below`` are then
    counted exactly, which is cheap because their distinct sets are small.
    """
    approx = df.groupBy(time).agg(*[F.approx_count_distinct(c, rsd).alias(n) for n, c in counted.items()])
    limit = 2 * exact_below
    out = approx
    for n, c in counted.items():
        small = approx.where(F.col(n) < limit).select(time)
        exact = (
            df.join(bounded_broadcast(small), time, "left_semi")
            .groupBy(time)
            .agg(F.count_distinct(c).alias(f"_{n}"))
        )
        out = out.join(exact, time, "left").withColumn(n, F.coalesce(F.col(f"_{n}"), F.col(n)).cast("bigint")).drop(f"_{n}")
    return out.select(time, *counted.keys())


def time_axis(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Per entity over raw rows: span, rows, distinct and repeated periods, skipped periods."""
    periods = df.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("n"))  # repeated rows are gone before they are shuffled
    agg = periods.groupBy(*keys).agg(
        F.min(time).alias("first_year"), F.max(time).alias("last_year"), F.sum("n").alias("n_rows"), F.count(time).alias("n_years")
    )
    skipped = (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("bigint")
    return agg.select(
        *keys,
        "first_year",
        "last_year",
        "n_rows",
        "n_years",
        (F.col("n_rows") - F.col("n_years")).alias("n_repeated"),
        skipped.alias("n_skipped"),
        F.when(skipped > 0, F.lit("gap")).otherwise(F.lit("ok")).alias("status"),
    )
