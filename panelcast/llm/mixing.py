"""Mixing the sources of a corpus to target weights by entropy balancing.

Every document gets a rate between 0 and ``most`` copies. Among all rates that
bring each source to its number of words, those of greatest entropy tilt
exponentially with the document's length; the strength of the tilt solves a
convex dual problem, one variable per source, by Newton's method. The sums it
needs are taken over a table of document lengths, which Spark aggregates.

Rates are then rounded to whole copies: a fixed random number of each document
decides, shifted per source so that the copies meet the target. One document per
source is taken in part to meet it to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import saved
from panelcast.llm.texts import WORD

# Newton steps stop once every source is so close to its target, relative to its size.
TOLERANCE = 1e-4
MAX_STEPS = 60
# The tilt is looked for between these bounds.
TILT = 500.0
# Each round of the search for the shift divides its interval by BINS.
BINS, ROUNDS = 1000, 3


def source_targets(sizes: DataFrame, weights: Sequence[float], percent: float, most: int) -> DataFrame:
    """Per source: its number ``s``, ``source_size``, mean document size and ``target``.

    Sources in order (null last) weigh ``weights``, repeated. A target stops at
    ``most`` times the source's size, and what is left goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*map(F.lit, map(float, weights)))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
        .withColumn("s", F.row_number().over(by_name))
        .withColumn("weight", listed[(F.col("s") - 1) % len(weights)])
    )
    # Sources that stop are those with the least room per weight. Given that all
    # before a source have stopped, ``level`` is what a weight of one receives.
    room = F.col("source_size") * most
    before = Window.orderBy(room / F.col("weight"), "s").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(everything) * (percent / 100)
    level = (wanted - F.coalesce(F.sum(room).over(before), F.lit(0))) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(room.cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "s", "source_size", "mean_size", "target")
    )


def rate(most: int) -> Column:
    """Copies per document before rounding; one copy without a tilt if ``most`` is 2."""
    return F.when(F.col("target") >= F.col("source_size") * most, F.lit(float(most))).otherwise(
        most / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean_size")))
    )


def tilted(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``targets`` with the ``tilt`` of each source that brings it to its target."""
    lengths = saved(
        sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).join(targets, sizes["source"].eqNullSafe(targets["source"])).select("s", "size", "n", "mean_size", "source_size", "target")
    )
    state = targets.select("s", F.lit(0.0).alias("tilt"), F.lit(-TILT).alias("low"), F.lit(TILT).alias("high"), F.lit(1.0).alias("miss"))
    share = rate(most) / most
    words = F.sum(F.col("n") * F.col("size") * share) * most
    slope = F.sum(F.col("n") * F.col("size") * F.col("size") / F.col("mean_size") * share * (1 - share)) * most
    for step in range(MAX_STEPS):
        sums = (
            lengths.join(state, "s")
            .groupBy("s", "tilt", "low", "high")
            .agg(words.alias("words"), slope.alias("slope"), F.first("target").alias("target"), F.first("source_size").alias("size"))
            .withColumn("low", F.when(F.col("words") < F.col("target"), F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("words") >= F.col("target"), F.col("tilt")).otherwise(F.col("high")))
        )
        newton = F.col("tilt") + F.try_divide(F.col("target") - F.col("words"), F.col("slope"))
        done = F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("size")
        moved = F.when(done, F.col("tilt")).when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2)
        # Rounded, as the order in which partial sums meet changes their last digits.
        state = sums.select("s", F.round(moved, 7).alias("tilt"), "low", "high", F.when(done, 0.0).otherwise(1.0).alias("miss"))
        if step % 3 == 2:
            state = saved(state)
            if state.where("miss > 0").isEmpty():
                break
    return targets.join(state.select("s", "tilt"), "s", "left").withColumn("tilt", F.coalesce("tilt", F.lit(0.0)))


def step_place(most: int) -> Column:
    """The shift at which a document gets its first copy; each further copy comes one later."""
    uniform = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40)) / float(1 << 40)
    return 1 - rate(most) - uniform


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), percent: float = 150, most: int = 2) -> DataFrame:
    """What the mix needs to know of each source, one row per source.

    ``sizes`` has doc_id, source and size. Besides the target and the tilt, each
    source has the shift ``start`` to ``stop`` within which its copies meet the
    target, and ``below``, the words taken before it.
    """
    targets = saved(source_targets(sizes, weights, percent, most))
    plan = saved(tilted(sizes, targets, most))
    rows = sizes.where("size > 0").withColumnRenamed("source", "own")
    steps = saved(rows.join(plan, F.col("own").eqNullSafe(F.col("source"))).select("s", "size", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("copy"), step_place(most).alias("first")).select("s", "size", (F.col("first") + F.col("copy")).alias("place")))
    span = float(2 * most)
    found = plan.select("s", "target", F.lit(-float(most)).alias("start"), F.lit(0).cast("bigint").alias("below"))
    for _ in range(ROUNDS):
        span /= BINS
        at = F.floor((F.col("place") - F.col("start")) / span)
        running = Window.partitionBy("s").orderBy("bin")
        bins = (
            steps.join(found, "s")
            .withColumn("bin", at)
            .where(F.col("bin").between(0, BINS - 1))
            .groupBy("s", "target", "start", "below", "bin")
            .agg(F.sum("size").alias("words"))
            .withColumn("reached", F.col("below") + F.sum("words").over(running))
        )
        # The first bin in which the target is reached, or the last one.
        better = F.struct((F.col("reached") < F.col("target")).alias("short"), F.when(F.col("reached") < F.col("target"), -F.col("bin")).otherwise(F.col("bin")).alias("order"), "bin", (F.col("reached") - F.col("words")).alias("below"))
        best = bins.groupBy("s", "target", "start").agg(F.min(better).alias("best"))
        found = saved(best.select("s", "target", (F.col("start") + F.col("best.bin") * span).alias("start"), "best.below"))
    return saved(plan.join(found.select("s", "start", "below"), "s", "left").withColumn("stop", F.col("start") + span))


def copies(most: int) -> Column:
    """Whole copies of a document joined with its source's plan."""
    first = step_place(most)
    return F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(most), F.ceil(F.col("start") - first)))).otherwise(0)


def taken_words(sizes: DataFrame, plan: DataFrame, most: int = 2) -> DataFrame:
    """Per document: doc_id, size, source_size, target and ``taken``, the words the mix takes."""
    rows = sizes.withColumnRenamed("source", "own").join(plan, F.col("own").eqNullSafe(F.col("source"))).withColumn("copies", copies(most))
    place = step_place(most) + F.col("copies")
    rows = rows.withColumn("place", place).withColumn("edge", (F.col("size") > 0) & (F.col("copies") < most) & (F.col("place") < F.col("stop")))
    # The few documents at the edge are taken in order until the target is met.
    before = Window.partitionBy("s").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.round(F.col("target")).cast("bigint") - F.col("below") - F.coalesce(F.sum("size").over(before), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", missing))
    columns = ["doc_id", "size", "source_size", "target"]
    whole = rows.where("not coalesce(edge, false)").select(*columns, (F.col("size") * F.col("copies")).cast("bigint").alias("taken"))
    edge = rows.where("edge").select(*columns, (F.col("size") * F.col("copies") + part).cast("bigint").alias("taken"))
    return whole.unionByName(edge)


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and ``size``, the number of words of the whole text; a null text has none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", size.alias("size"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), percent: float = 150, most: int = 2) -> DataFrame:
    """Words that a mix of all sources takes of each document, repeats counted.

    The mix has ``percent`` of all words. No document is taken more than ``most``
    times. Documents without words, or with a null text, give none; a null source
    is a source of its own, the last one. Reruns give the same rows.
    """
    sizes = saved(document_sizes(docs))
    return taken_words(sizes, mixing_plan(sizes, weights, percent, most), most)


def repeated_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), percent: float = 150, most: int = 2) -> DataFrame:
    """``docs`` with each row as many times as the mix takes it whole; all columns stay as they are."""
    plan = mixing_plan(saved(document_sizes(docs)), weights, percent, most)
    names = {f"_own_{i}": name for i, name in enumerate(docs.columns)}
    own = docs.toDF(*names)
    column = {name: own[new] for new, name in names.items()}
    sized = own.withColumns({"doc_id": column["doc_id"].cast("bigint"), "size": F.coalesce(F.regexp_count(column["text"], F.lit(WORD)), F.lit(0)).cast("bigint"), "own": column["source"]})
    rows = sized.join(plan, F.col("own").eqNullSafe(F.col("source"))).withColumn("copies", copies(most).cast("int")).where("copies > 0")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*(F.col(new).alias(name) for new, name in names.items()))
