"""Near-duplicate vectors by tiled comparison along the principal axes.

Vectors of length one are turned so that the first coordinates carry most of the
variance. Two tiles are compared on these first: what the other coordinates can
add to a pair's cosine is at most the product of their norms. Only pairs that
could still reach the threshold are computed further, the last ones from the
original vectors.

Of copies, one stands for all. A pair of tiles reports how many vectors each of
its vectors is linked with, and just enough links to connect those that belong
together, so that a dense group never gives all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import components
from panelcast.llm.exact_search import usable
from panelcast.llm.storage import saved
from panelcast.session import ship_package

TILE = 2048
# Coordinates that are compared at a time.
LEADING = 16
# Rows of a tile that are compared with the other tile at a time.
STRIP = 256


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of greatest variance first, from second moments that partitions sum."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = unit(matrix(batch.column("v"), size))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(size), size)), pa.array(np.tile(np.arange(size), size)), pa.array(total.ravel())], names=["i", "j", "x"])

    sums = vectors.select("v").mapInArrow(moments, "i bigint, j bigint, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).toArrow().to_pandas()
    covariance = np.zeros((size, size))
    covariance[sums["i"], sums["j"]] = sums["x"]
    return np.linalg.eigh(covariance)[1][:, ::-1]


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``a`` and ``b``, unit vectors, whose cosine is at least ``least``."""
    turned = a @ axes, b @ axes
    bounds = []
    for x in turned:
        rest = np.sqrt(np.maximum((x[:, LEADING:] ** 2).sum(axis=1, keepdims=True), 0))
        bounds.append(np.hstack([x[:, :LEADING], rest]).astype(np.float32))
    for start in range(0, len(a), STRIP):
        # With the norms of the rest as a last coordinate, the product is the bound.
        i, j = np.nonzero(bounds[0][start : start + STRIP] @ bounds[1].T >= least - 1e-5)
        i += start
        done = LEADING
        so_far = np.einsum("ij,ij->i", turned[0][i, :done], turned[1][j, :done])
        while done < a.shape[1] and len(i):
            end = min(done + LEADING, a.shape[1])
            so_far += np.einsum("ij,ij->i", turned[0][i, done:end], turned[1][j, done:end])
            rest = [np.sqrt((x[:, end:] ** 2).sum(axis=1)) for x in turned]
            stays = so_far + rest[0][i] * rest[1][j] >= least - 1e-9
            i, j, so_far, done = i[stays], j[stays], so_far[stays], end
        exact = np.einsum("ij,ij->i", a[i], b[j]) >= least
        yield i[exact], j[exact]


def tied(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest node that the links i-j connect it with."""
    low = np.arange(count)
    while True:
        least = np.minimum(low[i], low[j])
        new = low.copy()
        for ends in (i, j, low[i], low[j]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def vector_components(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors are linked if their cosine, in double precision, is at least
    ``least``. ``n_links`` counts the other vectors that one is linked with,
    ``component_id`` is the smallest vec_id reachable over links, and ``kept``
    marks that vector. Vectors that are null, empty or zero, or hold null or
    non-finite components, are linked with nothing, and so are vectors of
    different lengths with each other. Other columns are ignored.
    """
    ship_package()
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    fine = usable("v") & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    groups = saved(vectors.where(fine).groupBy("v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    links, counts = [], []
    for size in sorted(r.n for r in groups.select(F.size("v").alias("n")).distinct().collect()):
        for table, into in zip(_compared(groups.where(F.size("v") == size), size, least), (links, counts)):
            into.append(table)
    if not links:
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    for tables in (links, counts):
        while len(tables) > 1:
            tables[:2] = [tables[0].unionByName(tables[1])]
    classes = components(links[0]).withColumnRenamed("node", "first")
    of_group = groups.join(counts[0].groupBy("first").agg(F.sum("n").alias("n")), "first", "left").join(classes, "first", "left")
    of_group = of_group.select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    found = vectors.where(fine).join(of_group, "v").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~fine).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _compared(groups: DataFrame, size: int, least: float) -> tuple[DataFrame, DataFrame]:
    """Links that connect what belongs together, and link counts per tile."""
    axes = principal_axes(groups, size)
    tiles = max(1, -(-groups.count() // TILE))
    along = sum(F.col("v")[k] * float(axes[k, 0]) for k in range(size)) / F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    placed = saved(groups.withColumn("along", along))
    cuts = placed.approxQuantile("along", [k / tiles for k in range(1, tiles)], 0.2 / tiles) if tiles > 1 else []
    tile = F.array_size(F.filter(F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<double>"), lambda c: c <= F.col("along")))
    # The first coordinates of two linked unit vectors differ by no more than the vectors do.
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    numbered = saved(placed.withColumn("tile", tile))
    ends = {r.tile: (r.low, r.high) for r in numbered.groupBy("tile").agg(F.min("along").alias("low"), F.max("along").alias("high")).collect()}
    partners = {a: [b for b in ends if ends[b][0] - reach <= ends[a][1] and ends[a][0] - reach <= ends[b][1]] for a in ends}
    lookup = groups.sparkSession.createDataFrame([(a, [[min(a, b), max(a, b)] for b in p]) for a, p in partners.items()] or [(0, [[0, 0]])], "tile int, pairs array<array<int>>")
    spread = numbered.join(lookup, "tile").select("first", "copies", "v", "tile", F.explode("pairs").alias("pair"))

    def compare(table: pa.Table) -> pa.Table:
        first, copies, tile = (table.column(c).to_numpy() for c in ("first", "copies", "tile"))
        x = unit(matrix(table.column("v").combine_chunks(), size))
        low, high = table.column("pair")[0].as_py()
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        number = np.zeros(len(first), np.int64)
        root = np.arange(len(first))
        for i, j in linked_pairs(x[left], x[right], axes, least):
            i, j = left[i], right[j]
            other = i != j
            i, j = i[other], j[other]
            np.add.at(number, i, copies[j])
            if low != high:
                np.add.at(number, j, copies[i])
            ends = root[i], root[j]
            root = tied(len(first), *ends)[root]
        some = (number > 0) | (root != np.arange(len(first)))
        return pa.table({"first": first[some], "other": first[root[some]], "n": number[some]})

    found = saved(spread.groupBy("pair").applyInArrow(compare, "first bigint, other bigint, n bigint"))
    return found.where("first != other").select("first", "other"), found.select("first", "n")
