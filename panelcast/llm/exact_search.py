"""Exact top-k search by inner product with the threshold algorithm.

Blocks of vectors keep one list per dimension, sorted by value. A query reads
all its lists from the end that its weight favours, in growing steps, and scores
the vectors it meets. What it has not met can score no more than the sum of the
values at which the lists stand; once that bound can't beat the query's k-th
best score, it is done with the block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import saved
from panelcast.session import ship_package

BLOCK = 8192
# Queries that are searched for in one pass over the vectors.
QUERIES = 20_000


def usable(column: str) -> Column:
    """Whether a vector has no null and no component that isn't finite."""
    fine = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(F.col(column).isNotNull() & (F.size(column) > 0) & fine, F.lit(False))


class SortedLists:
    """A block of whole-number vectors with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.lists, 0)

    def search(self, query: np.ndarray, own: int, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best (-score, id) of this block and of ``best``, but for the id ``own``."""
        size, used = len(self.ids), np.flatnonzero(query)
        falling = query[used] > 0
        met = np.zeros(size, bool)
        depth, step = 0, 16
        while depth < size:
            end = min(size, depth + step)
            ranks = np.where(falling, size - 1 - np.arange(depth, end)[:, None], np.arange(depth, end)[:, None])
            if len(used):
                new = np.unique(self.lists[ranks, used])
                new = new[~met[new]]
                bound = int(self.values[ranks[-1], used] @ query[used])
            else:
                new, end, bound = np.arange(size), size, 0
            met[new] = True
            scores = self.vectors[new] @ query
            if len(best) == k:
                good = scores >= -best[-1][0]
                new, scores = new[good], scores[good]
            top = np.lexsort((self.ids[new], -scores))[: k + 1]
            found = [(-s, i) for s, i in zip(scores[top].tolist(), self.ids[new[top]].tolist()) if i != own]
            best = sorted(best + found)[:k]
            # An unmet vector with the bound's own score could still win by its smaller id.
            if len(best) == k and bound < -best[-1][0]:
                break
            depth, step = end, step * 2
        return best


def top_neighbours(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest score for each query, by rank.

    ``vectors`` has vec_id (unique) and embedding; the rows for which ``queries``
    holds are queries, and all rows but the query's own are candidates. Components
    x count as floor(``scale`` * x), and the score is the inner product of these
    whole numbers. Ties go to the smaller vec_id. Vectors that are null or empty,
    or hold null or non-finite components, take no part, nor do those of another
    length than the query. Columns: query_id, rank from 1, vec_id, score.
    """
    ship_package()
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = saved(vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("bigint").alias("vec_id"), queries.alias("asks"), whole.alias("v")))
    asked = rows.where("asks").select("vec_id", "v")
    parts = max(1, math.ceil(asked.count() / QUERIES))
    results = []
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().to_pandas()
        wanted = [(int(i), np.asarray(v, np.int64)) for i, v in zip(block["vec_id"], block["v"])]

        def search(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            best: list[list[tuple[int, int]]] = [[] for _ in wanted]
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK):
                    piece = batch.slice(start, BLOCK)
                    ids, values = piece.column("vec_id").to_numpy(), piece.column("v")
                    sizes = np.diff(values.offsets.to_numpy())
                    flat = values.flatten().to_numpy()
                    for size in np.unique(sizes):
                        own = sizes == size
                        lists = SortedLists(ids[own], flat[np.repeat(own, sizes)].reshape(-1, size))
                        for n, (query_id, query) in enumerate(wanted):
                            if len(query) == size:
                                best[n] = lists.search(query, query_id, k, best[n])
            found = [(query_id, i, -s) for (query_id, _), top in zip(wanted, best) for s, i in top]
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

        results.append(rows.select("vec_id", "v").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
