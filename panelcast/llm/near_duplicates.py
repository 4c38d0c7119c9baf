"""Near-duplicate documents by HyperMinHash sketches, confirmed on the full shingle sets.

Each shingle is hashed once; its leading bits choose a bucket and the smallest
remainder of each bucket is kept as a leading-zero count with ten mantissa bits.
Bands of these registers propose pairs, the share of equal registers, corrected
for chance collisions, discards hopeless ones, and the rest are compared on
their full sets.

Copies of one set are compared once, through their smallest document. Shingles that
a document shares with no other candidate bound what it can have in common with any,
so most hopeless pairs are never made. Each document is first compared with the most
typical member of each of its bands, so that large groups of near copies become one
component with a comparison per member; then all documents that share a band but are
still in different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import components
from panelcast.llm.storage import saved
from panelcast.llm.texts import WordNumbers, slices
from panelcast.session import ship_package

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# 36 bands of 7 registers: two sets with a Jaccard index of 0.85 miss each other
# with a probability of one in a million, and few unlike sets meet.
BANDS, ROWS = 36, 7
# The sets of candidates are computed again from the texts; a bitmap of their ids,
# of so many 64-bit words at most, spares the other texts.
ID_WORDS = 1 << 18
# Words whose hashes a task remembers at a time.
REMEMBERED = 500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PLACE = mixed(np.arange(1, 65, dtype=np.uint64) * _ODD) | np.uint64(1)
_SEEDS = mixed(np.arange(1000, 1000 + BUCKETS, dtype=np.uint64) * _ODD)


class WordHashes:
    """Hashes of words, remembered while a task meets them again."""

    def __init__(self) -> None:
        self.words, self.hashes = WordNumbers(), np.empty(0, np.uint64)

    def of(self, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words) > REMEMBERED:
            self.__init__()
        numbers, bounds = self.words.number(documents)
        new = self.words.since(len(self.hashes))
        self.hashes = np.concatenate([self.hashes, np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new))])
        return self.hashes[numbers], bounds


def shingle_sets(texts: list[bytes], width: int, hashes: WordHashes) -> list[np.ndarray]:
    """The sorted distinct hashes of the runs of ``width`` words of each text.

    A text with fewer words has its whole sequence as one run; one without words has none.
    """
    values, bounds = hashes.of([text.lower().split() for text in texts])
    runs = np.zeros(max(0, len(values) - width + 1), np.uint64)
    for i in range(width):
        runs += values[i : i + len(runs)] * _PLACE[i]
    runs = mixed(runs)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            found = np.sort(runs[start : end - width + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif end > start:
            few = values[start:end]
            sets.append(mixed(np.sum(few * _PLACE[: len(few)], keepdims=True) + np.uint64(len(few))))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a sorted, non-empty set: one 16-bit register per bucket.

    The smallest hash of a bucket, seen as a floating-point number, is a count of
    leading zeros and a mantissa. Buckets that a small set leaves empty take the
    smallest hash of the whole set under a hash function of their own, so equal
    registers stay as likely as the sets are similar.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    first = np.searchsorted(shingles >> shift, np.arange(BUCKETS + 1, dtype=np.uint64))
    filled = first[1:] > first[:-1]
    low = np.zeros(BUCKETS, np.uint64)
    low[filled] = shingles[first[:-1][filled]] & np.uint64((1 << (64 - BUCKET_BITS)) - 1)
    if not filled.all():
        low[~filled] = mixed(shingles ^ _SEEDS[~filled, None]).min(axis=1) >> np.uint64(BUCKET_BITS)
    bits = (low | np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    zeros = (1023 + 64 - BUCKET_BITS) - (bits >> np.uint64(MANTISSA_BITS)).astype(np.int64)
    return ((zeros << MANTISSA_BITS) | (bits & np.uint64((1 << MANTISSA_BITS) - 1)).astype(np.int64)).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each sketch."""
    bands = sketches[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(_PLACE[:BANDS] * _ODD, bands.shape[:2]).copy()
    for row in range(ROWS):
        keys = mixed(keys + bands[:, :, row] * _PLACE[32 + row])
    return keys.view(np.int64)


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard index from the share of equal registers, less what different sets share by chance.

    Two unrelated minima agree if they fall in the same cell: the same number of
    leading zeros and, one time in 2**MANTISSA_BITS, the same mantissa.
    """
    equal = (a == b).mean(axis=1)
    zeros = np.arange(1, 40)

    def falls(size: np.ndarray) -> np.ndarray:
        per_bucket = np.maximum(1.0, size / BUCKETS)[:, None]
        return (1 - 0.5**zeros) ** per_bucket - (1 - 0.5 ** (zeros - 1)) ** per_bucket

    chance = (falls(size_a) * falls(size_b)).sum(axis=1) / (1 << MANTISSA_BITS)
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of the set, its sketch and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for part, texts in slices(batch):
                sets = shingle_sets(texts, width, hashes)
                sketches = np.array([registers(s) if len(s) else np.zeros(BUCKETS, np.uint16) for s in sets])
                keys = band_keys(sketches)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                        pa.array([s.tobytes() for s in sketches], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel()).cast(pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "digest", "sketch", "bands"],
                )

    schema = "doc_id bigint, n_shingles bigint, digest binary, sketch binary, bands array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sketch, schema)


def full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): the full set of each document in ``wanted``, and of some others.

    Texts are never shuffled. Ids that fall on a bit of a wanted one pass too,
    which a later join puts right.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_WORDS * 64))
    words = wanted.groupBy(F.floor(slot / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))")).alias("bits")).toArrow().to_pandas()
    bitmap = np.zeros(ID_WORDS, np.int64)
    bitmap[words["word"].astype(np.int64)] = words["bits"]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            slots = batch.column("slot").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(bitmap[slots >> 6] >> (slots & 63) & 1 == 1))
            for part, texts in slices(batch):
                sets = [s.view(np.int64) for s in shingle_sets(texts, width, hashes)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return docs.where("doc_id is not null").select("doc_id", slot.alias("slot"), "text").mapInArrow(whole, "doc_id bigint, shingles array<bigint>")


def confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose sets are similar enough."""
    least = percent / 100 - 6 * (percent / 100 * (1 - percent / 100) / BUCKETS) ** 0.5

    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        rows = [np.frombuffer(b"".join(x), np.uint16).reshape(-1, BUCKETS) for x in (a, b)]
        return pd.Series(estimated_jaccard(*rows, size_a.to_numpy(float), size_b.to_numpy(float)))

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    likely = saved(
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(estimate("sketch_a", "sketch_b", "n_a", "n_b") >= least)
        .select("a", "b", "n_a", "n_b")
    )
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        likely.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .where(shared * 100 >= (F.size("shingles_a") + F.size("shingles_b") - shared) * percent)
        .select("a", "b")
    )


def own_shingles(sets: DataFrame) -> DataFrame:
    """(doc_id, own): how many shingles of a document are in no other of ``sets``; documents without any are left out."""
    holders = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
    return holders.where("holders = 1").groupBy("doc_id").agg(F.count("*").alias("own"))


def can_be_similar(x: str, y: str, percent: int) -> str:
    """Whether two sets may reach ``percent``, given their sizes ``n`` and the shingles ``own`` that only they have."""
    return f"least({x}.n - {x}.own, {y}.n - {y}.own) * {100 + percent} >= ({x}.n + {y}.n) * {percent}"


def typical_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each document with the most typical member of each of its bands: the one with the fewest shingles of its own."""
    hubs = members.groupBy("band").agg(F.min(F.struct("own", "doc_id", "n")).alias("hub"))
    return (
        members.alias("x").join(hubs, "band")
        .where("x.doc_id != hub.doc_id").where(can_be_similar("x", "hub", percent))
        .select(F.col("x.doc_id").alias("a"), F.col("hub.doc_id").alias("b"))
        .distinct()
    )


def rarest_shingles(sets: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """(doc_id, rare): the rarest shingles of each document in ``wanted`` (doc_id, n), the rarest first.

    They are so many that two similar sets have one of them in common. ``rare`` is
    null for an id that has several texts.
    """
    each = sets.join(wanted, "doc_id").select("doc_id", "n", F.explode("shingles").alias("shingle"))
    ranked = each.join(each.groupBy("shingle").agg(F.count("*").alias("holders")), "shingle")
    ordered = ranked.groupBy("doc_id", "n").agg(F.sort_array(F.collect_set(F.struct("holders", "shingle"))).alias("s"))
    return ordered.select("doc_id", F.when(F.size("s") == F.col("n"), F.slice("s.shingle", 1, F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1)).alias("rare"))


def pairs_across(members: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) that share a band but not a component ``c``, and may be similar; each in its first common band only.

    Two sets that must have ``common`` shingles in common share one of the
    ``n - common + 1`` rarest of either.
    """
    several = members.groupBy("band").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low != high").select("band")
    rest = saved(members.join(several, "band", "left_semi"))
    rare = rarest_shingles(sets, rest.select("doc_id", "n").distinct(), percent)
    before = F.expr("slice(bands, 1, place)").alias("before")
    rest = saved(rest.join(sketches.select("doc_id", "bands").join(rare, "doc_id", "left"), "doc_id").select("band", "doc_id", "n", "own", "c", before, "rare"))
    common = f"(({percent} * (x.n + y.n) + {99 + percent}) div {100 + percent})"
    first = [f"slice({side}.rare, 1, cast(greatest(0, {side}.n - {common} + 1) as int))" for side in "xy"]
    alike = " and ".join(
        [
            "x.band = y.band and x.doc_id > y.doc_id and x.c != y.c",
            can_be_similar("x", "y", percent),
            "not arrays_overlap(x.before, y.before)",
            f"coalesce(arrays_overlap({', '.join(first)}), true)",
        ]
    )
    return rest.alias("x").join(rest.alias("y"), F.expr(alike)).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if the Jaccard index of their sets of ``width``-word
    runs is at least ``percent`` in a hundred. ``component_id`` is the smallest
    doc_id reachable over links; ``kept`` marks that document. Words are compared
    with A-Z in lower case. A null text, or one without words, has an empty set
    and is linked with nothing. A row whose doc_id is null is its own component,
    with a null id, and is kept. Other columns are ignored.
    """
    ship_package()
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = saved(sketched(docs, width))
    known = sketches.where("n_shingles > 0 and doc_id is not null")
    unique = saved(
        known.groupBy("digest").agg(F.min_by(F.struct("n_shingles", "sketch", "bands"), "doc_id").alias("s"), F.min("doc_id").alias("doc_id")).select("doc_id", "digest", "s.*")
    )
    banded = saved(unique.select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("bands").alias("place", "band")))
    shared = banded.groupBy("band").count().where("count > 1").select("band")
    found = saved(banded.join(shared, "band"))
    sets = saved(full_sets(docs, found.select("doc_id").distinct(), width))
    members = saved(found.join(own_shingles(sets), "doc_id", "left").withColumn("own", F.coalesce("own", F.lit(0))))
    first = saved(components(confirmed(typical_pairs(members, percent), unique, sets, percent)))
    placed = members.join(first.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("c", F.coalesce("component", "doc_id"))
    links = confirmed(pairs_across(placed, unique, sets, percent), unique, sets, percent)
    classes = components(first.toDF("a", "b").unionByName(links)).withColumnRenamed("node", "doc_id")
    of_set = unique.join(classes, "doc_id", "left").select("digest", F.coalesce("component", "doc_id").alias("component"))
    return sketches.join(of_set, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")))).alias("kept"),
    )
