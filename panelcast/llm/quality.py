"""Document quality from text statistics: kernel ridge regression, then calibration.

Statistics of the text are mapped to random Fourier features, whose inner
products approximate a Gaussian kernel. Each partition sums its part of the
normal equations; the ridge solution of their total gives raw scores, and
isotonic regression on rows kept aside turns these into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import saved
from panelcast.llm.texts import remainder, slices
from panelcast.session import ship_package

# At most about so many labelled rows are used to fit the classifier.
FIT_ROWS = 60_000
FIT_PARTITIONS = 16
FEATURES = 256
RIDGE = 1.0
# Width of the Gaussian kernel in standard deviations of the statistics, per root of their number.
WIDTH = 1.0
CALIBRATION_SHARE = 0.25

# Characters whose share of the text is a statistic of its own.
MARKS = b".,|!?*#$%&@=<>{}_/\\:;-'\"()"


def statistics(text: bytes) -> list[float]:
    """What the classifier knows of a text: shares of kinds of bytes, and how words repeat."""
    words = text.split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n_words = max(1, len(text)), max(1, len(words))
    different = len(set(words))
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    lines = text.split(b"\n")
    return [
        np.log1p(len(text)),
        size / n_words if words else 0.0,
        different / n_words,
        different / n_words**0.7,
        repeated / n_words,
        len(set(lines)) / len(lines),
        np.log1p(size / len(lines)),
        counts[65:91].sum() / size,
        counts[97:123].sum() / size,
        counts[48:58].sum() / size,
        counts[128:].sum() / size,
        counts[:32].sum() / size,
        *(counts[np.frombuffer(MARKS, np.uint8)] / size),
    ]


def described(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each row and the statistics of its whole text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                stats = pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), stats], names=[*keep, "stats"])

    kept = docs.select(*keep, "text")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(describe, f"{types}, stats array<double>")


class QualityModel(NamedTuple):
    """A fitted classifier; ``raw`` and ``calibrated`` are the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        inputs = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(stats))])

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nondecreasing steps closest to ``y`` by squares: neighbours out of order are pooled."""
    blocks: list[list[float]] = []  # sum of y, count, sum of x
    for at in np.argsort(x, kind="stable"):
        blocks.append([float(y[at]), 1.0, float(x[at])])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total, count, place = np.array(blocks).T
    # One invented row of either label keeps the ends away from certainty.
    return place / count, (total + 0.5) / (count + 1)


def fit_quality(labelled: DataFrame, seed: int = 17) -> QualityModel:
    """Fit on rows with ``stats`` and ``label`` (0 or 1); others are ignored.

    Rows are chosen by a hash of their statistics and label, at most about
    ``FIT_ROWS`` of them, so that refits give the same model. Without any
    labelled row every text scores one half; with labels of one kind only, the
    scores approach it.
    """
    rows = labelled.where("label in (0, 1) and stats is not null").select("stats", F.col("label").cast("double").alias("label"))
    pick = F.pmod(F.xxhash64("stats", "label"), F.lit(1_000_000)) / 1e6
    total = rows.count()
    chosen = saved(rows.withColumn("pick", pick).where(F.col("pick") < FIT_ROWS / max(total, 1)).withColumn("pick", F.col("pick") / min(1.0, FIT_ROWS / max(total, 1))).repartition(FIT_PARTITIONS))
    width = len(statistics(b""))
    moments = chosen.select([F.struct(F.avg(F.col("stats")[i]).alias("m"), F.stddev_pop(F.col("stats")[i]).alias("s")).alias(f"c{i}") for i in range(width)]).first()
    mean, spread = (np.array([float(c[k] or 0) for c in moments]) for k in (0, 1))
    random = np.random.default_rng(seed)
    blank = QualityModel(
        mean,
        np.where(spread > 1e-9, spread, 1.0),
        random.standard_normal((width, FEATURES)) / (WIDTH * np.sqrt(width)),
        random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.zeros(1),
        np.full(1, 0.5),
    )

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = blank.features(np.array(batch.column("stats").to_pylist()))
                total += x.T @ np.column_stack([x, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    parts = chosen.where(f"pick >= {CALIBRATION_SHARE}").select("stats", "label").mapInArrow(equations, "total binary").collect()
    sums = sum((np.frombuffer(r.total).reshape(FEATURES + 1, -1) for r in parts), np.zeros((FEATURES + 1, FEATURES + 2)))
    fitted = blank._replace(weights=np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(FEATURES + 1), sums[:, -1]))
    aside = chosen.where(f"pick < {CALIBRATION_SHARE}").select("stats", "label").toArrow().to_pandas()
    if aside.empty:
        return fitted
    raw = fitted.features(np.array(aside["stats"].tolist())) @ fitted.weights
    steps, values = isotonic(raw, aside["label"].to_numpy())
    return fitted._replace(raw=steps, calibrated=values)


def quality_scores(described_docs: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``stats`` by ``score``: how likely the text is of good quality, from 0 to 1."""
    keep = [c for c in described_docs.columns if c != "stats"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.scores(np.array(batch.column("stats").to_pylist()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(scores)], names=[*keep, "score"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in described_docs.schema if f.name != "stats")
    return described_docs.mapInArrow(score, f"{types}, score double")


def fitted_on(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, QualityModel]:
    """Statistics of all ``docs``, and the model fitted to those that ``labels`` marks.

    Learns from documents whose remainder (crc32 of the id modulo 3) is not 1.
    """
    ship_package()
    stats = saved(described(docs.select("doc_id", "text"), ["doc_id"]))
    known = labels.where(remainder("doc_id", 3) != 1).select("doc_id", F.col("quality").alias("label"))
    return stats, fit_quality(stats.join(known, "doc_id"))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: doc_id and ``score`` from 0 to 1.

    ``labels`` has doc_id and quality (0 or 1; other values are ignored). Null and
    empty texts are scored like any other, as texts without words. Labels without
    a document, repeated labels and null ids do no harm.
    """
    stats, model = fitted_on(docs, labels)
    return quality_scores(stats, model)


def accepted_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose quality is at least ``least``; all columns stay as they are."""
    _, model = fitted_on(docs, labels)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield part.filter(pa.array(model.scores(np.array([statistics(t) for t in texts])) >= least))

    return docs.mapInArrow(good, docs.schema)
