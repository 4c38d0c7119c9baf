"""Delivery lines ingested continuously: the batch ingest's rows and quarantine, as lines arrive.

Lines come in any order and any batch split, and a file's header (its line 1)
may arrive after its data lines. Each micro-batch:

1. stores the header lines it brought (one row per file) in ``_headers``;
2. classifies its data lines together with the known header of their file
   and with the lines held back earlier for a file whose header arrived now;
3. writes the valid rows to ``rows`` and the malformed lines to
   ``quarantine``; lines whose file has no header yet go to ``_pending``.

Every output of batch N goes to a ``batch_id=N`` folder that the batch
overwrites, so a batch replayed after a failure writes the same files again:
nothing is lost or repeated. Offsets and the set of files read are kept in
the query's checkpoint. Once every line has arrived, ``rows`` holds exactly
the rows of the batch ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.session import path_exists
from panelcast.sources import delivery as dv

def _batches_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, folder):
        return None
    return spark.read.parquet(folder).where(F.col("batch_id") < batch_id).drop("batch_id")


def start_delivery_ingest(lines: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest the stream of (file, line_no, line) rows into ``base``/rows and ``base``/quarantine."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch_id={batch_id}"
        # Cut the stream's lineage: later steps read the batch more than once.
        batch.select("file", "line_no", "line").dropDuplicates(["file", "line_no"]).write.mode("overwrite").parquet(f"{base}/_lines/{part}")
        mine = spark.read.parquet(f"{base}/_lines/{part}")
        mine.where(F.col("line_no") == 1).write.mode("overwrite").parquet(f"{base}/_headers/{part}")

        headers = spark.read.parquet(f"{base}/_headers")
        known = headers.join(mine.select("file").distinct(), "file", "left_semi").drop("batch_id").distinct()
        before = headers.where(F.col("batch_id") < batch_id).select("file")
        arrived = mine.where(F.col("line_no") == 1).select("file").join(before, "file", "left_anti")
        data = mine.where(F.col("line_no") != 1)
        todo = data.join(known, "file", "left_semi").unionByName(known)
        pending = _batches_before(spark, f"{base}/_pending", batch_id)
        if pending is not None:
            todo = todo.unionByName(pending.join(arrived, "file", "left_semi"))

        classified = dv.classify(todo).persist()
        classified.where(F.col("kind") == "row").select(*dv.ROW_COLUMNS).write.mode("overwrite").parquet(
            f"{base}/rows/{part}"
        )
        classified.where(F.col("kind") == "quarantined").select("file", "line_no", "line", "reason").write.mode("overwrite").parquet(
            f"{base}/quarantine/{part}"
        )
        data.join(known, "file", "left_anti").select("file", "line_no", "line").write.mode("overwrite").parquet(
            f"{base}/_pending/{part}"
        )
        classified.unpersist()

    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .queryName("delivery_ingest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, base: str) -> DataFrame:
    """The typed rows ingested so far; a line that was sent twice gives one."""
    return spark.read.parquet(f"{base}/rows").select(*dv.ROW_COLUMNS).dropDuplicates(["file", "line_no"])


def quarantined(spark: SparkSession, base: str) -> DataFrame:
    """The malformed lines found so far (lines of files still without a header are not among them)."""
    return spark.read.parquet(f"{base}/quarantine").drop("batch_id").dropDuplicates(["file", "line_no"])


def waiting_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines, unchanged, of files whose header has not arrived yet."""
    headers = spark.read.parquet(f"{base}/_headers").select("file")
    lines = spark.read.parquet(f"{base}/_pending").select("file", "line_no", "line")
    return lines.join(headers, "file", "left_anti").dropDuplicates(["file", "line_no"])
