"""Streaming jobs fed in shuffled pieces, with a restart midway, against the batch jobs."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from panelcast.sources import delivery as dv
from panelcast.sources.panel import read_stream
from panelcast.streaming import delivery_stream as ds
from tests.conftest import assert_same, data_dir


def _pieces(table: str, sf: str, folder: str, n: int, seed: int, last=None):
    """Write the table's rows, shuffled, as ``n`` files; rows matching ``last`` go in the final file."""
    t = pq.read_table(os.path.join(data_dir(sf), f"{table}.parquet"))
    rng = np.random.default_rng(seed)
    order = rng.permutation(t.num_rows)
    t = t.take(order)
    os.makedirs(folder, exist_ok=True)
    mask = np.zeros(t.num_rows, bool) if last is None else last(t)
    rest, tail = t.filter(~mask), t.filter(mask)
    bounds = np.linspace(0, rest.num_rows, n + 1).astype(int)
    files = [rest.slice(a, b - a) for a, b in zip(bounds[:-1], bounds[1:])]
    files[-1] = files[-1] if not tail.num_rows else pq_concat(files[-1], tail)
    return t.schema, files


def pq_concat(a, b):
    import pyarrow as pa

    return pa.concat_tables([a, b])


def _feed(folder, files, start, stop):
    for i in range(start, stop):
        pq.write_table(files[i], os.path.join(folder, f"part-{i:03d}.parquet"))


def _stream(spark, folder, schema_table, sf):
    schema = spark.read.parquet(os.path.join(data_dir(sf), f"{schema_table}.parquet")).schema
    return read_stream(spark, folder, schema, "*.parquet", max_files_per_trigger=1)


def test_delivery_stream_with_headers_last(spark, tmp_path):
    sf = "sf0.01"
    src = str(tmp_path / "in")
    _, files = _pieces("panel_lines", sf, src, 3, seed=3, last=lambda t: np.asarray(t.column("line_no")) == 1)
    base = str(tmp_path / "out")

    def run():
        ds.start_delivery_ingest(_stream(spark, src, "panel_lines", sf), base, f"{base}/ck").awaitTermination()

    _feed(src, files, 0, 2)
    run()
    # No header has arrived yet: nothing is typed, the lines wait.
    assert ds.ingested_rows(spark, base).count() == 0
    _feed(src, files, 2, 3)
    run()
    lines = spark.read.parquet(os.path.join(data_dir(sf), "panel_lines.parquet"))
    assert_same(ds.ingested_rows(spark, base), dv.parse_rows(lines).toPandas(), ["file", "line_no"], rel=0)
    assert_same(ds.quarantined(spark, base), dv.quarantine(lines).toPandas(), ["file", "line_no"], rel=0)
