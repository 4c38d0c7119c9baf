"""Intermediate tables, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from panelcast.session import shared_dir, write_table


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as a new Parquet table in the shared folder and read back.

    The result no longer depends on the executors that computed it, and plans
    that use it several times compute it once.
    """
    return write_table(df, f"{shared_dir(df.sparkSession)}/tables/corpus/{uuid.uuid4().hex}")
