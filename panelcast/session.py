"""Where jobs keep the tables they write and the checkpoints of their streams.

Jobs never pick a machine-local temporary folder: they use the shared folder the
cluster names in ``spark.checkpoint.dir``. Only when a session has none (a
local test session, say) is a folder under the SQL warehouse set instead.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_panelcast"
    try:
        spark.sparkContext.setCheckpointDir(base)
    except Exception:
        pass
    return base


def table_dir(spark: SparkSession, name: str) -> str:
    """A new folder for an output table: results of earlier runs stay as they are."""
    return f"{shared_dir(spark)}/tables/{name}/{uuid.uuid4().hex}"


def source_table_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder of an output table that a job keeps across runs for one source folder.

    Jobs that update their table in place or resume from it keep one per
    source, so tables built from different sources never mix.
    """
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tables/{name}/{source}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing what the path held, and read it back.

    A rerun replaces the table rather than appending to it, and the returned
    DataFrame starts from the written files, so its lineage is cut. ``cluster_by``
    sorts the table by these columns over all files, so that a filter on them skips
    most files and row groups by their statistics.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the shared checkpoint folder, its lineage cut.

    For results used by more than one branch of a plan (fitted models, say):
    they are computed once, and a lost executor does not force a refit.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast of ``df`` only when it is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the planner
    keeps its own choice (a sort-merge or shuffled hash join).
    """
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def ship_package() -> None:
    """Send the library's code to Python workers with the functions that use it.

    Workers need not have the package installed or on their path: functions
    and modules of the package are pickled by value.
    """
    import panelcast
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(panelcast)
    except ValueError:
        pass


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of several part files."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``, on whatever file system it lies; none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(p)] if files.exists(p) else []
