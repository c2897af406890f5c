"""Session helpers: table paths, shared work folders and lineage cuts."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LISTING_TABLES = ("raw_listings", "listing_pages", "listing_csv_files", "crawl_runs")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Hash-spread ``df`` over the cluster's cores when it arrives in fewer partitions.

    A table stored as one large row group is scanned by one task; row-wise parsing
    after it would then use one core. Inputs that already have at least one
    partition per core (any table of real size) are returned unchanged, so this
    never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key) if key else df.repartition(cores)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Everything this library writes for itself (job outputs, streaming checkpoints,
    staged files) lives below it, so every executor sees the same files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'warehouse', 'sf1')``."""
    return os.path.join(shared_dir(spark), "immolake", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


_SCRATCH: list[str] = []


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and return the table read back.

    A lost executor then costs a reread, not a recomputation. Within ``scratch_tables`` the
    table is deleted at the end.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stored")
    df.write.parquet(path)
    _SCRATCH.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside; write the results built on them before leaving."""
    before = len(_SCRATCH)
    try:
        yield
    finally:
        jvm = spark.sparkContext._jvm
        while len(_SCRATCH) > before:
            path = jvm.org.apache.hadoop.fs.Path(_SCRATCH.pop())
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return the re-read frame.

    Used where a frame is consumed by several actions that must see identical rows
    (surrogate keys) or where a long lineage should not be recomputed after an
    executor loss.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dataset_tag(tables_dir: str) -> str:
    """A folder-safe name for a tables folder, used to keep outputs apart: its last part and a digest of the whole path."""
    path = tables_dir.rstrip("/")
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in path.rsplit("/", 1)[-1])
    return f"{base}-{zlib.crc32(path.encode()):08x}"
