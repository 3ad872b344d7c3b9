"""Scratch locations and materialisation of intermediate tables.

Every job that stores an intermediate result writes it under the session's
checkpoint folder (``spark.checkpoint.dir``), on storage that all executors reach.
"""

from __future__ import annotations

import contextvars
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Staging folders created inside the current ``staging_scope``.
_CREATED: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("tillroll_staging", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    Jobs that materialise intermediate results write there, so the folder must
    be on storage every executor can reach. Only a local-mode session without one
    gets a fresh temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf and spark.sparkContext.master.startswith("local["):
        conf = tempfile.mkdtemp(prefix="run-")
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder on shared storage"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint folder for one run's tables."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str = "stage", row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and continue from it.

    Cuts the lineage, so later passes (quantile brackets, counts, the final
    write) read the stored rows instead of recomputing them, and a lost
    executor does not force a rerun from the raw input. Parquet keeps column
    statistics and lets each later pass read only the columns it needs. Tables
    of very large values take less memory with small row groups.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    writer.parquet(path)
    created = _CREATED.get()
    if created is not None:
        created.append(path)
    return spark.read.parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the staging tables that ``materialize`` creates inside the block.

    Use it around a job whose outputs are fully written before the block ends;
    only folders created by this run inside the block are deleted.
    """
    created: list[str] = []
    token = _CREATED.set(created)
    try:
        yield created
    finally:
        _CREATED.reset(token)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in created:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(conf).delete(hpath, True)
