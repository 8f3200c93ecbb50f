"""Session helpers: reading the input tables and finding the shared
checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.versions import remove_folder

_short_lived: ContextVar[str | None] = ContextVar("short_lived", default=None)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``, with
    its declared schema when it is one of the raw feeds."""
    from shelfwise.schemas import RAW_SCHEMAS

    reader = spark.read.schema(RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else spark.read
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  Only
    a local session without the setting gets a fresh local folder.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="shelfwise-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    folder = _short_lived.get() or checkpoint_dir(spark).rstrip("/")
    return f"{folder}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Removes what is written to scratch paths taken inside the block when it
    ends.  A result that is needed afterwards goes to a path taken before."""
    folder = scratch_path(spark, "passing")
    outer = _short_lived.set(folder)
    try:
        yield
    finally:
        _short_lived.reset(outer)
        remove_folder(spark, folder)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows as written to ``path`` and read again, so that nothing before
    them runs twice."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
