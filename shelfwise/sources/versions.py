"""Sets of tables that are replaced as a whole.

Each write makes a new version folder below the set's own folder and marks it
as complete at the end.  Readers take the latest complete version, so they
never see a mixture of old and new tables, and a write that breaks off changes
nothing for them.  Creating the empty marker is one step on every file system;
nothing is renamed.  Older versions stay until they are removed by whoever
owns the folder, which leaves running readers undisturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

VERSION, COMPLETE = "version-", "_COMPLETE"


def _located(spark: SparkSession, path: str):
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def qualified(spark: SparkSession, path: str) -> str:
    """The full name of a path, as Spark reports it for the files that it reads."""
    files, located = _located(spark, path)
    return files.makeQualified(located).toString()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds, in order; nothing if there is no such folder."""
    files, located = _located(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(located)) if files.exists(located) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    files, located = _located(spark, path)
    files.delete(located, True)


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder of the latest complete version of the tables at ``path``."""
    for name in reversed(names_in(spark, path)):
        if name.startswith(VERSION) and COMPLETE in names_in(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    raise FileNotFoundError(f"no complete tables at {path}")


@contextmanager
def new_version(spark: SparkSession, path: str, overwrite: bool = False) -> Iterator[str]:
    """The folder to write the next version of the tables at ``path`` to.

    It becomes the latest version when the block ends, and is removed if the
    block fails.  A ``path`` that holds anything is refused unless
    ``overwrite`` is set.
    """
    present = names_in(spark, path)
    if present and not overwrite:
        raise FileExistsError(f"target exists: {path}")
    number = 1 + max((int(name.split("-")[1]) for name in present if name.startswith(VERSION)), default=0)
    folder = f"{path}/{VERSION}{number:09d}-{uuid.uuid4().hex}"
    try:
        yield folder
    except BaseException:
        remove_folder(spark, folder)
        raise
    files, marker = _located(spark, f"{folder}/{COMPLETE}")
    files.create(marker).close()
