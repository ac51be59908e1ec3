"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

Unlike cached blocks, they survive the loss of any executor, and Spark knows their true size when it plans joins.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from panewright.storage.filesystem import OwnedPath, StoragePath


def get_scratch_root(spark: SparkSession) -> StoragePath:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return StoragePath(spark, checkpoint_dir)
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return StoragePath(spark, _get_local_scratch_root())


def create_scratch_dir(spark: SparkSession, purpose: str) -> OwnedPath:
    """Create an empty directory that is deleted when the Spark application ends."""
    folder = OwnedPath(get_scratch_root(spark), purpose)
    folder.make_folder()
    folder.remove_at_exit()
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[OwnedPath]:
    """Yield a new empty directory that is deleted when the context exits."""
    folder = OwnedPath(get_scratch_root(spark), purpose)
    folder.make_folder()
    try:
        yield folder
    finally:
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are deleted when the Spark application ends."""
    return _materialize_to_dir(df, create_scratch_dir(df.sparkSession, "staged"))


@contextmanager
def staging(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but the files are deleted when the context exits."""
    with temporary_folder(df.sparkSession, "staged") as folder:
        yield _materialize_to_dir(df, folder)


def _materialize_to_dir(df: DataFrame, folder: StoragePath) -> DataFrame:
    df.write.mode("append").parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)


@cache
def _get_local_scratch_root() -> str:
    """Return this process's temporary directory, which is created on first use and deleted at exit."""
    root = OwnedPath(
        StoragePath(SparkSession.active(), f"file:{tempfile.gettempdir()}"),
        "panewright",
    )
    root.make_folder()
    root.remove_at_exit()
    return root.uri
