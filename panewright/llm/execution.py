"""Helpers for running NumPy kernels on executors and materializing an operator's intermediate results."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from panewright.llm.arrays import to_arrow
from panewright.storage.filesystem import OwnedPath, StoragePath
from panewright.storage.scratch import materialize, staging

Batches = Iterator[pa.RecordBatch]
Values = np.ndarray | pa.Array
Columns = Mapping[str, Values]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Processing a batch of text can use up to 30 times its size in memory.
_BATCH_BYTES = 2 * 2**20


def arrow_function(
    kernel: Callable[..., Values | Columns], ddl: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` as an Arrow UDF of type ``ddl``. It takes Arrow arrays and returns an array or struct fields."""
    _limit_batch_bytes(SparkSession.active())
    spark_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(spark_type)

    def run_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in batches:
            result = kernel(*arrays) if isinstance(arrays, tuple) else kernel(arrays)
            if pa.types.is_struct(arrow_type):
                yield _record_batch(result, pa.schema(arrow_type)).to_struct_array()
            else:
                yield to_arrow(result).cast(arrow_type)
        _release_memory()

    # Mark as nondeterministic so Catalyst does not inline the call into every filter and expression that uses it.
    return arrow_udf(run_kernel, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterator[Columns]], ddl: str
) -> DataFrame:
    """Apply ``kernel`` to the batches of each partition. Columns of ``ddl`` that it omits are filled with nulls."""
    _limit_batch_bytes(df.sparkSession)
    schema = to_arrow_schema(DataType.fromDDL(ddl))

    def run_kernel(batches: Batches) -> Batches:
        for columns in kernel(batches):
            yield _record_batch(columns, schema)
        _release_memory()

    return df.mapInArrow(run_kernel, ddl)


class Workspace(ExitStack):
    """A context manager that holds an operator's intermediate results and deletes them on exit."""

    def store(self, df: DataFrame, is_bulky: bool = False) -> DataFrame:
        """Materialize ``df`` and return the staged copy. If ``is_bulky``, skip the shuffle that compacts small files."""
        with _shuffle_cleanup(df.sparkSession):
            return self.enter_context(
                staging(df if is_bulky else _compact_partitions(df))
            )


def materialize_result(df: DataFrame, is_bulky: bool = False) -> DataFrame:
    """Materialize ``df`` like :meth:`Workspace.store`, but keep the copy until the Spark application ends."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df if is_bulky else _compact_partitions(df))


def write_atomically(df: DataFrame, folder: StoragePath, name: str) -> None:
    """Atomically write ``df`` as a new Parquet table at ``folder/name``."""
    if (folder / name).exists():
        raise FileExistsError(f"{folder / name} exists")
    temp_path = OwnedPath(folder, "_draft")
    try:
        with _shuffle_cleanup(df.sparkSession):
            df.write.parquet(temp_path.uri)
        temp_path.move_to(folder / name)
    finally:
        temp_path.remove()


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files without waiting for garbage collection, since they are never read after materialization."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition if AQE coalescing is disabled, to avoid writing a tiny file per shuffle partition at every step."""
    spark = df.sparkSession
    coalesce_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
    return (
        df
        if coalesce_enabled
        else df.repartition(spark.sparkContext.defaultParallelism)
    )


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused and would otherwise hold their peak allocation while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _limit_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        [to_arrow(columns.get(field.name, nulls)).cast(field.type) for field in schema],
        schema,
    )
