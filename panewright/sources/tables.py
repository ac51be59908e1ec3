"""Read stored tables and build small DataFrames from in-memory records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panewright.operators.projections import with_utc_ntz_timestamps

FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    # By default, a file stream permanently ignores files more than a week older than the newest file.
    "maxFileAge": "36500d",
    # Process a large backlog 1 TiB at a time, so an interruption loses only the current micro-batch.
    "maxBytesPerTrigger": str(2**40),
}


def read_path(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the table at ``path`` in any supported format, converting timestamps to ``TIMESTAMP_NTZ`` in UTC.

    Filters on converted timestamps are not pushed down to the scan. The window operators filter before converting, so
    prefer passing them tables with the original time-zone-aware timestamps.
    """
    return with_utc_ntz_timestamps(spark.read.format(file_format).load(path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from the ``<name>.parquet`` file or directory in ``folder``."""
    return read_path(spark, f"{folder}/{name}.parquet")


def repartition_if_needed(df: DataFrame, rows_per_task: int = 5_000) -> DataFrame:
    """Repartition a freshly read ``df`` if its partitioning would leave most cores idle during expensive work.

    A Parquet file cannot be split within a row group, so a few megabytes of compressed text can keep one task parsing
    for a long time. A DataFrame with more partitions than cores is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores:
        return df
    row_counts = [
        row["count"]
        for row in df.select(spark_partition_id().alias("id"))
        .groupBy("id")
        .count()
        .collect()
    ]
    target_partitions = min(num_cores, sum(row_counts) // rows_per_task)
    is_skewed = max(row_counts, default=0) * target_partitions > 2 * sum(row_counts)
    return df.repartition(target_partitions) if is_skewed else df


def stream_parquet(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``folder`` or its subdirectories."""
    return (
        spark.readStream.options(**FILE_STREAM_OPTIONS).schema(schema).parquet(folder)
    )


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata records, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
