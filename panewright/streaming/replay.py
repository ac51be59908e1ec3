"""Replay historical data through a streaming job for backfills or testing.

The data is delivered unchanged in numbered batches. The job is started once per batch and stops when it has caught up,
so every batch after the first restarts from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from panewright.functions.clock import TimestampLike, timestamp_ntz_literal
from panewright.operators.splits import uniform_draw
from panewright.sources.csv import CsvLayout
from panewright.sources.lines import stream_unpacked_files, unpack_lines
from panewright.sources.tables import stream_parquet
from panewright.storage.filesystem import StoragePath
from panewright.storage.scratch import create_scratch_dir

StartJob = Callable[[DataFrame], StreamingQuery]

_DELIVERY_COLUMN = "delivery"
_BOUNDARY_SAMPLE_SIZE = 1000


def batch_by_time(time_column: str, cutoffs: Sequence[TimestampLike]) -> Column:
    """Assign batch numbers by ``time_column``, starting a new batch at each cutoff."""
    return _bucketize(
        col(time_column), [timestamp_ntz_literal(cutoff) for cutoff in cutoffs]
    )


def batch_by_key(key: str, num_batches: int = 3) -> Column:
    """Assign pseudorandom batch numbers, keeping rows with the same ``key`` in the same batch."""
    return floor(uniform_draw(key, seed=0) * num_batches)


def batch_by_file_order(lines: DataFrame, num_batches: int = 3) -> Column:
    """Assign whole files, in name order, to batches with similar file counts. Sampling only sets the boundaries."""
    sample = (
        lines.select("file_name")
        .distinct()
        .orderBy(xxhash64("file_name"))
        .take(_BOUNDARY_SAMPLE_SIZE)
    )
    names = sorted(row.file_name for row in sample)
    boundaries = [
        names[len(names) * i // num_batches] for i in range(1, num_batches) if names
    ]
    return _bucketize(col("file_name"), [lit(name) for name in boundaries])


def replay_rows(
    df: DataFrame, schema: str, batch_number: Column, start_job: StartJob
) -> None:
    """Replay ``df`` through a streaming job as Parquet files read with the given ``schema``."""
    staging_dir = create_scratch_dir(df.sparkSession, "waiting")
    input_dir = create_scratch_dir(df.sparkSession, "inbox")
    df.withColumn(_DELIVERY_COLUMN, batch_number).write.mode("append").partitionBy(
        _DELIVERY_COLUMN
    ).parquet(staging_dir.uri)
    _replay_batches(
        staging_dir,
        input_dir,
        stream_parquet(df.sparkSession, input_dir.uri, schema),
        start_job,
    )


def replay_csv_files(
    lines: DataFrame, layout: CsvLayout, batch_number: Column, start_job: StartJob
) -> None:
    """Replay the files in a line table through a streaming job as CSV files."""
    staging_dir = create_scratch_dir(lines.sparkSession, "waiting")
    input_dir = create_scratch_dir(lines.sparkSession, "inbox")
    unpack_lines(
        lines.withColumn(_DELIVERY_COLUMN, batch_number),
        staging_dir.uri,
        layout.names,
        _DELIVERY_COLUMN,
    )
    _replay_batches(
        staging_dir,
        input_dir,
        stream_unpacked_files(lines, input_dir.uri, layout),
        start_job,
    )


def _bucketize(value: Column, boundaries: Sequence[Column]) -> Column:
    return sum(
        ((value >= boundary).eqNullSafe(True).cast("int") for boundary in boundaries),
        lit(0),
    )


def _replay_batches(
    staging_dir: StoragePath,
    input_dir: StoragePath,
    stream: DataFrame,
    start_job: StartJob,
) -> None:
    prefix = f"{_DELIVERY_COLUMN}="
    batch_numbers = sorted(
        int(name.removeprefix(prefix))
        for name in staging_dir.children()
        if name.startswith(prefix)
    )
    for batch_number in batch_numbers:
        (staging_dir / f"{prefix}{batch_number}").move_to(input_dir / str(batch_number))
        start_job(stream).awaitTermination()
    if not batch_numbers:
        start_job(stream).awaitTermination()
