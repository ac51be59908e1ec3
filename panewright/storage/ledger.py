"""Incremental jobs that load only new rows and track their progress in a durable ledger table."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from panewright.functions.clock import TimestampLike, to_utc
from panewright.operators.projections import filter_time_range, with_utc_ntz_timestamps
from panewright.operators.ranking import latest_rows
from panewright.sources.tables import from_records
from panewright.storage.database import Database

_LEDGER_SCHEMA = (
    "number bigint, since timestamp_ntz, cutoff timestamp_ntz, completed boolean"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """A numbered run covering the rows that arrived in ``[since, cutoff)``."""

    number: int
    since: datetime | None
    cutoff: datetime


class IncrementalJob(ABC):
    """Base class for jobs that pass new ``source`` rows, identified by ``arrival_column``, to :meth:`write`.

    A run has three steps: :meth:`begin` records its bounds in the table ``<name>_loads``, :meth:`apply` writes the
    data, and :meth:`complete` marks it as completed. An interrupted run is retried with the same number and bounds
    before the next one begins.
    """

    def __init__(
        self, source: DataFrame, arrival_column: str, database: Database, name: str
    ):
        self._source = source
        self._arrival_column = arrival_column
        self._database = database
        self._name = name
        self._ledger = f"{name}_loads"
        database.ensure(
            self._ledger,
            StructType.fromDDL(_LEDGER_SCHEMA),
            f"Started and completed runs of {name}",
        )

    @abstractmethod
    def write(self, df: DataFrame, run: int) -> None:
        """Write the rows of one run. Must be idempotent for a given run number."""

    def run(self, cutoff: TimestampLike | None = None) -> int | None:
        """Load rows that arrived before ``cutoff`` and return the last executed run number, or ``None`` if none ran.

        All rows with an arrival time before the cutoff must already be in the source. No cutoff loads all new rows.
        """
        with self._database.exclusive(self._name):
            last_load, is_incomplete = self._last_load()
            run_number = self._finish(last_load) if is_incomplete else None
            load = self._begin_after(last_load, cutoff)
            return self._finish(load) if load else run_number

    def begin(self, cutoff: TimestampLike | None = None) -> Load | None:
        """Return the incomplete run, if any, or start a new one up to ``cutoff``. Return ``None`` if up to date."""
        last_load, is_incomplete = self._last_load()
        return last_load if is_incomplete else self._begin_after(last_load, cutoff)

    def apply(self, load: Load) -> None:
        """Write the rows within the bounds of ``load``."""
        self.write(
            filter_time_range(
                self._source, self._arrival_column, load.since, load.cutoff
            ),
            load.number,
        )

    def complete(self, load: Load) -> None:
        """Mark ``load`` as completed in the ledger."""
        self._record(load, completed=True)
        log.info(
            "run %d of %s has loaded all that arrived before %s",
            load.number,
            self._name,
            load.cutoff,
        )

    @contextmanager
    def paused(self) -> Iterator[DataFrame]:
        """Hold the job's lock so that no run can start, and yield the source rows loaded so far."""
        with self._database.exclusive(self._name):
            last_load, is_incomplete = self._last_load()
            if is_incomplete:
                raise RuntimeError(
                    f"run {last_load.number} of {self._name} has to be completed first"
                )
            df = self._source
            yield (
                filter_time_range(df, self._arrival_column, end=last_load.cutoff)
                if last_load
                else df.filter("false")
            )

    def history(self) -> DataFrame:
        """Return the ledger, with one row for each run's start and one for its completion."""
        return self._database.read(self._ledger)

    def _last_load(self) -> tuple[Load | None, bool]:
        """Return the most recently started run, if any, and whether it is incomplete."""
        row = latest_rows(self.history(), "number", tie_break=desc("completed")).first()
        return (
            (Load(row.number, row.since, row.cutoff), not row.completed)
            if row
            else (None, False)
        )

    def _begin_after(
        self, last_load: Load | None, cutoff: TimestampLike | None
    ) -> Load | None:
        since = last_load.cutoff if last_load else None
        until = self._end_of_source(since) if cutoff is None else to_utc(cutoff)
        if until is None or (since is not None and until <= since):
            return None
        load = Load(last_load.number + 1 if last_load else 1, since, until)
        self._record(load, completed=False)
        return load

    def _finish(self, load: Load) -> int:
        self.apply(load)
        self.complete(load)
        return load.number

    def _end_of_source(self, since: datetime | None) -> datetime | None:
        pending_df = with_utc_ntz_timestamps(
            filter_time_range(self._source, self._arrival_column, since)
        )
        latest_arrival = pending_df.agg(F.max(self._arrival_column)).first()[0]
        return (
            None
            if latest_arrival is None
            else latest_arrival + timedelta(microseconds=1)
        )

    def _record(self, load: Load, completed: bool) -> None:
        entry = from_records(
            self._database.spark,
            [{**asdict(load), "completed": completed}],
            _LEDGER_SCHEMA,
        )
        self._database.append_records(self._ledger, entry)
