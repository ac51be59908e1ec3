"""Keyed tables of counts and sums, updated incrementally by numbered runs without reprocessing old input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from panewright.functions.columns import all_of
from panewright.operators.rollups import ROW_COUNT
from panewright.storage.database import Database
from panewright.storage.keyed_table import KeyedTable, TableSpec
from panewright.storage.scratch import staging

CATCH_UP_WRITER = "catch-up"
STREAM_WRITER = "stream"
LAST_RUN = "last_run"
PREVIOUS_ROW_COUNT = "previous_row_count"


class RunningTotals:
    """A keyed table with the columns of ``template``, plus ``derived`` columns (such as means) computed from them.

    The key must determine the partition column. All other columns of ``template`` must be additive aggregates and
    include ``row_count``. Null keys are allowed. Each row stores the last run that updated it, so retries are
    idempotent, even if a run failed between two partitions. Run numbers are specific to one ``writer``, so other
    writers cannot open the table.
    """

    def __init__(
        self,
        database: Database,
        spec: TableSpec,
        template: DataFrame,
        derived: Mapping[str, Column],
        writer: str,
    ):
        self._groups = [*spec.primary_keys, spec.partition_by]
        self._totals = [name for name in template.columns if name not in self._groups]
        self._derived = dict(derived)
        self._table = KeyedTable(
            database, spec, self._as_new_rows(template, None).schema, writer
        )

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self._table.read()

    def add(self, increments: DataFrame, run: int) -> set[object]:
        """Add ``increments``, one row per key, to the totals and return the affected partitions.

        Run numbers must increase, and a retried run must supply the same rows.
        """
        self._table.recover()
        with staging(
            increments.withColumn(LAST_RUN, lit(run).cast("bigint"))
        ) as staged_df:
            partitions = self._table.partitions_of(staged_df)
            if partitions:
                self._table.overwrite(
                    self._combine(self._table.read(partitions), staged_df)
                )
        return partitions

    def replace_partition(self, partition: object, totals: DataFrame) -> None:
        """Overwrite one partition with ``totals``, which must be recomputed from the input of all runs so far."""
        self._table.recover()
        last_run = self.read().agg(F.max(LAST_RUN)).first()[0]
        self._table.replace_partitions([partition], self._as_new_rows(totals, last_run))

    def changes(self, run: int | None) -> DataFrame:
        """Return all rows with their ``change_type`` for ``run``, which is the latest run or ``None`` for no run."""
        is_changed = col(LAST_RUN).eqNullSafe(run)
        change = (
            when(~is_changed, "unchanged")
            .when(isnull(PREVIOUS_ROW_COUNT), "inserted")
            .otherwise("updated")
        )
        return self.read().withColumn("change_type", change)

    def _as_new_rows(self, totals: DataFrame, run: int | None) -> DataFrame:
        audit_columns = {
            PREVIOUS_ROW_COUNT: lit(None).cast("bigint"),
            LAST_RUN: lit(run).cast("bigint"),
        }
        return totals.withColumns(audit_columns | self._derived)

    def _combine(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Add ``new`` to the ``old`` totals. Unlike a full outer join, these joins can broadcast a small ``new``."""
        if old.isEmpty():
            return new.withColumns(
                {PREVIOUS_ROW_COUNT: lit(None).cast("bigint"), **self._derived}
            )
        old, new = old.alias("old"), new.alias("new")
        join_condition = all_of(
            F.expr(f"old.{name} <=> new.{name}")
            for name in self._table.spec.primary_keys
        )
        order_error = "raise_error('this run has a lower number than one before it; was a checkpoint lost?')"
        is_new_run = f"if(new.{LAST_RUN} < old.{LAST_RUN}, {order_error}, new.{LAST_RUN} IS DISTINCT FROM old.{LAST_RUN})"
        update_exprs = {
            name: f"coalesce(old.{name} + new.{name}, old.{name}, new.{name})"
            for name in self._totals
        }
        update_exprs |= {
            PREVIOUS_ROW_COUNT: f"old.{ROW_COUNT}",
            LAST_RUN: f"new.{LAST_RUN}",
        }
        merged = new.join(
            old.join(new, join_condition, "left_semi"), join_condition, "left"
        ).selectExpr(
            *(f"new.{name}" for name in self._groups),
            *(
                f"if({is_new_run}, {expr}, old.{name}) AS {name}"
                for name, expr in update_exprs.items()
            ),
        )
        return old.join(new, join_condition, "left_anti").unionByName(
            merged.withColumns(self._derived)
        )
