"""Partitioned tables with a primary key, such as feature tables, with upsert support.

Plain Parquet has no ``MERGE``, so a merge rewrites only the affected partitions. Spark stages the new files and swaps
them in when the job commits. The swap is not atomic across partitions, so concurrent writers are not supported, and
an interrupted merge must be rerun to complete it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    first,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from panewright.functions.columns import all_not_null, null_safe_isin
from panewright.operators.ranking import max_row_per_key
from panewright.storage.database import Database
from panewright.storage.scratch import staging

DEFAULT_WRITER = "merge"

_NUM_SLICES = 4

log = logging.getLogger(__name__)


class RejectedUpdateError(ValueError):
    """An update violates the table's key, schema, partition or writer constraints. Nothing was written."""


@dataclass(frozen=True)
class TableSpec:
    """Name, primary key, partition column and description of a keyed table.

    Set ``partition_follows_key`` if the key determines the partition. Rows then cannot move between partitions, so a
    merge does not need to scan the other partitions for matching keys.
    """

    name: str
    primary_keys: tuple[str, ...]
    partition_by: str
    description: str
    partition_follows_key: bool = False


class KeyedTable:
    """A table defined by ``spec``. If it does not exist, it is created empty and ``created`` is true.

    A table can only be opened by the ``writer`` it was created for.
    """

    def __init__(
        self,
        database: Database,
        spec: TableSpec,
        schema: StructType,
        writer: str = DEFAULT_WRITER,
    ):
        self.database = database
        self.spec = spec
        self._keys = list(spec.primary_keys)
        properties = {"primary_keys": ",".join(spec.primary_keys), "writer": writer}
        self.created = database.ensure(
            spec.name, schema, spec.description, [spec.partition_by], properties
        )
        if not self.created:
            stored_spec = load_table_spec(database, spec.name)
            if (stored_spec.primary_keys, stored_spec.partition_by) != (
                spec.primary_keys,
                spec.partition_by,
            ):
                raise ValueError(
                    f"{spec.name} exists with another key or partition column: {stored_spec}"
                )
            if (owner := get_table_writer(database, spec.name)) != writer:
                raise RejectedUpdateError(
                    f"{spec.name} is kept by {owner!r}; give {writer!r} a database of its own"
                )

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        df = self.database.read(self.spec.name)
        return (
            df
            if partitions is None
            else df.filter(null_safe_isin(self.spec.partition_by, partitions))
        )

    def partitions_of(self, df: DataFrame) -> set[object]:
        """Return the distinct partition values in ``df``."""
        return {
            row[0] for row in df.select(self.spec.partition_by).distinct().collect()
        }

    def merge(self, updates: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert ``updates`` by primary key.

        Updates matching ``delete_where`` delete their key instead. Null keys, duplicate keys and schema mismatches
        raise :class:`RejectedUpdateError`.
        """
        self._check_columns(updates)
        with staging(updates) as changes:
            is_upsert = (
                lit(True) if delete_where is None else ~delete_where.eqNullSafe(True)
            )
            affected_partitions = self._checked_partitions(changes, is_upsert)
            self.recover()
            to_delete = changes
            if not self.spec.partition_follows_key:
                old_partitions, to_delete = self._stored_rows_of(changes)
                affected_partitions = (
                    dict.fromkeys(old_partitions, False) | affected_partitions
                )
            self._exchange(affected_partitions, to_delete, changes.filter(is_upsert))

    def merge_columns(self, updates: DataFrame) -> None:
        """Upsert a subset of columns. ``updates`` must include the primary key and the partition column.

        New columns are added to the table. Omitted columns are unchanged in existing rows and null in inserted rows.
        """
        with staging(updates) as changes:
            partitions = self._checked_partitions(changes)
            self.recover()
            self.database.add_columns(self.spec.name, changes.schema)
            existing = (
                self.read(partitions)
                if self.spec.partition_follows_key
                else self._stored_rows_of(changes)[1]
            )
            omitted_columns = [
                name for name in existing.columns if name not in changes.columns
            ]
            self.merge(
                changes.join(
                    existing.select(*self._keys, *omitted_columns), self._keys, "left"
                )
            )

    def merge_versions(
        self,
        versions: DataFrame,
        order_by: Sequence[str],
        before_write: Callable[[set[object]], None] | None = None,
    ) -> None:
        """Upsert ``versions``, keeping the greatest row per key by ``order_by``, whether existing or incoming.

        The result is independent of batching and arrival order. A batch with no newer versions rewrites nothing.
        ``before_write`` is called with the partitions that are about to change.

        The key lookup reuses the deduplication shuffle. Only keys that already exist in the table are then compared
        row by row.
        """
        self._check_columns(versions)
        self.recover()
        partition_col = self.spec.partition_by
        range_filter = self._checked_range(versions)
        match_columns = [
            lit(True).alias("_is_resent"),
            col(partition_col).alias("_home"),
        ]
        existing_keys = (
            self.read().filter(range_filter).select(*self._keys, *match_columns)
        )
        joined = max_row_per_key(versions, self._keys, order_by).join(
            existing_keys, self._keys, "left"
        )
        with staging(joined) as candidates, ExitStack() as stack:
            partition_info = (
                candidates.select(partition_col, "_is_resent", "_home")
                .distinct()
                .collect()
            )
            affected_partitions = {
                target: True
                for target, is_matched, _ in partition_info
                if not is_matched
            }
            to_insert = candidates.filter(isnull("_is_resent")).drop(
                "_is_resent", "_home"
            )
            to_delete = to_insert.limit(0)
            if old_partitions := {
                source for _, is_matched, source in partition_info if is_matched
            }:
                # Staging gives Spark accurate size statistics, so the joins broadcast these rows when they are few.
                matched = stack.enter_context(
                    staging(candidates.filter("_is_resent").drop("_is_resent", "_home"))
                )
                existing = self._stored_rows_of(matched, range_filter, old_partitions)[
                    1
                ]
                updates = stack.enter_context(
                    staging(self._winners(matched, existing, order_by))
                )
                for target, source in (
                    updates.select(partition_col, inline("_homes").alias("_home"))
                    .distinct()
                    .collect()
                ):
                    affected_partitions.setdefault(source, False)
                    affected_partitions[target] = True
                to_delete, to_insert = updates, to_insert.unionByName(
                    updates.drop("_homes")
                )
            if before_write:
                before_write(set(affected_partitions))
            self._exchange(affected_partitions, to_delete, to_insert)

    def replace_partitions(
        self, partitions: Collection[object], df: DataFrame, is_grouped: bool = False
    ) -> None:
        """Overwrite the given ``partitions`` with ``df``, truncating any that have no rows in ``df``.

        Set ``is_grouped`` if ``df`` was just shuffled by key, so that key validation avoids a second shuffle.
        """
        if not self.spec.partition_follows_key:
            raise ValueError(
                "replacing a partition could repeat a key that is stored in another one"
            )
        self._check_columns(df)
        if is_grouped:
            df = df.withColumn(
                "_rows", count("*").over(Window.partitionBy(*self._keys))
            )
        with staging(df) as staged_df:
            non_empty = set(self._checked_partitions(staged_df, is_counted=is_grouped))
            if unexpected := non_empty.difference(partitions):
                raise RejectedUpdateError(
                    f"rows for the partitions {partitions} fall in {unexpected}"
                )
            self.recover()
            if non_empty:
                self.overwrite(staged_df)
            for partition in set(partitions) - non_empty:
                self.database.empty_partition(
                    self.spec.name, self.spec.partition_by, partition
                )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, without validation.

        Rebalancing, unlike repartitioning, splits a large partition across tasks while avoiding small files. Salting
        adds parallelism for medium-sized partitions, and sorting enables page skipping on key lookups.
        """
        partition_col = self.spec.partition_by
        salted = df.withColumn("_slice", pmod(xxhash64(*self._keys), lit(_NUM_SLICES)))
        rebalanced = salted.hint("rebalance", partition_col, "_slice").drop("_slice")
        self.database.overwrite_partitions(
            self.spec.name, rebalanced.sortWithinPartitions(partition_col, *self._keys)
        )

    def recover(self) -> None:
        """Restore partitions after an interrupted write. The next writer calls this before reading existing rows."""
        self.database.restore_partitions(self.spec.name)

    def _checked_range(self, df: DataFrame) -> Column:
        """Reject null keys and return a key range filter. Files are sorted by key, so it enables data skipping."""
        first_key = self._keys[0]
        low, high, null_count = df.agg(
            F.min(first_key), F.max(first_key), count_if(~all_not_null(*self._keys))
        ).first()
        if null_count:
            self._checked_partitions(df.filter(~all_not_null(*self._keys)))
        return (
            col(first_key).between(low, high)
            if isinstance(low, int | str)
            else lit(True)
        )

    def _stored_rows_of(
        self,
        df: DataFrame,
        range_filter: Column | None = None,
        partitions: set[object] | None = None,
    ) -> tuple[set[object], DataFrame]:
        """Look up the keys of ``df`` and return the partitions containing them and the matching rows.

        A first pass over the key range reads only keys and partition values. Full rows are read only from partitions
        with a match. Pass ``range_filter`` or ``partitions``, if known, to skip the scan that computes them.
        """
        if range_filter is None:
            range_filter = self._checked_range(df)

        def filter_by_keys(existing: DataFrame) -> DataFrame:
            return existing.filter(range_filter).join(
                df.select(*self._keys), self._keys, "left_semi"
            )

        if partitions is None:
            partitions = self.partitions_of(filter_by_keys(self.read()))
        return partitions, filter_by_keys(self.read(partitions))

    def _winners(
        self, versions: DataFrame, existing: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Return the ``versions`` that supersede ``existing`` rows, with those rows' partitions in ``_homes``."""
        rank = struct(*order_by)
        # A key is in two partitions if a merge failed after writing its new partition but before rewriting the old one.
        partitions = collect_list(struct(self.spec.partition_by))
        current = existing.groupBy(*self._keys).agg(
            F.max(rank).alias("_to_beat"), partitions.alias("_homes")
        )
        joined = (
            max_row_per_key(versions, self._keys, order_by)
            .withColumn("_rank", rank)
            .join(current, self._keys)
        )
        return joined.filter(
            "_rank > _to_beat OR (_rank = _to_beat AND size(_homes) > 1)"
        ).drop("_rank", "_to_beat")

    def _exchange(
        self,
        partitions: Mapping[object, bool],
        to_delete: DataFrame,
        to_insert: DataFrame,
    ) -> None:
        """Delete the keys of ``to_delete`` from ``partitions`` and write ``to_insert`` to those mapped to true."""
        partition_col = self.spec.partition_by
        if not partitions:
            return
        log.info(
            "merging into %d partitions of %s",
            len(partitions),
            self.database.qualified(self.spec.name),
        )
        retained = self.read(partitions)
        if not retained.inputFiles():
            self.overwrite(to_insert)
            return
        retained = retained.join(to_delete, self._keys, "left_anti")
        # Dynamic overwrite only replaces partitions that receive rows, so those left empty are truncated separately.
        empty_partitions = {
            partition
            for partition, has_upserts in partitions.items()
            if not has_upserts
        }
        if empty_partitions:
            empty_partitions -= self.partitions_of(
                retained.filter(null_safe_isin(partition_col, empty_partitions))
            )
        self.overwrite(retained.unionByName(to_insert))
        for partition in empty_partitions:
            self.database.empty_partition(self.spec.name, partition_col, partition)

    def _check_columns(self, updates: DataFrame) -> None:
        expected = sorted(self.read().dtypes)
        actual = sorted(updates.dtypes)
        if actual != expected:
            raise RejectedUpdateError(
                f"{self.spec.name} has the columns {expected}, the update has {actual}"
            )

    def _checked_partitions(
        self,
        updates: DataFrame,
        is_upsert: Column | None = None,
        is_counted: bool = False,
    ) -> dict[object, bool]:
        """Reject null and duplicate keys and, in the same pass, map each partition to whether it has any upserts.

        Set ``is_counted`` if ``updates`` already has the row count per key in ``_rows``.
        """
        is_upsert = lit(True) if is_upsert is None else is_upsert
        if is_counted:
            key_counts = updates.withColumns(
                {"_partition": col(self.spec.partition_by), "_stays": is_upsert}
            )
        else:
            aggs = [
                first(self.spec.partition_by).alias("_partition"),
                bool_or(is_upsert).alias("_stays"),
            ]
            key_counts = updates.groupBy(*self._keys).agg(
                count("*").alias("_rows"), *aggs
            )
        violation = when(
            ~all_not_null(*self._keys) | (col("_rows") > 1),
            struct("_rows", *self._keys),
        )
        stats = (
            key_counts.groupBy("_partition")
            .agg(bool_or("_stays"), bool_or(violation.isNotNull()))
            .collect()
        )
        if any(has_violation for _, _, has_violation in stats):
            row_count, *key_values = key_counts.agg(F.max(violation)).first()[0]
            key = dict(zip(self._keys, key_values))
            raise RejectedUpdateError(
                f"null or repeated keys for {self.spec.name}, such as {key} in {row_count} rows"
            )
        return {partition: has_upserts for partition, has_upserts, _ in stats}


def get_table_writer(database: Database, name: str) -> str:
    """Return the name of the writer that owns a keyed table."""
    return (
        database.describe(name)
        .get("table_properties", {})
        .get("writer", DEFAULT_WRITER)
    )


def load_table_spec(database: Database, name: str) -> TableSpec:
    """Load a table's primary key, partition column and description from its metadata."""
    metadata = database.describe(name)
    keys = metadata.get("table_properties", {}).get("primary_keys")
    if not keys:
        raise ValueError(f"{database.qualified(name)} is not a keyed table")
    (partition_by,) = metadata["partition_columns"]
    return TableSpec(
        name, tuple(keys.split(",")), partition_by, metadata.get("comment", "")
    )
