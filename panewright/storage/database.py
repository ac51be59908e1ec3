"""A catalog database of Parquet tables."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from panewright.functions.columns import quoted
from panewright.storage.filesystem import OwnedPath, StoragePath
from panewright.storage.lock import exclusive
from panewright.storage.scratch import create_scratch_dir

BATCH_ID = "batch_id"

_STAGING_PREFIX = ".spark-staging-"
_ACCESS_MARKER = "_CONSULTED"
_ALTERNATE_DIR_SUFFIX = ".b"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TableDefinition:
    """Metadata needed to register a table. Each change increments ``revision``; data is in one of two directories."""

    schema: dict[str, Any]
    comment: str
    partition_by: list[str]
    properties: dict[str, str]
    revision: int = 0
    in_second_folder: bool = False


class Database:
    """A catalog database, created if missing at ``location`` (by default, in the session's warehouse).

    Table definitions are also persisted alongside the data. A table missing from the session's catalog, for example
    when there is no metastore, is re-registered from its definition, so jobs can be restarted in a new process.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = _validate_identifier(name)
        if location is None:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
        else:
            location = StoragePath(spark, location).uri
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :location",
                {"location": location},
            )
        self.folder = StoragePath(spark, spark.catalog.getDatabase(name).locationUri)
        if location not in (None, self.folder.uri):
            raise ValueError(
                f"database {name} already exists at {self.folder}, not at {location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Database:
        """Create a uniquely named temporary database whose files are deleted when the Spark application ends."""
        return cls(
            spark,
            f"{prefix}_{uuid.uuid4().hex[:12]}",
            create_scratch_dir(spark, prefix).uri,
        )

    def qualified(self, table: str) -> str:
        """Return the database-qualified name of ``table``."""
        return f"{self.name}.{_validate_identifier(table)}"

    def exclusive(self, job: str) -> AbstractContextManager[None]:
        """Return a context manager that holds an exclusive lock for ``job`` on this database."""
        return exclusive(self.folder / f"_locks/{_validate_identifier(job)}")

    def exists(self, table: str) -> bool:
        """Return whether ``table`` exists and, if so, sync its latest definition to the session's catalog."""
        if not self.spark.catalog.tableExists(self.qualified(table)):
            if definition := self._stored_definition(table):
                self._register(table, definition)
            return definition is not None
        if self._definition_file(table, revision=1).exists():
            definition = self._stored_definition(table)
            if self._registered_revision(table) not in (None, definition.revision):
                self._register(table, definition)
        return True

    def read(self, table: str) -> DataFrame:
        """Refresh and read ``table``, so that writes from other sessions are visible."""
        if self.exists(table):
            self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def describe(self, table: str) -> dict[str, Any]:
        """Return catalog metadata for ``table``: ``comment``, ``table_properties``, ``partition_columns``, etc."""
        self.exists(table)
        return self._catalog_entry(table)

    def ensure(
        self,
        table: str,
        schema: StructType,
        comment: str,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> bool:
        """Create an empty ``table`` if it does not exist, and return whether it was created."""
        if self.exists(table):
            return False
        for data_dir in (
            self.folder / table,
            self.folder / f"{table}{_ALTERNATE_DIR_SUFFIX}",
        ):
            if data_dir.children():
                raise FileExistsError(f"{data_dir} holds files that belong to no table")
        (self.folder / table).make_folder()
        self._define(
            table,
            _TableDefinition(
                _schema_to_json(schema),
                comment,
                list(partition_by),
                dict(properties or {}),
            ),
        )
        return True

    def materialize(
        self,
        table: str,
        df: DataFrame,
        comment: str,
        properties: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite ``table`` with ``df``, replacing its schema, comment and properties, and return the stored rows.

        The table alternates between two directories: new data is written to the inactive one before the table location
        is switched. A failed or killed write therefore leaves the table unchanged, and ``df`` may read from the
        table. The previous data remains in storage until the next rebuild.

        Raises :class:`ValueError` if the existing table is partitioned or was not created through this class.
        """
        if self.ensure(table, df.schema, comment, properties=properties):
            df.write.insertInto(self.qualified(table), overwrite=True)
            return self.read(table)
        current = self._own_definition(table)
        if current is None or current.partition_by:
            raise ValueError(
                f"{self.qualified(table)} exists and is not a table that is rebuilt whole"
            )
        updated = _TableDefinition(
            _schema_to_json(df.schema), comment, [], dict(properties or {})
        )
        updated = replace(
            updated,
            revision=current.revision + 1,
            in_second_folder=not current.in_second_folder,
        )
        df.write.parquet(self._rows_folder(table, updated).uri, mode="overwrite")
        self._define(table, updated)
        return self.read(table)

    def add_columns(self, table: str, columns: StructType) -> None:
        """Add any missing ``columns`` to ``table`` without rewriting data files. Existing rows read them as null."""
        existing_columns = self.read(table).columns
        new_columns = [
            column for column in columns if column.name not in existing_columns
        ]
        current = self._own_definition(table)
        if current is None:
            raise ValueError(f"{self.qualified(table)} was made by someone else")
        if new_columns:
            schema = StructType([*StructType.fromJson(current.schema), *new_columns])
            self._define(
                table,
                replace(
                    current,
                    schema=_schema_to_json(schema),
                    revision=current.revision + 1,
                ),
            )

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic overwrite). ``df`` may read from the table."""
        metadata = self.describe(table)
        if (
            metadata.get("storage_properties", {}).get("partitionOverwriteMode")
            != "dynamic"
        ):
            raise ValueError(
                f"{self.qualified(table)} lacks the option partitionOverwriteMode 'dynamic'"
            )
        ordered_columns = [quoted(column["name"]) for column in metadata["columns"]]
        df.selectExpr(*ordered_columns).write.insertInto(
            self.qualified(table), overwrite=True
        )

    def restore_partitions(self, table: str) -> None:
        """Recover partitions of ``table`` after an interrupted overwrite. Must not run concurrently with a write.

        Spark replaces a partition by deleting the old directory and then moving the new one in from staging. If the
        application crashes in between, the staged data is the only copy. Each staging directory is processed only
        once, so it cannot restore a partition that is intentionally dropped later.
        """
        table_dir = self.folder / table
        for staging_dir in [
            table_dir / name
            for name in table_dir.children()
            if name.startswith(_STAGING_PREFIX)
        ]:
            entries = staging_dir.children()
            if _ACCESS_MARKER in entries:
                continue
            for partition in entries:
                if "=" in partition and not (table_dir / partition).exists():
                    log.warning(
                        "restoring %s of %s from %s",
                        partition,
                        self.qualified(table),
                        staging_dir,
                    )
                    (staging_dir / partition).move_to(table_dir / partition)
            self.spark.catalog.recoverPartitions(self.qualified(table))
            (staging_dir / _ACCESS_MARKER).write_text("")

    def empty_partition(self, table: str, column: str, value: object) -> None:
        """Truncate the partition ``column = value`` of ``table``."""
        nulls = ", ".join("NULL" for name in self.read(table).columns if name != column)
        target = f"{self.qualified(table)} PARTITION ({quoted(column)} = :value)"
        self.spark.sql(
            f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false", {"value": value}
        )

    def append_records(self, table: str, df: DataFrame) -> None:
        """Atomically append a few metadata rows to an unpartitioned table. Safe for concurrent writers.

        Regular appends to the same directory share Spark's ``_temporary`` directory and can delete each other's output.
        """
        table_dir = self.folder / table
        staging_dir = OwnedPath(self.folder, "_draft")
        try:
            df.coalesce(1).write.parquet(staging_dir.uri)
            table_dir.make_folder()
            for name in staging_dir.children():
                if name.endswith(".parquet"):
                    (staging_dir / name).move_to(table_dir / name)
        finally:
            staging_dir.remove()

    def _define(self, table: str, definition: _TableDefinition) -> None:
        self._definition_file(table, definition.revision).write_text(
            json.dumps(asdict(definition))
        )
        self._register(table, definition)

    def _stored_definition(self, table: str) -> _TableDefinition | None:
        """Load the newer of the two definition files, ignoring any left empty by an interrupted write."""
        files = [self._definition_file(table, revision) for revision in (0, 1)]
        contents = filter(None, (file.read_text() for file in files if file.exists()))
        return max(
            (_TableDefinition(**json.loads(text)) for text in contents),
            key=lambda d: d.revision,
            default=None,
        )

    def _register(self, table: str, definition: _TableDefinition) -> None:
        """Register ``table`` as an external table, so dropping it from the catalog does not delete its files."""
        name = self.qualified(table)
        data_dir = self._rows_folder(table, definition)
        properties = {**definition.properties, "revision": str(definition.revision)}
        columns = StructType.fromJson(definition.schema).toDDL()
        clauses = [f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"]
        if definition.partition_by:
            clauses.append("OPTIONS (partitionOverwriteMode 'dynamic')")
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, definition.partition_by))})"
            )
        clauses.append(
            f"TBLPROPERTIES ({', '.join(f'{key} = :{key}' for key in map(_validate_identifier, properties))})"
        )
        clauses.append("COMMENT :comment LOCATION :location")
        if definition.revision:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            " ".join(clauses),
            {**properties, "comment": definition.comment, "location": data_dir.uri},
        )
        # Streaming file sink output is registered without partitions; the sink's commit log tracks them.
        if (
            definition.partition_by
            and data_dir.children()
            and self._catalog_entry(table).get("partition_columns")
        ):
            self.spark.catalog.recoverPartitions(name)

    def _catalog_entry(self, table: str) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
            ).collect()[0][0]
        )

    def _registered_revision(self, table: str) -> int | None:
        """Return the revision recorded in the catalog, or ``None`` if this class did not register the table."""
        revision = (
            self._catalog_entry(table).get("table_properties", {}).get("revision")
        )
        return None if revision is None else int(revision)

    def _own_definition(self, table: str) -> _TableDefinition | None:
        return (
            None
            if self._registered_revision(table) is None
            else self._stored_definition(table)
        )

    def _definition_file(self, table: str, revision: int) -> StoragePath:
        return (
            self.folder
            / f"_definitions/{table}{_ALTERNATE_DIR_SUFFIX if revision % 2 else ''}.json"
        )

    def _rows_folder(self, table: str, definition: _TableDefinition) -> StoragePath:
        return (
            self.folder
            / f"{table}{_ALTERNATE_DIR_SUFFIX if definition.in_second_folder else ''}"
        )


class BatchTable:
    """A table partitioned by batch ID, so rewriting a batch overwrites its previous rows."""

    def __init__(self, database: Database, name: str, schema: StructType, comment: str):
        self.database = database
        self.name = name
        database.ensure(
            name, StructType(list(schema)).add(BATCH_ID, "long"), comment, [BATCH_ID]
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` to the partition for ``batch_id`` and return the stored batch."""
        self.database.overwrite_partitions(
            self.name, df.withColumn(BATCH_ID, lit(batch_id))
        )
        return self.read().filter(col(BATCH_ID) == batch_id).drop(BATCH_ID)

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        return self.database.read(self.name)


def _schema_to_json(schema: StructType) -> dict[str, Any]:
    return schema.toNullable().jsonValue()


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must start with a letter and hold only letters, digits and underscores"
        )
    return name
