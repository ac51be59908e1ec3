"""Batch and streaming CSV readers.

Fields are comma-separated and may be double-quoted, with embedded quotes doubled. Multiline records are not supported,
whitespace is preserved, blank lines are skipped and extra fields are ignored. Empty, missing and unparseable fields
become null without affecting the rest of the row.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from panewright.functions import paths
from panewright.functions.clock import parse_datetime
from panewright.functions.columns import quoted
from panewright.functions.text import parse_as
from panewright.operators.profiling import infer_types
from panewright.sources.tables import FILE_STREAM_OPTIONS

DIALECT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_FILE_OPTIONS = {**DIALECT, "header": "true", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class CsvLayout:
    """A file's column names and types, by position; ``patterns`` holds the formats of date and time columns."""

    types: Mapping[str, str]
    patterns: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_ddl(cls, ddl: str) -> CsvLayout:
        """Build a layout from a DDL schema such as ``'id INT, name STRING'``."""
        return cls(
            {
                column.name: column.dataType.simpleString()
                for column in StructType.fromDDL(ddl)
            }
        )

    @property
    def names(self) -> list[str]:
        """The column names in order."""
        return list(self.types)

    def value(self, name: str) -> Column:
        """Parse the string column ``name`` as its declared type."""
        if name in self.patterns:
            return parse_datetime(quoted(name), self.patterns[name]).cast(
                self.types[name]
            )
        return parse_as(quoted(name), self.types[name])

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the layout's columns present in ``raw_df`` as their declared types; other columns pass through."""
        columns_to_parse = [
            name
            for name in raw_df.columns
            if self.types.get(name, "string") != "string"
        ]
        return raw_df.withColumns({name: self.value(name) for name in columns_to_parse})


def read_csv(
    spark: SparkSession,
    path: str,
    schema: CsvLayout | str | None = None,
    infer: bool = False,
    min_columns: int = 0,
) -> DataFrame:
    """Read a CSV file, or all files under a folder, each with a header.

    With a ``schema`` (a layout or DDL), fields are matched by position and headers are skipped. Otherwise column names
    come from the header, and values remain strings unless ``infer`` is set. At least ``min_columns`` fields are read,
    even if that header has fewer.
    """
    if schema is not None:
        layout = CsvLayout.from_ddl(schema) if isinstance(schema, str) else schema
        return layout.typed(read_csv_text(spark, path, layout.names))
    names = read_header(spark, path)
    if not names:
        raise ValueError(f"no CSV header found in {path}")
    names += [f"_c{position}" for position in range(len(names), min_columns)]
    raw_df = read_csv_text(spark, path, names)
    return CsvLayout(infer_types(raw_df)).typed(raw_df) if infer else raw_df


def read_csv_text(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read the files at ``path`` as string columns, assigning ``names`` by position."""
    return spark.read.options(**_FILE_OPTIONS).schema(text_schema(names)).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the header of the first file at ``path``, if any. Blank and duplicate names become ``_c<position>``."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    header_row = lines.filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    ).first()
    names: list[str] = []
    for position, name in enumerate(
        next(csv.reader([header_row.value])) if header_row else []
    ):
        is_valid = not re.fullmatch("|_[cC][0-9]+", name) and name.lower() not in map(
            str.lower, names
        )
        names.append(name if is_valid else f"_c{position}")
    return names


def stream_csv(
    spark: SparkSession, folder: str, layout: CsvLayout, name: Column | None = None
) -> DataFrame:
    """Stream typed rows from the files arriving under ``folder``, adding a ``file_name`` column.

    ``file_name`` defaults to the last path segment; pass ``name`` to derive a different value from ``_metadata``.
    """
    reader = spark.readStream.options(**_FILE_OPTIONS).options(**FILE_STREAM_OPTIONS)
    raw_df = reader.schema(text_schema(layout.names)).csv(folder)
    file_name = (
        paths.file_name(paths.unescape("_metadata.file_path")) if name is None else name
    )
    return layout.typed(raw_df.select(file_name.alias("file_name"), "*"))


def text_schema(names: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{quoted(name)} STRING" for name in names)
