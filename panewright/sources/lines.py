"""Read CSV files line by line, for jobs that must trace each row back to its source file and line number.

A *line table* has the columns ``file_name``, ``line_no`` (1 is the header) and ``raw_line``. Lines are parsed using the
CSV dialect defined in :mod:`panewright.sources.csv`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    from_csv,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    struct,
    trim,
    when,
)

from panewright.functions import paths
from panewright.functions.clock import to_utc_ntz
from panewright.functions.columns import ColumnOrName, as_column, quoted
from panewright.functions.text import matches
from panewright.operators.joins import lookup_join
from panewright.operators.profiling import inferred_type
from panewright.operators.projections import block_filter_pushdown
from panewright.sources.csv import (
    DIALECT,
    CsvLayout,
    read_csv_text,
    stream_csv,
    text_schema,
)
from panewright.storage.filesystem import StoragePath
from panewright.storage.scratch import create_scratch_dir, materialize

_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_SHORTEST_PART, _LONGEST_PART = 5_000, 500_000
# By default Spark packs up to this many small files into one task.
_FILES_PER_TASK = 32


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory tree into a line table, with each file's modification time as ``landed_at``.

    Large files are read in parallel splits. Lines are numbered within each split, then offset by the preceding splits.
    """
    root = StoragePath(spark, path)
    uri = paths.unescape("_metadata.file_path")
    name = when(uri == root.uri, root.name).when(
        paths.is_in_folder(uri, root.uri), paths.relative_to(uri, root.uri)
    )
    text_df = spark.read.option("recursiveFileLookup", "true").text(root.uri)
    lines = materialize(
        text_df.select(
            name.otherwise(uri).alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("raw_line"),
            to_utc_ntz("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        F.max("position").alias("last"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = splits.select(
        "file_name", "split", (last_line_no - col("last")).alias("shift")
    )
    numbered_df = lookup_join(lines, offsets, ["file_name", "split"]).withColumn(
        "line_no", expr("position + shift")
    )
    return numbered_df.select("file_name", "line_no", "raw_line", "landed_at")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines from a line table."""
    return lines.filter("line_no != 1 AND trim(raw_line) != ''")


def split_lines(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse the data lines of a line table and append their fields as the string columns ``column_names``."""
    fields = from_csv("raw_line", text_schema(column_names), DIALECT)
    return block_filter_pushdown(
        filter_data_lines(lines).withColumn("_fields", fields)
    ).select(*lines.columns, "_fields.*")


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the data lines of a line table and append their fields as typed columns."""
    return layout.typed(split_lines(lines, layout.names))


def raw_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving quotes."""
    return regexp_extract_all(
        concat(lit(","), line), lit(f',((?:"{_INSIDE_QUOTES})?+[^,]*+)'), 1
    )


def infer_file_schemas(
    lines: DataFrame, file_keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Infer the type and count the non-empty values of each header column, per file in a line table.

    Headers and data lines are aggregated together, which distributes large files across tasks and avoids a join.
    """
    is_header = col("line_no") == 1
    fields_df = lines.filter(is_header | (trim("raw_line") != "")).select(
        *file_keys,
        "line_no",
        posexplode(raw_fields("raw_line")).alias("position", "raw"),
    )
    unquoted_df = fields_df.withColumn("text", _unquote("raw")).select(
        *file_keys,
        (col("position") + 1).alias("column_no"),
        when(is_header, col("text")).alias("name"),
        when(~is_header & (col("text") != ""), col("text")).alias("value"),
    )
    return (
        unquoted_df.groupBy(*file_keys, "column_no", "name")
        .agg(inferred_type("value").alias("type"), count("value").alias("values"))
        .groupBy(*file_keys, "column_no")
        .agg(
            F.max("name").alias("column_name"),
            max_by("type", "values").alias("inferred_type"),
            F.sum("values").alias("value_count"),
        )
        .filter(isnotnull("column_name"))
    )


def read_with_extra_fields(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read CSV files as strings: ``column_names`` by position, followed by any extra columns found in the headers.

    Extra columns are resolved against each file's own header, so files may omit or reorder them.
    Names are matched case-insensitively, and the first occurrence of a duplicate name is used.
    """
    extra_df = _find_extra_fields(spark, path, column_names)
    fields = sorted(
        extra_df.groupBy("key")
        .agg(F.min("name").alias("name"), F.max("position").alias("last"))
        .collect()
    )
    if not fields:
        return read_csv_text(spark, path, column_names)
    extra_cols = [
        f"_c{len(column_names) + position}"
        for position in range(max(field.last for field in fields) + 1)
    ]
    df = read_csv_text(spark, path, [*column_names, *extra_cols]).withColumn(
        "_file", col("_metadata.file_path")
    )
    positions = array(
        *(F.min(when(col("key") == field.key, col("position"))) for field in fields)
    )
    joined_df = lookup_join(
        df, extra_df.groupBy("_file").agg(positions.alias("_positions")), ["_file"]
    )
    values = [
        get(array(*extra_cols), col("_positions")[i]).alias(field.name)
        for i, field in enumerate(fields)
    ]
    return joined_df.select(*map(quoted, column_names), *values)


def unpack_to_temp_folder(lines: DataFrame, column_names: Sequence[str]) -> str:
    """Run :func:`unpack_lines` in a new scratch directory and return its URI. Empty input yields a header-only file."""
    folder = create_scratch_dir(lines.sparkSession, "csv")
    unpack_lines(lines, folder.uri, column_names)
    if not (folder / "csv_file=*").matches_anything():
        (folder / "header.csv").write_text(",".join(column_names))
    return folder.uri


def unpack_lines(
    lines: DataFrame,
    folder: str,
    column_names: Sequence[str],
    partition_col: str | None = None,
    lines_per_part: int | None = None,
) -> None:
    """Write a line table as CSV files to an empty ``folder``, optionally partitioned by ``partition_col``.

    Each source file becomes a directory ``csv_file=<file name hash>``, a name that is valid on any file system. Every
    part file starts with the header, so no task writes more than ``lines_per_part`` lines of one source file. Files
    without a header get one built from ``column_names``, so that readers do not skip a data line.
    """
    lines_per_part = lines_per_part or _lines_per_part(lines)
    file_keys = [partition_col, "csv_file"] if partition_col else ["csv_file"]
    lines = lines.withColumns(
        {"csv_file": _name_digest(), "part": expr(f"line_no div {lines_per_part}")}
    )
    # Quote lines containing only tabs or other control characters, which Spark's reader would skip as blank.
    is_control_only = matches("raw_line", r"[\x00-\x20]+")
    text = when(is_control_only, concat(lit('"'), "raw_line", lit('"'))).otherwise(
        col("raw_line")
    )
    data_df = filter_data_lines(lines).select(
        *file_keys, "part", "line_no", text.alias("text")
    )
    file_header = F.max(when((col("line_no") == 1) & (trim("raw_line") != ""), text))
    headers_df = (
        lines.groupBy("csv_file")
        .agg(
            file_header.alias("header"),
            collect_set(struct(*file_keys, "part")).alias("parts"),
        )
        .select(
            inline("parts"),
            coalesce("header", lit(",".join(column_names))).alias("text"),
        )
    )
    (
        data_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition(*file_keys, "part")
        .sortWithinPartitions(*file_keys, "part", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("append")
        .partitionBy(*file_keys, "part")
        .text(folder)
    )


def stream_unpacked_files(
    lines: DataFrame, folder: str, layout: CsvLayout
) -> DataFrame:
    """Stream the files unpacked from ``lines`` as they arrive under ``folder``, with their original ``file_name``."""
    digest = regexp_extract("_metadata.file_path", "/csv_file=([0-9a-f]+)/part=", 1)
    stream_df = stream_csv(
        lines.sparkSession, folder, layout, digest
    ).withColumnRenamed("file_name", "csv_file")
    file_names_df = (
        lines.select("file_name").distinct().withColumn("csv_file", _name_digest())
    )
    return lookup_join(stream_df, file_names_df, ["csv_file"]).select(
        "file_name", *map(quoted, layout.names)
    )


def _find_extra_fields(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """List extra header fields per ``_file``: ``name``, lowercase ``key`` and ``position`` after ``column_names``."""
    text_df = spark.read.option("recursiveFileLookup", "true").text(path)
    first_split = text_df.filter("_metadata.file_block_start = 0 AND trim(value) != ''")
    lines = first_split.selectExpr(
        "_metadata.file_path AS _file",
        "value",
        "monotonically_increasing_id() AS number",
    )
    headers = lines.groupBy("_file").agg(
        raw_fields(min_by("value", "number")).alias("fields")
    )
    extra_fields = posexplode(
        F.slice("fields", len(column_names) + 1, size("fields"))
    ).alias("position", "raw")
    df = (
        headers.select("_file", extra_fields)
        .withColumn("name", _unquote("raw"))
        .withColumn("key", lower("name"))
    )
    return df.filter(
        (trim("key") != "") & ~col("key").isin([name.lower() for name in column_names])
    )


def _name_digest() -> Column:
    return sha2("file_name", 256)


def _unquote(raw: ColumnOrName) -> Column:
    raw = as_column(raw)
    content = regexp_extract(raw, f'\\A"({_INSIDE_QUOTES})', 1)
    is_quoted = raw.startswith('"') & matches(raw, f'"{_INSIDE_QUOTES}(?:" *)?')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(raw)


def _lines_per_part(lines: DataFrame) -> int:
    """Choose a part size small enough that one file's parts are not all packed into a single read task."""
    num_parts = lines.sparkSession.sparkContext.defaultParallelism * _FILES_PER_TASK
    return min(max(lines.count() // num_parts, _SHORTEST_PART), _LONGEST_PART)
