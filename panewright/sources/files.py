"""Read directory trees into DataFrames and write them back to files.

A *file table* has one row per file: ``file_path`` (relative, slash-separated), ``modified_at`` and ``content``. A
*listing* has ``file_size`` in place of the content.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    forall,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    split,
)
from pyspark.sql.types import StructType

from panewright.functions.clock import to_utc_ntz
from panewright.functions.columns import ColumnOrName, first_match
from panewright.functions.paths import (
    WILDCARD,
    file_name,
    matches_glob,
    parent_folder,
    relative_to,
)
from panewright.functions.text import matches
from panewright.operators.joins import lookup_join
from panewright.sources import file_tasks
from panewright.sources.tables import from_records
from panewright.storage.filesystem import StoragePath
from panewright.storage.scratch import materialize

FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, content binary"

_ENTRY_SCHEMA = (
    "file_path string, is_dir boolean, file_size bigint, modified_at timestamp_ntz"
)
# In bytes: the maximum file name length on local file systems, and the maximum key length on object stores.
_MAX_NAME_LENGTH = 255
_MAX_PATH_LENGTH = 1024


def list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List the files and subfolders in ``folder`` without recursing. ``is_dir`` flags the subfolders."""
    return _list_folder_entries(StoragePath(spark, folder).uri, _root_folder_df(spark))


def list_files(
    spark: SparkSession,
    root: str,
    level_globs: Sequence[str] = (),
    recursive: bool = True,
) -> DataFrame:
    """List the files under ``root`` breadth-first, distributing each level's folders across the executors.

    ``level_globs`` holds one glob for each of the first levels, and non-matching folders are pruned. Files above the
    last of these levels are excluded, as are those below it unless ``recursive`` is set.
    """
    uri = StoragePath(spark, root).uri
    folders = _root_folder_df(spark)
    listings = []
    for depth in count(1):
        entries = _list_folder_entries(uri, folders)
        if depth <= len(level_globs):
            entries = entries.filter(
                matches_glob(file_name("file_path"), level_globs[depth - 1])
            )
        if depth >= len(level_globs):
            entries = materialize(entries)
            listings.append(entries.filter("NOT is_dir").drop("is_dir"))
            if not recursive or entries.filter("is_dir").isEmpty():
                return reduce(DataFrame.union, listings)
        folders = _repartition_paths(entries.filter("is_dir").select("file_path"))


def match_files(
    spark: SparkSession, path: str, recursive: bool = False
) -> tuple[str, DataFrame]:
    """Resolve a file, folder or glob pattern to a root folder and a listing of the matching files under it."""
    location = StoragePath(spark, path)
    parts = location.uri.split("/")
    if location.is_folder():
        return location.uri, list_files(spark, location.uri, recursive=recursive)
    if location.exists():
        root = "/".join(parts[:-1])
        describe = partial(file_tasks.describe_file, root, location.name)
        return root, _root_folder_df(spark).mapInArrow(describe, _ENTRY_SCHEMA).drop(
            "is_dir"
        )
    wildcard_index = next(
        (index for index, part in enumerate(parts) if WILDCARD.search(part)), None
    )
    if wildcard_index is None:
        raise FileNotFoundError(location.uri)
    root = "/".join(parts[:wildcard_index])
    if not StoragePath(spark, root).is_folder():
        return root, from_records(spark, [], _ENTRY_SCHEMA).drop("is_dir")
    return root, list_files(spark, root, parts[wildcard_index:], recursive)


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """List a small directory tree quickly using Spark's file source, which skips empty and hidden files."""
    root_uri = StoragePath(spark, root).uri
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root_uri)
    )
    listing = files.select(
        relative_to("path", root_uri), "length", to_utc_ntz("modificationTime")
    )
    return listing.toDF("file_path", "file_size", "modified_at")


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root`` into a file table."""
    return read_listed_files(root, list_files(spark, root).drop("file_size"))


def read_listed_files(root: str, listing: DataFrame) -> DataFrame:
    """Add the ``content`` of each ``file_path`` under ``root``, repartitioning by path to distribute the reads."""
    read_contents = partial(
        file_tasks.read_contents, StoragePath(listing.sparkSession, root).uri
    )
    return _repartition_paths(listing).mapInArrow(
        read_contents, StructType(list(listing.schema)).add("content", "binary")
    )


def to_listing(files: DataFrame) -> DataFrame:
    """Convert a file table to a listing."""
    return files.select(
        "file_path", length("content").cast("bigint").alias("file_size"), "modified_at"
    )


def unpack_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each file in a file table to its exact relative path under ``folder``, overwriting any existing file.

    Returns each ``file_path`` with its ``status``: ``written``, ``no_content``, ``unsafe_path`` (see
    :func:`is_safe_path`), ``names_a_folder`` (an ancestor of another path), or ``unwritable`` (rejected by storage).
    """
    is_valid = is_safe_path("file_path") & isnotnull("content")
    parents = (
        files.filter(is_safe_path("file_path"))
        .select(parent_folder("file_path").alias("holder"))
        .distinct()
    )
    ancestors = expr(
        "transform(split(holder, '/'), (_, level) -> substring_index(holder, '/', level + 1))"
    )
    folders = parents.select(explode(ancestors).alias("file_path")).distinct()
    conflicts = folders.join(
        files.select("file_path"), "file_path", "left_semi"
    ).withColumn("is_folder", lit(True))
    flagged_df = lookup_join(files, conflicts, ["file_path"])

    results = write_files_lazily(
        flagged_df.filter(is_valid & isnull("is_folder")), folder
    )
    rejection_reason = first_match(
        unsafe_path=~is_safe_path("file_path"),
        no_content=isnull("content"),
        names_a_folder=col("is_folder"),
    )
    rejected_df = flagged_df.select(
        "file_path", rejection_reason.alias("status")
    ).filter("status IS NOT NULL")
    return materialize(
        rejected_df.union(
            results.selectExpr("file_path", "if(is_written, 'written', 'unwritable')")
        )
    )


def write_files_lazily(files: DataFrame, folder: str) -> DataFrame:
    """Return a DataFrame of ``file_path`` and ``is_written`` that writes the files when evaluated.

    All paths must satisfy :func:`is_safe_path`.
    """
    write_contents = partial(
        file_tasks.write_contents, StoragePath(files.sparkSession, folder).uri
    )
    return files.select("file_path", "content").mapInArrow(
        write_contents, "file_path string, is_written boolean"
    )


def is_safe_path(path: ColumnOrName) -> Column:
    """Check that ``path`` stays under its root, has no empty segment or control character, and meets length limits."""
    parts = split(path, "/")
    parts_valid = forall(
        parts,
        lambda part: octet_length(part).between(1, _MAX_NAME_LENGTH)
        & ~part.isin(".", ".."),
    )
    return (
        parts_valid
        & (octet_length(path) <= _MAX_PATH_LENGTH)
        & matches(path, r"[^\x00-\x1f]*")
    ).eqNullSafe(True)


def _root_folder_df(spark: SparkSession) -> DataFrame:
    return spark.sql("SELECT '' AS file_path")


def _list_folder_entries(root_uri: str, folders: DataFrame) -> DataFrame:
    return folders.mapInArrow(partial(file_tasks.list_folders, root_uri), _ENTRY_SCHEMA)


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition by path. Each row is tiny but costs a storage request, so size-based partitions would be too few."""
    return paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
