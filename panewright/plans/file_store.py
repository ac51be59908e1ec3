"""File store export and listing reports. See :mod:`panewright.sources.files` for the file table and listing schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    sha2,
    substring_index,
    when,
)

from panewright.functions import paths
from panewright.sources.files import read_listed_files, unpack_files


def export_files(files: DataFrame, folder: str) -> DataFrame:
    """Export a file table to ``folder`` (see :func:`unpack_files`) and return a manifest with each file's ``status``.

    ``file_size`` and ``sha256`` are computed by reading the files back from storage, so they verify what was written.
    """
    write_results = unpack_files(files, folder)
    written_files = read_listed_files(
        folder, write_results.filter("status = 'written'")
    ).select(
        "file_path",
        "status",
        length("content").cast("bigint").alias("file_size"),
        sha2("content", 256).alias("sha256"),
    )
    return written_files.unionByName(
        write_results.filter("status != 'written'"), allowMissingColumns=True
    )


def list_tree(listing: DataFrame, root: str = "") -> DataFrame:
    """Recursively list the files under ``root``, with each path split into its components."""
    return listing.filter(paths.is_in_folder("file_path", root)).select(
        "file_path",
        paths.parent_folder("file_path").alias("folder"),
        paths.file_name("file_path").alias("file_name"),
        paths.extension("file_path").alias("extension"),
        paths.depth("file_path").alias("depth"),
        "file_size",
        "modified_at",
    )


def list_folder(listing: DataFrame, folder: str = "") -> DataFrame:
    """List the files and subfolders directly in ``folder``. Subfolders have size 0 and a null modification time."""
    relative_path = paths.relative_to("file_path", folder)
    is_dir = relative_path.contains("/")
    entries = listing.filter(paths.is_in_folder("file_path", folder)).select(
        concat(
            lit(paths.folder_prefix(folder)), substring_index(relative_path, "/", 1)
        ).alias("entry_path"),
        is_dir.alias("is_dir"),
        when(is_dir, 0).otherwise(col("file_size")).alias("file_size"),
        when(~is_dir, col("modified_at")).alias("modified_at"),
    )
    return entries.distinct()


def measure_folders(listing: DataFrame) -> DataFrame:
    """Compute the file counts, total size and last modification time of each folder, including its subfolders.

    Files are pre-aggregated by parent folder before being rolled up to its ancestors.
    """
    folder_totals = listing.groupBy(
        paths.parent_folder("file_path").alias("holder")
    ).agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.max("modified_at").alias("modified_at"),
    )
    levels = explode(sequence(lit(1), paths.depth("holder") + 1))
    return (
        folder_totals.withColumn("level", levels)
        .withColumn("folder", expr("substring_index(holder, '/', level)"))
        .filter("folder != ''")
        .groupBy("folder")
        .agg(
            expr("sum(if(folder = holder, files, 0)) AS direct_files"),
            F.sum("files").alias("total_files"),
            F.sum("bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )
