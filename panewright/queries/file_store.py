"""File listing queries on the ``stored_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panewright.plans import file_store
from panewright.sources.files import to_listing
from panewright.sources.tables import read_table
from panewright.storage.scratch import create_scratch_dir


def store_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and subfolders directly under ``store``."""
    return file_store.list_folder(_read_listing(spark, data_dir), "store")


def tree_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list every file with its size and modification time."""
    return file_store.list_tree(_read_listing(spark, data_dir))


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total bytes under each folder."""
    return file_store.measure_folders(_read_listing(spark, data_dir))


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files to a folder tree and return a manifest of written files (with checksums) and skipped files."""
    return file_store.export_files(
        read_table(spark, data_dir, "stored_files"),
        create_scratch_dir(spark, "export").uri,
    )


def _read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_listing(read_table(spark, data_dir, "stored_files"))
