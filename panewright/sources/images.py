"""Decode images from directory trees and file tables. Each file is read once and decoded in the task that reads it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, nvl, struct

from panewright.functions.decoding import decode_image, image_format
from panewright.functions.paths import folder_prefix
from panewright.operators.projections import block_filter_pushdown
from panewright.sources.files import match_files, read_listed_files


def read_images(
    spark: SparkSession,
    path: str,
    recursive: bool = False,
    drop_invalid: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Read the non-empty files at ``path`` via :func:`to_image_rows`, with each file's unescaped URI as its origin.

    ``path`` is one file or a glob such as ``photos/*/*.jpg``; with ``recursive`` it matches folders, which are read to
    any depth. ``drop_invalid`` filters out files that fail to decode. ``limit`` caps the number of files opened.
    """
    root, listing = match_files(spark, path, recursive)
    non_empty_df = listing.filter("file_size > 0")
    files = read_listed_files(
        root, non_empty_df if limit is None else non_empty_df.limit(limit)
    )
    images = to_image_rows(files, concat(lit(folder_prefix(root)), "file_path"))
    return (
        block_filter_pushdown(images).filter("image.height >= 0")
        if drop_invalid
        else images
    )


def to_image_rows(files: DataFrame, origin: Column) -> DataFrame:
    """Decode ``content`` into Spark's image schema: ``image: <origin, height, width, nChannels, mode, data>``.

    A file that cannot be fully decoded has -1 in the four numeric fields and empty ``data``.
    """
    decoded_df = files.withColumn("_image", decode_image(files.sparkSession, "content"))
    image = col("_image")
    metadata = {
        "height": image["height"],
        "width": image["width"],
        "nChannels": image["n_channels"],
        "mode": _opencv_mode(),
    }
    fields = [nvl(value, lit(-1)).alias(name) for name, value in metadata.items()]
    data = nvl(image["data"], lit(b"")).alias("data")
    return decoded_df.select(
        struct(origin.alias("origin"), *fields, data).alias("image")
    )


def decode_images(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode a file table, keeping only files whose content is a fully decodable JPEG or PNG, regardless of name.

    The output columns are ``origin`` (the ``file_path``), ``image_format``, ``file_size``, ``height``, ``width``,
    ``n_channels``, ``mode`` and ``data``, followed by ``extra_columns``.
    """
    decoded_df = files.select(
        col("file_path").alias("origin"),
        image_format("content").alias("image_format"),
        length("content").cast("bigint").alias("file_size"),
        decode_image(files.sparkSession, "content").alias("_image"),
        *extra_columns,
    )
    image_columns = [
        "_image.height",
        "_image.width",
        "_image.n_channels",
        _opencv_mode().alias("mode"),
        "_image.data",
    ]
    valid_df = block_filter_pushdown(decoded_df).filter("_image IS NOT NULL")
    return valid_df.select(
        "origin", "image_format", "file_size", *image_columns, *extra_columns
    )


def _opencv_mode() -> Column:
    """Return the OpenCV type code (``CV_8UC<n>``) for the image's channel count."""
    return 8 * (col("_image.n_channels") - 1)
