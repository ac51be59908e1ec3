"""Queries on the images in the ``stored_files`` and ``file_uploads`` tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from panewright.functions.paths import matches_glob
from panewright.plans import images
from panewright.sources.files import FILE_SCHEMA
from panewright.sources.images import decode_images
from panewright.sources.tables import read_table
from panewright.storage.database import Database
from panewright.streaming.images import start_image_table
from panewright.streaming.replay import batch_by_key, replay_rows

PHOTO_PATTERN = "photos/?*/*.jpg"


def tree_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the photos from a folder tree using a glob pattern."""
    return images.ingest_image_tree(_read_files(spark, data_dir), PHOTO_PATTERN).select(
        "image.origin",
        "image.height",
        "image.width",
        col("image.nChannels").alias("n_channels"),
        "image.mode",
        length("image.data").cast("bigint").alias("data_bytes"),
    )


def origin_preview(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Print the photo schema and return a sample of origin paths. Only the sampled photos are unpacked."""
    sample = _read_photos(spark, data_dir).filter(length("content") > 0).limit(num_rows)
    return images.preview(images.ingest_image_tree(sample, PHOTO_PATTERN), num_rows)


def recursive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate images recursively, store the valid ones, quarantine the rest, and report each file's status."""
    return images.validate_images(_read_files(spark, data_dir), _database(spark))


def png_pixel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw pixels of all PNG images and return their SHA-256 digests."""
    png_images = images.store_png_pixels(_read_files(spark, data_dir), _database(spark))
    return png_images.select(
        "origin", "height", "width", "n_channels", "mode", "data_sha256"
    )


def thumbnail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a thumbnail for every stored or uploaded image."""
    files = _read_files(spark, data_dir).unionByName(
        read_table(spark, data_dir, "file_uploads"), allowMissingColumns=True
    )
    return images.store_thumbnails(files, _database(spark), "upload_id")


def folder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image count, size statistics and mean colour for each folder."""
    return images.profile_folders(decode_images(_read_files(spark, data_dir)))


def folder_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify flower photos from colour features, using each photo's folder as its label."""
    return images.classify_folders(
        decode_images(_read_photos(spark, data_dir)), _database(spark)
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all files as a stream, decode the photos, and return the image table."""
    database = _database(spark)
    start_job = partial(start_image_table, database=database, folder="photos")
    replay_rows(
        _read_files(spark, data_dir), FILE_SCHEMA, batch_by_key("file_path"), start_job
    )
    return database.read(images.VALID_IMAGES).select(
        "origin", "file_size", "height", "width", "n_channels"
    )


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_files")


def _read_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_files(spark, data_dir).filter(matches_glob("file_path", PHOTO_PATTERN))


def _database(spark: SparkSession) -> Database:
    return Database.scratch(spark, "images")
