"""Streaming ingestion and decoding of image files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panewright.functions.paths import is_in_folder
from panewright.plans.images import (
    QUARANTINE,
    QUARANTINE_COMMENT,
    VALID_COMMENT,
    VALID_IMAGES,
    has_image_extension,
    find_undecoded_files,
)
from panewright.sources.files import FILE_SCHEMA, to_listing
from panewright.sources.images import decode_images
from panewright.sources.tables import from_records
from panewright.storage.database import BatchTable, Database
from panewright.streaming.runner import start_foreach_batch


def start_image_table(
    files: DataFrame, database: Database, folder: str = "", every: str | None = None
) -> StreamingQuery:
    """Decode streamed image files under ``folder`` and append them to a table, quarantining those that fail."""
    empty_files = from_records(files.sparkSession, [], FILE_SCHEMA)
    empty_images = decode_images(empty_files)
    empty_quarantine = find_undecoded_files(to_listing(empty_files), empty_images)
    images_table = BatchTable(
        database, VALID_IMAGES, empty_images.schema, VALID_COMMENT
    )
    quarantine_table = BatchTable(
        database, QUARANTINE, empty_quarantine.schema, QUARANTINE_COMMENT
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = images_table.write(decode_images(batch_df), batch_id)
        quarantine_table.write(
            find_undecoded_files(to_listing(batch_df), decoded_df), batch_id
        )

    image_files = files.filter(
        is_in_folder("file_path", folder) & has_image_extension()
    )
    return start_foreach_batch(
        image_files, database, VALID_IMAGES, process_batch, every
    )
