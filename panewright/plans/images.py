"""Jobs that process the images in a file table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    sha2,
    substring,
    transform,
    when,
)

from panewright.functions import paths
from panewright.functions.decoding import image_format
from panewright.functions.pixels import (
    COLOUR_FEATURES,
    colour_features,
    colour_sums,
    shrunk,
)
from panewright.ml.evaluation import accuracy
from panewright.ml.model import LABEL, Features
from panewright.ml.tracking import Experiment
from panewright.ml.training import train_tree
from panewright.operators.categories import CategoryIndex, learn_category_index
from panewright.operators.splits import SEED, split
from panewright.sources.files import (
    list_files,
    read_listed_files,
    to_listing,
    write_files_lazily,
)
from panewright.sources.images import decode_images, to_image_rows
from panewright.storage.database import Database
from panewright.storage.scratch import create_scratch_dir, staging

VALID_IMAGES = "images"
QUARANTINE = "images_quarantine"
VALID_COMMENT = "Decoded images with their pixels"
QUARANTINE_COMMENT = "Image files that are empty or cannot be decoded"
THUMBNAILS = "image_thumbnails"
THUMBNAIL_SIZE = 16

# PNG header bytes (bit depth, colour type) for 8-bit greyscale, RGB and RGBA.
_SUPPORTED_PNG_FORMATS = (b"\x08\x00", b"\x08\x02", b"\x08\x06")
_PNG_FORMAT_POSITION = 25


def has_image_extension() -> Column:
    """Check whether ``file_path`` ends in ``.jpg``, ``.jpeg`` or ``.png`` (case-insensitive)."""
    return paths.extension("file_path").isin("jpg", "jpeg", "png")


def ingest_image_tree(files: DataFrame, pattern: str) -> DataFrame:
    """Write the ``files`` matching ``pattern`` to a scratch directory tree and read them back as image rows.

    Each path segment is hashed on disk, so any path is safe to write. ``origin`` keeps the original ``file_path``.
    """
    spark = files.sparkSession
    root = create_scratch_dir(files.sparkSession, "tree").uri
    hashed_path = array_join(
        transform(F.split("file_path", "/"), lambda segment: sha2(segment, 256)), "/"
    )
    matching_files = files.filter(paths.matches_glob("file_path", pattern))
    renamed = matching_files.withColumns(
        {"origin": col("file_path"), "file_path": hashed_path}
    )
    if write_files_lazily(renamed, root).filter("NOT is_written").count():
        raise OSError(f"could not lay out the files in {root}")
    listing = list_files(
        spark, root, ["*"] * len(pattern.split("/")), recursive=False
    ).filter("file_size > 0")
    listing_with_origin = listing.join(
        renamed.select("file_path", "origin"), "file_path"
    )
    return to_image_rows(read_listed_files(root, listing_with_origin), col("origin"))


def preview(images: DataFrame, num_rows: int = 5) -> DataFrame:
    """Print the nested image schema and return the origins of up to ``num_rows`` arbitrary images."""
    images.printSchema()
    return images.select("image.origin").limit(num_rows)


def validate_folder(root: str, database: Database) -> DataFrame:
    """Run :func:`validate_images` recursively on ``root``. Only image files are opened, each exactly once."""
    listing = list_files(database.spark, root).filter(has_image_extension())
    return validate_images(read_listed_files(root, listing), database, listing)


def validate_images(
    files: DataFrame, database: Database, listing: DataFrame | None = None
) -> DataFrame:
    """Store valid images, quarantine invalid ones and return a report row for each file with an image extension.

    If ``listing`` is provided, file contents are read only once.
    """
    candidates = (to_listing(files) if listing is None else listing).filter(
        has_image_extension()
    )
    with database.exclusive(VALID_IMAGES):
        valid = database.materialize(
            VALID_IMAGES,
            decode_images(files.filter(has_image_extension())),
            VALID_COMMENT,
        )
        rejected = database.materialize(
            QUARANTINE, find_undecoded_files(candidates, valid), QUARANTINE_COMMENT
        )
    wrong_extension = (col("image_format") == "png") != (
        paths.extension("origin") == "png"
    )
    report = valid.select(
        "origin",
        lit("valid").alias("status"),
        "image_format",
        "height",
        "width",
        "n_channels",
        wrong_extension.alias("wrong_extension"),
    )
    return report.unionByName(
        rejected.select("origin", "status"), allowMissingColumns=True
    )


def find_undecoded_files(listing: DataFrame, images: DataFrame) -> DataFrame:
    """Return listed files missing from the decoded ``images``, with a ``status`` of ``empty`` or ``undecodable``."""
    status = when(col("file_size") == 0, "empty").otherwise("undecodable")
    listing_with_status = listing.withColumnRenamed("file_path", "origin").withColumn(
        "status", status
    )
    return listing_with_status.join(images.select("origin"), "origin", "left_anti")


def store_png_pixels(files: DataFrame, database: Database) -> DataFrame:
    """Overwrite the table of decoded 8-bit PNGs. ``data_sha256`` depends only on the pixels, not their encoding."""
    png_format = substring("content", _PNG_FORMAT_POSITION, 2)
    supported = files.filter(
        (image_format("content") == "png")
        & png_format.isin(*map(lit, _SUPPORTED_PNG_FORMATS))
    )
    pixels = decode_images(supported).withColumn("data_sha256", sha2("data", 256))
    with database.exclusive("png_pixels"):
        return database.materialize(
            "png_pixels", pixels, "The raw pixels of the stored PNG images"
        )


def store_thumbnails(
    files: DataFrame, database: Database, *extra_cols: str, size: int = THUMBNAIL_SIZE
) -> DataFrame:
    """Overwrite the thumbnail table with all decodable ``files``, downscaled to at most ``size`` pixels per side.

    ``pixels`` holds BGR values in row-major order. Full-resolution pixels never leave the task that decodes them.
    """
    if size < 1:
        raise ValueError(f"a thumbnail needs at least one pixel a side, not {size}")
    dims = {
        f"thumb_{dim}": expr(
            f"int(greatest(bigint({dim}) * {size} DIV greatest(height, width, {size}), 1))"
        )
        for dim in ("height", "width")
    }
    pixels = shrunk("data", "width", "n_channels", *dims).alias("pixels")
    thumbnails = (
        decode_images(files, *extra_cols)
        .withColumns(dims)
        .select("origin", *extra_cols, "height", "width", *dims, pixels)
    )
    with database.exclusive(THUMBNAILS):
        return database.materialize(
            THUMBNAILS, thumbnails, f"Previews of at most {size} by {size} pixels"
        )


def profile_folders(images: DataFrame) -> DataFrame:
    """Compute counts, dimensions and mean colour of the decoded ``images``, grouped by immediate parent folder."""
    with_sums = images.withColumn("sums", colour_sums("data", "width", "n_channels"))
    pixel_count = F.sum(col("width").cast("bigint") * col("height"))
    return with_sums.groupBy(paths.parent_folder("origin").alias("folder")).agg(
        count("*").alias("image_count"),
        count_if(col("n_channels") == 1).alias("grey_count"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
        pixel_count.alias("pixel_count"),
        *(
            (F.sum(get("sums", i)) / pixel_count).alias(f"mean_{c}")
            for i, c in enumerate(("red", "green", "blue"))
        ),
    )


def classify_folders(
    images: DataFrame, database: Database, seed: int = SEED, max_depth: int = 6
) -> DataFrame:
    """Train a decision tree to predict an image's folder from colour features, store predictions and log the run.

    The train/test split is keyed on pixel data, so duplicates of a training image cannot leak into the test set.
    """
    featurized = split(images, seed=seed, key="data").select(
        "origin",
        paths.file_name(paths.parent_folder("origin")).alias("folder"),
        "split",
        colour_features("data", "width", "n_channels").alias("colours"),
    )
    flat = featurized.withColumns(
        {name: get("colours", i) for i, name in enumerate(COLOUR_FEATURES)}
    ).drop("colours")
    with Experiment(database, "image_folders").start_run("colour tree") as run, staging(
        flat
    ) as staged:
        train_df = staged.filter("split = 'train'")
        index = CategoryIndex(learn_category_index(train_df, ["folder"]))
        num_classes = index.sizes().get("folder", 0)
        labelled = index.apply(train_df, ["folder"]).withColumnRenamed(
            "folder_index", LABEL
        )
        model = train_tree(
            labelled,
            Features(numeric=COLOUR_FEATURES),
            max_depth,
            seed,
            max(num_classes, 2),
        )
        scored = model.score(staged).withColumn(
            "category_index", col("prediction").cast("int")
        )
        with_category = scored.join(index.of("folder"), "category_index", "left")
        predictions = with_category.selectExpr(
            "origin", f"folder AS {LABEL}", "split", "category AS prediction"
        )
        stored = database.materialize(
            "image_folder_predictions",
            predictions,
            "The folder predicted for each image",
        )
        run.log_params(
            {"seed": seed, "max_depth": max_depth, "label_count": num_classes}
        )
        run.log_metrics(accuracy(stored.filter("split = 'test'")).first().asDict())
    return stored
