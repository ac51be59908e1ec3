"""Command-line interface for schedulers and ``spark-submit``, with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from panewright.ml.tracking import Experiment
from panewright.operators.splits import SEED
from panewright.plans import bike, file_store, images, sheets
from panewright.plans.fire import als_jobs, layout, loading
from panewright.plans.taxi import store
from panewright.plans.taxi.features import DROPOFF, PICKUP, TRIP_SCHEMA
from panewright.session import get_session
from panewright.sources import files
from panewright.sources.csv import read_csv, stream_csv
from panewright.sources.images import read_images
from panewright.sources.lines import infer_file_schemas, read_lines
from panewright.sources.sheets import DEFAULT_RANGE, read_sheet
from panewright.sources.tables import read_path, stream_parquet
from panewright.storage.database import Database
from panewright.streaming.bike import start_bike_tables
from panewright.streaming.corrections import start_corrected_pickup_features
from panewright.streaming.fire import start_call_ingestion
from panewright.streaming.taxi import start_dropoff_features, start_pickup_features

Side = Literal["pickup", "dropoff"]

_FEATURE_GROUPS = {"pickup": PICKUP, "dropoff": DROPOFF}
_TRIP_STREAMS = {
    "pickup": start_pickup_features,
    "dropoff": start_dropoff_features,
    "corrected": start_corrected_pickup_features,
}


def taxi_features(
    database: Database,
    source: str,
    start: str | None = None,
    end: str | None = None,
    ts_type: Literal["int", "bigint"] = "bigint",
    source_format: str = "parquet",
) -> None:
    """Compute trip features for a date range and merge them into the pickup and drop-off tables."""
    store.run_feature_job(
        database.spark.read.load(source, source_format), database, start, end, ts_type
    )


def taxi_catch_up(
    database: Database, source: str, side: Side, cutoff: str | None = None
) -> None:
    """Incrementally update a feature table with the trips loaded since the last run."""
    store.IncrementalFeatures(
        database.spark.read.parquet(source), database, _FEATURE_GROUPS[side]
    ).run(cutoff)


def taxi_backfill(
    database: Database, source: str, side: Side, month: str, where: str = "true"
) -> None:
    """Backfill one month of a feature table from the trips that match a SQL predicate."""
    store.rebuild_month(
        database.spark.read.parquet(source).filter(where),
        database,
        _FEATURE_GROUPS[side],
        month,
    )


def taxi_upsert(database: Database, source: str, batch_id: int) -> None:
    """Upsert a batch of new, redelivered and corrected trips into the current trips table."""
    store.upsert_trips(read_path(database.spark, source), database, batch_id)


def taxi_stream(
    database: Database,
    source: str,
    kind: Literal["pickup", "dropoff", "corrected"],
    every: str | None = None,
) -> None:
    """Update a feature table by streaming Parquet trip files from a directory."""
    _TRIP_STREAMS[kind](
        stream_parquet(database.spark, source, TRIP_SCHEMA), database, every
    ).awaitTermination()


def bike_tables(database: Database, source: str) -> None:
    """Rebuild the hourly and daily bike tables from CSV files, and record the outcome in the run history."""
    bike.refresh_tables(
        bike.read_rentals(database.spark, source), database, keep_history=True
    )


def bike_validate(database: Database, source: str) -> None:
    """Rebuild the bike tables from CSV files, and quarantine invalid and duplicate lines."""
    bike.refresh_validated(read_lines(database.spark, source), database)


def bike_stream(database: Database, source: str, every: str | None = None) -> None:
    """Stream CSV files from a directory into the hourly and daily bike tables."""
    start_bike_tables(
        stream_csv(database.spark, source, bike.LAYOUT), database, every
    ).awaitTermination()


def fire_daily(database: Database, source: str) -> None:
    """Rebuild the typed fire calls and their daily summary from export files."""
    loading.refresh_daily_calls(
        read_csv(database.spark, source, layout.LAYOUT), database
    )


def fire_validate(database: Database, source: str) -> None:
    """Load valid lines from export files as typed rows, and quarantine the rest."""
    loading.validate_export(read_lines(database.spark, source), database)


def fire_upsert(database: Database, source: str, delivery: int) -> None:
    """Upsert one delivery of export files into the current fire calls table."""
    loading.upsert_delivery(read_lines(database.spark, source), database, delivery)


def fire_stream(database: Database, source: str, every: str | None = None) -> None:
    """Stream export files from a directory and append them to the fire calls table."""
    start_call_ingestion(
        stream_csv(database.spark, source, layout.LAYOUT), database, every
    ).awaitTermination()


def als_train(
    database: Database,
    source: str,
    run_name: str,
    seed: int = SEED,
    max_depth: int = als_jobs.MAX_DEPTH,
) -> None:
    """Train and evaluate the advanced life support model on export files, save it and log the run."""
    als_jobs.run_training_job(
        database.spark, source, database, run_name, seed, max_depth
    )


def als_score(database: Database, source: str, model_path: str) -> None:
    """Score a table of calls with a saved model."""
    als_jobs.run_batch_scoring(read_path(database.spark, source), database, model_path)


def latest_run(database: Database, experiment: str = als_jobs.EXPERIMENT) -> None:
    """Show the most recently started run of an experiment."""
    Experiment(database, experiment).latest_run().show(truncate=False, vertical=True)


def load_images(database: Database, source: str) -> None:
    """Load valid images and their pixel data from a directory tree, and quarantine the rest."""
    images.validate_folder(source, database)


def make_thumbnails(
    database: Database, source: str, size: int = images.THUMBNAIL_SIZE
) -> None:
    """Store a thumbnail of every image in a directory tree."""
    images.store_thumbnails(
        files.read_files(database.spark, source), database, size=size
    )


def load_sheets(database: Database, requests: str, source: str) -> None:
    """Load each spreadsheet's range, as specified in the requests table, from a table of spreadsheet rows."""
    sheets.load_ranges(
        read_path(database.spark, requests), read_path(database.spark, source), database
    )


def csv_types(spark: SparkSession, source: str, rows: int = 100) -> None:
    """Show the inferred column types of each CSV file."""
    infer_file_schemas(read_lines(spark, source)).orderBy(
        "file_name", "column_no"
    ).show(rows, truncate=False)


def preview_images(spark: SparkSession, pattern: str, rows: int = 5) -> None:
    """Show the schema and sample source paths of the images that match a glob pattern."""
    images.preview(read_images(spark, pattern, limit=rows), rows).show(
        rows, truncate=False
    )


def list_files(
    spark: SparkSession,
    root: str,
    view: Literal["top", "tree", "sizes"] = "top",
    rows: int = 100,
) -> None:
    """Show a directory's top-level entries, a recursive file listing, or subdirectory sizes."""
    tree_views = {"tree": file_store.list_tree, "sizes": file_store.measure_folders}
    df = (
        tree_views[view](files.list_files(spark, root))
        if view in tree_views
        else files.list_entries(spark, root)
    )
    df.orderBy(df.columns[0]).show(rows, truncate=False)


def show_sheet(
    spark: SparkSession,
    source: str,
    sheet_id: int,
    cells: str = DEFAULT_RANGE,
    rows: int = 20,
) -> None:
    """Show a spreadsheet as a table, using its header row for column names."""
    read_sheet(read_path(spark, source), sheet_id, cells).rows.show(
        rows, truncate=False
    )


def query(
    spark: SparkSession,
    name: str,
    tables: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a query such as taxi.trip_daily_rollup on a folder of tables; show its result or save it in a new folder."""
    result = pkgutil.resolve_name(f"panewright.queries.{name}")(spark, tables)
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=False)


COMMANDS = (
    taxi_features,
    taxi_catch_up,
    taxi_backfill,
    taxi_upsert,
    taxi_stream,
    bike_tables,
    bike_validate,
    bike_stream,
    fire_daily,
    fire_validate,
    fire_upsert,
    fire_stream,
    als_train,
    als_score,
    latest_run,
    load_images,
    make_thumbnails,
    load_sheets,
    csv_types,
    preview_images,
    list_files,
    show_sheet,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="panewright", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("panewright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session(
        f"panewright {command.__name__}"
    )
    if "database" in options:
        command(
            Database(spark, options.pop("database"), options.pop("location")), **options
        )
    else:
        command(spark, **options)


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    """Add a CLI option for each parameter of ``command`` after the first, which is a session or a database."""
    parser.set_defaults(command=command)
    context, *parameters = inspect.signature(command, eval_str=True).parameters.values()
    if context.annotation is Database:
        parser.add_argument("--database", required=True, help="created if missing")
        parser.add_argument(
            "--location", help="the database's folder; by default in the warehouse"
        )
    for parameter in parameters:
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=parameter.default,
            type=int if parameter.annotation is int else str,
            choices=(
                get_args(parameter.annotation)
                if get_origin(parameter.annotation) is Literal
                else None
            ),
            help=(
                None
                if is_required or parameter.default is None
                else "default: %(default)s"
            ),
        )
