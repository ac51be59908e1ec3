"""Experiment tracking that stores training runs in a regular table, so they can be queried like any other data."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from panewright.ml.model import Model
from panewright.operators.ranking import latest_rows
from panewright.sources.tables import from_records
from panewright.storage.database import Database
from panewright.storage.filesystem import StoragePath

RUN_TABLE = "training_runs"
RUN_SCHEMA = (
    "run_id string, experiment_id bigint, parent_run_id string, run_name string, status string, "
    "start_time timestamp_ntz, end_time timestamp_ntz, "
    "params array<struct<name:string,value:string>>, metrics array<struct<name:string,value:double>>"
)

_STORED_SCHEMA = f"{RUN_SCHEMA}, experiment_name string"

log = logging.getLogger(__name__)


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class Run:
    """An active training run. Logged values are written to the run table when the top-level run ends."""

    run_name: str
    models_folder: StoragePath
    parent_run_id: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    status: str = "RUNNING"
    start_time: datetime = field(default_factory=_now)
    end_time: datetime | None = None
    params: list[dict[str, Any]] = field(default_factory=list)
    metrics: list[dict[str, Any]] = field(default_factory=list)
    children: list[Run] = field(default_factory=list)

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self.status = "FAILED" if exc_type else "FINISHED"
        self.end_time = _now()

    @property
    def model_folder(self) -> StoragePath:
        """The folder where this run's model is saved."""
        return self.models_folder / self.run_id

    def start_child(self, run_name: str) -> Run:
        """Start a nested run, such as a hyperparameter search trial, for use as a context manager."""
        child = Run(run_name, self.models_folder, self.run_id)
        self.children.append(child)
        return child

    def log_params(self, params: Mapping[str, object]) -> None:
        """Log parameters as strings."""
        self.params += [
            {"name": name, "value": str(value)} for name, value in params.items()
        ]

    def log_metrics(self, metrics: Mapping[str, float | None]) -> None:
        """Log metrics. A metric may be logged multiple times; the last value is treated as final."""
        log.info("run %r: %s", self.run_name, dict(metrics))
        self.metrics += [
            {"name": n, "value": None if value is None else float(value)}
            for n, value in metrics.items()
        ]

    def log_pipeline(self, pipeline: PipelineModel) -> None:
        """Log the parameters of every stage, including defaults, as ``<position>.<Stage>.<param>``."""
        for position, stage in enumerate(pipeline.stages):
            params = {
                param.name: value for param, value in stage.extractParamMap().items()
            }
            self.log_params(
                {
                    f"{position}.{type(stage).__name__}.{name}": params[name]
                    for name in sorted(params)
                }
            )

    def log_model(self, model: Model) -> str:
        """Save ``model`` as a run artifact, log its parameters and return its path."""
        model.save(self.model_folder)
        if model.pipeline:
            self.log_pipeline(model.pipeline)
        self.log_params({"model_path": self.model_folder.uri})
        return self.model_folder.uri

    def family(self) -> list[Run]:
        """Return this run and all of its descendants."""
        return [self, *(run for child in self.children for run in child.family())]


class Experiment:
    """A named group of runs in a database's append-only run table, which is created if missing."""

    def __init__(self, database: Database, name: str):
        self.database = database
        self.name = name
        # Hash the name so that concurrent writers derive the same ID without coordination.
        self.experiment_id = int.from_bytes(hashlib.sha256(name.encode()).digest()[:7])
        database.ensure(
            RUN_TABLE,
            StructType.fromDDL(_STORED_SCHEMA),
            "Training runs with their settings and metrics",
        )

    @contextmanager
    def start_run(self, run_name: str) -> Iterator[Run]:
        """Start a run and record it on exit as ``FINISHED``, or as ``FAILED`` if the block raised."""
        run = Run(run_name, self.database.folder / "_models")
        try:
            with run:
                yield run
        finally:
            self.record(run.family())

    def record(self, runs: list[Run]) -> None:
        """Append completed runs to the run table in a single write."""
        metadata = {"experiment_id": self.experiment_id, "experiment_name": self.name}
        runs_df = from_records(
            self.database.spark, [vars(run) | metadata for run in runs], _STORED_SCHEMA
        )
        self.database.append_records(RUN_TABLE, runs_df)

    def runs(self) -> DataFrame:
        """Return all recorded runs of this experiment."""
        return read_runs(self.database).filter(
            col("experiment_id") == self.experiment_id
        )

    def recorded(self, *runs: Run) -> DataFrame:
        """Return the run table rows for the given runs."""
        return self.runs().filter(col("run_id").isin([run.run_id for run in runs]))

    def latest_run(self) -> DataFrame:
        """Return the most recently started run."""
        return latest_rows(self.runs(), "start_time", tie_break="run_id")


def read_runs(database: Database) -> DataFrame:
    """Read the runs of all experiments in ``database``."""
    return database.read(RUN_TABLE)


def read_experiments(database: Database) -> DataFrame:
    """Return the experiments that have at least one run in ``database``."""
    return (
        read_runs(database)
        .groupBy("experiment_id", "experiment_name")
        .agg(F.min("start_time").alias("created_at"))
    )
