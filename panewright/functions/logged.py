"""Accessors for a run's ``params`` and ``metrics``, which are arrays of ``<name, value>`` structs in logging order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, try_element_at


def metric_history(name: str) -> Column:
    """Return all logged values of a metric, oldest first."""
    return _logged_values("metrics", name)


def final_metric(name: str) -> Column:
    """Return the latest value of a metric, or null if it was never logged or that value is NaN."""
    return nanvl(
        try_element_at(metric_history(name), lit(-1)), lit(None).cast("double")
    )


def final_param(name: str) -> Column:
    """Return the latest value of a parameter as a string, or null if it was never logged."""
    return try_element_at(_logged_values("params", name), lit(-1))


def _logged_values(column: str, name: str) -> Column:
    return F.filter(column, lambda entry: entry["name"] == name)["value"]
