"""Checks for the output schemas that query consumers rely on. An asterisk marks a key column."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def assert_has_columns(df: DataFrame, schema_spec: str) -> None:
    """Assert that ``df`` has exactly the columns and types in ``schema_spec`` and no duplicate keys."""
    assert (
        df.schema.simpleString()
        == StructType.fromDDL(schema_spec.replace("*", "")).simpleString()
    )
    if key_columns := [
        column.split()[0][1:]
        for column in schema_spec.split(", ")
        if column.startswith("*")
    ]:
        keys = df.select(key_columns).collect()
        assert len(set(keys)) == len(keys)
