"""Helpers for building document keys and joining results back to documents with arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from panewright.functions.columns import ColumnOrName, quoted

DOCUMENT_KEY = ["id", "version"]

# ASCII whitespace: tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = "\t\n\v\f\r "


def column(name: str) -> Column:
    """Reference a column by its literal ``name``, which may contain dots and spaces."""
    return col(quoted(name))


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Return a document's non-null key columns, ``id`` and ``version``.

    The version is a 64-bit hash of the text, which distinguishes rows that share an id but differ in text. An entire
    corpus may lack ids, so a null id is replaced by an additional 32-bit hash of the text.
    """
    doc_id = column(id_column).cast("long")
    text = column(text_column)
    return [
        coalesce(doc_id, F.hash(text)).alias("id"),
        xxhash64(doc_id.isNull(), text).alias("version"),
    ]


def hash128(value: ColumnOrName) -> Column:
    """Return a 128-bit hash of ``value``, wide enough to make collisions negligible across trillions of values."""
    return F.struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = f"_{base_name}"
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    docs: DataFrame, results: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, str]:
    """Left join ``results`` to ``docs`` as one struct column, returning the joined DataFrame and that column's name.

    Results are never broadcast: they grow with the corpus and compress so well that file size is an unreliable estimate.
    """
    result_column = unique_column_name(docs, "findings")
    result = col(result_column)
    doc_id, version = document_key(id_column, text_column)
    nested = results.select(F.struct("*").alias(result_column)).hint("merge")
    return (
        docs.join(
            nested, (doc_id == result["id"]) & (version == result["version"]), "left"
        ),
        result_column,
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)
