"""General-purpose queries on CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panewright.functions.columns import quoted
from panewright.sources.csv import read_csv
from panewright.sources.lines import unpack_to_temp_folder, infer_file_schemas
from panewright.sources.tables import read_table, repartition_if_needed

LINE_TABLES = ("bike_csv_lines", "people_csv_lines", "fire_csv_lines")
PEOPLE_FIELDS = ("name", "age", "location")


def people_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the people files as strings and return the first three columns with standardized names."""
    folder = unpack_to_temp_folder(
        read_table(spark, data_dir, "people_csv_lines"), PEOPLE_FIELDS
    )
    people = read_csv(spark, folder, min_columns=len(PEOPLE_FIELDS))
    return people.select(*map(quoted, people.columns[: len(PEOPLE_FIELDS)])).toDF(
        *PEOPLE_FIELDS
    )


def inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV file to show schema drift between files."""
    columns = ("file_name", "line_no", "raw_line")
    tables = [
        repartition_if_needed(read_table(spark, data_dir, name)).select(
            lit(name).alias("source_table"), *columns
        )
        for name in LINE_TABLES
    ]
    return infer_file_schemas(
        reduce(DataFrame.unionByName, tables), ["source_table", "file_name"]
    )
