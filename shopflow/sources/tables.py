"""Reading the retail tables from a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; known tables are cast to their declared column types.

    Parquet carries the schema, so no inference pass runs; the select/cast is a projection that
    Catalyst prunes, so only the columns a query uses are read from the files.
    """
    df = spark.read.parquet(table_path(folder, name))
    declared = schemas.TABLES.get(name)
    if declared is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def register_tables(spark: SparkSession, folder: str, names: list[str],
                    prefix: str = "") -> dict[str, str]:
    """Register tables as temporary views so that catalog-reading jobs find them by name."""
    registered = {}
    for name in names:
        view = f"{prefix}{name}"
        read_table(spark, folder, name).createOrReplaceTempView(view)
        registered[name] = view
    return registered
