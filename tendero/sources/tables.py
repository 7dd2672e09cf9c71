"""Readers for the source tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero import schema


# Timestamps in text files: ISO-8601 with microseconds, no zone.
TEXT_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schema.SOURCES[name]).parquet(table_path(folder, name))


def read_sales_file(spark: SparkSession, path: str, fmt: str = "parquet", shape: str = "wide") -> DataFrame:
    """Load sales history from Parquet, CSV or JSON files into the typed table.

    ``shape`` is ``wide`` for the 22-column history or ``short`` for the
    seven-column terminal shape. CSV files need a header row; an unquoted
    empty field is NULL and a quoted one the empty text. Text timestamps
    use ``TEXT_TIMESTAMP``.
    """
    declared = schema.SALES_WIDE if shape == "wide" else schema.SALES_SHORT
    reader = spark.read.schema(declared)
    if fmt in ("csv", "json"):
        reader = reader.option("timestampNTZFormat", TEXT_TIMESTAMP)
    if fmt == "csv":
        # Spaces are data here (a padded id or label is a different value).
        reader = (
            reader.option("header", "true")
            .option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
    return reader.format(fmt).load(path)
