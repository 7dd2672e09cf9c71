"""Small DataFrame helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.session import fresh_folder
from tendero.sources import fs
from tendero.sources.tables import table_path

# Words are runs of anything but the space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


# Folders that this process has written its intermediate tables to.
made: list[str] = []


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place_in_draw(*key: str) -> Column:
    """A number from 0 to 1 drawn from the key: rows below a share are a fair sample, found without sorting."""
    return F.pmod(F.xxhash64(*key, F.lit(23)), F.lit(1 << 40)) / F.lit(1 << 40)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written as a table in the shared work folder and read back.

    Later steps restart from the files when an executor is lost, and Spark
    knows the table's size, so it broadcasts it in joins only if it is small.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard_stored(spark: SparkSession, since: int) -> None:
    """Delete the tables stored since there were ``since`` of them, but for the last one."""
    for path in made[since:-1]:
        fs.delete(spark, path)
    del made[since:-1]
