"""A versioned store for the model and the tables derived with it.

Columnar files cannot be updated in place, and overwriting a folder that a
plan still reads loses data. So every change writes a new version folder
``vNNNNNN`` and, only after all of its tables are written, a commit marker. Readers always take the highest committed version; a run that
stops half way leaves an uncommitted folder that no reader ever sees, and
a restart simply writes the next version.

Sales are laid out by month of sale (``sale_month``), range-partitioned on
(month, sale id) so each file covers a narrow id range of one month: a
period read opens only its months and a lookup by id skips row groups. A
change writes only the months it touches and refers to its base for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero import schema
from tendero.functions.columns import month_start
from tendero.operators.relational import written_once
from tendero.plans.normalize import Model
from tendero.sources import fs

COMMIT_MARKER = "_COMMITTED"
MONTH = "sale_month"
BASE_NOTE = "_base"

SALES_LAYOUT = T.StructType(schema.SALES.fields + [T.StructField(MONTH, T.DateType(), True)])


def write_sales(sales: DataFrame, path: str) -> None:
    """Write sales partitioned by month of sale, ids clustered inside each month."""
    laid = sales.select(*schema.SALES.fieldNames()).withColumn(MONTH, month_start("sold_at"))
    _write_laid(laid.repartitionByRange(MONTH, "sale_id"), path)


def _write_laid(laid: DataFrame, path: str) -> None:
    laid.sortWithinPartitions(MONTH, "sale_id").write.mode("errorifexists").partitionBy(MONTH).parquet(path)


def _in_months(months: list[str]) -> Column:
    """Whether a row's month is among ``months``, written as by :func:`_month_name`."""
    return _month_name().isin(months)


def _month_name() -> Column:
    return F.coalesce(F.col(MONTH).cast("string"), F.lit("none"))


def write_sales_update(spark: SparkSession, base: str, removed_ids: DataFrame, added: DataFrame, path: str) -> None:
    """Write the sales at ``base`` minus ``removed_ids`` plus ``added`` to ``path``.

    Only the months that lose or gain a sale are written. A note beside the
    table names ``base`` and these months; readers take all others from there.

    Removed sales are marked by their month and id and meet their rows where these are laid
    out by month and id anyway, so the sales cross the network only once.
    """
    sales = read_sales(spark, base)
    removed = removed_ids.select("sale_id").distinct()
    added = added.select(*schema.SALES.fieldNames()).withColumn(MONTH, month_start("sold_at"))
    marks = written_once(sales.select("sale_id", MONTH).join(removed, "sale_id", "left_semi").distinct(), "removed-sales")
    touched = marks.select(MONTH).union(added.select(MONTH))
    months = [row[0] for row in touched.select(_month_name()).distinct().collect()]
    stored = sales.where(_in_months(months)).withColumn("_kind", F.lit("stored"))
    rows = stored.unionByName(added.withColumn("_kind", F.lit("added")))
    rows = rows.unionByName(marks.withColumn("_kind", F.lit("removed")), allowMissingColumns=True)
    is_removed = F.max(F.col("_kind") == "removed").over(Window.partitionBy(MONTH, "sale_id"))
    laid = rows.repartitionByRange(MONTH, "sale_id").withColumn("_removed", is_removed)
    stays = (F.col("_kind") == "added") | ((F.col("_kind") == "stored") & ~F.col("_removed"))
    _write_laid(laid.where(stays).drop("_kind", "_removed"), path)
    fs.write_text(spark, path + BASE_NOTE, "\n".join([base, *months]))


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    sales = spark.read.schema(SALES_LAYOUT).parquet(path)
    if not fs.exists(spark, path + BASE_NOTE):
        return sales
    base, *months = fs.read_text(spark, path + BASE_NOTE).split("\n")
    return sales.unionByName(read_sales(spark, base).where(~_in_months(months)))


class ModelStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def name(self) -> str:
        return self.root.rsplit("/", 1)[-1]

    def _versions(self) -> list[str]:
        return [d for d in fs.list_dirs(self.spark, self.root) if d.startswith("v")]

    def committed(self) -> list[str]:
        return [v for v in self._versions() if fs.exists(self.spark, f"{self.root}/{v}/{COMMIT_MARKER}")]

    def current(self) -> str | None:
        done = self.committed()
        return done[-1] if done else None

    def next_version(self) -> str:
        taken = [int(v[1:]) for v in self._versions() if v[1:].isdigit()]
        return f"v{(max(taken) + 1) if taken else 1:06d}"

    def path(self, version: str, table: str) -> str:
        return f"{self.root}/{version}/{table}"

    def has_table(self, version: str, table: str) -> bool:
        return fs.exists(self.spark, self.path(version, table))

    def write_table(self, version: str, table: str, df: DataFrame) -> DataFrame:
        """Write one table into a (not yet committed) version and read it back."""
        target = self.path(version, table)
        if table == "sales":
            write_sales(df, target)
            return read_sales(self.spark, target)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def write_judged(self, version: str, judged: DataFrame, columns: list[str]) -> DataFrame:
        """Write validated rows once, each with its verdict; returns the accepted rows.

        ``judged`` holds ``columns`` plus ``rules``. The verdict is a column, not a folder:
        to write a folder for each, Spark would first sort all the wide rows, and spill them
        where they don't fit in memory.
        """
        judged.withColumn("accepted", F.size("rules") == 0).write.mode("errorifexists").parquet(self.path(version, "judged"))
        return self._verdict(version, True, columns)

    def _verdict(self, version: str, accepted: bool, columns: list[str]) -> DataFrame:
        df = self.spark.read.parquet(self.path(version, "judged")).where(F.col("accepted") == F.lit(accepted))
        return df.select(*columns) if accepted else df.select(*columns, "rules")

    def read_table(self, table: str, version: str | None = None) -> DataFrame:
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        if table in ("legacy", "quarantine") and self.has_table(version, "judged"):
            return self._verdict(version, table == "legacy", list(schema.SALES_WIDE.fieldNames()))
        target = self.path(version, table)
        if table == "sales":
            return read_sales(self.spark, target)
        if table in schema.MODEL_SCHEMAS:
            return self.spark.read.schema(schema.MODEL_SCHEMAS[table]).parquet(target)
        return self.spark.read.parquet(target)

    def read_model(self, version: str | None = None) -> Model | None:
        version = version or self.current()
        if version is None:
            return None
        return Model(**{t: self.read_table(t, version) for t in schema.MODEL_TABLES})

    def commit(self, version: str, note: str = "") -> str:
        fs.write_text(self.spark, f"{self.root}/{version}/{COMMIT_MARKER}", note)
        return version

    def write_sales_update(self, version: str, base: str, removed_ids: DataFrame, added: DataFrame) -> DataFrame:
        """Write the sales table of a version as the sales at ``base`` - removed + added."""
        target = self.path(version, "sales")
        write_sales_update(self.spark, base, removed_ids, added, target)
        return read_sales(self.spark, target)

    def write_model(self, version: str, model: Model) -> Model:
        written = {name: self.write_table(version, name, df) for name, df in model.tables().items()}
        return Model(**written)


def model_sales(model: Model) -> DataFrame:
    """The nine sales columns of a model, whatever its physical layout."""
    return model.sales.select(*schema.SALES.fieldNames())


def months_between_filter(model_sales_df: DataFrame, start, end) -> DataFrame:
    """Add the month-partition predicate matching a half-open time period."""
    if MONTH not in model_sales_df.columns:
        return model_sales_df
    lo = month_start(F.lit(start).cast("timestamp_ntz"))
    begins_before_end = F.col(MONTH).cast("timestamp_ntz") < F.lit(end).cast("timestamp_ntz")
    return model_sales_df.where((F.col(MONTH) >= lo) & begins_before_end)


def cluster_table(
    df: DataFrame,
    name: str,
    path: str,
    keys: list[str],
    buckets: int,
    month_of: str | None = None,
) -> DataFrame:
    """Write ``df`` as an external table clustered for joins and lookups.

    Rows are bucketed and sorted on ``keys`` (a later join or aggregation
    on those keys with a table bucketed alike needs no shuffle of either
    side) and, with ``month_of``, partitioned by the month of that
    timestamp (period reads open only their months). The table is
    registered in the session catalog under ``name`` with its data at
    ``path``; returns the table.
    """
    spark = df.sparkSession
    out = df
    writer_parts: list[str] = []
    if month_of is not None:
        out = out.withColumn(MONTH, month_start(month_of))
        writer_parts.append(MONTH)
    writer = out.write.mode("errorifexists").option("path", path).bucketBy(buckets, *keys).sortBy(*keys)
    if writer_parts:
        writer = writer.partitionBy(*writer_parts)
    writer.format("parquet").saveAsTable(name)
    return spark.table(name)
