"""Terminal sales ingested as a stream: validate, quarantine, add new sales.

A row is judged against everything received for its sale id, so a
conflicting row that arrives later still rejects the earlier one. Each
batch judges only the sale ids it names, over all rows received for
them, and writes each such id's verdict under its batch id; readers keep
the latest verdict per id.

Two views are maintained incrementally from the verdicts: revenue per
branch city (on top of the model's sales) and sales per branch and hour.
Each batch judges its rows once and writes the deltas of both views together: a row
that it inserts counts +1, and one that an earlier batch inserted and this one
rejects -1, so a later conflict retracts an earlier insert. A view is its base plus the
sum of all deltas; a replayed batch rewrites the same deltas.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero import schema
from tendero.functions.columns import amount
from tendero.plans import terminal
from tendero.plans.normalize import Model
from tendero.plans.reports import seller_branches
from tendero.sources import fs
from tendero.sources.store import model_sales
from tendero.streaming.batches import latest_per_key, batch_path, read_batches, run_keyed_stream, write_batch

# Names the folder with the revenue of the model's sales. Written after that
# folder, so a run stopped in between leaves nothing that a restart would trust.
BASE_MARKER = "base_city"

VERDICT_SHAPE = T.StructType(
    list(schema.SALES_SHORT.fields)
    + [
        T.StructField("rules", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
    ]
)
SIGNED_SHAPE = T.StructType(VERDICT_SHAPE.fields + [T.StructField("sign", T.IntegerType())])


def run(
    spark: SparkSession, model: Model, source: str, state: str, files_per_batch: int = 1, every: str | None = None
) -> None:
    sales = model_sales(model)
    sellers = seller_branches(model).select("seller_id", "branch_name", "city")
    if not fs.exists(spark, f"{state}/{BASE_MARKER}"):
        base = f"base_city-{uuid.uuid4().hex[:12]}"
        _city_parts(sales.withColumn("sign", F.lit(1)), sellers).write.parquet(f"{state}/{base}")
        fs.write_text(spark, f"{state}/{BASE_MARKER}", base)

    def handle(history: DataFrame, batch_id: int) -> None:
        write_batch(_judged(history, model, sales), state, "verdicts", batch_id)
        verdicts = spark.read.schema(SIGNED_SHAPE).parquet(batch_path(state, "verdicts", batch_id))
        moves = verdicts.where(F.col("sign") != 0)
        write_batch(_branch_hour_parts(moves, sellers), state, "deltas", batch_id)

    run_keyed_stream(
        spark, source, schema.SALES_SHORT, ["sale_id"], f"{state}/checkpoint", handle, files_per_batch, every
    )


def _judged(history: DataFrame, model: Model, sales: DataFrame) -> DataFrame:
    """The verdict on every row of the batch's sale ids, with ``sign``: what it adds to the inserted sales.

    The rows of earlier batches alone decide whether a row was inserted before. Of
    its rules, only the conflict depends on the rows that came since.
    """
    same_id = Window.partitionBy("sale_id")
    rows = history.withColumn("_conflict", F.count(F.lit(1)).over(same_id) > 1).withColumn(
        "_alone_before", ~F.col("is_new") & (F.count_if(~F.col("is_new")).over(same_id) == 1)
    )
    known = sales.select("sale_id").join(history.select("sale_id").distinct(), "sale_id", "left_semi")
    judged = terminal.with_rules(rows, model).join(known.withColumn("_known", F.lit(True)), "sale_id", "left")
    status = (
        F.when(F.size("rules") > 0, F.lit("rejected"))
        .when(F.col("_known"), F.lit("exists"))
        .otherwise(F.lit("inserted"))
    )
    sound_alone = F.size(F.array_remove("rules", "duplicate_id")) == 0
    was_inserted = F.col("_alone_before") & sound_alone & F.col("_known").isNull()
    judged = judged.withColumn("status", status)
    sign = (F.col("status") == "inserted").cast("int") - was_inserted.cast("int")
    return judged.withColumn("sign", sign).select(*SIGNED_SHAPE.fieldNames())


def verdicts(spark: SparkSession, state: str) -> DataFrame:
    return latest_per_key(read_batches(spark, state, "verdicts", VERDICT_SHAPE), ["sale_id"])


def inserted_sales(spark: SparkSession, state: str) -> DataFrame:
    """Sales the stream has added so far (accepted ids new to the model)."""
    return terminal.as_sales(verdicts(spark, state).where(F.col("status") == "inserted"))


def quarantine(spark: SparkSession, state: str) -> DataFrame:
    return verdicts(spark, state).where(F.col("status") == "rejected")


def _signed_parts(rows: DataFrame) -> list:
    amt = amount()
    return [
        F.sum("sign").cast("long").alias("n_rows"),
        F.sum(F.col("sign") * F.coalesce(amt, F.lit(0))).cast(schema.REVENUE).alias("amount"),
        F.sum(F.when(amt.isNotNull(), F.col("sign")).otherwise(F.lit(0))).cast("long").alias("n_amounts"),
    ]


def _city_parts(moves: DataFrame, sellers: DataFrame) -> DataFrame:
    """Signed rows, amount and non-NULL amounts per branch city."""
    per_seller = moves.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(*_signed_parts(moves))
    return (
        per_seller.join(sellers.select("seller_id", "city"), "seller_id")
        .groupBy("city")
        .agg(
            F.sum("n_rows").cast("long").alias("n_rows"),
            F.sum("amount").cast(schema.REVENUE).alias("amount"),
            F.sum("n_amounts").cast("long").alias("n_amounts"),
        )
    )


def _branch_hour_parts(moves: DataFrame, sellers: DataFrame) -> DataFrame:
    """Signed rows, amount and non-NULL amounts per branch and hour of sale, NULL for sales without a time."""
    past_hour = F.make_dt_interval(mins=F.minute("sold_at"), secs=F.expr("extract(SECOND FROM sold_at)"))
    return (
        moves.join(sellers.select("seller_id", "branch_name", "city"), "seller_id")
        .groupBy("branch_name", "city", (F.col("sold_at") - past_hour).alias("window_start"))
        .agg(*_signed_parts(moves))
    )


PARTS_SHAPE = [
    T.StructField("n_rows", T.LongType()),
    T.StructField("amount", schema.REVENUE),
    T.StructField("n_amounts", T.LongType()),
]


DELTA_SHAPE = T.StructType(
    [
        T.StructField("branch_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
    ]
    + PARTS_SHAPE
)


def _settle(parts: DataFrame, keys: list[str]) -> DataFrame:
    return (
        parts.groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("amount").alias("amount"), F.sum("n_amounts").alias("n_amounts"))
        .where(F.col("n_rows") > 0)
        .select(
            *keys,
            F.col("n_rows").cast("long").alias("n_sales"),
            F.when(F.col("n_amounts") > 0, F.col("amount")).cast(schema.REVENUE).alias("revenue"),
        )
    )


def revenue_by_city_view(spark: SparkSession, state: str) -> DataFrame:
    """Revenue per branch city over the model's sales plus the stream's inserts."""
    city = T.StructType([T.StructField("city", T.StringType())] + PARTS_SHAPE)
    base = spark.read.schema(city).parquet(f"{state}/{fs.read_text(spark, f'{state}/{BASE_MARKER}')}")
    deltas = read_batches(spark, state, "deltas", DELTA_SHAPE).select(*city.fieldNames())
    return _settle(base.unionByName(deltas), ["city"]).select("city", "revenue")


def hourly_branch_sales_view(spark: SparkSession, state: str) -> DataFrame:
    """Sales and amount per branch and hour over the stream's inserts so far."""
    deltas = read_batches(spark, state, "deltas", DELTA_SHAPE).where(F.col("window_start").isNotNull())
    return _settle(deltas, ["branch_name", "window_start"])


def hourly_branch_sales(model: Model, inserted: DataFrame) -> DataFrame:
    """Sales and amount per branch and hour [h, h + 1 hour) of sale time, no zone."""
    from tendero.functions.columns import as_revenue

    rows = inserted.where(F.col("sold_at").isNotNull()).join(
        seller_branches(model).select("seller_id", "branch_name"), "seller_id"
    )
    return rows.groupBy("branch_name", F.window("sold_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_sales"), as_revenue(F.sum(amount())).alias("revenue")
    )
