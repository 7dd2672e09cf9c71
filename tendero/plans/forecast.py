"""Forecast of each product's units for the coming months, for ordering from suppliers.

A product's level is its mean month over the last year. The season of a month is the
shop's total a year before it, against the mean month of that year; it is common to
all products, as single ones sell too little to show one. How far the season bends the
level is not assumed: the last ``HELD_BACK`` known months are forecast from what was
known before them, with each of ``WEIGHTS``, and the weight with the least squared error is
taken. Without a visible season that is 0, the plain level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.columns import month_start
from tendero.operators.relational import checkpoint_once

YEAR = 12
HELD_BACK = 3
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _months_after(start: Column, n: int) -> Column:
    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.add_months(start, i.cast("int"))))


def levels_and_seasons(monthly: DataFrame, start: Column, n: int) -> DataFrame:
    """``product_id``, ``month``, ``level`` and ``season`` for ``n`` months from ``start``, from earlier months only."""
    earlier = monthly.where(F.col("month") < start)
    last_year = F.col("month") >= F.add_months(start, -YEAR)
    levels = earlier.groupBy("product_id").agg((F.coalesce(F.sum(F.when(last_year, F.col("units"))), F.lit(0)) / YEAR).alias("level"))
    totals = earlier.where(last_year).groupBy("month").agg(F.sum("units").alias("total"))
    # At most twelve rows, one for each month of the year.
    mean = F.sum("total").over(Window.partitionBy()) / YEAR
    seasons = totals.select(F.add_months("month", YEAR).alias("month"), F.when(mean > 0, F.col("total") / mean).alias("season"))
    return levels.withColumn("month", _months_after(start, n)).join(F.broadcast(seasons), "month", "left").select(
        "product_id", "month", "level", F.coalesce("season", F.lit(1.0)).alias("season")
    )


def _forecast(weight: float) -> Column:
    return F.greatest(F.col("level") * (1 + weight * (F.col("season") - 1)), F.lit(0.0))


def product_demand(sales: DataFrame, start: str, months: int) -> DataFrame:
    """``product_id``, ``month`` and forecast ``units`` for each product sold before ``start``."""
    first = F.lit(start).cast("date")
    known = (F.col("sold_at") < F.lit(start).cast("timestamp_ntz")) & F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
    monthly = checkpoint_once(
        sales.where(known)
        .groupBy("product_id", month_start("sold_at").alias("month"))
        .agg(F.sum("quantity").cast("double").alias("units"))
    )
    tried = levels_and_seasons(monthly, F.add_months(first, -HELD_BACK), HELD_BACK).join(monthly, ["product_id", "month"], "left")
    errors = tried.agg(
        *[F.sum((_forecast(w) - F.coalesce("units", F.lit(0.0))) ** 2).alias(str(i)) for i, w in enumerate(WEIGHTS)]
    ).first()
    best = min(range(len(WEIGHTS)), key=lambda i: (errors[i] or 0.0, i))
    return levels_and_seasons(monthly, first, months).select("product_id", "month", _forecast(WEIGHTS[best]).alias("units"))
