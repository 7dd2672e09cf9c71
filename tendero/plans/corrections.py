"""Corrections of customers and cities that were entered in several ways or under a wrong name."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero import schema
from tendero.functions.columns import amount, as_revenue
from tendero.operators.relational import checkpoint_once
from tendero.plans.normalize import Model


def customer_spellings(wide: DataFrame) -> DataFrame:
    """Per document as it was typed: the ``customer_id`` it belongs to, its latest sale and its totals.

    Documents are one customer if they differ only in spaces and full stops. One
    with nothing else keeps its spelling. Each task sums up its own rows of a
    document first, so a customer with a large share of all sales costs little.
    """
    typed = F.col("customer_id")
    short = F.translate(typed, " .", "")
    latest = F.struct("sold_at", "sale_id", "customer_name", "customer_phone", F.col("customer_city").alias("city"))
    return (
        wide.where(typed.isNotNull())
        .groupBy(typed.alias("document"), F.when(short == "", typed).otherwise(short).alias("customer_id"))
        .agg(F.max(latest).alias("latest"), F.count(F.lit(1)).alias("n_sales"), F.sum(amount()).alias("revenue"))
    )


def merged_customers(spellings: DataFrame) -> DataFrame:
    """One row per customer, with the attributes of the latest sale over all spellings."""
    return (
        spellings.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_documents"),
            F.max("latest").alias("latest"),
            F.sum("n_sales").alias("n_sales"),
            as_revenue(F.sum("revenue")).alias("revenue"),
        )
        .select("customer_id", "n_documents", "latest.customer_name", "latest.customer_phone", "latest.city", "n_sales", "revenue")
    )


def sales_to_move(sales: DataFrame, spellings: DataFrame) -> DataFrame:
    """The sales whose document changes, with the customer they belong to."""
    changed = spellings.where(F.col("document") != F.col("customer_id")).select(
        F.col("document").alias("customer_id"), F.col("customer_id").alias("_customer")
    )
    moved = sales.join(changed, "customer_id").withColumn("customer_id", F.col("_customer"))
    return moved.select(*schema.SALE_COLUMNS)


def judge_city_renames(cities: DataFrame, renames: Sequence[tuple[str, str]]) -> tuple[dict[str, str], list[tuple[str, str, str]]]:
    """(name now -> name afterwards, refused renames with their reason).

    Renames apply one after another. Only the cities they name are looked up.
    """
    named = sorted({name for rename in renames for name in rename})
    taken = {row["city"] for row in cities.where(F.col("city").isin(named)).select("city").collect()}
    first = {name: name for name in taken}  # current name -> original name
    refused = []
    for old, new in renames:
        if old not in first:
            refused.append((old, new, "unknown city"))
        elif new in first:
            refused.append((old, new, "name taken"))
        else:
            first[new] = first.pop(old)
    return {original: name for name, original in first.items() if name != original}, refused


def rename_cities(model: Model, names: dict[str, str]) -> dict[str, DataFrame]:
    """Cities, customers, suppliers and branches with the new names."""
    renamed = F.col("city")
    if names:
        pairs = [F.lit(text) for pair in names.items() for text in pair]
        renamed = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("city")), F.col("city"))
    tables = ("cities", "customers", "suppliers", "branches")
    return {table: getattr(model, table).withColumn("city", renamed) for table in tables}


def _plain(name: str) -> str:
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without accents, capitals and needless white space."""
    return names.map(_plain, na_action="ignore")


def city_spellings(tables: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    """Every name in ``cities`` with its uses, and the spelling and state that its city keeps.

    Names are one city if they differ only in accents, capitals and white space. Of its
    spellings, registered ones go first, then the most used one, then the smallest.
    A city whose kept spelling has no known state takes the greatest of the others'. A
    name with nothing but white space and accents is a city of its own.
    """
    used = [tables[name].select("city") for name in ("customers", "suppliers", "branches")]
    uses = used[0].unionAll(used[1]).unionAll(used[2]).groupBy("city").agg(F.count(F.lit(1)).alias("n_uses"))
    registered = registry.select("city", F.lit(True).alias("registered"))
    plain = plain_name("city")
    names = checkpoint_once(
        tables["cities"]
        .join(uses, "city", "left")
        .join(registered, "city", "left")
        .fillna({"n_uses": 0, "registered": False})
        .withColumn("plain", plain)
        .withColumn("own_name", F.when(F.col("plain") == "", F.col("city")).otherwise(F.lit("")))
    )
    known = F.when(F.col("state") != schema.PLACEHOLDER_STATE, F.col("state"))
    kept = names.groupBy("plain", "own_name").agg(
        F.min_by(F.struct("city", "state"), F.struct(~F.col("registered"), -F.col("n_uses"), "city")).alias("kept"),
        F.max(known).alias("known_state"),
    )
    state = F.when(F.col("kept.state") == schema.PLACEHOLDER_STATE, F.coalesce("known_state", "kept.state")).otherwise(F.col("kept.state"))
    return names.join(kept, ["plain", "own_name"]).select(
        "city", "n_uses", F.col("kept.city").alias("unified_city"), state.alias("unified_state")
    )


def unify_cities(tables: dict[str, DataFrame], sellers: DataFrame, spellings: DataFrame) -> dict[str, DataFrame]:
    """The tables with one spelling of each city.

    Branches that then share name and city become the one with the lowest id, and their
    sellers move to it. Branches without a city stay apart.
    """
    changed = spellings.where(F.col("city") != F.col("unified_city")).select("city", "unified_city")

    def respelled(df: DataFrame) -> DataFrame:
        return df.join(changed, "city", "left").withColumn("city", F.coalesce("unified_city", "city")).select(*df.columns)

    lowest = F.min("branch_id").over(Window.partitionBy("branch_name", "city"))
    branches = checkpoint_once(
        respelled(tables["branches"]).withColumn("kept_id", F.when(F.col("city").isNull(), F.col("branch_id")).otherwise(lowest))
    )
    merged = F.col("branch_id") != F.col("kept_id")
    moved = sellers.join(branches.where(merged).select("branch_id", "kept_id"), "branch_id", "left")
    return {
        "cities": spellings.select(F.col("unified_city").alias("city"), F.col("unified_state").alias("state")).distinct(),
        "customers": respelled(tables["customers"]),
        "suppliers": respelled(tables["suppliers"]),
        "branches": branches.where(~merged).drop("kept_id"),
        "sellers": moved.withColumn("branch_id", F.coalesce("kept_id", "branch_id")).select(*sellers.columns),
    }
