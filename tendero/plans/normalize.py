"""Normalization of the wide history into the seven model tables.

Each builder is a pure function of the wide rows. Latest-row picks keep
the whole latest row (greatest ``sold_at``, NULL times last, highest
``sale_id``), never a mix of values from several rows. Generated ids
number names in binary order and continue above the ids already taken.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero import schema
from tendero.functions.columns import latest_first
from tendero.operators.relational import (
    insert_if_absent,
    latest_per_key,
    number_in_order,
    scalar_or,
    top_per_group,
)


@dataclass(frozen=True)
class Model:
    """The seven normalized tables."""

    cities: DataFrame
    customers: DataFrame
    suppliers: DataFrame
    branches: DataFrame
    sellers: DataFrame
    products: DataFrame
    sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schema.MODEL_TABLES}

    def replace(self, **tables: DataFrame) -> "Model":
        current = self.tables()
        current.update(tables)
        return Model(**current)


class MissingStateError(RuntimeError):
    """A city new to the registry has no state, which the cities table requires."""


def city_pairs(wide: DataFrame) -> DataFrame:
    """(city, state) pairs named by customers and suppliers, NULL cities dropped.

    One scan: each row yields its two pairs through ``inline``. Pairs are
    made distinct first, so the text ``max`` runs over few rows.
    """
    pairs = F.array(
        F.struct(F.col("customer_city").alias("city"), F.col("customer_state").alias("state")),
        F.struct(F.col("supplier_city").alias("city"), F.col("supplier_state").alias("state")),
    )
    return wide.select(F.inline(pairs)).where(F.col("city").isNotNull()).distinct()


def build_cities(wide: DataFrame, collation: str | None = None) -> DataFrame:
    """One row per named city with its greatest non-NULL state.

    States compare in binary order, or in that of a language if its ``collation`` is given:
    "Ávila" comes after "Zulia" in the first, before it in "es".
    """
    pairs = city_pairs(wide).groupBy("city")
    if collation is None:
        return pairs.agg(F.max("state").alias("state"))
    in_order = F.when(F.col("state").isNotNull(), F.struct(F.collate("state", collation).alias("key"), "state"))
    return pairs.agg(F.max(in_order)["state"].alias("state"))


def merge_cities(registry: DataFrame, built: DataFrame) -> DataFrame:
    """Registry rows unchanged plus built cities the registry lacks."""
    return insert_if_absent(registry.select("city", "state"), built.select("city", "state"), "city")


def build_customers(wide: DataFrame) -> DataFrame:
    latest = latest_per_key(
        wide.select("customer_id", "customer_name", "customer_phone", "customer_city", "sold_at", "sale_id"),
        "customer_id",
        latest_first(),
    )
    return latest.select(
        "customer_id", "customer_name", "customer_phone", F.col("customer_city").alias("city")
    )


def latest_suppliers(wide: DataFrame) -> DataFrame:
    """supplier_name and the city of its latest row, without ids."""
    latest = latest_per_key(
        wide.select("supplier_name", "supplier_city", "sold_at", "sale_id"), "supplier_name", latest_first()
    )
    return latest.select("supplier_name", F.col("supplier_city").alias("city"))


def build_suppliers(wide: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Suppliers by name; new names get ids above the highest existing id."""
    rows = latest_suppliers(wide)
    return _add_with_ids(rows, existing, "supplier_name", "supplier_id", schema.SUPPLIERS)


def branch_city_counts(wide: DataFrame) -> DataFrame:
    """Rows per (branch_name, customer_city), over distinct rows naming both.

    The wide rows given here are already distinct by sale (copies removed).
    """
    return (
        wide.where(F.col("branch_name").isNotNull() & F.col("customer_city").isNotNull())
        .groupBy("branch_name", F.col("customer_city").alias("city"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def branch_city_order():
    return [F.col("n").desc(), F.col("city").asc()]


def latest_branches(wide: DataFrame) -> DataFrame:
    """branch_name and its guessed city (most rows, ties to the smaller city)."""
    return top_per_group(branch_city_counts(wide), "branch_name", branch_city_order()).select(
        "branch_name", "city"
    )


def build_branches(wide: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    rows = latest_branches(wide)
    return _add_with_ids(rows, existing, "branch_name", "branch_id", schema.BRANCHES)


def build_sellers(wide: DataFrame, branches: DataFrame) -> DataFrame:
    """Latest name and branch per seller; the branch id comes by branch name."""
    latest = latest_per_key(
        wide.select("seller_id", "seller_name", "branch_name", "sold_at", "sale_id"), "seller_id", latest_first()
    )
    ids = branches.groupBy("branch_name").agg(F.min("branch_id").alias("branch_id"))
    return latest.join(ids, on="branch_name", how="left").select("seller_id", "seller_name", "branch_id")


def build_products(wide: DataFrame, suppliers: DataFrame) -> DataFrame:
    latest = latest_per_key(
        wide.select(
            "product_id",
            "product_name",
            "category",
            "subcategory",
            "warranty_months",
            "supplier_name",
            "sold_at",
            "sale_id",
        ),
        "product_id",
        latest_first(),
    )
    return latest.join(suppliers.select("supplier_name", "supplier_id"), on="supplier_name", how="left").select(
        *schema.PRODUCTS.fieldNames()
    )


def build_sales(wide: DataFrame) -> DataFrame:
    """The fact, one to one with the (distinct, accepted) wide rows."""
    return wide.select(*schema.SALES.fieldNames())


def _add_with_ids(
    rows: DataFrame, existing: DataFrame | None, name: str, id_col: str, shape
) -> DataFrame:
    """Existing rows unchanged; names new to them numbered above their highest id."""
    if existing is None:
        numbered = number_in_order(rows, [name], id_col, 0)
        return numbered.select(*shape.fieldNames())
    new = rows.join(existing.select(name), on=name, how="left_anti")
    top = scalar_or(existing, F.max(id_col), 0)
    numbered = number_in_order(new, [name], id_col, int(top))
    return existing.select(*shape.fieldNames()).unionByName(numbered.select(*shape.fieldNames()))


def check_city_states(cities: DataFrame) -> None:
    """Fail when a city has no state; the cities table requires one."""
    bad = cities.where(F.col("state").isNull()).select("city").limit(5).collect()
    if bad:
        names = ", ".join(repr(r["city"]) for r in bad)
        raise MissingStateError(f"cities without a state: {names}")


def build_model(accepted_rows: DataFrame, registry: DataFrame, current: Model | None = None) -> Model:
    """The model for a batch of accepted wide rows, merged into ``current``.

    Without ``current`` the registry seeds the cities. With it, every table
    keeps its rows (first load wins) and gains only keys new to it.
    """
    start_cities = registry if current is None else current.cities
    cities = merge_cities(start_cities, build_cities(accepted_rows))
    if current is None:
        customers = build_customers(accepted_rows)
        suppliers = build_suppliers(accepted_rows)
        branches = build_branches(accepted_rows)
        sellers = build_sellers(accepted_rows, branches)
        products = build_products(accepted_rows, suppliers)
        sales = build_sales(accepted_rows)
    else:
        customers = insert_if_absent(current.customers, build_customers(accepted_rows), "customer_id")
        suppliers = build_suppliers(accepted_rows, current.suppliers)
        branches = build_branches(accepted_rows, current.branches)
        sellers = insert_if_absent(current.sellers, build_sellers(accepted_rows, branches), "seller_id")
        products = insert_if_absent(current.products, build_products(accepted_rows, suppliers), "product_id")
        current_sales = current.sales.select(*schema.SALES.fieldNames())
        sales = insert_if_absent(current_sales, build_sales(accepted_rows), "sale_id")
    return Model(cities, customers, suppliers, branches, sellers, products, sales)


def branch_city_evidence(wide: DataFrame) -> DataFrame:
    """Each branch's guessed city with its support and the runner-up city."""
    counts = branch_city_counts(wide)
    totals = counts.groupBy("branch_name").agg(F.sum("n").cast("long").alias("all_rows"))
    from tendero.operators.relational import first_two_per_group

    top2 = first_two_per_group(counts, "branch_name", branch_city_order())
    pivot = top2.groupBy("branch_name").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("city"))).alias("city"),
        F.max(F.when(F.col("_rank") == 1, F.col("n"))).cast("long").alias("city_rows"),
        F.max(F.when(F.col("_rank") == 2, F.col("city"))).alias("runner_up"),
        F.max(F.when(F.col("_rank") == 2, F.col("n"))).cast("long").alias("runner_up_rows"),
    )
    return pivot.join(totals, "branch_name").select(
        "branch_name", "city", "city_rows", "all_rows", "runner_up", "runner_up_rows"
    )
