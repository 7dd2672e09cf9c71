"""Bulk integrity checks of the legacy tables and the model.

Each check returns its violations as rows, ready to be written as a
data-quality report or joined back to quarantine the offending rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero import schema
from tendero.operators.quality import domain_violation, key_multiplicity, length_violations
from tendero.operators.relational import checkpoint_once
from tendero.plans.normalize import Model
from tendero.sources.store import model_sales


def _tagged(tables: dict[str, DataFrame], select) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = select(df).withColumn("table_name", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL payment labels outside the legal set: table_name, sale_id, payment_method."""
    found = _tagged(tables, lambda df: df.where(domain_violation()).select("sale_id", "payment_method"))
    return found.select("table_name", "sale_id", "payment_method").distinct()


def required_violations(sales_tables: dict[str, DataFrame], directory: DataFrame) -> DataFrame:
    """Empty required columns: payment method on sales, name on directory inserts and updates."""
    sales = _tagged(
        sales_tables,
        lambda df: df.where(F.col("payment_method").isNull()).select(
            F.col("sale_id").alias("id"), F.lit("payment_method").alias("rule")
        ),
    )
    names = directory.where(F.col("operation").isin("INSERT", "UPDATE") & F.col("name").isNull()).select(
        F.lit("directory_changes").alias("table_name"), F.col("change_id").alias("id"), F.lit("name").alias("rule")
    )
    return sales.select("table_name", "id", "rule").unionByName(names).distinct()


def range_violations(history: DataFrame, short: DataFrame) -> DataFrame:
    """quantity > 0 on both tables, warranty_months >= 0 on the history; NULL passes."""
    def rules(df: DataFrame, with_warranty: bool) -> DataFrame:
        checks = [F.when(F.col("quantity") <= 0, F.lit("quantity"))]
        if with_warranty:
            checks.append(F.when(F.col("warranty_months") < 0, F.lit("warranty_months")))
        return df.select("sale_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("rule"))

    found = rules(history, True).withColumn("table_name", F.lit("pos_history")).unionByName(
        rules(short, False).withColumn("table_name", F.lit("pos_short"))
    )
    return found.select("table_name", "sale_id", "rule").distinct()


def length_report(tables: dict[str, DataFrame]) -> DataFrame:
    found = _tagged(tables, lambda df: length_violations(df, "sale_id", schema.TEXT_LIMITS))
    return found.select("table_name", "sale_id", "column_name", "length").distinct()


def unique_report(tables: dict[str, DataFrame]) -> DataFrame:
    found = _tagged(tables, lambda df: key_multiplicity(df, "sale_id"))
    return found.select("table_name", "sale_id", "n_rows", "n_distinct")


def reference_violations(short: DataFrame, model: Model) -> DataFrame:
    """Terminal sales naming a seller or product the model lacks (NULL passes)."""
    pairs = short.select(
        "sale_id",
        F.inline(
            F.array(
                F.struct(F.lit("seller_id").alias("column_name"), F.col("seller_id").alias("value")),
                F.struct(F.lit("product_id").alias("column_name"), F.col("product_id").alias("value")),
            )
        ),
    ).where(F.col("value").isNotNull())
    known = model.sellers.select(F.lit("seller_id").alias("column_name"), F.col("seller_id").alias("value")).unionByName(
        model.products.select(F.lit("product_id").alias("column_name"), F.col("product_id").alias("value"))
    )
    return pairs.join(known, ["column_name", "value"], "left_anti").select("sale_id", "column_name", "value").distinct()


# The seven functional dependencies declared for the legacy table.
DEPENDENCIES = (
    ("DF1", "sale_id", ("sold_at", "customer_id", "seller_id", "product_id", "quantity", "unit_price", "payment_method", "bank")),
    ("DF2", "customer_id", ("customer_name", "customer_phone", "customer_city")),
    ("DF3", "customer_city", ("customer_state",)),
    ("DF4", "seller_id", ("seller_name", "branch_name")),
    ("DF5", "product_id", ("product_name", "category", "subcategory", "supplier_name", "warranty_months")),
    ("DF6", "supplier_name", ("supplier_city",)),
    ("DF7", "supplier_city", ("supplier_state",)),
)


def dependency_violations(wide: DataFrame) -> DataFrame:
    """Left-hand values carrying more than one distinct right-hand tuple.

    One scan: every row yields one (dependency, lhs, rhs) entry per
    dependency. Distinct entries are formed map-side before the shuffle,
    so a hot customer or product sends its few variants, not its rows.
    NULL is a value inside a tuple.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(dep).alias("dependency"),
                F.col(lhs).cast("string").alias("lhs"),
                F.array(*[F.col(c).cast("string") for c in rhs]).alias("rhs"),
            )
            for dep, lhs, rhs in DEPENDENCIES
        ]
    )
    return (
        wide.select(F.inline(entries))
        .where(F.col("lhs").isNotNull())
        .distinct()
        .groupBy("dependency", "lhs")
        .agg(F.count(F.lit(1)).alias("n_variants"))
        .where(F.col("n_variants") > 1)
    )


def _model_attributes(model: Model) -> dict[str, tuple[str, DataFrame]]:
    """Per dimension its key and the wide columns that the model holds for it."""
    cities = model.cities
    customers = model.customers.join(cities, "city", "left").select(
        "customer_id",
        "customer_name",
        "customer_phone",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
    )
    sellers = model.sellers.join(model.branches.select("branch_id", "branch_name"), "branch_id", "left")
    suppliers = model.suppliers.join(cities, "city", "left").select(
        "supplier_id", "supplier_name", F.col("city").alias("supplier_city"), F.col("state").alias("supplier_state")
    )
    products = model.products.join(suppliers, "supplier_id", "left").drop("supplier_id")
    return {
        "customer": ("customer_id", customers),
        "seller": ("seller_id", sellers.select("seller_id", "seller_name", "branch_name")),
        "product": ("product_id", products),
    }


def round_trip_differences(legacy_rows: DataFrame, model: Model) -> DataFrame:
    """Per compared column, legacy rows whose value the model no longer reproduces.

    Legacy rows meet their sale once. What they say about a customer, seller or
    product is then counted per key and values, which the dimensions are
    compared with, so a frequent key costs one row per task and variant.
    """
    attributes = _model_attributes(model)
    sales = model_sales(model)
    sales = sales.select("sale_id", *[F.col(c).alias(f"r_{c}") for c in schema.SALE_VALUE_COLUMNS])
    joined = legacy_rows.join(sales, "sale_id", "left")

    def texts(columns: list[str]) -> Column:
        return F.array(*[F.col(c).cast("string") for c in columns])

    own = schema.SALE_VALUE_COLUMNS
    differs = F.array(*[(~F.col(c).eqNullSafe(F.col(f"r_{c}"))).cast("string") for c in own])
    said = [F.struct(F.lit("sale").alias("entity"), F.lit(None).cast("string").alias("key"), differs.alias("said"))]
    for entity, (key, known) in attributes.items():
        columns = [c for c in known.columns if c != key]
        said.append(
            F.struct(F.lit(entity).alias("entity"), F.col(f"r_{key}").alias("key"), texts(columns).alias("said"))
        )
    counted = checkpoint_once(
        joined.select(F.inline(F.array(*said))).groupBy("entity", "key", "said").agg(F.count(F.lit(1)).alias("n"))
    )

    def summed(rows: DataFrame, differing: dict[str, Column]) -> DataFrame:
        sums = rows.agg(*[F.coalesce(F.sum(F.when(d, F.col("n"))), F.lit(0)).alias(c) for c, d in differing.items()])
        return sums.unpivot([], list(differing), "column_name", "n_diff")

    result = summed(counted.where("entity = 'sale'"), {c: F.col("said")[i] == "true" for i, c in enumerate(own)})
    for entity, (key, known) in attributes.items():
        columns = [c for c in known.columns if c != key]
        compared = counted.where(F.col("entity") == entity).join(
            known.select(F.col(key).alias("key"), texts(columns).alias("kept")), "key", "left"
        )
        same = {c: F.col("said")[i].eqNullSafe(F.col("kept")[i]) for i, c in enumerate(columns)}
        result = result.unionByName(summed(compared, {c: ~equal for c, equal in same.items()}))
    return result
