"""Stored totals per branch and product, kept current from the audit entries of changed sales.

The totals of the migrated sales are added up once. After a feed only the sales it
changed count: what each was before is taken off, what it is afterwards is added. The
parts keep how many values were not NULL, so a total turns NULL when its last value goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero import schema
from tendero.functions.columns import amount, as_revenue
from tendero.plans.normalize import Model
from tendero.plans.sale_changes import sales_of_images

GROUP = ["branch_id", "product_id"]
PARTS = ("n_sales", "units", "n_units", "revenue", "n_revenue")


def _summed(parts: DataFrame, *keys: str) -> DataFrame:
    kinds = {"revenue": schema.REVENUE}
    return parts.groupBy(*keys).agg(*[F.sum(part).cast(kinds.get(part, "long")).alias(part) for part in PARTS])


def parts_of(sales: DataFrame, model: Model, sign: int | Column = 1) -> DataFrame:
    """Totals per branch and product, NULL ones included, of sales that count with ``sign``.

    Sales are added up per seller before their branch is looked up.
    """
    sign = F.lit(sign) if isinstance(sign, int) else sign
    values = sales.select(
        "seller_id",
        "product_id",
        sign.alias("n_sales"),
        (sign * F.coalesce("quantity", F.lit(0))).alias("units"),
        F.when(F.col("quantity").isNotNull(), sign).otherwise(0).alias("n_units"),
        (sign * F.coalesce(amount(), F.lit(0))).alias("revenue"),
        F.when(amount().isNotNull(), sign).otherwise(0).alias("n_revenue"),
    )
    per_seller = _summed(values, "seller_id", "product_id")
    return _summed(per_seller.join(model.sellers.select("seller_id", "branch_id"), "seller_id", "left"), *GROUP)


def changed_parts(entries: DataFrame, model: Model) -> DataFrame:
    """What the audited changes add to and take off the totals; only a sale's first and last state count."""
    ends = entries.groupBy("sale_id").agg(
        F.min_by(F.struct("before_json"), "change_id").alias("first"), F.max_by(F.struct("after_json"), "change_id").alias("last")
    )
    before = sales_of_images(ends.select("first.before_json"), "before_json").withColumn("sign", F.lit(-1))
    after = sales_of_images(ends.select("last.after_json"), "after_json").withColumn("sign", F.lit(1))
    return parts_of(before.unionByName(after), model, F.col("sign"))


def updated(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return _summed(stored.unionByName(changes), *GROUP).where(F.col("n_sales") > 0)


def _shown(parts: DataFrame, *keys: str) -> DataFrame:
    return _summed(parts, *keys).select(
        *keys,
        "n_sales",
        F.when(F.col("n_units") > 0, F.col("units")).alias("units"),
        as_revenue(F.when(F.col("n_revenue") > 0, F.col("revenue"))).alias("revenue"),
    )


def by_branch_and_product(parts: DataFrame, model: Model) -> DataFrame:
    named = parts.join(model.branches.select("branch_id", "branch_name"), "branch_id", "left")
    return _shown(named, "branch_name", "product_id")


def reports(parts: DataFrame, model: Model) -> dict[str, DataFrame]:
    """The city, supplier and product reports, from the totals alone."""
    suppliers = model.products.join(model.suppliers, "supplier_id").select("product_id", "supplier_name")
    return {
        "revenue_by_city": _shown(parts.join(model.branches.select("branch_id", "city"), "branch_id"), "city").select("city", "revenue"),
        "revenue_by_supplier": _shown(parts.join(suppliers, "product_id"), "supplier_name").select("supplier_name", "revenue"),
        "product_totals": _shown(parts.where(F.col("product_id").isNotNull()), "product_id").select("product_id", "units", "n_sales"),
    }
