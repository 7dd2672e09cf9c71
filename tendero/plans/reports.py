"""The shop's business reports over the normalized model.

A sale's city is its branch's city (seller -> branch), never the
customer's. Amount is quantity x unit price; sums ignore NULL amounts and
are NULL when every amount is NULL. Rankings put a NULL total first and
break ties on the smallest key, so every pick is deterministic.

Every report aggregates the sales fact on its foreign keys first and only
then joins the dimensions: sums are decomposable, so the shuffle carries
one partial row per key and map task instead of every sale, and a hot
seller or product costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero import schema
from tendero.functions.columns import amount, as_revenue, month_start
from tendero.operators.relational import checkpoint_once, top_per_group
from tendero.plans.normalize import Model
from tendero.sources.store import months_between_filter

# Accuracy of approximate distinct counts: HLL sketches with 2^14 buckets,
# about 0.8% relative standard error.
HLL_LG_K = 14
# Size of KLL quantile sketches; rank error well under 0.5% at this size.
KLL_K = 2000


def seller_branches(model: Model) -> DataFrame:
    """seller_id with its branch id, name and city; sellers without a branch drop out."""
    return model.sellers.select("seller_id", "seller_name", "branch_id").join(
        model.branches.select("branch_id", "branch_name", "city"), "branch_id", "inner"
    )


def _sales(model: Model) -> DataFrame:
    return model.sales


def _revenue_per_seller(model: Model) -> DataFrame:
    sold = _sales(model).where(F.col("seller_id").isNotNull())
    return sold.groupBy("seller_id").agg(F.sum(amount()).alias("revenue"))


def revenue_by_city(model: Model) -> DataFrame:
    return (
        _revenue_per_seller(model).join(seller_branches(model).select("seller_id", "city"), "seller_id")
        .groupBy("city")
        .agg(as_revenue(F.sum("revenue")).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("city").asc_nulls_first())
    )


def city_revenue(model: Model, city: str | None) -> DataFrame:
    """One row: revenue through the branches of ``city``; 0 when nothing matches."""
    sellers = seller_branches(model).where(F.col("city") == F.lit(city).cast("string")).select("seller_id")
    in_city = _revenue_per_seller(model).join(sellers, "seller_id", "left_semi")
    return in_city.agg(as_revenue(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"))


def _supplier_revenue(model: Model, sales: DataFrame) -> DataFrame:
    per_product = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(amount()).alias("revenue"))
    )
    return (
        per_product.join(model.products.select("product_id", "supplier_id"), "product_id")
        .join(model.suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .groupBy("supplier_id", "supplier_name")
        .agg(as_revenue(F.sum("revenue")).alias("revenue"))
        .select("supplier_name", "revenue")
    )


def revenue_by_supplier(model: Model) -> DataFrame:
    return _supplier_revenue(model, _sales(model)).orderBy(
        F.col("revenue").desc_nulls_first(), F.col("supplier_name").asc()
    )


def sales_in_period(model: Model, start: str, end: str) -> DataFrame:
    """Sales with start <= sold_at < end (local times); NULL times never qualify.

    On stored sales the month partitions outside the period are never opened.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    sales = months_between_filter(model.sales, start, end)
    return sales.where((F.col("sold_at") >= lo) & (F.col("sold_at") < hi)).select(*schema.SALE_COLUMNS)


def supplier_revenue_in_period(model: Model, start: str, end: str) -> DataFrame:
    return _supplier_revenue(model, sales_in_period(model, start, end)).orderBy(
        F.col("revenue").desc_nulls_first(), F.col("supplier_name").asc()
    )


def _units_by_city_product(model: Model) -> DataFrame:
    """Units per (branch city, product) over sales joining product, seller and branch."""
    per_pair = (
        _sales(model)
        .where(F.col("product_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("product_id", "seller_id")
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        per_pair.join(seller_branches(model).select("seller_id", "city"), "seller_id")
        .join(model.products.select("product_id", "product_name"), "product_id")
        .groupBy("city", "product_id", "product_name")
        .agg(F.sum("units").cast("long").alias("units"))
    )


def _unit_order():
    return [F.col("units").desc_nulls_first(), F.col("product_id").asc()]


def top_product(model: Model, city: str | None = None) -> DataFrame:
    """The product with most units (NULL first, ties to the smallest id); 0 or 1 row.

    A NULL city means every city.
    """
    per_pair = (
        _sales(model)
        .where(F.col("product_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("product_id", "seller_id")
        .agg(F.sum("quantity").alias("units"))
    )
    sellers = seller_branches(model)
    if city is not None:
        sellers = sellers.where(F.col("city") == F.lit(city))
    return (
        per_pair.join(sellers.select("seller_id"), "seller_id", "left_semi")
        .join(model.products.select("product_id", "product_name"), "product_id")
        .groupBy("product_id", "product_name")
        .agg(F.sum("units").cast("long").alias("units"))
        .orderBy(*_unit_order())
        .limit(1)
    )


def top_product_by_city(model: Model) -> DataFrame:
    units = _units_by_city_product(model).join(model.cities.select("city"), "city", "left_semi")
    return top_per_group(units, "city", _unit_order()).select("city", "product_id", "product_name", "units")


def full_catalog_customers(model: Model) -> DataFrame:
    """Customers who bought every product of a supplier (relational division).

    Division by counting: distinct (customer, product) purchases joined to
    the catalog, counted per (customer, supplier), kept when the count
    equals the catalog size. Work grows with distinct purchases, never
    with customers x suppliers, and relies on one supplier per product.
    """
    bought = (
        _sales(model)
        .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
    )
    catalog = model.products.where(F.col("supplier_id").isNotNull()).select("product_id", "supplier_id")
    sizes = catalog.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n_catalog"))
    covered = (
        bought.join(catalog, "product_id")
        .groupBy("customer_id", "supplier_id")
        .agg(F.count(F.lit(1)).alias("n_bought"))
        .join(sizes, "supplier_id")
        .where(F.col("n_bought") == F.col("n_catalog"))
    )
    return (
        covered.join(model.customers.select("customer_id", "customer_name"), "customer_id")
        .join(model.suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .select("customer_id", "customer_name", "supplier_name")
        .orderBy("supplier_name", "customer_name", "customer_id")
    )


def top_city_by_supplier(model: Model) -> DataFrame:
    per_pair = (
        _sales(model)
        .where(F.col("product_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("product_id", "seller_id")
        .agg(F.sum(amount()).alias("revenue"))
    )
    by_city = (
        per_pair.join(model.products.select("product_id", "supplier_id"), "product_id")
        .join(model.suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .join(seller_branches(model).select("seller_id", "city"), "seller_id")
        .groupBy("supplier_id", "supplier_name", "city")
        .agg(as_revenue(F.sum("revenue")).alias("revenue"))
    )
    order = [F.col("revenue").desc_nulls_first(), F.col("city").asc_nulls_first()]
    return top_per_group(by_city, "supplier_id", order).select("supplier_name", "city", "revenue")


def top_seller_by_branch(model: Model) -> DataFrame:
    """Best seller name per branch; namesakes in one branch are summed together."""
    per_seller = (
        _sales(model)
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum(amount()).alias("revenue"))
    )
    by_name = (
        per_seller.join(seller_branches(model), "seller_id")
        .groupBy("branch_id", "branch_name", "seller_name")
        .agg(as_revenue(F.sum("revenue")).alias("revenue"))
    )
    order = [F.col("revenue").desc_nulls_first(), F.col("seller_name").asc_nulls_first()]
    return top_per_group(by_name, "branch_id", order).select("branch_name", "seller_name", "revenue")


def product_totals(model: Model) -> DataFrame:
    return (
        _sales(model)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("n_sales"))
    )


def revenue_by_city_month(model: Model) -> DataFrame:
    per_seller = (
        _sales(model)
        .where(F.col("seller_id").isNotNull() & F.col("sold_at").isNotNull())
        .groupBy("seller_id", month_start("sold_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum(amount()).alias("revenue"))
    )
    return (
        per_seller.join(seller_branches(model).select("seller_id", "city"), "seller_id")
        .groupBy("city", "month")
        .agg(F.sum("n_sales").cast("long").alias("n_sales"), as_revenue(F.sum("revenue")).alias("revenue"))
    )


def payment_method_mix(model: Model) -> DataFrame:
    return _sales(model).groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("n_sales"),
        as_revenue(F.sum(amount())).alias("revenue"),
        F.count("bank").alias("banked_sales"),
    )


def approx_distinct_customers_by_city_month(model: Model) -> DataFrame:
    """Distinct customers per branch city and month, from mergeable HLL sketches.

    One sketch per (seller, month) is built map-side; sketches of a city's
    sellers are merged after the join, so the fact is never shuffled.
    """
    per_seller = (
        _sales(model)
        .where(F.col("seller_id").isNotNull() & F.col("sold_at").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("seller_id", month_start("sold_at").alias("month"))
        .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sketch"))
    )
    return (
        per_seller.join(seller_branches(model).select("seller_id", "city"), "seller_id")
        .groupBy("city", "month")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("city", "month", F.hll_sketch_estimate("sketch").cast("long").alias("customers"))
    )


def sale_amount_percentiles_by_city(model: Model) -> DataFrame:
    """Median and 90th percentile of sale amounts per branch city.

    Amounts are sketched per seller with KLL quantile sketches (in cents,
    exact integers) during the map-side aggregation; the sketches of a
    city's sellers are merged after the join, so the fact is never
    shuffled and a hot seller is summarized in parallel. KLL keeps actual
    items, so each answer is an amount that occurs in the city.
    """
    cents = (amount() * 100).cast("long")
    per_seller = (
        _sales(model)
        .where(F.col("seller_id").isNotNull())
        .select("seller_id", cents.alias("cents"))
        .where(F.col("cents").isNotNull())
        .groupBy("seller_id")
        .agg(F.kll_sketch_agg_bigint("cents", KLL_K).alias("sketch"))
    )

    def quantile(frac: float):
        q = F.kll_sketch_get_quantile_bigint("sketch", F.lit(frac))
        return (q.cast("decimal(21,0)") / 100).cast(schema.AMOUNT)

    return (
        per_seller.join(seller_branches(model).select("seller_id", "city"), "seller_id")
        .groupBy("city")
        .agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
        .select("city", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
    )


def frequent_products(model: Model, share: float = 0.01) -> DataFrame:
    """Products whose units are at least ``share`` of all units sold.

    Units are summed per product in one pass over the sales, with one row
    per product and map task shuffled, so the answer is exact. The total
    comes from these sums.
    """
    sold = _sales(model).where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    units = checkpoint_once(sold.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units")))
    total = units.agg(F.sum("units")).scalar()
    return units.where(F.col("units") >= total * F.lit(share))


def customer_city_drift(accepted: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose sales name a city other than their model city.

    The model keeps the city of a customer's latest sale; earlier sales may
    name other cities (a move, or a typo in the legacy terminal). For each
    such customer, one row per city named by their sales (NULL included)
    with the number of sales naming it, flagging the model's city.
    Sales are counted per (customer, city) map-side before the join, so a
    customer with a large share of all sales costs one partial row per task.
    """
    per_city = (
        accepted.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.col("customer_city").alias("history_city"))
        .agg(F.count(F.lit(1)).alias("n_sales"))
    )
    flagged = per_city.join(customers.select("customer_id", F.col("city").alias("model_city")), "customer_id").withColumn(
        "is_model_city", F.col("history_city").eqNullSafe(F.col("model_city"))
    )
    other = F.max((~F.col("is_model_city")).cast("int")).over(Window.partitionBy("customer_id"))
    return (
        flagged.withColumn("_other", other)
        .where(F.col("_other") == 1)
        .select("customer_id", "model_city", "history_city", "n_sales", "is_model_city")
    )
