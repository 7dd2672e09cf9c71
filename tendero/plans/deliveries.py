"""Later deliveries of the history, added to a model that has changed since the first one.

A delivery adds only keys that the model lacks at that moment: what is there, changed or
not, stays as it is. A delivery may repeat all earlier ones; given again, it adds nothing.
A branch is known by its name and city, so a name that turns up in another city is a
new branch. Generated ids go on above the highest one ever given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero import schema
from tendero.functions.columns import image_of
from tendero.operators.relational import checkpoint_once, insert_if_absent, number_in_order, scalar_or, written_once
from tendero.plans import feeds, legacy, normalize, sale_changes
from tendero.plans.model_cache import derived_store, migrated_store
from tendero.plans.normalize import Model
from tendero.plans.sales_feed import INPUTS, shop_log
from tendero.sources.store import ModelStore
from tendero.sources.tables import read_table

ID_COLUMNS = {"suppliers": "supplier_id", "branches": "branch_id"}


def _with_new(existing: DataFrame, rows: DataFrame, keys: list[str], id_column: str, highest: int) -> DataFrame:
    """Existing rows, and those with new keys numbered above ``highest``."""
    new = rows.join(existing.select(*keys), keys, "left_anti")
    return existing.unionByName(number_in_order(new, keys, id_column, highest).select(*existing.columns))


def _highest_ids(store: ModelStore, model: Model) -> dict[str, int]:
    """The highest supplier and branch ids ever given, those of deleted rows included."""
    given = {}
    if store.has_table(store.current(), "given_ids"):
        given = {row["table_name"]: row["highest_id"] for row in store.read_table("given_ids").collect()}
    return {name: max(given.get(name, 0), scalar_or(getattr(model, name), F.max(column), 0)) for name, column in ID_COLUMNS.items()}


def add_delivery(store: ModelStore, before: ModelStore, history: DataFrame, at: Column) -> None:
    """Write a new version of ``store``: the model of ``before`` with what ``history`` adds to it.

    ``at`` is the time that the audit entries of the added sales carry.
    """
    spark, version, model = store.spark, store.next_version(), before.read_model()
    rows = store.write_judged(version, legacy.judge_history(history), list(schema.SALES_WIDE.fieldNames()))
    cities = normalize.merge_cities(model.cities, normalize.build_cities(rows))
    normalize.check_city_states(cities)
    highest = _highest_ids(before, model)
    places = checkpoint_once(normalize.latest_branches(rows))
    dimensions = {
        "cities": cities,
        "customers": insert_if_absent(model.customers, normalize.build_customers(rows), "customer_id"),
        "suppliers": _with_new(
            model.suppliers, normalize.latest_suppliers(rows), ["supplier_name"], "supplier_id", highest["suppliers"]
        ),
        "branches": _with_new(model.branches, places, ["branch_name", "city"], "branch_id", highest["branches"]),
    }
    written = {name: store.write_table(version, name, df) for name, df in dimensions.items()}
    # A new seller works where this delivery places the branch.
    branches = written["branches"].join(places, ["branch_name", "city"], "left_semi")
    sellers = normalize.build_sellers(rows, branches)
    products = normalize.build_products(rows, written["suppliers"])
    store.write_table(version, "sellers", insert_if_absent(model.sellers, sellers, "seller_id"))
    store.write_table(version, "products", insert_if_absent(model.products, products, "product_id"))

    added = checkpoint_once(normalize.build_sales(rows).join(model.sales.select("sale_id"), "sale_id", "left_anti"))
    store.write_sales_update(version, before.path(before.current(), "sales"), added.select("sale_id").limit(0), added)
    image = image_of({c: F.col(c) for c in schema.SALE_COLUMNS})
    entries = feeds.entries_of(added, 0, "INSERT", F.lit(None).cast("string"), image, "history delivery", at)
    store.write_table(version, "audit", entries)
    now_highest = _ids_after(highest, written)
    store.write_table(version, "given_ids", spark.createDataFrame(now_highest, "table_name string, highest_id long"))
    store.write_table(version, "ledger", spark.createDataFrame([], feeds.LEDGER))
    store.write_table(version, "missing_references", feeds.missing_references(store.read_model(version)))
    store.commit(version)


def _ids_after(highest: dict[str, int], written: dict[str, DataFrame]) -> list[tuple[str, int]]:
    return [(name, max(highest[name], scalar_or(written[name], F.max(column), 0))) for name, column in ID_COLUMNS.items()]


def deliver_history(spark: SparkSession, folder: str, delivery: str) -> Model:
    """Add the history in the folder ``delivery`` to the living model of ``folder``; returns that model."""
    store = feeds.living_store(spark, folder)
    before = store if store.current() else migrated_store(spark, folder)
    add_delivery(store, before, read_table(spark, delivery, "pos_history"), F.localtimestamp())
    feeds.append_updates(store, shop_log(spark, folder))
    return store.read_model()


def deliver_in_two_parts(spark: SparkSession, folder: str, cutoff: str) -> Model:
    """The model once the history before ``cutoff``, the sales feed and then the whole history have come in.

    Both deliveries go to one lasting store, the first as its first version.
    """
    history = read_table(spark, folder, "pos_history")

    def first(store: ModelStore, version: str) -> None:
        early = legacy.judge_history(history.where(F.col("sold_at") < F.lit(cutoff).cast("timestamp_ntz")))
        rows = store.write_judged(version, early, list(schema.SALES_WIDE.fieldNames()))
        model = normalize.build_model(rows, read_table(spark, folder, "city_registry"))
        normalize.check_city_states(model.cities)
        folded = written_once(sale_changes.fold_changes(model.sales, read_table(spark, folder, "sale_changes")), "folded-changes")
        touched, changed = sale_changes.sales_delta(folded)
        sales = model.sales.join(touched, "sale_id", "left_anti").unionByName(changed)
        store.write_model(version, model.replace(sales=sales))
        store.write_table(version, "audit", sale_changes.audit_entries(folded).withColumn("step", F.lit(0)))

    purpose = "deliveries-" + "".join(c for c in cutoff if c.isdigit())
    store = derived_store(spark, folder, purpose, INPUTS, first)
    if len(store.committed()) == 1:
        add_delivery(store, store, history, F.localtimestamp())
    feeds.append_updates(store, shop_log(spark, folder), "delivery")
    return store.read_model()
