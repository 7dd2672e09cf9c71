"""Runnable jobs: each takes a session and the folder holding the source
tables, and returns its result as a DataFrame.

Jobs that need the normalized model read it from the model store (see
``plans.model_cache``), migrating the folder's history first when no
committed model exists. Reports can also read the living model that
``update_model_from_feeds`` keeps (``updated=True``). Jobs that try a change on the
migrated model write their tables to a store of their own and return what they wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero import schema
from tendero.operators.relational import checkpoint_once
from tendero.plans import (
    audit_log,
    baskets,
    corrections,
    deliveries,
    directory,
    feeds,
    forecast,
    integrity,
    keys,
    legacy,
    normalize,
    reports,
    sale_changes,
    screening,
    terminal,
    totals,
    versions,
)
from tendero.plans.migration import migrate
from tendero.plans.model_cache import MODEL_INPUTS, derived_store, migrated_model, migrated_store, model_store
from tendero.plans.sales_feed import changed_sales, screened_sales, screening_of_changes, shop_log
from tendero.session import fresh_folder
from tendero.sources.store import ModelStore, model_sales
from tendero.sources.tables import read_table

# Parameters of the demo scenarios and the standard period reports.
DEMO_USER = "auditor_demo"
DEMO_TIME = "2024-04-01 00:00:00"
DEMO_BANK = "Banco Prueba"
INCREMENT_CUTOFF = "2023-01-01 00:00:00"
DELIVERY_CUTOFF = "2023-07-01 00:00:00"
CITY_RENAMES = (
    ("Aguamansa", "Aguamansa del Río"),
    ("Río Manso", "Aguamansa"),
    ("Aguamansa del Río", "Villa Aguamansa"),
    ("Huertas", "Cañaveral"),
)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pos_history")


def _sales_path(spark: SparkSession, folder: str) -> str:
    """Where the migrated sales of the folder lie."""
    store = migrated_store(spark, folder)
    return store.path(store.current(), "sales")


def _run_store(spark: SparkSession, purpose: str) -> ModelStore:
    return ModelStore(spark, fresh_folder(spark, purpose))


# ---------------------------------------------------------------- loading


def load_pos_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the history, write accepted and quarantined rows, return the accepted."""
    store = _run_store(spark, "load")
    version = store.next_version()
    judged = legacy.judge_history(_history(spark, folder))
    accepted = store.write_judged(version, judged, list(schema.SALES_WIDE.fieldNames()))
    store.commit(version)
    return accepted


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return legacy.rule_counts(legacy.judge_history(_history(spark, folder)))


def project_short_sales(spark: SparkSession, folder: str) -> DataFrame:
    return legacy.short_projection(_history(spark, folder))


# ---------------------------------------------------------------- migration


def migrate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run the start-up migration into the store that all reports read; one row per table with its size."""
    store = model_store(spark, folder)
    _, model = migrate(spark, _history(spark, folder), read_table(spark, folder, "city_registry"), store)
    return _table_sizes(spark, model)


def _table_sizes(spark: SparkSession, model: normalize.Model) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in model.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def migrate_increment(spark: SparkSession, folder: str, cutoff: str = INCREMENT_CUTOFF) -> DataFrame:
    """Migrate the history before ``cutoff``, then all of it; return the suppliers."""
    store = _run_store(spark, "increment")
    history = _history(spark, folder)
    registry = read_table(spark, folder, "city_registry")
    migrate(spark, history.where(F.col("sold_at") < F.lit(cutoff).cast("timestamp_ntz")), registry, store)
    _, model = migrate(spark, history, registry, store)
    return model.suppliers.select("supplier_id", "supplier_name", "city")


def add_history_delivery(spark: SparkSession, folder: str, cutoff: str = DELIVERY_CUTOFF) -> DataFrame:
    """The sales once the history has come in two deliveries, with the sales feed applied in between.

    The first delivery ends at ``cutoff``, the second holds everything and adds only what is new.
    """
    return model_sales(deliveries.deliver_in_two_parts(spark, folder, cutoff))


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    store = migrated_store(spark, folder)
    sales_rows = store.read_table("sales").agg(F.count(F.lit(1))).scalar()
    return (
        store.read_table("legacy")
        .agg(F.count(F.lit(1)).alias("legacy_rows"))
        .withColumn("sales_rows", sales_rows)
        .withColumn("counts_match", F.col("legacy_rows") == F.col("sales_rows"))
    )


def customer_city_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose migrated sales name other cities than the model keeps."""
    store = migrated_store(spark, folder)
    return reports.customer_city_drift(store.read_table("legacy"), store.read_model().customers)


def check_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    store = migrated_store(spark, folder)
    return integrity.round_trip_differences(store.read_table("legacy"), store.read_model())


def partition_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per month of sale, counted from the month-partitioned sales table."""
    sales = migrated_model(spark, folder).sales
    return sales.groupBy(F.col("sale_month").alias("month")).agg(F.count(F.lit(1)).alias("n_sales"))


def refresh_model_and_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate into a new store version together with the six business reports.

    The model and its reports become visible to readers at the same commit.
    """
    store = model_store(spark, folder)

    def six_reports(model: normalize.Model) -> dict[str, DataFrame]:
        return {
            "revenue_by_city": reports.revenue_by_city(model),
            "revenue_by_supplier": reports.revenue_by_supplier(model),
            "top_product": reports.top_product(model),
            "full_catalog_customers": reports.full_catalog_customers(model),
            "top_city_by_supplier": reports.top_city_by_supplier(model),
            "top_seller_by_branch": reports.top_seller_by_branch(model),
        }

    version, _ = migrate(
        spark, _history(spark, folder), read_table(spark, folder, "city_registry"), store, six_reports
    )
    names = list(schema.MODEL_TABLES) + [
        "revenue_by_city",
        "revenue_by_supplier",
        "top_product",
        "full_catalog_customers",
        "top_city_by_supplier",
        "top_seller_by_branch",
    ]
    parts = [
        store.read_table(n, version)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count", F.lit(version).alias("version"))
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- builders


def build_cities(spark: SparkSession, folder: str, collation: str | None = None) -> DataFrame:
    return normalize.build_cities(_history(spark, folder), collation)


def merge_cities_into_registry(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.merge_cities(
        read_table(spark, folder, "city_registry"), normalize.build_cities(_history(spark, folder))
    )


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.build_customers(_history(spark, folder))


def build_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.build_suppliers(_history(spark, folder))


def _distinct_history(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One row per sale of the history, with only the columns asked for."""
    return legacy.distinct_by_key(_history(spark, folder).select("sale_id", *columns))


def build_branches(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.build_branches(_distinct_history(spark, folder, "branch_name", "customer_city"))


def build_sellers(spark: SparkSession, folder: str) -> DataFrame:
    history = _history(spark, folder)
    return normalize.build_sellers(history, build_branches(spark, folder))


def build_products(spark: SparkSession, folder: str) -> DataFrame:
    history = _history(spark, folder)
    return normalize.build_products(history, normalize.build_suppliers(history))


def build_sales(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.build_sales(_distinct_history(spark, folder, *schema.SALE_VALUE_COLUMNS))


def check_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.dependency_violations(_history(spark, folder))


def branch_city_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.branch_city_evidence(_distinct_history(spark, folder, "branch_name", "customer_city"))


# ---------------------------------------------------------------- reports


def _model(spark: SparkSession, folder: str, updated: bool) -> normalize.Model:
    return feeds.living_model(spark, folder) if updated else migrated_model(spark, folder)


def revenue_by_city(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.revenue_by_city(_model(spark, folder, updated))


def city_revenue(spark: SparkSession, folder: str, city: str | None = "Río Manso", updated: bool = False) -> DataFrame:
    return reports.city_revenue(_model(spark, folder, updated), city)


def revenue_by_supplier(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.revenue_by_supplier(_model(spark, folder, updated))


def top_product(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.top_product(_model(spark, folder, updated))


def top_product_in_city(spark: SparkSession, folder: str, city: str | None = "Cañaveral", updated: bool = False) -> DataFrame:
    return reports.top_product(_model(spark, folder, updated), city)


def top_product_by_city(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.top_product_by_city(_model(spark, folder, updated))


def full_catalog_customers(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.full_catalog_customers(_model(spark, folder, updated))


def top_city_by_supplier(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.top_city_by_supplier(_model(spark, folder, updated))


def top_seller_by_branch(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.top_seller_by_branch(_model(spark, folder, updated))


def product_totals(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.product_totals(_model(spark, folder, updated))


def sales_in_period(
    spark: SparkSession, folder: str, start: str = "2022-01-01 00:00:00", end: str = "2022-04-01 00:00:00", updated: bool = False
) -> DataFrame:
    return reports.sales_in_period(_model(spark, folder, updated), start, end)


def revenue_by_city_month(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.revenue_by_city_month(_model(spark, folder, updated))


def supplier_revenue_in_period(
    spark: SparkSession, folder: str, start: str = "2023-01-01 00:00:00", end: str = "2023-07-01 00:00:00", updated: bool = False
) -> DataFrame:
    return reports.supplier_revenue_in_period(_model(spark, folder, updated), start, end)


def payment_method_mix(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.payment_method_mix(_model(spark, folder, updated))


def approx_distinct_customers_by_city_month(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.approx_distinct_customers_by_city_month(_model(spark, folder, updated))


def sale_amount_percentiles_by_city(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.sale_amount_percentiles_by_city(_model(spark, folder, updated))


def frequent_products(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return reports.frequent_products(_model(spark, folder, updated))


def products_bought_together(spark: SparkSession, folder: str, updated: bool = False) -> DataFrame:
    return baskets.bought_together(_model(spark, folder, updated).sales)


def forecast_product_demand(
    spark: SparkSession, folder: str, start: str = "2023-10-01", months: int = 3, updated: bool = False
) -> DataFrame:
    """Units that each product is expected to sell in the months from ``start`` on, from the sales before."""
    return forecast.product_demand(_model(spark, folder, updated).sales, start, months)


# ---------------------------------------------------------------- integrity


def _sales_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"pos_history": _history(spark, folder), "pos_short": read_table(spark, folder, "pos_short")}


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.domain_violations(_sales_sources(spark, folder))


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.required_violations(
        _sales_sources(spark, folder), read_table(spark, folder, "directory_changes")
    )


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    t = _sales_sources(spark, folder)
    return integrity.range_violations(t["pos_history"], t["pos_short"])


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.length_report(_sales_sources(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.unique_report(_sales_sources(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.reference_violations(read_table(spark, folder, "pos_short"), migrated_model(spark, folder))


# ---------------------------------------------------------------- sales changes


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return sale_changes.inserted_sales(read_table(spark, folder, "sale_changes"))


def audit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Audit entries of the sales change feed, also appended to the shop's log.

    The changed sales and the rejected inserts are written beside them.
    """
    shop_log(spark, folder)
    return changed_sales(spark, folder).read_table("audit")


def apply_sale_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changed_sales(spark, folder).read_table("sales").select(*schema.SALE_COLUMNS)


def screen_sale_changes(spark: SparkSession, folder: str, all_or_nothing: bool = False) -> DataFrame:
    """Apply the changes of sales that break no rule; returns what became of each change.

    The refused ones are kept with their rules. With ``all_or_nothing``, one refused
    change is an error and no sale is changed.
    """
    judged = screening_of_changes(spark, folder).read_table("outcomes")
    if all_or_nothing:
        screening.require_no_refusal(judged)
    screened_sales(spark, folder)
    return judged


def restore_sales_as_of(spark: SparkSession, folder: str, moment: str = "2024-02-15 00:00:00") -> DataFrame:
    """The sales as they stood at a past moment, by undoing the later entries of the audit log."""
    later = shop_log(spark, folder).read("feed", start=moment)
    return sale_changes.restore(changed_sales(spark, folder).read_table("sales"), later, moment)


def maintain_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per branch and product after the sales feed, updated from its changes; reports read them."""
    model = migrated_model(spark, folder)

    def base(store: ModelStore, version: str) -> None:
        store.write_table(version, "totals", totals.parts_of(model_sales(model), model))

    def build(store: ModelStore, version: str) -> None:
        stored = derived_store(spark, folder, "totals", MODEL_INPUTS, base).read_table("totals")
        changes = totals.changed_parts(changed_sales(spark, folder).read_table("audit"), model)
        current = store.write_table(version, "totals", totals.updated(stored, changes))
        for name, report in totals.reports(current, model).items():
            store.write_table(version, name, report)

    current = derived_store(spark, folder, "changed-totals", ("sale_changes", *MODEL_INPUTS), build)
    return totals.by_branch_and_product(current.read_table("totals"), model)


def _single_change(spark: SparkSession, folder: str, change) -> DataFrame:
    """Write the sales with one change made by hand, and append its entry to the shop's log."""
    removed, added, audit = change(model_sales(migrated_model(spark, folder)))
    store = _run_store(spark, "single")
    version = store.next_version()
    store.write_sales_update(version, _sales_path(spark, folder), removed, added)
    written = store.write_table(version, "audit", audit)
    store.commit(version)
    shop_log(spark, folder).append(f"single-{uuid.uuid4().hex[:12]}", written, ["sale_id"])
    return written


def update_sale_bank(spark: SparkSession, folder: str) -> DataFrame:
    return _single_change(
        spark, folder, lambda s: sale_changes.demo_update_bank(s, DEMO_BANK, DEMO_USER, DEMO_TIME)
    )


def delete_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    return _single_change(spark, folder, lambda s: sale_changes.demo_delete_last(s, DEMO_USER, DEMO_TIME))


# ---------------------------------------------------------------- terminal sales


def load_short_sales(spark: SparkSession, folder: str) -> DataFrame:
    judged = terminal.judge_short(read_table(spark, folder, "pos_short"), migrated_model(spark, folder))
    store = _run_store(spark, "short")
    version = store.next_version()
    accepted = store.write_judged(version, judged, list(schema.SALES_SHORT.fieldNames()))
    store.commit(version)
    return accepted


def merge_short_sales(spark: SparkSession, folder: str) -> DataFrame:
    model = migrated_model(spark, folder)
    judged = terminal.judge_short(read_table(spark, folder, "pos_short"), model)
    inserted = terminal.new_sales(terminal.accepted_short(judged), model_sales(model))
    store = _run_store(spark, "merge")
    version = store.next_version()
    written = store.write_table(version, "inserted", inserted)
    store.write_sales_update(version, _sales_path(spark, folder), written.select("sale_id").limit(0), written)
    store.commit(version)
    return written


# ---------------------------------------------------------------- audit log


def audit_lookup(spark: SparkSession, folder: str, operation: str = "UPDATE", limit: int = 10) -> DataFrame:
    return audit_log.newest_entries(read_table(spark, folder, "audit_history"), operation, limit)


def extend_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier audit log with the entries of the sales change feed appended, kept for later runs."""
    return shop_log(spark, folder).read("earlier", "feed").drop("change_id")


def audit_trail_of_sales(
    spark: SparkSession,
    folder: str,
    sale_ids: Sequence[int] | None = (1, 2, 3),
    start: str | None = "2023-10-01 00:00:00",
    end: str | None = "2024-03-01 00:00:00",
) -> DataFrame:
    """What the lasting audit log holds on some sales, within a period; None doesn't restrict."""
    entries = shop_log(spark, folder).read("earlier", "feed", start=start, end=end).drop("change_id")
    return audit_log.trail(entries, sale_ids, start, end)


def verify_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that changed without an entry in the lasting audit log, up to their present state."""
    entries = shop_log(spark, folder).read("earlier", "feed")
    return audit_log.untraced_changes(entries, changed_sales(spark, folder).read_table("sales"))


def audit_period_activity(
    spark: SparkSession, folder: str, start: str = "2023-10-01 00:00:00", end: str = "2024-01-01 00:00:00"
) -> DataFrame:
    return audit_log.period_activity(read_table(spark, folder, "audit_history"), start, end)


def replay_audit_state(spark: SparkSession, folder: str) -> DataFrame:
    return audit_log.replay_state(read_table(spark, folder, "audit_history"))


# ---------------------------------------------------------------- keys and deletes


def resolve_rename_chains(spark: SparkSession, folder: str) -> DataFrame:
    replayed = keys.replay_renames(migrated_model(spark, folder), read_table(spark, folder, "key_renames"))
    return keys.final_keys(replayed)


def cascade_key_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply key corrections; write the renamed dimensions and sales; return the sales keys."""
    model = migrated_model(spark, folder)
    renames = read_table(spark, folder, "key_renames")
    replayed = checkpoint_once(keys.replay_renames(model, renames))
    mapping = keys.final_keys(replayed)
    rekeyed = checkpoint_once(keys.rekeyed_sales(model_sales(model), mapping))
    store = _run_store(spark, "renames")
    version = store.next_version()
    renamed = keys.rename_dimensions(model, mapping)
    for table in ("customers", "sellers", "products"):
        store.write_table(version, table, getattr(renamed, table))
    store.write_table(version, "refused_renames", keys.refused_renames(renames, replayed))
    store.write_sales_update(version, _sales_path(spark, folder), rekeyed, keys.with_new_references(rekeyed))
    store.commit(version)
    return store.read_table("sales").select("sale_id", "customer_id", "seller_id", "product_id")


def restrict_delete(spark: SparkSession, folder: str) -> DataFrame:
    return keys.judge_deletes(migrated_model(spark, folder), read_table(spark, folder, "directory_changes"))


# ---------------------------------------------------------------- directory feed


def _apply_directory(spark: SparkSession, folder: str) -> ModelStore:
    """The four dimensions after the directory feed and its rejections, built once for all jobs below."""

    def build(store: ModelStore, version: str) -> None:
        result = directory.apply_feed(migrated_model(spark, folder), read_table(spark, folder, "directory_changes"))
        for name, df in result.tables.items():
            store.write_table(version, name, df)
        store.write_table(version, "rejected_changes", result.rejected)

    return derived_store(spark, folder, "directory", ("directory_changes", *MODEL_INPUTS), build)


def apply_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _apply_directory(spark, folder).read_table("customers")


def apply_supplier_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _apply_directory(spark, folder).read_table("suppliers")


def apply_branch_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _apply_directory(spark, folder).read_table("branches")


def register_directory_cities(spark: SparkSession, folder: str) -> DataFrame:
    return _apply_directory(spark, folder).read_table("cities")


def directory_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Directory changes that were not applied, with the reason (key exists,
    absent, name missing, referenced, pair exists)."""
    return _apply_directory(spark, folder).read_table("rejected_changes")


def branch_move_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers and sales that change city because the directory feed moves their branch."""
    return directory.branch_move_impact(migrated_model(spark, folder), _apply_directory(spark, folder).read_table("branches"))


def sale_change_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts of the sales feed that were refused because the sale already existed."""
    return changed_sales(spark, folder).read_table("rejected_inserts")


# ---------------------------------------------------------------- versions and corrections


def _version_history(spark: SparkSession, folder: str) -> DataFrame:
    def build(store: ModelStore, version: str) -> None:
        store.write_table(version, "versions", versions.version_history(migrated_store(spark, folder).read_table("legacy")))

    return derived_store(spark, folder, "versions", MODEL_INPUTS, build).read_table("versions")


def migrate_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer, seller and product, kept beside the model."""
    return _version_history(spark, folder)


def attribute_terminal_sales(spark: SparkSession, folder: str) -> DataFrame:
    """New terminal sales with the names, branch and supplier that held when they were made."""
    return versions.attributed_sales(merge_short_sales(spark, folder), _version_history(spark, folder))


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge customers whose document was typed in several ways; write them, their sales and all spellings."""
    migrated = migrated_store(spark, folder)
    store = _run_store(spark, "customers")
    version = store.next_version()
    spellings = store.write_table(version, "spellings", corrections.customer_spellings(migrated.read_table("legacy")))
    merged = store.write_table(version, "merged_customers", corrections.merged_customers(spellings))
    store.write_table(version, "customers", merged.select(*schema.CUSTOMERS.fieldNames()))
    moved = checkpoint_once(corrections.sales_to_move(migrated.read_table("sales"), spellings))
    store.write_sales_update(version, _sales_path(spark, folder), moved, moved)
    store.commit(version)
    return merged


def rename_cities(spark: SparkSession, folder: str, renames: Sequence[tuple[str, str]] = CITY_RENAMES) -> DataFrame:
    """Rename cities with all customers, suppliers and branches in them; refused renames are kept with their reason."""
    model = migrated_model(spark, folder)
    names, refused = corrections.judge_city_renames(model.cities, renames)
    store = _run_store(spark, "cities")
    version = store.next_version()
    tables = {name: store.write_table(version, name, df) for name, df in corrections.rename_cities(model, names).items()}
    store.write_table(version, "refused_renames", spark.createDataFrame(refused, "old_name string, new_name string, reason string"))
    store.commit(version)
    keys_of = {"customers": "customer_id", "suppliers": "supplier_name", "branches": "branch_name"}
    parts = [tables[t].select(F.lit(t).alias("table_name"), F.col(key).alias("row_key"), "city") for t, key in keys_of.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def unify_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Give each city one spelling after the directory feed; write the tables that name cities; return all spellings."""
    changed = _apply_directory(spark, folder)
    tables = {name: changed.read_table(name) for name in ("cities", "customers", "suppliers", "branches")}
    store = _run_store(spark, "spellings")
    version = store.next_version()
    spellings = corrections.city_spellings(tables, read_table(spark, folder, "city_registry"))
    spellings = store.write_table(version, "spellings", spellings)
    for name, df in corrections.unify_cities(tables, migrated_model(spark, folder).sellers, spellings).items():
        store.write_table(version, name, df)
    store.commit(version)
    return spellings


# ---------------------------------------------------------------- all feeds


def update_model_from_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the living model up to date with every feed; returns its sales.

    Reports read it with ``updated=True``.
    """
    return model_sales(feeds.update_from_feeds(spark, folder))


def insert_customer(
    spark: SparkSession,
    folder: str,
    customer_id: str | None = "999999999",
    name: str | None = "Cliente Demo",
    phone: str | None = "3000000000",
    city: str | None = "Popayán",
) -> DataFrame:
    """Insert one customer, and their city if it is unknown, into the living model; returns the customer with that id."""
    feeds.insert_row(spark, folder, "customer", customer_id, name, phone, city)
    model = feeds.living_model(spark, folder)
    return (
        model.customers.where(F.col("customer_id") == F.lit(customer_id))
        .join(model.cities, "city", "left")
        .select("customer_id", "customer_name", "customer_phone", "city", "state")
    )
