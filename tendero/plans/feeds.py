"""One living model that all feeds keep up to date.

The first run starts from the migrated model; each later run starts from the
version that the last one left. A run judges only what no run has judged before:
a ledger in every version lists the changes, terminal rows and renames that it
took in, so running again, or after a stop, changes nothing, and a deleted sale does
not come back. The feeds are applied in this order, each to what the one before left:

1. customers, suppliers, branches and the cities they name;
2. terminal sales;
3. changes of sales, those from the terminals included;
4. key corrections, with all sales that refer to the keys.

The run writes the seven tables as one version that readers see once it is complete,
beside it what was refused and why, sales whose customer, seller or product is
missing, and the audit entries of every sale that was added, changed or removed. Those
are then appended to the shop's audit log, by the next run if this one is stopped.
Only the months of sales that change are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero import schema
from tendero.functions.columns import image_of
from tendero.operators.relational import checkpoint_once, written_once
from tendero.plans import directory, keys, sale_changes, terminal
from tendero.plans.audit_log import AuditLog
from tendero.plans.model_cache import MODEL_INPUTS, migrated_store
from tendero.plans.normalize import Model
from tendero.plans.sales_feed import shop_log
from tendero.session import lasting_root
from tendero.sources import fs
from tendero.sources.store import ModelStore, model_sales
from tendero.sources.tables import read_table, table_path

# Each feed's column that tells its rows apart. Terminal rows may share an id, so their
# content counts too.
FEED_IDS = {"directory_changes": "change_id", "pos_short": "sale_id", "sale_changes": "change_id", "key_renames": "rename_id"}
LEDGER = "feed string, id long, content long"
REFERENCES = {"customers": "customer_id", "sellers": "seller_id", "products": "product_id"}


def living_store(spark: SparkSession, folder: str) -> ModelStore:
    key = fs.fingerprint(spark, [table_path(folder, t) for t in MODEL_INPUTS])
    return ModelStore(spark, f"{lasting_root(spark)}/living-{key}")


def living_model(spark: SparkSession, folder: str) -> Model:
    """The model as the feeds left it, or as it was migrated if no feed was applied yet."""
    return living_store(spark, folder).read_model() or migrated_store(spark, folder).read_model()


def _marked(feed: DataFrame, name: str) -> DataFrame:
    content = F.xxhash64(*feed.columns) if name == "pos_short" else F.lit(0).cast("long")
    return feed.select("*", F.col(FEED_IDS[name]).alias("_id"), content.alias("_content"))


def _unjudged(feed: DataFrame, name: str, ledger: DataFrame | None) -> DataFrame:
    """Rows of the feed that no run has taken in yet, with their ledger columns."""
    rows = _marked(feed, name)
    if ledger is None:
        return rows
    seen = ledger.where(F.col("feed") == name).select(F.col("id").alias("_id"), F.col("content").alias("_content"))
    return rows.join(seen, ["_id", "_content"], "left_anti")


def _ledger(store: ModelStore) -> DataFrame | None:
    paths = [store.path(version, "ledger") for version in store.committed()]
    return store.spark.read.schema(LEDGER).parquet(*paths) if paths else None


def _image(**renamed: str) -> Column:
    """Image of a sale whose values lie in its own columns or in those named instead."""
    return image_of({c: F.col(renamed.get(c, c)) for c in schema.SALE_COLUMNS})


def entries_of(sales: DataFrame, step: int, operation: str, before: Column, after: Column, by: str, at: Column) -> DataFrame:
    """Audit entries of sales that a feed without entries of its own has changed."""
    return sales.select(
        F.lit(None).cast("long").alias("change_id"),
        F.lit(operation).alias("operation"),
        "sale_id",
        before.alias("before_json"),
        after.alias("after_json"),
        F.lit(by).alias("changed_by"),
        at.alias("changed_at"),
        F.lit(step).alias("step"),
    )


def missing_references(model: Model) -> DataFrame:
    """Sales whose customer, seller or product is not in the model; one row per missing key and sale."""
    found = []
    for table, column in REFERENCES.items():
        used = model.sales.where(F.col(column).isNotNull())
        missing = used.select(column).distinct().join(getattr(model, table).select(column), column, "left_anti")
        missing = written_once(missing, "missing-keys")
        found.append(
            used.join(missing, column, "left_semi").select("sale_id", F.lit(table).alias("table_name"), F.col(column).alias("key"))
        )
    return reduce(DataFrame.unionByName, found)


def update_from_feeds(spark: SparkSession, folder: str, at: str | None = None) -> Model:
    """Apply everything new in the feeds of ``folder``; returns the model afterwards.

    ``at`` is the time that audit entries carry when their feed gives none: now, if not given.
    """
    store, log = living_store(spark, folder), shop_log(spark, folder)
    append_updates(store, log)
    ledger = _ledger(store)
    new = {name: checkpoint_once(_unjudged(read_table(spark, folder, name), name, ledger)) for name in FEED_IDS}
    if store.current() is not None and all(rows.isEmpty() for rows in new.values()):
        return store.read_model()
    _write_version(spark, folder, store, new, F.lit(at).cast("timestamp_ntz") if at else F.localtimestamp())
    append_updates(store, log)
    return store.read_model()


def insert_row(
    spark: SparkSession, folder: str, entity: str, key: str | None, name: str | None, phone: str | None, city: str | None
) -> str | None:
    """Insert one customer, supplier or branch into the living model; returns why it was refused, or None.

    The row is judged as an insert of the directory feed is, and its city is registered
    with it. A refused insert writes nothing.
    """
    limits = {"customer": ("customer_id", "customer_name"), "supplier": ("supplier_name",) * 2, "branch": ("branch_name",) * 2}
    columns = (*limits[entity], "customer_phone", "customer_city")
    if key is None:
        return "key_missing"
    if any(value is not None and len(value) > schema.TEXT_LIMITS[column] for value, column in zip((key, name, phone, city), columns)):
        return "too_long"
    store = living_store(spark, folder)
    # Below all ids of the feed, and another one for each version.
    change_id = -1 - len(store.committed())
    feed = spark.createDataFrame([(change_id, None, entity, "INSERT", key, name, phone, city)], schema.DIRECTORY_CHANGES)
    refused = directory.apply_feed(living_model(spark, folder), feed).rejected.first()
    if refused is not None:
        return refused["reason"]
    new = {n: _unjudged(spark.createDataFrame([], schema.SOURCES[n]), n, None) for n in FEED_IDS}
    new["directory_changes"] = _unjudged(feed, "directory_changes", None)
    _write_version(spark, folder, store, new, F.localtimestamp())
    append_updates(store, shop_log(spark, folder))
    return None


def append_updates(store: ModelStore, log: AuditLog, kind: str = "update") -> None:
    """Append the audit entries of every version to the log, unless they are there."""
    for version in store.committed():
        part = f"{kind}-{store.name().split('-', 1)[1]}-{version}"
        if part not in log.parts(kind):
            log.append(part, store.read_table("audit", version), ["step", "change_id", "sale_id"])


def _write_version(spark: SparkSession, folder: str, store: ModelStore, new: dict[str, DataFrame], at: Column) -> None:
    before = store if store.current() else migrated_store(spark, folder)
    model, sales_path = before.read_model(), before.path(before.current(), "sales")
    version = store.next_version()
    columns = {name: schema.SOURCES[name].fieldNames() for name in new}

    # Customers, suppliers, branches, cities.
    given = {}
    if before is store:
        given = {row["table_name"]: row["highest_id"] for row in store.read_table("given_ids").collect()}
    result = directory.apply_feed(model, new["directory_changes"].select(*columns["directory_changes"]), given)
    dimensions = {name: checkpoint_once(df) for name, df in result.tables.items()}
    store.write_table(version, "rejected_directory_changes", result.rejected)
    highest = []
    for table, id_column in (("suppliers", "supplier_id"), ("branches", "branch_id")):
        top = max(given.get(table, 0), getattr(model, table).agg(F.max(id_column)).first()[0] or 0)
        highest.append((table, top + result.inserts[table].count()))
    store.write_table(version, "given_ids", spark.createDataFrame(highest, "table_name string, highest_id long"))
    model = model.replace(**dimensions)

    # Terminal sales.
    judged = checkpoint_once(terminal.judge_short(new["pos_short"].select(*columns["pos_short"]), model))
    store.write_table(version, "rejected_terminal_sales", terminal.rejected_short(judged))
    stored = model_sales(model)
    inserted = checkpoint_once(terminal.new_sales(terminal.accepted_short(judged), stored))

    # Changes of sales.
    changes = new["sale_changes"].select(*columns["sale_changes"])
    folded = written_once(sale_changes.fold_changes(stored.unionByName(inserted), changes), "folded-changes")
    store.write_table(version, "rejected_sale_changes", sale_changes.rejected_inserts(folded))
    changed_ids, changed = sale_changes.sales_delta(folded)
    changed_ids = written_once(changed_ids, "changed-ids")
    added = changed.unionByName(inserted.join(changed_ids, "sale_id", "left_anti"))

    # Key corrections, also for sales that no feed has touched.
    renames = new["key_renames"].select(*columns["key_renames"])
    replayed = checkpoint_once(keys.replay_renames(model, renames))
    store.write_table(version, "refused_renames", keys.refused_renames(renames, replayed))
    mapping = checkpoint_once(keys.final_keys(replayed))
    untouched = stored.join(changed_ids, "sale_id", "left_anti")
    rekeyed = checkpoint_once(
        keys.rekeyed_sales(untouched.withColumn("stored", F.lit(True)).unionByName(added.withColumn("stored", F.lit(False))), mapping)
    )
    removed = changed_ids.unionByName(rekeyed.where("stored").select("sale_id"))
    written = added.join(rekeyed.select("sale_id"), "sale_id", "left_anti").unionByName(
        keys.with_new_references(rekeyed)
    )

    store.write_sales_update(version, sales_path, removed, written)
    renamed = keys.rename_dimensions(model, mapping)
    for name in schema.MODEL_TABLES:
        if name != "sales":
            store.write_table(version, name, getattr(renamed, name))

    none = F.lit(None).cast("string")
    entries = [
        entries_of(inserted, 1, "INSERT", none, _image(), "terminal", at),
        sale_changes.audit_entries(folded).withColumn("step", F.lit(2)),
        entries_of(rekeyed, 3, "UPDATE", _image(), _image(**{c: f"new_{c}" for c in REFERENCES.values()}), "key correction", at),
    ]
    store.write_table(version, "audit", reduce(DataFrame.unionByName, entries))
    store.write_table(version, "missing_references", missing_references(store.read_model(version)))
    taken = [
        rows.select(F.lit(name).alias("feed"), F.col("_id").alias("id"), F.col("_content").alias("content")).distinct()
        for name, rows in new.items()
    ]
    store.write_table(version, "ledger", reduce(DataFrame.unionByName, taken))
    store.commit(version)
