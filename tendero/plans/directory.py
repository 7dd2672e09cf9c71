"""Applying the directory feed (customers, suppliers, branches).

Changes are taken once per ``change_id`` and applied per key in
``change_id`` order, whatever their arrival order. Acceptance depends only
on the key's own history, so every key is folded in parallel:

* customers and suppliers hold one row per key, so their fold is a
  running "last value set" scan (existence = last accepted insert or
  delete; values = last accepted insert or update), run per key, and in blocks
  of change ids if a very busy key has to spread over tasks;
* branches may hold several rows per name (one per city), so each name is
  folded by a small Python function over that name's changes only.

New suppliers and branches get consecutive ids in ``change_id`` order, above the
highest id that exists or was given before, so the id of a deleted row is never
given again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tendero import schema
from tendero.functions.columns import amount, as_revenue
from tendero.operators.ordered import chunked_last_set, has_busy_key
from tendero.operators.relational import number_in_order, scalar_or, written_once
from tendero.plans.normalize import Model
from tendero.session import ship_package
from tendero.sources.store import model_sales


# A key with more changes than this is folded in blocks of as many change ids.
CHUNK_SIZE = 1_000_000


def entity_changes(directory: DataFrame, entity: str) -> DataFrame:
    """The feed of one entity, one row per change_id."""
    return directory.where(F.col("entity") == entity).dropDuplicates(["change_id"])


def _base_events(base: DataFrame, key: str, value_cols: dict[str, str]) -> DataFrame:
    return base.select(
        F.col(key).alias("entity_key"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit("BASE").alias("operation"),
        *[F.col(src).alias(dst) for dst, src in value_cols.items()],
    )


def _fold_single_row(events: DataFrame, referenced: DataFrame, needs_name: bool, busy: bool) -> DataFrame:
    """Per-key fold for tables with one row per key.

    ``events`` has entity_key, change_id, operation, name, phone, city,
    base_id (BASE rows first). Adds exists_before, accepted, reason,
    current values and the current incarnation (base id or insert change).
    ``busy`` tells that a key has too many changes for one task.
    """
    ev = events.join(referenced.withColumn("referenced", F.lit(True)), "entity_key", "left").withColumn(
        "referenced", F.coalesce("referenced", F.lit(False))
    )
    op = F.col("operation")
    named = F.col("name").isNotNull() if needs_name else F.lit(True)
    setter = (
        F.when(op == "BASE", F.lit(True))
        .when((op == "INSERT") & named, F.lit(True))
        .when((op == "DELETE") & ~F.col("referenced"), F.lit(False))
    )
    chunk = F.coalesce(F.floor(F.col("change_id") / F.lit(CHUNK_SIZE)), F.lit(-1)).cast("long") if busy else None
    ev = chunked_last_set(ev, "entity_key", "change_id", chunk, {"exists": (setter.isNotNull(), setter)})
    ev = ev.withColumn("exists_before", F.coalesce("exists_before", F.lit(False))).withColumn(
        "exists_after", F.coalesce("exists_after", F.lit(False))
    )
    accepted = (
        F.when(op == "INSERT", named & ~F.col("exists_before"))
        .when(op == "UPDATE", named & F.col("exists_before"))
        .when(op == "DELETE", F.col("exists_before") & ~F.col("referenced"))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(op.isin("INSERT", "UPDATE") & ~named, F.lit("name_missing"))
        .when((op == "INSERT") & F.col("exists_before"), F.lit("key_exists"))
        .when(op.isin("UPDATE", "DELETE") & ~F.col("exists_before"), F.lit("absent"))
        .when((op == "DELETE") & F.col("referenced"), F.lit("referenced"))
    )
    ev = ev.withColumn("accepted", accepted).withColumn("reason", F.when(~F.col("accepted"), reason))
    sets = (op == "BASE") | (op.isin("INSERT", "UPDATE") & F.col("accepted"))
    born = (op == "BASE") | ((op == "INSERT") & F.col("accepted"))
    incarnation = F.struct(F.col("base_id").alias("base_id"), F.col("change_id").alias("insert_change"))
    ev = chunked_last_set(
        ev,
        "entity_key",
        "change_id",
        chunk,
        {
            "cur_name": (sets, F.col("name")),
            "cur_phone": (sets, F.col("phone")),
            "cur_city": (sets, F.col("city")),
            "incarnation": (born, incarnation),
        },
    )
    for c in ("cur_name", "cur_phone", "cur_city"):
        ev = ev.withColumnRenamed(f"{c}_after", c).drop(f"{c}_before")
    ev = ev.withColumnRenamed("incarnation_after", "incarnation")
    return ev


def _last_per_key(folded: DataFrame) -> DataFrame:
    w = Window.partitionBy("entity_key").orderBy(F.col("change_id").desc_nulls_last())
    return folded.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


# ---------------------------------------------------------------- customers


def fold_customers(model: Model, directory: DataFrame) -> DataFrame:
    feed = entity_changes(directory, "customer")
    keys = feed.select("entity_key").distinct()
    base = model.customers.join(keys.withColumnRenamed("entity_key", "customer_id"), "customer_id", "left_semi")
    base_ev = _base_events(
        base,
        "customer_id",
        {"name": "customer_name", "phone": "customer_phone", "city": "city"},
    ).withColumn("base_id", F.lit(None).cast("long"))
    events = feed.select(
        "entity_key", "change_id", "operation", "name", "phone", "city", F.lit(None).cast("long").alias("base_id")
    ).unionByName(base_ev)
    # Only a deletion asks whether sales refer to the customer.
    deleted = feed.where(F.col("operation") == "DELETE").select("entity_key").distinct()
    buyers = model_sales(model).select(F.col("customer_id").alias("entity_key")).distinct()
    referenced = buyers.join(deleted, "entity_key", "left_semi")
    return _fold_single_row(events, referenced, needs_name=True, busy=has_busy_key(feed, "entity_key", CHUNK_SIZE))


def customers_after(model: Model, folded: DataFrame) -> DataFrame:
    last = _last_per_key(folded)
    untouched = model.customers.join(
        last.select(F.col("entity_key").alias("customer_id")), "customer_id", "left_anti"
    )
    changed = last.where(F.col("exists_after")).select(
        F.col("entity_key").alias("customer_id"),
        F.col("cur_name").alias("customer_name"),
        F.col("cur_phone").alias("customer_phone"),
        F.col("cur_city").alias("city"),
    )
    return untouched.select(*schema.CUSTOMERS.fieldNames()).unionByName(changed)


# ---------------------------------------------------------------- suppliers


def fold_suppliers(model: Model, directory: DataFrame) -> DataFrame:
    feed = entity_changes(directory, "supplier")
    keys = feed.select("entity_key").distinct()
    base = model.suppliers.join(keys.withColumnRenamed("entity_key", "supplier_name"), "supplier_name", "left_semi")
    base_ev = base.select(
        F.col("supplier_name").alias("entity_key"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit("BASE").alias("operation"),
        F.col("supplier_name").alias("name"),
        F.lit(None).cast("string").alias("phone"),
        "city",
        F.col("supplier_id").alias("base_id"),
    )
    events = feed.select(
        "entity_key", "change_id", "operation", "name", "phone", "city", F.lit(None).cast("long").alias("base_id")
    ).unionByName(base_ev)
    referenced = (
        model.products.select("supplier_id")
        .distinct()
        .join(base.select("supplier_id", F.col("supplier_name").alias("entity_key")), "supplier_id")
        .select("entity_key")
    )
    return _fold_single_row(events, referenced, needs_name=False, busy=has_busy_key(feed, "entity_key", CHUNK_SIZE))


def new_ids(existing_ids: DataFrame, id_col: str, inserts: DataFrame, given: int = 0) -> DataFrame:
    """(change_id, new_id) for accepted inserts: above every id that exists or was ever given.

    ``given`` is the highest id given before that may have been deleted since.
    """
    highest = max(given, int(scalar_or(existing_ids, F.max(id_col), 0)))
    return number_in_order(inserts.select("change_id"), ["change_id"], "new_id", highest).select("change_id", "new_id")


def accepted_inserts(folded: DataFrame) -> DataFrame:
    rows = folded.where(F.col("kind") == "decision") if "kind" in folded.columns else folded
    return rows.where(F.col("accepted") & (F.col("operation") == "INSERT"))


def suppliers_after(model: Model, folded: DataFrame, given: int = 0) -> DataFrame:
    ids = new_ids(model.suppliers, "supplier_id", accepted_inserts(folded), given)
    last = _last_per_key(folded)
    untouched = model.suppliers.join(
        last.select(F.col("entity_key").alias("supplier_name")), "supplier_name", "left_anti"
    )
    changed = (
        last.where(F.col("exists_after"))
        .join(ids.withColumnRenamed("change_id", "_ins"), F.col("incarnation.insert_change") == F.col("_ins"), "left")
        .select(
            F.coalesce(F.col("incarnation.base_id"), F.col("new_id")).alias("supplier_id"),
            F.col("entity_key").alias("supplier_name"),
            F.col("cur_city").alias("city"),
        )
    )
    return untouched.select(*schema.SUPPLIERS.fieldNames()).unionByName(changed)


# ---------------------------------------------------------------- branches

BRANCH_FOLD_SCHEMA = (
    "array<struct<kind string, change_id long, operation string, accepted boolean, reason string, "
    "city string, base_id long, insert_change long>>"
)


def _fold_branch_name(rows: list[Row]) -> list[tuple]:
    """Fold one branch name's changes; rows = its base branches and its changes."""
    changes = sorted((r for r in rows if r.operation != "BASE"), key=lambda r: r.change_id)
    live = [
        {"base_id": r.base_id, "insert_change": None, "city": r.city, "referenced": r.referenced}
        for r in rows
        if r.operation == "BASE"
    ]
    out = []

    def emit(kind, ch=None, op=None, ok=None, reason=None, city=None, base_id=None, ins=None):
        out.append((kind, ch, op, ok, reason, city, base_id, ins))

    for c in changes:
        cid, city, named = c.change_id, c.city, c.name is not None
        if c.operation == "INSERT":
            clash = city is not None and any(r["city"] == city for r in live)
            if not named or clash:
                emit("decision", cid, c.operation, False, "name_missing" if not named else "pair_exists")
                continue
            live.append({"base_id": None, "insert_change": cid, "city": city, "referenced": False})
            emit("decision", cid, c.operation, True, None, city)
        elif c.operation == "UPDATE":
            if not named:
                emit("decision", cid, c.operation, False, "name_missing")
            elif not live:
                emit("decision", cid, c.operation, False, "absent")
            elif len(live) > 1 and city is not None:
                emit("decision", cid, c.operation, False, "pair_exists")
            else:
                for r in live:
                    r["city"] = city
                emit("decision", cid, c.operation, True, None, city)
        elif c.operation == "DELETE":
            gone = [r for r in live if not r["referenced"]]
            if not gone:
                emit("decision", cid, c.operation, False, "absent" if not live else "referenced")
                continue
            live = [r for r in live if r["referenced"]]
            emit("decision", cid, c.operation, True)
        else:
            emit("decision", cid, c.operation, False, "unknown_operation")
    for r in live:
        emit("row", city=r["city"], base_id=r["base_id"], ins=r["insert_change"])
    return out


def fold_branches(model: Model, directory: DataFrame) -> DataFrame:
    feed = entity_changes(directory, "branch")
    keys = feed.select("entity_key").distinct()
    base = model.branches.join(keys.withColumnRenamed("entity_key", "branch_name"), "branch_name", "left_semi")
    used = model.sellers.where(F.col("branch_id").isNotNull()).select("branch_id").distinct()
    base = base.join(used.withColumn("referenced", F.lit(True)), "branch_id", "left")
    base_ev = base.select(
        F.col("branch_name").alias("entity_key"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit("BASE").alias("operation"),
        F.col("branch_name").alias("name"),
        "city",
        F.col("branch_id").alias("base_id"),
        F.coalesce("referenced", F.lit(False)).alias("referenced"),
    )
    events = feed.select(
        "entity_key",
        "change_id",
        "operation",
        "name",
        "city",
        F.lit(None).cast("long").alias("base_id"),
        F.lit(False).alias("referenced"),
    ).unionByName(base_ev)
    ship_package(events.sparkSession)
    per_name = events.groupBy("entity_key").agg(
        F.collect_list(F.struct("operation", "change_id", "name", "city", "base_id", "referenced")).alias("rows")
    )
    fold = F.udf(lambda rows: _fold_branch_name(rows), BRANCH_FOLD_SCHEMA)
    return per_name.select("entity_key", F.inline(fold("rows")))


def branches_after(model: Model, folded: DataFrame, given: int = 0) -> DataFrame:
    ids = new_ids(model.branches, "branch_id", accepted_inserts(folded), given)
    touched = folded.select(F.col("entity_key").alias("branch_name")).distinct()
    untouched = model.branches.join(touched, "branch_name", "left_anti")
    rows = (
        folded.where(F.col("kind") == "row")
        .join(ids.withColumnRenamed("change_id", "_ins"), F.col("insert_change") == F.col("_ins"), "left")
        .select(
            F.coalesce("base_id", "new_id").alias("branch_id"),
            F.col("entity_key").alias("branch_name"),
            "city",
        )
    )
    return untouched.select(*schema.BRANCHES.fieldNames()).unionByName(rows)


# ---------------------------------------------------------------- cities


def accepted_cities(customers: DataFrame, suppliers: DataFrame, branches: DataFrame) -> DataFrame:
    """Cities named by accepted inserts and updates of the three entities."""

    def single(folded: DataFrame) -> DataFrame:
        return folded.where(
            F.col("accepted") & F.col("operation").isin("INSERT", "UPDATE") & F.col("city").isNotNull()
        ).select("city")

    multi = branches.where(
        (F.col("kind") == "decision")
        & F.col("accepted")
        & F.col("operation").isin("INSERT", "UPDATE")
        & F.col("city").isNotNull()
    ).select("city")
    return single(customers).unionByName(single(suppliers)).unionByName(multi).distinct()


def register_cities(cities: DataFrame, named: DataFrame) -> DataFrame:
    """Cities plus each named city not yet registered, with the placeholder state."""
    new = named.join(cities.select("city"), "city", "left_anti").select(
        "city", F.lit(schema.PLACEHOLDER_STATE).alias("state")
    )
    return cities.select("city", "state").unionByName(new)


def rejected_changes(customers: DataFrame, suppliers: DataFrame, branches: DataFrame) -> DataFrame:
    """Rejected directory changes with their reason."""

    def pick(folded: DataFrame, entity: str) -> DataFrame:
        return folded.where((F.col("operation") != "BASE") & ~F.col("accepted")).select(
            "change_id", F.lit(entity).alias("entity"), "entity_key", "operation", "reason"
        )

    multi = branches.where((F.col("kind") == "decision") & ~F.col("accepted")).select(
        "change_id", F.lit("branch").alias("entity"), "entity_key", "operation", "reason"
    )
    return pick(customers, "customer").unionByName(pick(suppliers, "supplier")).unionByName(multi)


@dataclass(frozen=True)
class FeedResult:
    """The dimensions after a feed, its rejected changes, and the inserts that took a new id."""

    tables: dict[str, DataFrame]
    rejected: DataFrame
    inserts: dict[str, DataFrame]


def fold_feed(model: Model, feed: DataFrame) -> dict[str, DataFrame]:
    """The folded changes of each entity; write them before several outputs read them."""
    return {
        "customers": fold_customers(model, feed),
        "suppliers": fold_suppliers(model, feed),
        "branches": fold_branches(model, feed),
    }


def result_of(model: Model, folds: dict[str, DataFrame], given: dict[str, int] | None = None) -> FeedResult:
    """The model's dimensions after the folded changes; ``given`` holds the highest supplier and branch ids given before."""
    given = given or {}
    customers, suppliers, branches = folds["customers"], folds["suppliers"], folds["branches"]
    tables = {
        "cities": register_cities(model.cities, accepted_cities(customers, suppliers, branches)),
        "customers": customers_after(model, customers),
        "suppliers": suppliers_after(model, suppliers, given.get("suppliers", 0)),
        "branches": branches_after(model, branches, given.get("branches", 0)),
    }
    inserts = {"suppliers": accepted_inserts(suppliers), "branches": accepted_inserts(branches)}
    return FeedResult(tables, rejected_changes(customers, suppliers, branches), inserts)


def apply_feed(model: Model, feed: DataFrame, given: dict[str, int] | None = None) -> FeedResult:
    """Apply the whole directory feed to the model's dimensions."""
    folds = {name: written_once(folded, f"folded-{name}") for name, folded in fold_feed(model, feed).items()}
    return result_of(model, folds, given)


def branch_move_impact(model: Model, branches: DataFrame) -> DataFrame:
    """Sellers (and their sales) whose branch city the directory feed changes.

    A branch moves when it keeps its id and name but its city differs from
    the model's (NULL-safe). Each seller of a moved branch is listed with
    its number of sales and revenue, which now count for the new city.
    Sales are summed per seller before the join, so the fact is never
    shuffled whole; the moved branches are a small slice of a dimension.
    """
    old = model.branches.select("branch_id", "branch_name", F.col("city").alias("old_city"))
    new = branches.select("branch_id", "branch_name", F.col("city").alias("new_city"))
    moved = old.join(new, ["branch_id", "branch_name"]).where(~F.col("old_city").eqNullSafe(F.col("new_city")))
    per_seller = (
        model.sales.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum(amount()).alias("revenue"))
    )
    return (
        moved.join(model.sellers.select("seller_id", "branch_id"), "branch_id")
        .join(per_seller, "seller_id", "left")
        .select(
            "branch_id",
            "branch_name",
            "old_city",
            "new_city",
            "seller_id",
            F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"),
            as_revenue(F.coalesce("revenue", F.lit(0))).alias("revenue"),
        )
    )
