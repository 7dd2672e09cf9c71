"""Natural-key corrections and delete restrictions.

Renames apply one at a time in (requested_at, rename_id) order; a rename
(old -> new) applies when ``old`` is a key of the entity's table at that
moment and ``new`` is not. Renames only interact through shared keys, so
the rename graph is split into connected components (hooking and pointer
jumping, a few joins per round, rounds logarithmic in the longest chain)
and every component is replayed on its own, in parallel. The replay sees only the
component's renames and whether each of its keys exists in the model.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero import schema
from tendero.operators.relational import checkpoint_once
from tendero.plans.normalize import Model
from tendero.session import ship_package
from tendero.sources.store import model_sales

ENTITY_TABLES = {"customer": ("customers", "customer_id"), "seller": ("sellers", "seller_id"), "product": ("products", "product_id")}


def rename_components(renames: DataFrame) -> DataFrame:
    """(entity, key, component) for every key named by a rename.

    The component is the smallest key reachable over renames in either
    direction. Labels act as parent pointers: each round, every rename
    offers the smaller label of its two keys to both keys and to both of
    their labels (hooking one tree under the other), then every key takes
    its label's label (pointer jumping). Long chains thus settle in a
    number of rounds logarithmic in their length; rounds repeat until no
    label moves.
    """
    edges = checkpoint_once(renames.select("entity", F.col("old_key").alias("a"), F.col("new_key").alias("b")).distinct())
    keys = edges.select("entity", F.col("a").alias("key")).unionByName(edges.select("entity", F.col("b").alias("key")))
    labels = checkpoint_once(keys.distinct().withColumn("component", F.col("key")))
    while True:
        ends = edges.join(labels.select("entity", F.col("key").alias("a"), F.col("component").alias("la")), ["entity", "a"]).join(
            labels.select("entity", F.col("key").alias("b"), F.col("component").alias("lb")), ["entity", "b"]
        )
        offered = (
            ends.select(
                "entity",
                F.explode(F.array("a", "b", "la", "lb")).alias("key"),
                F.least("la", "lb").alias("offer"),
            )
            .groupBy("entity", "key")
            .agg(F.min("offer").alias("offer"))
        )
        lowered = labels.join(offered, ["entity", "key"], "left").select(
            "entity", "key", F.least("component", F.coalesce("offer", "component")).alias("component")
        )
        parents = lowered.select("entity", F.col("key").alias("component"), F.col("component").alias("grand"))
        updated = checkpoint_once(
            lowered.join(parents, ["entity", "component"], "left").select(
                "entity", "key", F.least("component", F.coalesce("grand", "component")).alias("component")
            )
        )
        moved = updated.join(labels.withColumnRenamed("component", "before"), ["entity", "key"]).where(
            F.col("component") != F.col("before")
        )
        labels = updated
        if moved.isEmpty():
            return labels


def key_existence(model: Model, keys: DataFrame) -> DataFrame:
    """(entity, key, exists) for the keys named by renames."""
    parts = []
    for entity, (table, column) in ENTITY_TABLES.items():
        mine = keys.where(F.col("entity") == entity)
        known = (
            getattr(model, table)
            .select(F.col(column).alias("key"))
            .join(mine.select("key").distinct(), "key", "left_semi")
            .distinct()
        )
        parts.append(
            mine.join(known.withColumn("exists", F.lit(True)), "key", "left").select(
                "entity", "key", F.coalesce("exists", F.lit(False)).alias("exists")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPLAY_SCHEMA = "kind string, entity string, rename_id long, original_key string, final_key string"


def _replay_component(rows: pd.DataFrame) -> pd.DataFrame:
    entity = rows["entity"].iloc[0]
    keys = rows[rows["kind"] == "key"]
    alive = set(keys.loc[keys["exists"].astype(bool), "key"])
    origin = {k: k for k in alive}
    changed = set()
    out = []
    renames = rows[rows["kind"] == "rename"].sort_values(["requested_at", "rename_id"])
    for r in renames.itertuples(index=False):
        if r.old_key in alive and r.new_key not in alive:
            alive.discard(r.old_key)
            alive.add(r.new_key)
            first = origin.pop(r.old_key)
            origin[r.new_key] = first
            changed.add(first)
            out.append(("applied", entity, int(r.rename_id), r.old_key, r.new_key))
    for current, first in origin.items():
        if first in changed:
            out.append(("mapping", entity, None, first, current))
    frame = pd.DataFrame(out, columns=["kind", "entity", "rename_id", "original_key", "final_key"], dtype=object)
    frame["rename_id"] = frame["rename_id"].astype("Int64")
    return frame


def replay_renames(model: Model, renames: DataFrame) -> DataFrame:
    """Applied renames (kind 'applied') and original -> final keys (kind 'mapping')."""
    ship_package(renames.sparkSession)
    renames = renames.dropDuplicates(["rename_id"])
    comps = rename_components(renames)
    exists = key_existence(model, comps.select("entity", "key"))
    key_rows = comps.join(exists, ["entity", "key"]).select(
        F.lit("key").alias("kind"),
        "entity",
        "component",
        "key",
        "exists",
        # Never NULL: pandas would turn the column into floats and round large ids.
        F.lit(-1).cast("long").alias("rename_id"),
        F.lit(None).cast("timestamp_ntz").alias("requested_at"),
        F.lit(None).cast("string").alias("old_key"),
        F.lit(None).cast("string").alias("new_key"),
    )
    rename_rows = renames.join(
        comps.select("entity", F.col("key").alias("old_key"), "component"), ["entity", "old_key"]
    ).select(
        F.lit("rename").alias("kind"),
        "entity",
        "component",
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("boolean").alias("exists"),
        "rename_id",
        "requested_at",
        "old_key",
        "new_key",
    )
    return key_rows.unionByName(rename_rows).groupBy("entity", "component").applyInPandas(
        _replay_component, REPLAY_SCHEMA
    )


def final_keys(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("kind") == "mapping").select("entity", "original_key", "final_key")


def _remap(df: DataFrame, column: str, mapping: DataFrame, entity: str) -> DataFrame:
    """Replace keys by their final key."""
    m = mapping.where(F.col("entity") == entity).select(
        F.col("original_key").alias(column), F.col("final_key").alias("_final")
    )
    return df.join(m, column, "left").withColumn(column, F.coalesce("_final", column)).drop("_final")


def rename_dimensions(model: Model, mapping: DataFrame) -> Model:
    """The model with renamed keys in customers, sellers and products."""
    return model.replace(
        customers=_remap(model.customers, "customer_id", mapping, "customer"),
        sellers=_remap(model.sellers, "seller_id", mapping, "seller"),
        products=_remap(model.products, "product_id", mapping, "product"),
    )


def rekeyed_sales(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """The sales that refer to a renamed key, with their references afterwards as ``new_<column>``."""
    out, hit = sales, F.lit(False)
    for entity, (_, column) in ENTITY_TABLES.items():
        final = mapping.where(F.col("entity") == entity).select(
            F.col("original_key").alias(column), F.col("final_key").alias(f"new_{column}")
        )
        out = out.join(final, column, "left")
        hit = hit | F.col(f"new_{column}").isNotNull()
    references = {f"new_{column}": F.coalesce(f"new_{column}", column) for _, column in ENTITY_TABLES.values()}
    return out.where(hit).withColumns(references)


def with_new_references(rekeyed: DataFrame) -> DataFrame:
    """Rekeyed sales in the sales columns, as they are after the renames."""
    references = {column for _, column in ENTITY_TABLES.values()}
    return rekeyed.select(*[F.col(f"new_{c}" if c in references else c).alias(c) for c in schema.SALE_COLUMNS])


def refused_renames(renames: DataFrame, replayed: DataFrame) -> DataFrame:
    """Renames that changed nothing: the old key was unknown, or the new one taken, at their moment."""
    applied = replayed.where(F.col("kind") == "applied").select("rename_id")
    return renames.dropDuplicates(["rename_id"]).join(applied, "rename_id", "left_anti")


def judge_deletes(model: Model, directory: DataFrame) -> DataFrame:
    """Delete requests judged alone against the model: absent, blocked or deleted."""
    req = directory.where(F.col("operation") == "DELETE").dropDuplicates(["change_id"]).select(
        "change_id", "entity", "entity_key"
    )
    keys = req.select("entity_key").distinct()

    customers = model.customers.select(F.col("customer_id").alias("entity_key")).join(keys, "entity_key", "left_semi")
    customer_children = (
        model_sales(model)
        .select(F.col("customer_id").alias("entity_key"))
        .join(keys, "entity_key", "left_semi")
        .groupBy("entity_key")
        .agg(F.count(F.lit(1)).alias("children"))
    )
    customer_facts = customers.distinct().withColumn("present", F.lit(True)).join(
        customer_children, "entity_key", "left"
    ).withColumn("entity", F.lit("customer"))

    suppliers = model.suppliers.select("supplier_id", F.col("supplier_name").alias("entity_key")).join(
        keys, "entity_key", "left_semi"
    )
    supplier_children = model.products.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("children"))
    supplier_facts = (
        suppliers.join(supplier_children, "supplier_id", "left")
        .groupBy("entity_key")
        .agg(F.sum("children").alias("children"))
        .withColumn("present", F.lit(True))
        .withColumn("entity", F.lit("supplier"))
    )

    branches = model.branches.select("branch_id", F.col("branch_name").alias("entity_key")).join(
        keys, "entity_key", "left_semi"
    )
    branch_children = model.sellers.where(F.col("branch_id").isNotNull()).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("children")
    )
    branch_facts = (
        branches.join(branch_children, "branch_id", "left")
        .groupBy("entity_key")
        .agg(F.sum("children").alias("children"))
        .withColumn("present", F.lit(True))
        .withColumn("entity", F.lit("branch"))
    )

    facts = customer_facts.select("entity", "entity_key", "present", "children")
    for f in (supplier_facts, branch_facts):
        facts = facts.unionByName(f.select("entity", "entity_key", "present", "children"))
    judged = req.join(facts, ["entity", "entity_key"], "left")
    children = F.coalesce(F.col("children"), F.lit(0)).cast("long")
    outcome = (
        F.when(F.col("present").isNull(), F.lit("absent"))
        .when(children > 0, F.lit("blocked"))
        .otherwise(F.lit("deleted"))
    )
    return judged.select(
        "change_id",
        "entity",
        "entity_key",
        outcome.alias("outcome"),
        F.when(outcome == "blocked", children).otherwise(F.lit(0).cast("long")).alias("blockers"),
    )
