"""Applying the sales change feed with an audit trail.

Changes take effect once per ``change_id`` in ``change_id`` order (commit
order), whatever their arrival order. Per sale:

* INSERT adds the sale when it is absent (omitted keys take their
  defaults); an insert of an existing sale is rejected;
* UPDATE replaces the columns named in the image when the sale exists;
* DELETE removes an existing sale;
* changes to absent sales change nothing and log nothing.

The fold is a running window per sale: existence is the last INSERT or
DELETE seen (or the model's row), and each column is the last value an
effective change set. Only sales named by the feed are read from the
model, through a semi join on the feed's sale ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero import schema
from tendero.functions.columns import image_of, sale_image
from tendero.operators.ordered import chunked_last_set, has_busy_key, ordered_window
from tendero.operators.relational import written_once

VALUE_COLUMNS = schema.SALE_VALUE_COLUMNS

# A sale with more changes than this is folded in blocks of as many change ids.
CHUNK_SIZE = 1_000_000
_TYPES = {f.name: f.dataType for f in schema.SALES.fields}
_JSON_FIELDS = ", ".join(f"{c} STRING" for c in schema.SALE_COLUMNS)


def _typed(c: str, text: Column) -> Column:
    """A value of the image (JSON text) in its column's type."""
    return text.cast(_TYPES[c])


def parse_images(changes: DataFrame) -> DataFrame:
    """Add ``has_<col>`` (key present in the image) and ``new_<col>`` (its value)."""
    keys = F.json_object_keys("after_json")
    parsed = F.from_json("after_json", _JSON_FIELDS)
    out = changes.withColumn("_keys", keys).withColumn("_img", parsed)
    for c in VALUE_COLUMNS:
        out = out.withColumn(f"has_{c}", F.coalesce(F.array_contains("_keys", c), F.lit(False))).withColumn(
            f"new_{c}", _typed(c, F.col(f"_img.{c}"))
        )
    return out.drop("_keys", "_img")


def with_defaults(parsed: DataFrame) -> DataFrame:
    """Inserted values: a present key keeps its value (even NULL), an absent one its default."""
    defaults = {
        "sold_at": F.col("changed_at"),
        "unit_price": F.lit(schema.DEFAULT_PRICE).cast(schema.PRICE),
        "payment_method": F.lit(schema.DEFAULT_PAYMENT),
    }
    out = parsed
    for c in VALUE_COLUMNS:
        fallback = defaults.get(c, F.lit(None).cast(_TYPES[c]))
        out = out.withColumn(f"ins_{c}", F.when(F.col(f"has_{c}"), F.col(f"new_{c}")).otherwise(fallback))
    return out


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (a change delivered twice is an exact copy)."""
    return changes.dropDuplicates(["change_id"])


def inserted_sales(changes: DataFrame) -> DataFrame:
    """INSERT changes completed with the declared defaults."""
    ins = with_defaults(parse_images(distinct_changes(changes).where(F.col("operation") == "INSERT")))
    return ins.select("change_id", "sale_id", *[F.col(f"ins_{c}").alias(c) for c in VALUE_COLUMNS])


def fold_changes(sales: DataFrame, changes: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Every change with its effect and the sale's state before and after it.

    Returns the change columns plus ``effective``, ``exists_after`` and
    ``before_<col>`` / ``after_<col>`` for the value columns. The model's
    rows enter the fold as a first pseudo-change per sale. If a sale has more than
    ``chunk_size`` changes, the fold runs per (sale, block of ``chunk_size`` change
    ids), so that sale is spread over several tasks. If the changes have a column
    ``broken_rules``, those where it is not NULL change nothing.
    """
    busy = has_busy_key(changes, "sale_id", chunk_size)
    feed = with_defaults(parse_images(distinct_changes(changes) if busy else changes))
    if "broken_rules" not in feed.columns:
        feed = feed.withColumn("broken_rules", F.lit(None).cast("array<string>"))
    touched = written_once(changes.select("sale_id").distinct(), "changed-ids")
    base = sales.select(*schema.SALE_COLUMNS).join(touched, "sale_id", "left_semi")
    base_rows = base.select(
        "sale_id",
        F.lit(None).cast("long").alias("change_id"),
        F.lit("BASE").alias("operation"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("string").alias("changed_by"),
        F.lit(None).cast("array<string>").alias("broken_rules"),
        *[F.lit(True).alias(f"has_{c}") for c in VALUE_COLUMNS],
        *[F.col(c).alias(f"value_{c}") for c in VALUE_COLUMNS],
    )
    op = F.col("operation")
    for c in VALUE_COLUMNS:
        feed = feed.withColumn(f"value_{c}", F.when(op == "UPDATE", F.col(f"new_{c}")).when(op == "INSERT", F.col(f"ins_{c}")))
    events = feed.select(*base_rows.columns).unionByName(base_rows)

    sound = F.col("broken_rules").isNull()
    setter = F.when(sound & op.isin("BASE", "INSERT"), F.lit(True)).when(sound & (op == "DELETE"), F.lit(False))
    chunk = None
    if busy:
        chunk = F.coalesce(F.floor(F.col("change_id") / F.lit(chunk_size)), F.lit(-1)).cast("long")
    else:
        # Copies of a change stand together in its sale's order.
        previous = F.lag("change_id").over(ordered_window("sale_id", F.col("change_id").asc_nulls_first()))
        events = events.withColumn("_previous", previous)
        events = events.where((op == "BASE") | ~F.col("change_id").eqNullSafe(F.col("_previous"))).drop("_previous")
    events = chunked_last_set(events, "sale_id", "change_id", chunk, {"exists": (setter.isNotNull(), setter)})
    events = events.withColumn("exists_before", F.coalesce("exists_before", F.lit(False))).withColumn(
        "exists_after", F.coalesce("exists_after", F.lit(False))
    )
    effective = (
        F.when(op == "INSERT", ~F.col("exists_before"))
        .when(op.isin("UPDATE", "DELETE"), F.col("exists_before"))
        .otherwise(F.lit(False))
    )
    events = events.withColumn("effective", sound & effective)
    specs = {}
    for c in VALUE_COLUMNS:
        sets_by_insert = (op == "BASE") | ((op == "INSERT") & F.col("effective"))
        sets_by_update = (op == "UPDATE") & F.col("effective") & F.col(f"has_{c}")
        specs[c] = (sets_by_insert | sets_by_update, F.col(f"value_{c}"))
    events = chunked_last_set(events, "sale_id", "change_id", chunk, specs)
    for c in VALUE_COLUMNS:
        events = events.withColumnRenamed(f"{c}_before", f"before_{c}").withColumnRenamed(f"{c}_after", f"after_{c}")
    given = [f"{kind}_{c}" for kind in ("has", "value") for c in VALUE_COLUMNS]
    return events.where(op != "BASE").drop(*given)


def _image(prefix: str) -> Column:
    values = {c: F.col(f"{prefix}{c}") for c in VALUE_COLUMNS}
    values["sale_id"] = F.col("sale_id")
    return image_of(values)


def audit_entries(folded: DataFrame) -> DataFrame:
    """One audit row per effective change, with before and after images."""
    op = F.col("operation")
    return folded.where(F.col("effective")).select(
        "change_id",
        "operation",
        "sale_id",
        F.when(op.isin("UPDATE", "DELETE"), _image("before_")).alias("before_json"),
        F.when(op.isin("INSERT", "UPDATE"), _image("after_")).alias("after_json"),
        "changed_by",
        "changed_at",
    )


def sales_of_images(df: DataFrame, image: str) -> DataFrame:
    """The sales that JSON images hold; rows without an image give none."""
    parsed = df.where(F.col(image).isNotNull()).select(F.from_json(image, _JSON_FIELDS).alias("_img"))
    return parsed.select(*[F.col(f"_img.{c}").cast(_TYPES[c]).alias(c) for c in schema.SALE_COLUMNS])


def restore(sales: DataFrame, log: DataFrame, moment: str) -> DataFrame:
    """The sales as they stood at ``moment``, from the later sales and their audit entries.

    Entries from that moment on are undone: a sale gets the image from before the
    first of them, or disappears if there was none. One entry per sale is kept
    in each task before the shuffle, however often a sale was changed.
    """
    undone = (
        log.where(F.col("changed_at") >= F.lit(moment).cast("timestamp_ntz"))
        .groupBy("sale_id")
        .agg(F.min_by(F.struct("before_json"), "change_id")["before_json"].alias("before_json"))
    )
    unchanged = sales.select(*schema.SALE_COLUMNS).join(undone, "sale_id", "left_anti")
    return unchanged.unionByName(sales_of_images(undone, "before_json"))


def rejected_inserts(folded: DataFrame) -> DataFrame:
    return folded.where((F.col("operation") == "INSERT") & ~F.col("effective")).select(
        "change_id", "sale_id", "changed_by", "changed_at", F.lit("sale_exists").alias("reason")
    )


def final_states(folded: DataFrame) -> DataFrame:
    """The state of every sale named by the feed after its last change."""
    w = ordered_window("sale_id", F.col("change_id").desc())
    last = folded.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return last.select("sale_id", "exists_after", *[F.col(f"after_{c}").alias(c) for c in VALUE_COLUMNS])


def sales_delta(folded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ids of every sale the feed touched, their rows after the feed)."""
    states = final_states(folded)
    return states.select("sale_id"), states.where(F.col("exists_after")).select(*schema.SALE_COLUMNS)


def demo_update_bank(sales: DataFrame, bank: str, user: str, at: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Set the bank of the lowest sale id. Returns (removed ids, added rows, audit row)."""
    target_id = sales.agg(F.min("sale_id")).scalar()
    hit = F.col("sale_id") == target_id
    target = sales.where(hit).select(*schema.SALE_COLUMNS)
    new_rows = target.withColumn("bank", F.lit(bank))
    audit = target.select(
        F.lit("UPDATE").alias("operation"),
        "sale_id",
        sale_image().alias("before_json"),
        sale_image(bank=F.lit(bank)).alias("after_json"),
        F.lit(user).alias("changed_by"),
        F.lit(at).cast("timestamp_ntz").alias("changed_at"),
    )
    return target.select("sale_id"), new_rows, audit


def demo_delete_last(sales: DataFrame, user: str, at: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete the sale with the highest id (not the latest date). Returns (removed ids, added rows, audit row)."""
    target_id = sales.agg(F.max("sale_id")).scalar()
    hit = F.col("sale_id") == target_id
    target = sales.where(hit).select(*schema.SALE_COLUMNS)
    audit = target.select(
        F.lit("DELETE").alias("operation"),
        "sale_id",
        sale_image().alias("before_json"),
        F.lit(None).cast("string").alias("after_json"),
        F.lit(user).alias("changed_by"),
        F.lit(at).cast("timestamp_ntz").alias("changed_at"),
    )
    return target.select("sale_id"), target.limit(0), audit
