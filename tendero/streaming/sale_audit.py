"""The sales table and its audit log kept current from the sales change feed.

Each batch folds the whole history of the sales it names onto the model's
rows of those sales. It writes those sales' audit entries and final states;
readers keep, per sale, the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero import schema
from tendero.operators.relational import written_once
from tendero.plans import sale_changes
from tendero.streaming.batches import latest_per_key, read_batches, run_keyed_stream, write_batch

AUDIT_SHAPE = T.StructType(
    [T.StructField("change_id", T.LongType())]
    + [f for f in schema.AUDIT.fields if f.name != "audit_id"]
)
STATE_SHAPE = T.StructType(
    [T.StructField("sale_id", T.LongType()), T.StructField("exists_after", T.BooleanType())]
    + list(schema.SALES.fields[1:])
)


def run(
    spark: SparkSession, sales: DataFrame, source: str, state: str, files_per_batch: int = 1, every: str | None = None
) -> None:
    """Run (or resume) the stream over the change files in ``source``."""
    base = sales.select(*schema.SALE_COLUMNS)

    def handle(history: DataFrame, batch_id: int) -> None:
        folded = written_once(sale_changes.fold_changes(base, history.drop("is_new")), "folded-changes")
        write_batch(sale_changes.audit_entries(folded), state, "audit", batch_id)
        write_batch(sale_changes.final_states(folded), state, "states", batch_id)

    run_keyed_stream(
        spark, source, schema.SALE_CHANGES, ["sale_id"], f"{state}/checkpoint", handle, files_per_batch, every
    )


def audit_log(spark: SparkSession, state: str) -> DataFrame:
    """Audit entries of every sale, from the latest batch that touched it."""
    entries = latest_per_key(read_batches(spark, state, "audit", AUDIT_SHAPE), ["sale_id"])
    return entries.select("change_id", "operation", "sale_id", "before_json", "after_json", "changed_by", "changed_at")


def current_sales(spark: SparkSession, sales: DataFrame, state: str) -> DataFrame:
    """The sales table as the stream has changed it so far."""
    states = latest_per_key(read_batches(spark, state, "states", STATE_SHAPE), ["sale_id"])
    untouched = sales.select(*schema.SALE_COLUMNS).join(states.select("sale_id"), "sale_id", "left_anti")
    return untouched.unionByName(states.where(F.col("exists_after")).select(*schema.SALE_COLUMNS))
