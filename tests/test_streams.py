"""Streams against the batch jobs, and late conflicts among made-up terminal sales."""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero import jobs, schema
from tendero.plans import legacy
from tendero.plans.model_cache import migrated_model
from tendero.plans.normalize import build_model
from tendero.session import fresh_folder, work_root
from tendero.sources import fs
from tendero.sources.tables import read_table
from tendero.streaming import directory, sale_audit, short_sales
from tendero.streaming.__main__ import main
from tendero.streaming.batches import run_keyed_stream

from .test_edge_rows import _wide_rows


def _arrivals(spark, feed):
    """Files in order of arrival, in two deliveries; the second repeats rows of the first."""
    source = fresh_folder(spark, "arrivals")
    bounds = [None, *feed.selectExpr("percentile(unix_micros(received_at), array(0.25, 0.5, 0.75))").first()[0], None]
    for delivery in (range(0, 2), range(1, 4)):
        for i in delivery:
            at = F.unix_micros("received_at")
            late = feed.where((at >= bounds[i] if bounds[i] else F.lit(True)) & (at < bounds[i + 1] if bounds[i + 1] else F.lit(True)))
            late.coalesce(1).write.mode("append").parquet(source)
        yield source


def _rows(df):
    return sorted(map(str, df.collect()))


def test_sales_stream_equals_the_batch_job(spark, odd):
    sales, state = migrated_model(spark, odd).sales, fresh_folder(spark, "stream-test")
    for source in _arrivals(spark, read_table(spark, odd, "sale_changes")):
        sale_audit.run(spark, sales, source, state)
    assert _rows(sale_audit.audit_log(spark, state)) == _rows(jobs.audit_changes(spark, odd))
    assert _rows(sale_audit.current_sales(spark, sales, state)) == _rows(jobs.apply_sale_changes(spark, odd))


def test_directory_stream_equals_the_batch_jobs(spark, odd):
    model, state = migrated_model(spark, odd), fresh_folder(spark, "stream-test")
    with pytest.raises(FileNotFoundError):
        directory.current(spark, model, state)
    for source in _arrivals(spark, read_table(spark, odd, "directory_changes")):
        main(["directory", odd, source, state])
    tables = directory.current(spark, model, state).tables
    assert _rows(tables["customers"]) == _rows(jobs.apply_customer_changes(spark, odd))
    assert _rows(tables["suppliers"]) == _rows(jobs.apply_supplier_changes(spark, odd))
    assert _rows(tables["branches"]) == _rows(jobs.apply_branch_changes(spark, odd))
    assert _rows(tables["cities"]) == _rows(jobs.register_directory_cities(spark, odd))


def test_late_conflict_retracts_insert_and_restart_adds_nothing(spark):
    wide = spark.createDataFrame(_wide_rows(), schema.SALES_WIDE)
    model = build_model(legacy.accepted(legacy.judge_history(wide)), spark.createDataFrame([], schema.CITY_REGISTRY))
    root = f"{work_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    source, state = f"{root}/source", f"{root}/state"
    at = datetime(2024, 3, 1, 10, 15)
    # made-up terminal rows: sale 100 is inserted in the first file, then a
    # different row with the same id arrives in the second file
    first = [
        (100, at, "V1", "P1", 2, Decimal("10.00"), "efectivo"),
        (101, at, "V4", "P3", 1, Decimal("6.00"), "efectivo"),
        (102, at, "V1", "P1", 1, None, "efectivo"),
    ]
    second = [
        (100, at, "V1", "P1", 3, Decimal("10.00"), "efectivo"),
        (103, datetime(2024, 3, 1, 11, 5), "V4", "P1", 1, Decimal("10.00"), "EFECTIVO"),
        (1, at, "V1", "P1", 1, Decimal("1.00"), "efectivo"),
    ]
    spark.createDataFrame(first, schema.SALES_SHORT).coalesce(1).write.parquet(source)
    short_sales.run(spark, model, source, state)
    assert {r["sale_id"] for r in short_sales.inserted_sales(spark, state).collect()} == {100, 101, 102}
    spark.createDataFrame(second, schema.SALES_SHORT).coalesce(1).write.mode("append").parquet(source)
    short_sales.run(spark, model, source, state)
    short_sales.run(spark, model, source, state)

    inserted = {r["sale_id"] for r in short_sales.inserted_sales(spark, state).collect()}
    assert inserted == {101, 102}
    rejected = {r["sale_id"]: sorted(r["rules"]) for r in short_sales.quarantine(spark, state).collect()}
    assert rejected == {100: ["duplicate_id"], 103: ["payment_method"]}

    revenue = {r["city"]: r["revenue"] for r in short_sales.revenue_by_city_view(spark, state).collect()}
    assert revenue == {"Cali": Decimal("135.50"), "Pasto": Decimal("98.50")}
    hourly = {tuple(r) for r in short_sales.hourly_branch_sales_view(spark, state).collect()}
    assert hourly == {("Norte", datetime(2024, 3, 1, 10, 0), 1, None), ("Sur", datetime(2024, 3, 1, 10, 0), 1, Decimal("6.00"))}


def test_one_verdict_tells_what_a_batch_adds_and_retracts(spark):
    wide = spark.createDataFrame(_wide_rows(), schema.SALES_WIDE)
    model = build_model(legacy.accepted(legacy.judge_history(wide)), spark.createDataFrame([], schema.CITY_REGISTRY))
    at = datetime(2024, 3, 1, 10, 15)
    # made-up terminal rows: 100 meets a conflict, 101 is new, 102 came before, sale 1 is in the model
    rows = [
        (100, at, "V1", "P1", 2, Decimal("10.00"), "efectivo", False),
        (100, at, "V1", "P1", 3, Decimal("10.00"), "efectivo", True),
        (101, at, "V4", "P3", 1, Decimal("6.00"), "efectivo", True),
        (102, at, "V1", "P1", 1, None, "efectivo", False),
        (1, at, "V1", "P1", 1, Decimal("1.00"), "efectivo", True),
    ]
    history = spark.createDataFrame(rows, T.StructType([*schema.SALES_SHORT.fields, T.StructField("is_new", T.BooleanType())]))
    judged = short_sales._judged(history, model, model.sales).collect()
    assert sorted((r["sale_id"], r["quantity"], r["sign"]) for r in judged) == [(1, 1, 0), (100, 2, -1), (100, 3, 0), (101, 1, 1), (102, 1, 0)]


def test_a_batch_is_handled_in_tasks_that_fit_its_size(spark):
    # made-up terminal rows, twice as many as the state has partitions
    rows = [(i, datetime(2024, 3, 1), "V1", "P1", 1, Decimal("1.00"), "efectivo") for i in range(64)]
    source, checkpoint = fresh_folder(spark, "arrivals"), fresh_folder(spark, "stream-test")
    spark.createDataFrame(rows, schema.SALES_SHORT).coalesce(1).write.parquet(source)
    seen = []

    def handle(history, batch_id):
        counts = history.groupBy("sale_id").count()
        seen.append((counts.count(), history.where("is_new").count(), counts.rdd.getNumPartitions()))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        run_keyed_stream(spark, source, schema.SALES_SHORT, ["sale_id"], checkpoint, handle)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [batch[:2] for batch in seen] == [(64, 64)]
    assert seen[0][2] < 8
    assert not [name for name in fs.list_dirs(spark, work_root(spark)) if name.startswith("batch-history")]
