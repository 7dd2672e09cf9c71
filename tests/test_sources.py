"""Reading sales files in other formats: exact round trips."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from datetime import datetime

import pytest

from tendero import schema
from tendero.session import work_root
from tendero.sources import store
from tendero.sources.tables import TEXT_TIMESTAMP, read_sales_file, read_table


def test_csv_and_json_round_trip(spark, sf01):
    wide = read_table(spark, sf01, "pos_history")
    folder = f"{work_root(spark)}/roundtrip-{uuid.uuid4().hex[:8]}"
    want = Counter(tuple(r) for r in wide.collect())
    (
        wide.write.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", TEXT_TIMESTAMP)
        .csv(os.path.join(folder, "csv"))
    )
    wide.write.option("timestampNTZFormat", TEXT_TIMESTAMP).option("ignoreNullFields", "false").json(
        os.path.join(folder, "json")
    )
    for fmt in ("csv", "json"):
        got = Counter(tuple(r) for r in read_sales_file(spark, os.path.join(folder, fmt), fmt).collect())
        assert got == want, fmt


def test_short_shape_reads_parquet(spark, sf01):
    df = read_sales_file(spark, os.path.join(sf01, "pos_short.parquet"), "parquet", shape="short")
    assert df.columns == ["sale_id", "sold_at", "seller_id", "product_id", "quantity", "unit_price", "payment_method"]
    assert df.count() == read_table(spark, sf01, "pos_short").count()


def test_clustered_tables_join_without_shuffle(spark, sf01):
    from tendero.plans.model_cache import migrated_model
    from tendero.sources.store import cluster_table, model_sales

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tag = uuid.uuid4().hex[:8]
        root = f"{work_root(spark)}/clustered-{tag}"
        sales = model_sales(migrated_model(spark, sf01))
        left = cluster_table(sales, f"sales_{tag}", f"{root}/sales", ["sale_id"], 8, month_of="sold_at")
        right = cluster_table(
            read_table(spark, sf01, "audit_history"), f"audit_{tag}", f"{root}/audit", ["sale_id"], 8
        )
        joined = left.join(right, "sale_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == sales.join(read_table(spark, sf01, "audit_history"), "sale_id").count()
        period = left.where(left.sale_month == "2022-01-01")
        assert "PartitionFilters: [isnotnull(sale_month" in period._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("broadcast", ["-1", "10MB"])
def test_sales_update_writes_only_touched_months(spark, sf01, broadcast):
    from pyspark.sql import functions as F

    from tendero import schema
    from tendero.plans.model_cache import migrated_store
    from tendero.sources import fs
    from tendero.sources.store import MONTH, read_sales, write_sales_update

    store = migrated_store(spark, sf01)
    base = store.path(store.current(), "sales")
    sales = read_sales(spark, base)
    removed = spark.createDataFrame([(2,), (4,)], "sale_id long")
    added = sales.where(F.col("sale_id") == 2).select(*schema.SALE_COLUMNS).withColumn("bank", F.lit("Banco Prueba"))
    path = f"{work_root(spark)}/update-{uuid.uuid4().hex[:8]}"
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        write_sales_update(spark, base, removed, added, path)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    got = Counter(tuple(r) for r in read_sales(spark, path).select(*schema.SALE_COLUMNS).collect())
    want = Counter(
        tuple(r)
        for r in sales.where(~F.col("sale_id").isin(2, 4)).select(*schema.SALE_COLUMNS).unionByName(added).collect()
    )
    assert got == want
    touched = {r[0] for r in sales.where(F.col("sale_id").isin(2, 4)).select(MONTH).collect()}
    written = [name for name in fs.list_dirs(spark, path) if name.startswith(MONTH)]
    assert len(written) == len(touched)
    assert all(len(fs.list_names(spark, f"{path}/{month}")) <= 4 for month in written)


def test_states_in_binary_and_in_language_order(spark):
    from tendero.plans.normalize import build_cities

    states = [("Mérida", "Zulia"), ("Mérida", "Ávila"), ("Mérida", None), ("Coro", None)]
    rows = spark.createDataFrame(states, "customer_city string, customer_state string").selectExpr(
        "*", "CAST(NULL AS STRING) supplier_city", "CAST(NULL AS STRING) supplier_state"
    )
    assert dict(map(tuple, build_cities(rows).collect())) == {"Mérida": "Ávila", "Coro": None}
    assert dict(map(tuple, build_cities(rows, "es").collect())) == {"Mérida": "Zulia", "Coro": None}


def test_changed_sales_keep_what_is_not_removed(spark):
    at = datetime(2024, 3, 1, 10, 0)
    sale = lambda i, sold_at, n: (i, sold_at, n, None, "efectivo", None, None, None, None)
    stored = [sale(1, at, 1), sale(2, at, 1), sale(3, None, 1), sale(4, None, 1), sale(5, datetime(2024, 5, 1), 1)]
    root = f"{work_root(spark)}/test-{uuid.uuid4().hex[:8]}"
    store.write_sales(spark.createDataFrame(stored, schema.SALES), f"{root}/base")
    removed = spark.createDataFrame([(1,), (3,), (9,)], "sale_id long")
    added = spark.createDataFrame([sale(1, at, 7), sale(3, at, 7)], schema.SALES)
    store.write_sales_update(spark, f"{root}/base", removed, added, f"{root}/changed")
    found = store.read_sales(spark, f"{root}/changed").select("sale_id", "quantity", "sold_at").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        map(str, [(1, 7, at), (2, 1, at), (3, 7, at), (4, 1, None), (5, 1, datetime(2024, 5, 1))])
    )
