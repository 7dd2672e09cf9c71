"""Laws of the migration, layout and approximate reports."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tendero import jobs, schema
from tendero.plans import reports
from tendero.plans.migration import migrate
from tendero.plans.model_cache import migrated_model
from tendero.plans.normalize import MissingStateError
from tendero.session import work_root
from tendero.sources import fs
from tendero.sources.store import MONTH, ModelStore, months_between_filter
from tendero.sources.tables import read_table

from .conftest import data_root


def _store(spark):
    return ModelStore(spark, f"{work_root(spark)}/test-{uuid.uuid4().hex[:8]}")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_second_migration_adds_nothing(spark, sf01):
    store = _store(spark)
    hist = read_table(spark, sf01, "pos_history")
    reg = read_table(spark, sf01, "city_registry")
    _, first = migrate(spark, hist, reg, store)
    first_rows = {n: _rows(df) for n, df in first.tables().items()}
    _, second = migrate(spark, hist, reg, store)
    for name, df in second.tables().items():
        assert _rows(df) == first_rows[name], name


def test_new_city_without_state_fails_without_commit(spark, sf01):
    store = _store(spark)
    hist = read_table(spark, sf01, "pos_history").limit(50)
    # a made-up city never seen with a state
    extra = hist.limit(1).withColumn("sale_id", F.lit(10**12)).withColumn(
        "customer_city", F.lit("Ciudad Sin Estado")
    ).withColumn("customer_state", F.lit(None).cast("string"))
    with pytest.raises(MissingStateError):
        migrate(spark, hist.unionByName(extra), read_table(spark, sf01, "city_registry"), store)
    assert fs.list_names(spark, store.root) == []


def test_period_read_prunes_months(spark, sf01):
    plan = jobs.sales_in_period(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sale_month" in plan
    read = months_between_filter(migrated_model(spark, sf01).sales, "2022-01-01 00:00:00", "2022-02-01 00:00:00")
    assert {str(row[0]) for row in read.select(MONTH).distinct().collect()} == {"2022-01-01"}


def test_increment_keeps_first_ids(spark, sf01):
    got = {r[1]: (r[0], r[2]) for r in jobs.migrate_increment(spark, sf01).collect()}
    assert len(got) == len({v[0] for v in got.values()})
    store = _store(spark)
    hist = read_table(spark, sf01, "pos_history")
    cut = hist.where(F.col("sold_at") < F.lit(jobs.INCREMENT_CUTOFF).cast("timestamp_ntz"))
    _, first = migrate(spark, cut, read_table(spark, sf01, "city_registry"), store)
    first_ids = {r[1]: (r[0], r[2]) for r in first.suppliers.collect()}
    for name, value in first_ids.items():
        assert got[name] == value
    top = max(v[0] for v in first_ids.values())
    new_names = sorted(n for n in got if n not in first_ids)
    assert [got[n][0] for n in new_names] == list(range(top + 1, top + 1 + len(new_names)))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder_name):
    model = migrated_model(spark, os.path.join(data_root(), folder_name))
    approx = {(r[0], r[1]): r[2] for r in reports.approx_distinct_customers_by_city_month(model).collect()}
    sales = model.sales.where(F.col("sold_at").isNotNull() & F.col("customer_id").isNotNull())
    exact = (
        sales.join(reports.seller_branches(model).select("seller_id", "city"), "seller_id")
        .groupBy("city", F.trunc(F.to_date("sold_at"), "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
    )
    exact = {(r[0], r[1]): r[2] for r in exact.collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_percentiles_rank_within_one_percent(spark, folder_name):
    model = migrated_model(spark, os.path.join(data_root(), folder_name))
    got = {r[0]: (r[1], r[2]) for r in reports.sale_amount_percentiles_by_city(model).collect()}
    amounts = (
        model.sales.select("seller_id", (F.col("quantity") * F.col("unit_price")).alias("a"))
        .where(F.col("a").isNotNull())
        .join(reports.seller_branches(model).select("seller_id", "city"), "seller_id")
    )
    by_city = {}
    for r in amounts.select("city", "a").collect():
        by_city.setdefault(r[0], []).append(r[1])
    assert set(got) == set(by_city)
    for city, values in by_city.items():
        values.sort()
        n = len(values)
        for value, frac in zip(got[city], (0.5, 0.9)):
            assert value in values
            lo = values.index(value) + 1
            hi = n - values[::-1].index(value)
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_demo_update_and_delete(spark, sf01):
    import json

    upd = jobs.update_sale_bank(spark, sf01).collect()
    dele = jobs.delete_last_sale(spark, sf01).collect()
    ids = migrated_model(spark, sf01).sales.agg(F.min("sale_id"), F.max("sale_id")).first()
    assert len(upd) == 1 and upd[0]["sale_id"] == ids[0]
    before, after = json.loads(upd[0]["before_json"]), json.loads(upd[0]["after_json"])
    assert after["bank"] == "Banco Prueba" and {k: v for k, v in after.items() if k != "bank"} == {
        k: v for k, v in before.items() if k != "bank"
    }
    assert set(before) == set(schema.SALE_COLUMNS)
    assert len(dele) == 1 and dele[0]["sale_id"] == ids[1] and dele[0]["after_json"] is None


FOREIGN_KEYS = [
    ("customers", "city", "cities", "city"),
    ("suppliers", "city", "cities", "city"),
    ("branches", "city", "cities", "city"),
    ("sellers", "branch_id", "branches", "branch_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("sales", "customer_id", "customers", "customer_id"),
    ("sales", "seller_id", "sellers", "seller_id"),
    ("sales", "product_id", "products", "product_id"),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_migrated_model_has_no_orphans(spark, folder_name):
    from tendero.operators.quality import missing_parent

    model = migrated_model(spark, os.path.join(data_root(), folder_name))
    for child, fk, parent, pk in FOREIGN_KEYS:
        orphans = missing_parent(getattr(model, child), fk, getattr(model, parent), pk)
        assert orphans.isEmpty(), (child, fk)


def test_reports_ignore_partitioning(spark, sf01):
    model = migrated_model(spark, sf01)
    builders = [
        reports.revenue_by_city,
        reports.top_product_by_city,
        reports.full_catalog_customers,
        reports.top_seller_by_branch,
        reports.revenue_by_city_month,
    ]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([_rows(b(model)) for b in builders])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_increment_never_changes_first_load_rows(spark, sf01):
    store = _store(spark)
    hist = read_table(spark, sf01, "pos_history")
    reg = read_table(spark, sf01, "city_registry")
    cut = hist.where(F.col("sold_at") < F.lit(jobs.INCREMENT_CUTOFF).cast("timestamp_ntz"))
    _, first = migrate(spark, cut, reg, store)
    first_rows = {n: _rows(df) for n, df in first.tables().items()}
    _, second = migrate(spark, hist, reg, store)
    for name, df in second.tables().items():
        after = _rows(df)
        assert not (first_rows[name] - after), name
        assert sum(after.values()) >= sum(first_rows[name].values())
