"""Hand-built sales with NULLs, ties, namesakes and missing parents.

The rows are made up for the test. Expected answers were worked out by
hand from the rules each job documents.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tendero import schema
from tendero.plans import legacy, reports
from tendero.plans.normalize import build_model
from tendero.session import fresh_folder
from tendero.sources.store import ModelStore

# sale, date, customer, city, state, seller, seller name, branch, product, supplier, its city, its state, qty, price
EDGE = [
    (1, "2024-01-01", "K1", "Cali", "Valle", "V1", "Luis", "Norte", "P1", "Andina", "Tunja", "Boyacá", 2, "10.00"),
    (2, "2024-01-02", "K1", "Cali", "Valle", "V1", "Luis", "Norte", "P2", "Andina", "Tunja", None, 1, "25.50"),
    (3, "2024-01-03", "K2", "Cali", "Valle", "V2", "Luis", "Norte", "P1", "Andina", "Tunja", "Boyacá", 3, "10.00"),
    (4, "2024-01-04", "K2", "Cali", "Valle", "V3", "Marta", "Norte", "P3", "Brisa", "Cali", None, 10, "6.00"),
    (5, "2024-01-05", "K3", "Pasto", "Nariño", "V4", "Nico", "Sur", "P1", "Andina", "Tunja", "Boyacá", 4, "10.00"),
    (6, "2024-01-06", "K3", "Pasto", "Nariño", "V4", "Nico", "Sur", "P1", "Andina", "Tunja", "Boyacá", 1, "10.00"),
    (7, "2024-02-01", "K1", "Pasto", "Nariño", "V4", "Nico", "Sur", "P3", "Brisa", "Cali", "Valle", 2, "6.00"),
    (8, None, "K1", "Neiva", "Huila", "V4", "Nico", "Sur", "P2", "Andina", "Tunja", "Boyacá", 1, "25.50"),
    (9, "2024-02-02", None, None, None, "V5", "Olga", "Sur", "P2", "Andina", "Tunja", "Boyacá", None, "25.50"),
    (10, "2024-02-03", "K2", "Cali", "Valle", None, None, None, "P2", "Andina", "Tunja", "Boyacá", 20, "25.50"),
    (11, "2024-02-04", "K2", "Cali", "Valle", "V6", "Pía", None, "P3", "Brisa", "Cali", "Valle", 1, "6.00"),
    (12, "2024-02-05", "K3", "Pasto", "Nariño", "V4", "Nico", "Sur", None, None, None, None, 1, "5.00"),
]


def _wide_rows():
    out = []
    for s, d, k, kc, ks, v, vn, b, p, sup, sc, ss, q, price in EDGE:
        row = dict.fromkeys(schema.SALES_WIDE.fieldNames())
        row.update(
            sale_id=s,
            sold_at=datetime.fromisoformat(d) if d else None,
            customer_id=k,
            customer_name=k,
            customer_city=kc,
            customer_state=ks,
            seller_id=v,
            seller_name=vn,
            branch_name=b,
            product_id=p,
            product_name=p,
            supplier_name=sup,
            supplier_city=sc,
            supplier_state=ss,
            quantity=q,
            unit_price=Decimal(price),
            payment_method="efectivo",
        )
        out.append(tuple(row[c] for c in schema.SALES_WIDE.fieldNames()))
    return out


@pytest.fixture(scope="module")
def model(spark):
    wide = spark.createDataFrame(_wide_rows(), schema.SALES_WIDE)
    accepted = legacy.accepted(legacy.judge_history(wide))
    registry = spark.createDataFrame([], schema.CITY_REGISTRY)
    return build_model(accepted, registry)


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_only_rows_that_share_an_id_are_compared(spark):
    wide = spark.createDataFrame(_wide_rows(), schema.SALES_WIDE)
    plan = legacy.judge_history(wide)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftAnti" in plan and "Join LeftSemi" in plan


def test_cities_skip_null_states(model):
    assert _set(model.cities) == {("Cali", "Valle"), ("Neiva", "Huila"), ("Pasto", "Nariño"), ("Tunja", "Boyacá")}


def test_customers_latest_row_null_date_loses(model):
    assert {(r[0], r[3]) for r in model.customers.collect()} == {("K1", "Pasto"), ("K2", "Cali"), ("K3", "Pasto")}


def test_branch_city_is_most_frequent(model):
    assert {(r[1], r[2]) for r in model.branches.collect()} == {("Norte", "Cali"), ("Sur", "Pasto")}


def test_sellers_left_join_keeps_branchless(model):
    sellers = {r[0]: r[2] for r in model.sellers.collect()}
    assert len(sellers) == 6 and sellers["V6"] is None


def test_revenue_by_city_drops_sales_without_branch(model):
    assert _set(reports.revenue_by_city(model)) == {("Cali", Decimal("135.50")), ("Pasto", Decimal("92.50"))}


def test_city_revenue_empty_and_null(model):
    assert reports.city_revenue(model, "Cali").first()[0] == Decimal("135.50")
    assert reports.city_revenue(model, "Neiva").first()[0] == Decimal("0.00")
    assert reports.city_revenue(model, None).first()[0] == Decimal("0.00")


def test_revenue_by_supplier(model):
    assert _set(reports.revenue_by_supplier(model)) == {("Andina", Decimal("661.00")), ("Brisa", Decimal("78.00"))}


def test_top_product_needs_seller_and_branch(model):
    assert _set(reports.top_product(model)) == {("P3", "P3", 12)}


def test_top_product_by_city(model):
    assert _set(reports.top_product_by_city(model)) == {("Cali", "P3", "P3", 10), ("Pasto", "P1", "P1", 5)}


def test_full_catalog_counts_repeats_once(model):
    got = {(r[0], r[2]) for r in reports.full_catalog_customers(model).collect()}
    assert got == {("K1", "Andina"), ("K1", "Brisa"), ("K2", "Andina"), ("K2", "Brisa")}


def test_top_city_by_supplier_ties_to_smaller_city(model):
    got = _set(reports.top_city_by_supplier(model))
    assert got == {("Andina", "Cali", Decimal("75.50")), ("Brisa", "Cali", Decimal("60.00"))}


def test_top_seller_null_revenue_ranks_first(model):
    got = _set(reports.top_seller_by_branch(model))
    assert got == {("Norte", "Luis", Decimal("75.50")), ("Sur", "Olga", None)}


def test_quarantine_keeps_every_rule(spark):
    rows = _wide_rows()
    bad = list(rows[0])
    names = schema.SALES_WIDE.fieldNames()
    bad[names.index("sale_id")] = 99
    bad[names.index("payment_method")] = "Efectivo"
    bad[names.index("quantity")] = 0
    bad[names.index("customer_id")] = "K" * 21
    twin = list(rows[1])
    twin[names.index("quantity")] = 7  # same id as sale 2, different content
    wide = spark.createDataFrame(rows + [tuple(bad), tuple(twin), rows[2]], schema.SALES_WIDE)
    judged = legacy.judge_history(wide)
    rules = {r["sale_id"]: sorted(r["rules"]) for r in legacy.rejected(judged).collect()}
    assert rules == {99: ["length", "payment_method", "quantity"], 2: ["duplicate_id"]}
    assert legacy.accepted(judged).count() == len(rows) - 1


def test_verdicts_are_written_without_sorting_the_rows(spark):
    """A folder for each verdict would make Spark sort the wide rows; so both verdicts share their files."""
    names = schema.SALES_WIDE.fieldNames()
    rows = [list(row) for row in _wide_rows()]
    for row in rows[::2]:
        row[names.index("quantity")] = 0
    judged = legacy.judge_history(spark.createDataFrame(rows, schema.SALES_WIDE).coalesce(1))
    store = ModelStore(spark, fresh_folder(spark, "judged"))
    accepted = store.write_judged("v000001", judged, names)
    refused = store.read_table("quarantine", "v000001")
    assert accepted.columns == names and refused.columns == [*names, "rules"]
    assert sorted(r["sale_id"] for r in accepted.collect()) == sorted(row[0] for row in rows[1::2])
    assert {r["sale_id"]: r["rules"] for r in refused.collect()} == {row[0]: ["quantity"] for row in rows[::2]}
    assert sorted(accepted.inputFiles()) == sorted(refused.inputFiles())
