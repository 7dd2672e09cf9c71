"""Maintained totals against a recount, and single inserts into the living model."""

from __future__ import annotations

import os
import shutil
from collections import defaultdict
from decimal import Decimal

import pytest

from tendero import jobs, schema
from tendero.plans import feeds, reports
from tendero.plans.model_cache import MODEL_INPUTS, derived_store, migrated_model
from tendero.sources.tables import table_path

from .conftest import data_root, rows_of_spark
from .shop_replay import accepted_rows
from .test_sale_changes import brute_force


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_totals_equal_a_recount(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    shop = accepted_rows(folder)
    groups = defaultdict(list)
    for row in brute_force(folder)[0].values():
        branch = shop.branch(row) if row["seller_id"] in shop.sellers else None
        groups[branch and branch[1], row["product_id"]].append(row)

    def total(values):
        known = [value for value in values if value is not None]
        return sum(known) if known else None

    expected = {}
    for key, rows in groups.items():
        amounts = [None if None in (r["quantity"], r["unit_price"]) else r["quantity"] * Decimal(r["unit_price"]) for r in rows]
        expected[key] = (len(rows), total(r["quantity"] for r in rows), total(amounts))
    assert {tuple(row[:2]): tuple(row[2:]) for row in jobs.maintain_sales_totals(spark, folder).collect()} == expected

    changed = migrated_model(spark, folder).replace(sales=jobs.apply_sale_changes(spark, folder))
    stored = derived_store(spark, folder, "changed-totals", ("sale_changes", *MODEL_INPUTS), lambda *_: pytest.fail("not stored"))
    assert rows_of_spark(stored.read_table("revenue_by_city")) == rows_of_spark(reports.revenue_by_city(changed))
    assert rows_of_spark(stored.read_table("revenue_by_supplier")) == rows_of_spark(reports.revenue_by_supplier(changed))
    assert rows_of_spark(stored.read_table("product_totals")) == rows_of_spark(reports.product_totals(changed))


def test_single_inserts(spark, odd, tmp_path):
    folder = str(tmp_path)
    for name in schema.SOURCES:
        shutil.copy(table_path(odd, name), folder)
    before = migrated_model(spark, folder)
    n_customers, cities = before.customers.count(), dict(map(tuple, before.cities.collect()))
    wanted = [("999999999", "Cliente Demo", "3000000000", "Popayán", cities.get("Popayán", "Sin definir"))]
    for _ in range(2):
        assert list(map(tuple, jobs.insert_customer(spark, folder).collect())) == wanted
    store = feeds.living_store(spark, folder)
    assert store.committed() == ["v000001"]

    insert = lambda *row: feeds.insert_row(spark, folder, *row)
    assert insert("customer", "999999999", "Otra", None, "Nueva") == "key_exists"
    assert insert("customer", "1" * 21, "Otra", None, "Nueva") == "too_long"
    assert insert("customer", None, "Otra", None, "Nueva") == "key_missing"
    assert insert("customer", "888", None, None, "Nueva") == "name_missing"
    assert insert("branch", "Sucursal Nueva", "Sucursal Nueva", None, "Ciudad Nueva") is None
    model = feeds.living_model(spark, folder)
    assert model.customers.count() == n_customers + 1
    now = dict(map(tuple, model.cities.collect()))
    assert now == cities | {"Popayán": wanted[0][4], "Ciudad Nueva": "Sin definir"}
    top = before.branches.agg({"branch_id": "max"}).first()[0]
    assert model.branches.where("branch_name = 'Sucursal Nueva'").first()["branch_id"] == top + 1
