"""The living model that all feeds update, against a replay of the feeds one after another."""

from __future__ import annotations

import json
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tendero import jobs, schema
from tendero.plans import feeds
from tendero.sources.tables import read_table, table_path

from .conftest import data_root, duck
from .shop_replay import accepted_rows
from .test_directory_and_keys import replay_directory, replay_renames
from .test_sale_changes import _text, brute_force

REFERENCES = {"customer_id": "customer", "seller_id": "seller", "product_id": "product"}


def _terminal_sales(folder) -> list[tuple]:
    """Valid terminal rows whose sale is new, in the sales columns."""
    shop = accepted_rows(folder)
    rows = duck(folder).execute(f"SELECT DISTINCT {', '.join(schema.SALES_SHORT.fieldNames())} FROM pos_short").fetchall()
    times = Counter(row[0] for row in rows)
    known = {row["sale_id"] for row in shop.history}
    return [
        (sale_id, sold_at, quantity, price, payment, None, None, seller, product)
        for sale_id, sold_at, seller, product, quantity, price, payment in rows
        if times[sale_id] == 1
        and sale_id not in known
        and payment in schema.PAYMENT_LABELS
        and (quantity is None or quantity > 0)
        and (seller is None or seller in shop.sellers)
        and (product is None or product in shop.products)
    ]


def _replayed(folder):
    customers, suppliers, branches, cities = replay_directory(folder)
    sales, _ = brute_force(folder, accepted_rows(folder).sales() + _terminal_sales(folder))
    final = {(entity, old): new for entity, old, new in replay_renames(folder, customers)}
    for row in sales.values():
        for column, entity in REFERENCES.items():
            row[column] = final.get((entity, row[column]), row[column])
    customers = {final.get(("customer", key), key): row for key, row in customers.items()}
    return sales, customers, suppliers, branches, cities


def _sales(df):
    return {row["sale_id"]: {c: _text(c, row[c]) for c in schema.SALE_COLUMNS} for row in df.collect()}


def test_later_deliveries_are_judged_alone(spark, odd, tmp_path):
    """The sales feed comes in two deliveries, the second of which repeats the first."""
    folder = str(tmp_path)
    for name, shape in schema.SOURCES.items():
        if name in ("pos_history", "city_registry", "audit_history"):
            shutil.copy(table_path(odd, name), folder)
        else:
            spark.createDataFrame([], shape).write.parquet(table_path(folder, name))
    changes = read_table(spark, odd, "sale_changes")
    middle = changes.agg(F.median("change_id")).first()[0]
    changes.where(F.col("change_id") <= middle).write.mode("append").parquet(table_path(folder, "sale_changes"))
    half = jobs.update_model_from_feeds(spark, folder).count()
    changes.write.mode("append").parquet(table_path(folder, "sale_changes"))
    sales, _ = brute_force(odd)
    assert _sales(jobs.update_model_from_feeds(spark, folder)) == sales and half
    assert feeds.living_store(spark, folder).committed() == ["v000001", "v000002"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_restored_sales(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    now, audit = brute_force(folder)
    moment = "2024-02-15 00:00:00"
    expected = dict(now)
    for _, _, sale_id, before, _, _, changed_at in reversed(audit):
        if str(changed_at) >= moment:
            expected[sale_id] = before
    assert _sales(jobs.restore_sales_as_of(spark, folder, moment)) == {key: row for key, row in expected.items() if row}
    first = _sales(spark.createDataFrame(accepted_rows(folder).sales(), schema.SALES))
    assert _sales(jobs.restore_sales_as_of(spark, folder, "1900-01-01 00:00:00")) == first
    assert _sales(jobs.restore_sales_as_of(spark, folder, "2900-01-01 00:00:00")) == now
