"""Version history, merged customers and renamed cities against row-by-row replays."""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tendero import jobs

from .conftest import data_root
from .shop_replay import accepted_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_merged_customers(spark, folder):
    by_customer = defaultdict(list)
    for row in accepted_rows(folder).history:
        if row["customer_id"] is not None:
            by_customer[row["customer_id"].replace(" ", "").replace(".", "") or row["customer_id"]].append(row)
    expected = {}
    for key, rows in by_customer.items():
        last = max(rows, key=lambda r: (r["sold_at"] or datetime.min, r["sale_id"]))
        amounts = [r["quantity"] * r["unit_price"] for r in rows if None not in (r["quantity"], r["unit_price"])]
        expected[key] = (
            len({r["customer_id"] for r in rows}),
            last["customer_name"],
            last["customer_phone"],
            last["customer_city"],
            len(rows),
            sum(amounts) if amounts else None,
        )
    assert {row[0]: tuple(row[1:]) for row in jobs.merge_duplicate_customers(spark, folder).collect()} == expected


def test_renamed_cities(spark, folder):
    shop = accepted_rows(folder)
    cities = set(shop.cities)
    rows = {("customers", key): row[2] for key, row in shop.customers.items()}
    rows |= {("suppliers", key): row[1] for key, row in shop.suppliers.items()}
    rows |= {("branches", key): row[1] for key, row in shop.branches.items()}
    for old, new in jobs.CITY_RENAMES:
        assert unicodedata.is_normalized("NFC", old + new)
        if old in cities and new not in cities:
            cities = cities - {old} | {new}
            rows = {key: new if city == old else city for key, city in rows.items()}
    got = Counter(map(tuple, jobs.rename_cities(spark, folder).collect()))
    assert got == Counter((table, key, city) for (table, key), city in rows.items())
