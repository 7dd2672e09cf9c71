"""Later deliveries of the history, products bought together, unified cities and gaps in the audit log."""

from __future__ import annotations

import json
import os
import shutil
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from tendero import jobs, schema
from tendero.plans import baskets, corrections, deliveries
from tendero.plans.feeds import living_model
from tendero.sources.tables import read_table, table_path

from .conftest import data_root, duck
from .shop_replay import accepted_rows
from .test_directory_and_keys import replay_directory
from .test_sale_changes import brute_force


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


# ---------------------------------------------------------------- deliveries


def test_deliveries_reach_the_living_model(spark, odd, tmp_path):
    """The shop starts with a part of its history; the rest comes twice."""
    for name, shape in schema.SOURCES.items():
        if name in ("city_registry", "audit_history"):
            shutil.copy(table_path(odd, name), tmp_path)
        elif name != "pos_history":
            spark.createDataFrame([], shape).write.parquet(table_path(str(tmp_path), name))
    history = read_table(spark, odd, "pos_history")
    history.where("sold_at < '2022-06-01'").write.parquet(table_path(str(tmp_path), "pos_history"))
    first = living_model_rows(spark, str(tmp_path), start=True)
    deliveries.deliver_history(spark, str(tmp_path), odd)
    second = living_model_rows(spark, str(tmp_path))
    shop = accepted_rows(odd)
    for table, rows in first.items():
        assert rows <= second[table]
    for table in ("customers", "sellers", "products"):
        assert {row[0] for row in second[table]} == set(getattr(shop, table))
    for table in ("suppliers", "branches"):
        assert sorted(row[0] for row in second[table]) == list(range(1, len(second[table]) + 1))
    assert {row[1:] for row in second["branches"]} == {row[1:] for row in first["branches"]} | {
        (name, city) for name, (_, city) in shop.branches.items()
    }
    assert {row[0] for row in second["sales"]} == {row["sale_id"] for row in shop.history}
    deliveries.deliver_history(spark, str(tmp_path), odd)
    assert living_model_rows(spark, str(tmp_path)) == second


def living_model_rows(spark, folder, start=False):
    if start:
        jobs.migrate_history(spark, folder)
    return {name: set(map(tuple, df.collect())) for name, df in living_model(spark, folder).tables().items()}


# ---------------------------------------------------------------- baskets


def _pairs(sales):
    """(product, other) -> (customers, confidence, lift)."""
    bought = defaultdict(set)
    for customer, product in sales:
        if customer is not None and product is not None:
            bought[customer].add(product)
    buyers = Counter(product for basket in bought.values() for product in basket)
    both = Counter(pair for basket in bought.values() for pair in combinations(sorted(basket), 2))
    found = {}
    for (a, b), n in both.items():
        if n * 1000 >= len(bought):
            for one, other in ((a, b), (b, a)):
                found[one, other] = (n, n / buyers[one], n / buyers[one] / (buyers[other] / len(bought)))
    return found


def _compare_pairs(got, expected):
    found = {(row[0], row[1]): tuple(row[2:]) for row in got.collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)


def test_products_bought_together(spark, folder):
    sales = [(row["customer_id"], row["product_id"]) for row in accepted_rows(folder).history]
    _compare_pairs(jobs.products_bought_together(spark, folder), _pairs(sales))


def test_baskets_of_all_sizes(spark, monkeypatch):
    """One customer buys everything, most buy little; counts are passed on in small portions."""
    monkeypatch.setattr(baskets, "PAIRS_IN_MEMORY", 50)
    sales = [("all", f"p{i}") for i in range(60)] * 2 + [(f"c{i}", f"p{i * j % 7}") for i in range(1500) for j in range(4)]
    sales += [(None, "p1"), ("c1", None), ("", "p1"), ("", "")]
    df = spark.createDataFrame(sales, "customer_id string, product_id string")
    _compare_pairs(baskets.bought_together(df), _pairs(sales))
    assert baskets.bought_together(df.limit(0)).count() == 0


# ---------------------------------------------------------------- cities


def _one_spelling(uses: Counter, states: dict, registry: set):
    def plain(name):
        kept = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
        return " ".join(kept.lower().split()) or (name,)

    groups = defaultdict(list)
    for name in states:
        groups[plain(name)].append(name)
    found = {}
    for names in groups.values():
        best = min(names, key=lambda n: (n not in registry, -uses[n], n))
        known = [states[n] for n in names if states[n] != "Sin definir"]
        state = max(known) if states[best] == "Sin definir" and known else states[best]
        found |= {name: (uses[name], best, state) for name in names}
    return found


def test_unified_cities(spark, folder):
    customers, suppliers, branches, cities = replay_directory(folder)
    uses = Counter(row[2] for row in customers.values())
    uses.update(row[1] for row in suppliers.values())
    uses.update(branch[2] for branch in branches)
    registry = {row[0] for row in duck(folder).execute("SELECT city FROM city_registry").fetchall()}
    got = {row[0]: tuple(row[1:]) for row in jobs.unify_city_names(spark, folder).collect()}
    assert got == _one_spelling(uses, cities, registry)


def test_branches_of_one_city_are_merged(spark):
    tables = {
        "cities": spark.createDataFrame(
            [("Cali", "Sin definir"), ("CALI ", "Valle"), ("Calí", "Antioquia"), (" ", "Sin definir"), ("", "Sin definir")], schema.CITIES
        ),
        "customers": spark.createDataFrame([("1", "a", None, "CALI "), ("2", "b", None, None)], schema.CUSTOMERS),
        "suppliers": spark.createDataFrame([(1, "s", "Cali")], schema.SUPPLIERS),
        "branches": spark.createDataFrame(
            [(1, "Centro", "Calí"), (2, "Centro", "Cali"), (3, "Norte", "CALI "), (4, "Norte", None), (5, "Norte", None)], schema.BRANCHES
        ),
    }
    sellers = spark.createDataFrame([("a", "A", 1), ("b", "B", 2), ("c", "C", 5), ("d", "D", None)], schema.SELLERS)
    registry = spark.createDataFrame([], schema.CITY_REGISTRY)
    names = corrections.city_spellings(tables, registry)
    assert {row[0]: tuple(row[1:]) for row in names.collect()} == {
        "CALI ": (2, "CALI ", "Valle"),
        "Cali": (2, "CALI ", "Valle"),
        "Calí": (1, "CALI ", "Valle"),
        " ": (0, " ", "Sin definir"),
        "": (0, "", "Sin definir"),
    }
    unified = corrections.unify_cities(tables, sellers, names)
    assert sorted(map(tuple, unified["branches"].collect()))[:2] == [(1, "Centro", "CALI "), (3, "Norte", "CALI ")]
    assert {row[0]: row[2] for row in unified["sellers"].collect()} == {"a": 1, "b": 1, "c": 5, "d": None}
    again = corrections.city_spellings({**tables, **unified}, registry)
    assert all(row["city"] == row["unified_city"] for row in again.collect())


# ---------------------------------------------------------------- audit log


def _content(image):
    if image is None:
        return None
    values = json.loads(image)
    price = values.get("unit_price")
    return {c: values.get(c) for c in schema.SALE_COLUMNS} | {"unit_price": None if price is None else Decimal(str(price))}


def test_gaps_in_the_audit_log(spark, folder):
    by_sale = defaultdict(list)
    for row in jobs.extend_audit_log(spark, folder).orderBy("audit_id").collect():
        by_sale[row["sale_id"]].append(row)
    present, _ = brute_force(folder)
    expected = {}
    for sale_id, entries in by_sale.items():
        now = present.get(sale_id)
        following = [row["before_json"] for row in entries[1:]] + [now and json.dumps(now)]
        for entry, found in zip(entries, following):
            if _content(entry["after_json"]) != _content(found):
                expected[entry["audit_id"]] = (sale_id, _content(entry["after_json"]), _content(found))
    got = jobs.verify_audit_log(spark, folder).collect()
    assert {row[0]: (row[1], _content(row[2]), _content(row[3])) for row in got} == expected and len(got) == len(expected)
