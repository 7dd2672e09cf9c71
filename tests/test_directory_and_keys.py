"""Directory feed and key corrections against plain sequential replays."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pytest

from tendero import jobs
from tendero.plans import directory
from tendero.plans.model_cache import migrated_model
from tendero.sources.tables import read_table

from .conftest import data_root, duck
from .shop_replay import accepted_rows


def _model(folder, table):
    return accepted_rows(folder).model()[table]


def replay_directory(folder):
    con = duck(folder)
    customers = {r[0]: (r[1], r[2], r[3]) for r in _model(folder, "customers")}
    suppliers = {r[1]: [r[0], r[2]] for r in _model(folder, "suppliers")}
    branches = [[r[0], r[1], r[2]] for r in _model(folder, "branches")]
    cities = {r[0]: r[1] for r in _model(folder, "cities")}
    sale_customers = {r[6] for r in _model(folder, "sales")}
    product_suppliers = {r[5] for r in _model(folder, "products")}
    seller_branches = {r[2] for r in _model(folder, "sellers")}
    feed = con.execute(
        "SELECT DISTINCT change_id, entity, operation, entity_key, name, phone, city FROM directory_changes ORDER BY change_id"
    ).fetchall()
    named_cities = []
    top_supplier = max([v[0] for v in suppliers.values()], default=0)
    top_branch = max([b[0] for b in branches], default=0)
    for cid, entity, op, key, name, phone, city in feed:
        ok = False
        if entity == "customer":
            if op == "INSERT" and name is not None and key not in customers:
                customers[key] = (name, phone, city)
                ok = True
            elif op == "UPDATE" and name is not None and key in customers:
                customers[key] = (name, phone, city)
                ok = True
            elif op == "DELETE" and key in customers and key not in sale_customers:
                del customers[key]
        elif entity == "supplier":
            if op == "INSERT" and key not in suppliers:
                top_supplier += 1
                suppliers[key] = [top_supplier, city]
                ok = True
            elif op == "UPDATE" and key in suppliers:
                suppliers[key][1] = city
                ok = True
            elif op == "DELETE" and key in suppliers and suppliers[key][0] not in product_suppliers:
                del suppliers[key]
        elif entity == "branch":
            mine = [b for b in branches if b[1] == key]
            if op == "INSERT" and name is not None and not (city is not None and any(b[2] == city for b in mine)):
                top_branch += 1
                branches.append([top_branch, key, city])
                ok = True
            elif op == "UPDATE" and name is not None and mine and (len(mine) == 1 or city is None):
                for b in mine:
                    b[2] = city
                ok = True
            elif op == "DELETE":
                branches = [b for b in branches if not (b[1] == key and b[0] not in seller_branches)]
        if ok and op in ("INSERT", "UPDATE") and city is not None:
            named_cities.append(city)
    for c in named_cities:
        cities.setdefault(c, "Sin definir")
    return customers, suppliers, branches, cities


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def replayed(request):
    folder = os.path.join(data_root(), request.param)
    return folder, replay_directory(folder)


def test_customers(spark, replayed):
    folder, (customers, _, _, _) = replayed
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.apply_customer_changes(spark, folder).collect()}
    assert got == customers


def test_suppliers(spark, replayed):
    folder, (_, suppliers, _, _) = replayed
    got = {r["supplier_name"]: [r["supplier_id"], r["city"]] for r in jobs.apply_supplier_changes(spark, folder).collect()}
    assert got == suppliers


def test_branches(spark, replayed):
    folder, (_, _, branches, _) = replayed
    got = sorted(tuple(r) for r in jobs.apply_branch_changes(spark, folder).collect())
    assert got == sorted(tuple(b) for b in branches)


def test_cities(spark, replayed):
    folder, (_, _, _, cities) = replayed
    got = {r[0]: r[1] for r in jobs.register_directory_cities(spark, folder).collect()}
    assert got == cities


def replay_renames(folder, customers=None):
    """Original and final keys; ``customers`` are those before the renames, the migrated ones if not given."""
    con = duck(folder)
    tables = {"customer": "customers", "seller": "sellers", "product": "products"}
    alive = {e: {r[0] for r in _model(folder, t)} for e, t in tables.items()}
    if customers is not None:
        alive["customer"] = set(customers)
    origin = {e: {k: k for k in keys} for e, keys in alive.items()}
    changed = {e: set() for e in tables}
    renames = con.execute(
        "SELECT DISTINCT rename_id, requested_at, entity, old_key, new_key FROM key_renames ORDER BY requested_at, rename_id"
    ).fetchall()
    for _, _, entity, old, new in renames:
        if old in alive[entity] and new not in alive[entity]:
            alive[entity].discard(old)
            alive[entity].add(new)
            first = origin[entity].pop(old)
            origin[entity][new] = first
            changed[entity].add(first)
    return {(e, first, cur) for e in tables for cur, first in origin[e].items() if first in changed[e]}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rename_chains(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    got = {tuple(r) for r in jobs.resolve_rename_chains(spark, folder).collect()}
    assert got == replay_renames(folder)


@pytest.mark.parametrize("folder_name", ["sf0.01"])
def test_cascade_follows_chains(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    final = {(e, a): b for e, a, b in replay_renames(folder)}
    con = duck(folder)
    want = {}
    for sale_id, *_, cust, seller, prod in _model(folder, "sales"):
        want[sale_id] = (
            final.get(("customer", cust), cust),
            final.get(("seller", seller), seller),
            final.get(("product", prod), prod),
        )
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.cascade_key_update(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_restrict_delete_judgments(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    con = duck(folder)
    sales_by_customer = Counter(r[6] for r in _model(folder, "sales"))
    suppliers = {r[1]: r[0] for r in _model(folder, "suppliers")}
    products_by_supplier = Counter(r[5] for r in _model(folder, "products"))
    customers = {r[0] for r in _model(folder, "customers")}
    branches = {}
    for bid, name, _ in _model(folder, "branches"):
        branches.setdefault(name, []).append(bid)
    sellers_by_branch = Counter(r[2] for r in _model(folder, "sellers"))
    want = set()
    for cid, entity, key in con.execute(
        "SELECT DISTINCT change_id, entity, entity_key FROM directory_changes WHERE operation = 'DELETE'"
    ).fetchall():
        if entity == "customer":
            present, children = key in customers, sales_by_customer.get(key, 0)
        elif entity == "supplier":
            present = key in suppliers
            children = products_by_supplier.get(suppliers.get(key), 0)
        else:
            present = key in branches
            children = sum(sellers_by_branch.get(b, 0) for b in branches.get(key, []))
        outcome = "absent" if not present else ("blocked" if children else "deleted")
        want.add((cid, entity, key, outcome, children if outcome == "blocked" else 0))
    got = {tuple(r) for r in jobs.restrict_delete(spark, folder).collect()}
    assert got == want


def test_refresh_commits_model_and_reports_together(spark, sf01):
    rows = jobs.refresh_model_and_reports(spark, sf01).collect()
    versions = {r["version"] for r in rows}
    names = {r["table_name"] for r in rows}
    assert len(versions) == 1
    assert {"sales", "customers", "revenue_by_city", "top_seller_by_branch", "full_catalog_customers"} <= names
    sizes = {r["table_name"]: r["row_count"] for r in rows}
    assert sizes["revenue_by_city"] == jobs.revenue_by_city(spark, sf01).count()
    assert sizes["top_product"] == 1


def test_rejections_are_the_changes_not_applied(spark, sf01):
    rejected = jobs.directory_rejections(spark, sf01).collect()
    assert all(r["reason"] for r in rejected)
    con = duck(sf01)
    n_changes = con.execute("SELECT count(DISTINCT change_id) FROM directory_changes").fetchone()[0]
    assert 0 < len(rejected) < n_changes
    assert len({r["change_id"] for r in rejected}) == len(rejected)


def test_sale_change_rejections_are_inserts_of_existing_sales(spark, sf01):
    from .test_sale_changes import brute_force

    rejected = {r["change_id"] for r in jobs.sale_change_rejections(spark, sf01).collect()}
    con = duck(sf01)
    inserts = {r[0] for r in con.execute("SELECT DISTINCT change_id FROM sale_changes WHERE operation = 'INSERT'").fetchall()}
    _, audit = brute_force(sf01)
    applied = {a[0] for a in audit if a[1] == "INSERT"}
    assert rejected == inserts - applied


def test_branch_moves_list_sellers_with_their_sales(spark, replayed):
    folder, (_, _, branches, _) = replayed
    con = duck(folder)
    before = {(r[0], r[1]): r[2] for r in _model(folder, "branches")}
    sellers = [(r[0], r[2]) for r in _model(folder, "sellers")]
    shop = accepted_rows(folder)
    revenue_of = shop.totals(lambda row: row["seller_id"])
    totals = {key: (n, revenue_of.get(key)) for key, n in Counter(row["seller_id"] for row in shop.history).items()}
    want = set()
    for branch_id, name, city in branches:
        if (branch_id, name) in before and before[(branch_id, name)] != city:
            for seller_id, seller_branch in sellers:
                if seller_branch == branch_id:
                    n, revenue = totals.get(seller_id, (0, 0))
                    want.add((branch_id, name, before[(branch_id, name)], city, seller_id, n, Decimal(revenue)))
    got = {
        (r[0], r[1], r[2], r[3], r[4], r[5], Decimal(r[6]))
        for r in jobs.branch_move_impact(spark, folder).collect()
    }
    assert got == want


def test_directory_folds_write_nothing_in_between_unless_a_key_is_very_busy(spark, odd, capsys, monkeypatch):
    model, feed = migrated_model(spark, odd), read_table(spark, odd, "directory_changes")
    for fold in (directory.fold_customers, directory.fold_suppliers):
        whole = fold(model, feed)
        capsys.readouterr()
        whole.explain()
        assert "ExistingRDD" not in capsys.readouterr().out
        with monkeypatch.context() as blocks:
            blocks.setattr(directory, "CHUNK_SIZE", 1)
            in_blocks = fold(model, feed).select(whole.columns)
        assert sorted(map(str, whole.collect())) == sorted(map(str, in_blocks.collect()))
