"""The windowed change fold against a plain sequential loop over the feed."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from tendero import jobs
from tendero.plans import sale_changes
from tendero.plans.model_cache import migrated_model
from tendero.schema import SALE_COLUMNS
from tendero.sources.store import model_sales
from tendero.sources.tables import read_table

from .conftest import data_root, duck
from .shop_replay import accepted_rows

VALUE_COLUMNS = SALE_COLUMNS[1:]


def _text(col, v):
    if v is None:
        return None
    if col == "sold_at":
        return v.strftime("%Y-%m-%dT%H:%M:%S.%f")
    if col == "unit_price":
        return f"{Decimal(v):.2f}"
    return v


def brute_force(folder: str, start: list[tuple] | None = None):
    """The sales and audit entries after the feed; ``start`` holds the sales before it, the migrated ones if not given."""
    con = duck(folder)
    start = accepted_rows(folder).sales() if start is None else start
    sales = {r[0]: {c: _text(c, v) for c, v in zip(SALE_COLUMNS, r)} for r in start}
    feed = con.execute(
        "SELECT DISTINCT change_id, changed_at, operation, sale_id, after_json, changed_by FROM sale_changes "
        "ORDER BY change_id"
    ).fetchall()
    audit = []
    for change_id, changed_at, op, sale_id, after_json, user in feed:
        img = json.loads(after_json) if after_json is not None else {}
        if op == "INSERT":
            if sale_id in sales:
                continue
            row = {"sale_id": sale_id}
            defaults = {
                "sold_at": changed_at.strftime("%Y-%m-%dT%H:%M:%S.%f"),
                "unit_price": "0.00",
                "payment_method": "efectivo",
            }
            for c in VALUE_COLUMNS:
                row[c] = img[c] if c in img else defaults.get(c)
            row["unit_price"] = None if row["unit_price"] is None else f"{Decimal(str(row['unit_price'])):.2f}"
            sales[sale_id] = row
            audit.append((change_id, op, sale_id, None, dict(row), user, changed_at))
        elif op == "UPDATE":
            if sale_id not in sales:
                continue
            before = dict(sales[sale_id])
            for c in VALUE_COLUMNS:
                if c in img:
                    v = img[c]
                    if c == "unit_price" and v is not None:
                        v = f"{Decimal(str(v)):.2f}"
                    sales[sale_id][c] = v
            audit.append((change_id, op, sale_id, before, dict(sales[sale_id]), user, changed_at))
        elif op == "DELETE":
            if sale_id not in sales:
                continue
            before = sales.pop(sale_id)
            audit.append((change_id, op, sale_id, before, None, user, changed_at))
    return sales, audit


def _parsed(text):
    if text is None:
        return None
    d = json.loads(text)
    if d.get("unit_price") is not None:
        d["unit_price"] = f"{Decimal(str(d['unit_price'])):.2f}"
    if isinstance(d.get("sold_at"), str):
        d["sold_at"] = d["sold_at"][:26]
    return d


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_audit_changes_equal_sequential_fold(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    _, want = brute_force(folder)
    got = jobs.audit_changes(spark, folder).orderBy("change_id").collect()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g["change_id"], g["operation"], g["sale_id"]) == w[:3]
        assert _parsed(g["before_json"]) == w[3]
        assert _parsed(g["after_json"]) == w[4]
        assert g["changed_by"] == w[5]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_apply_sale_changes_equal_sequential_fold(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    want, _ = brute_force(folder)
    got = {}
    for r in jobs.apply_sale_changes(spark, folder).collect():
        got[r["sale_id"]] = {c: _text(c, r[c]) for c in SALE_COLUMNS}
    assert set(got) == set(want)
    diffs = [k for k in want if got[k] != want[k]]
    assert not diffs, (diffs[:3], [(got[k], want[k]) for k in diffs[:2]])


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_fold_in_small_blocks_equals_sequential_fold(spark, folder_name):
    from tendero.plans import sale_changes
    from tendero.plans.model_cache import migrated_model
    from tendero.sources.store import model_sales
    from tendero.sources.tables import read_table

    folder = os.path.join(data_root(), folder_name)
    _, want = brute_force(folder)
    model = migrated_model(spark, folder)
    folded = sale_changes.fold_changes(model_sales(model), read_table(spark, folder, "sale_changes"), chunk_size=3)
    got = sale_changes.audit_entries(folded).orderBy("change_id").collect()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g["change_id"], g["operation"], g["sale_id"]) == w[:3]
        assert _parsed(g["before_json"]) == w[3]
        assert _parsed(g["after_json"]) == w[4]


def test_changes_fold_in_one_shuffle_unless_a_sale_is_very_busy(spark, odd, capsys):
    sales = model_sales(migrated_model(spark, odd))
    changes = read_table(spark, odd, "sale_changes")
    folded = sale_changes.fold_changes(sales, changes)
    capsys.readouterr()
    folded.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "ExistingRDD" not in plan
    in_blocks = sale_changes.fold_changes(sales, changes, chunk_size=1)
    assert sorted(map(str, folded.collect())) == sorted(map(str, in_blocks.select(folded.columns).collect()))
