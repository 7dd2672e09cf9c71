"""The model and the reports worked out row by row, to compare the jobs with."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from functools import lru_cache

import pandas as pd

from tendero import schema

from .conftest import duck


class Rows:
    """Wide sales, without copies, and what follows from them."""

    def __init__(self, history: list[dict], registry: dict[str, str]):
        self.history = history
        self.cities = dict(registry)
        for city, state in sorted(self.found_cities().items()):
            self.cities.setdefault(city, state)
        self.customers = {
            key: (row["customer_name"], row["customer_phone"], row["customer_city"])
            for key, row in self.latest("customer_id").items()
        }
        by_name = self.latest("supplier_name")
        self.suppliers = {name: (i, by_name[name]["supplier_city"]) for i, name in enumerate(sorted(by_name), 1)}
        evidence = self.branch_evidence()
        self.branches = {name: (i, evidence[name][0][0]) for i, name in enumerate(sorted(evidence), 1)}
        self.sellers = {
            key: (row["seller_name"], self.branches.get(row["branch_name"], (None,))[0])
            for key, row in self.latest("seller_id").items()
        }
        self.products = {
            key: (
                *(row[c] for c in ("product_name", "category", "subcategory", "warranty_months")),
                self.suppliers.get(row["supplier_name"], (None,))[0],
            )
            for key, row in self.latest("product_id").items()
        }
        self.branch_of = {number: (name, city) for name, (number, city) in self.branches.items()}
        self.supplier_of = {number: name for name, (number, _) in self.suppliers.items()}

    def latest(self, key: str) -> dict[str, dict]:
        best: dict[str, dict] = {}
        when = lambda row: (row["sold_at"] or datetime.min, row["sale_id"])
        for row in self.history:
            if row[key] is not None and (row[key] not in best or when(row) > when(best[row[key]])):
                best[row[key]] = row
        return best

    def found_cities(self) -> dict[str, str | None]:
        found: dict[str, str | None] = {}
        for row in self.history:
            for side in ("customer", "supplier"):
                city, state = row[f"{side}_city"], row[f"{side}_state"]
                if city is not None:
                    found[city] = max(filter(None, (found.get(city), state)), default=None)
        return found

    def branch_evidence(self) -> dict[str, list[tuple[str, int]]]:
        """Per branch its customers' cities with their number of rows, most frequent first."""
        counts: defaultdict[str, Counter] = defaultdict(Counter)
        for row in self.history:
            if row["branch_name"] is not None and row["customer_city"] is not None:
                counts[row["branch_name"]][row["customer_city"]] += 1
        return {name: sorted(own.items(), key=lambda item: (-item[1], item[0])) for name, own in counts.items()}

    def sales(self) -> list[tuple]:
        return [tuple(row[c] for c in schema.SALE_COLUMNS) for row in self.history]

    def model(self) -> dict[str, list[tuple]]:
        return {
            "cities": list(self.cities.items()),
            "customers": [(key, *row) for key, row in self.customers.items()],
            "suppliers": [(number, name, city) for name, (number, city) in self.suppliers.items()],
            "branches": [(number, name, city) for name, (number, city) in self.branches.items()],
            "sellers": [(key, *row) for key, row in self.sellers.items()],
            "products": [(key, *row) for key, row in self.products.items()],
            "sales": self.sales(),
        }

    def branch(self, row: dict) -> tuple[int, str, str] | None:
        """Id, name and city of the branch that a sale belongs to."""
        number = self.sellers.get(row["seller_id"], (None, None))[1]
        return None if number is None else (number, *self.branch_of[number])

    def supplier(self, row: dict) -> int | None:
        return self.products[row["product_id"]][4] if row["product_id"] is not None else None

    def totals(self, group, value="revenue", start: str = "", end: str = "9") -> dict:
        """Sum per group, without NULL values and groups; NULL if a group has no other value."""
        sums: dict = {}
        for row in self.history:
            key = group(row)
            if key is None or (start and not (row["sold_at"] and start <= str(row["sold_at"]) < end)):
                continue
            quantity, price = row["quantity"], row["unit_price"]
            add = quantity if value == "units" else None if None in (quantity, price) else quantity * price
            sums[key] = sums.get(key) if add is None else (sums.get(key) or 0) + add
        return sums


def first_of(totals: dict, group=lambda key: None) -> dict:
    """Per group the entry with the greatest total: a NULL total before all others, then the smaller key."""
    best: dict = {}
    rank = lambda item: (item[1] is not None, -(item[1] or 0), item[0])
    for item in totals.items():
        of = group(item[0])
        best[of] = min(best.get(of, item), item, key=rank)
    return best


def wide_rows(con) -> list[dict]:
    found = con.execute("SELECT DISTINCT * FROM pos_history")
    names = [column[0] for column in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


def broken_rules(history: list[dict]) -> list[set[str]]:
    ids = Counter(row["sale_id"] for row in history)
    return [
        {
            rule
            for rule, broken in {
                "duplicate_id": ids[row["sale_id"]] > 1,
                "payment_method": row["payment_method"] not in schema.PAYMENT_LABELS,
                "quantity": row["quantity"] is not None and row["quantity"] <= 0,
                "warranty_months": row["warranty_months"] is not None and row["warranty_months"] < 0,
                "length": any(len(row[column] or "") > limit for column, limit in schema.TEXT_LIMITS.items()),
            }.items()
            if broken
        }
        for row in history
    ]


@lru_cache(maxsize=4)
def raw_rows(folder: str) -> Rows:
    """The whole history, unjudged."""
    return Rows(wide_rows(duck(folder)), {})


@lru_cache(maxsize=4)
def accepted_rows(folder: str) -> Rows:
    con = duck(folder)
    history = wide_rows(con)
    kept = [row for row, rules in zip(history, broken_rules(history)) if not rules]
    return Rows(kept, dict(con.execute("SELECT city, state FROM city_registry").fetchall()))


def with_model_keys(con, folder: str):
    """Adds the model's keys as tables, for SQL that refers to them."""
    shop = accepted_rows(folder)
    for table, key, values in (
        ("model_sellers", "seller_id", list(shop.sellers)),
        ("model_products", "product_id", list(shop.products)),
        ("model_sales", "sale_id", [row["sale_id"] for row in shop.history]),
    ):
        con.register("given", pd.DataFrame({key: values}))
        con.execute(f"CREATE TABLE {table} AS SELECT * FROM given")
    return con
