"""Loading, building and reporting jobs against the row-by-row replay."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tendero import jobs, schema

from .conftest import _norm, data_root, duck, rows_of_spark
from .shop_replay import accepted_rows, broken_rules, first_of, raw_rows, wide_rows


def _month(row):
    return row["sold_at"] and row["sold_at"].date().replace(day=1)


def _city(shop):
    return lambda row: (branch := shop.branch(row)) and branch[2]


def _top_products(shop, city=None):
    """Units per product over the sales of a branch, of one city if given."""

    def product(row):
        branch = shop.branch(row)
        known = branch and row["product_id"] is not None and city in (None, branch[2])
        return (row["product_id"],) if known else None

    return [
        (key, shop.products[key][0], units) for (key,), units in first_of(shop.totals(product, "units")).values()
    ]


def _top_products_by_city(shop):
    pairs = lambda row: (b := shop.branch(row)) and row["product_id"] is not None and (b[2], row["product_id"]) or None
    best = first_of(shop.totals(pairs, "units"), group=lambda key: key[0])
    return [(city, key, shop.products[key][0], units) for (city, key), units in best.values()]


def _supplier_revenue(shop, **period):
    return [(shop.supplier_of[key], total) for key, total in shop.totals(shop.supplier, **period).items()]


def _full_catalogs(shop):
    catalogs = defaultdict(set)
    for key, product in shop.products.items():
        catalogs[product[4]].add(key)
    bought = defaultdict(set)
    for row in shop.history:
        bought[row["customer_id"]].add(row["product_id"])
    return [
        (customer, shop.customers[customer][0], shop.supplier_of[supplier])
        for customer, own in bought.items()
        for supplier, catalog in catalogs.items()
        if customer is not None and supplier is not None and catalog <= own
    ]


def _best_cities(shop):
    pairs = lambda row: (b := shop.branch(row)) and shop.supplier(row) and (shop.supplier(row), b[2]) or None
    best = first_of(shop.totals(pairs), group=lambda key: key[0])
    return [(shop.supplier_of[supplier], city, total) for (supplier, city), total in best.values()]


def _best_sellers(shop):
    """Best seller per branch; sellers of one name count together."""
    pairs = lambda row: (b := shop.branch(row)) and (b[0], shop.sellers[row["seller_id"]][0] or "") or None
    best = first_of(shop.totals(pairs), group=lambda key: key[0])
    return [(shop.branch_of[branch][0], name or None, total) for (branch, name), total in best.values()]


def _by(shop, key):
    groups = defaultdict(list)
    for row in shop.history:
        groups[key(row)].append(row)
    return groups


def _amount(rows):
    amounts = [row["quantity"] * row["unit_price"] for row in rows if None not in (row["quantity"], row["unit_price"])]
    return sum(amounts) if amounts else None


def _city_months(shop):
    groups = _by(shop, lambda row: (_city(shop)(row), _month(row), shop.branch(row) is not None))
    return [(city, month, len(rows), _amount(rows)) for (city, month, known), rows in groups.items() if known and month]


def _frequent(shop):
    units = Counter()
    for row in shop.history:
        if row["product_id"] is not None and (row["quantity"] or 0) > 0:
            units[row["product_id"]] += row["quantity"]
    return [item for item in units.items() if 100 * item[1] >= units.total()]


def _drift(shop):
    named = defaultdict(Counter)
    for row in shop.history:
        if row["customer_id"] is not None:
            named[row["customer_id"]][row["customer_city"]] += 1
    city = {key: customer[2] for key, customer in shop.customers.items()}
    return [
        (key, city[key], other, n, other == city[key])
        for key, cities in named.items()
        if set(cities) != {city[key]}
        for other, n in cities.items()
    ]


def _evidence(shop):
    rows = []
    for name, cities in shop.branch_evidence().items():
        (city, n), second = cities[0], cities[1] if len(cities) > 1 else (None, None)
        rows.append((name, city, n, sum(count for _, count in cities), *second))
    return rows


def _not_restored(shop):
    """Per column the rows that the model gives another value."""
    differing = Counter()
    for row in shop.history:
        name, phone, city = shop.customers.get(row["customer_id"], (None,) * 3)
        seller, branch = shop.sellers.get(row["seller_id"], (None,) * 2)
        *product, supplier = shop.products.get(row["product_id"], (None,) * 5)
        supplier = shop.supplier_of.get(supplier)
        supplier_city = shop.suppliers.get(supplier, (None,) * 2)[1]
        restored = {
            **dict(zip(("customer_name", "customer_phone", "customer_city"), (name, phone, city))),
            **dict(zip(("product_name", "category", "subcategory", "warranty_months"), product)),
            "customer_state": shop.cities.get(city),
            "seller_name": seller,
            "branch_name": shop.branch_of.get(branch, (None,))[0],
            "supplier_name": supplier,
            "supplier_city": supplier_city,
            "supplier_state": shop.cities.get(supplier_city),
        }
        differing.update(column for column, value in restored.items() if value != row[column])
    return [(column, differing[column]) for column in schema.SALES_WIDE.fieldNames() if column != "sale_id"]


def _merged_cities(shop, folder):
    known = dict(duck(folder).execute("SELECT city, state FROM city_registry").fetchall())
    return list((shop.found_cities() | known).items())


def _rule_counts(folder):
    judged = broken_rules(wide_rows(duck(folder)))
    rules = ("duplicate_id", "payment_method", "quantity", "warranty_months", "length")
    return [(rule, sum(rule in own for own in judged)) for rule in rules] + [("accepted", judged.count(set()))]


def _columns(shop, names):
    return [tuple(row[name] for name in names) for row in shop.history]


def _period(shop, start, end):
    return [sale for sale in shop.sales() if sale[1] and start <= str(sale[1]) < end]


BUILT = {
    "project_short_sales": lambda raw, _: set(_columns(raw, schema.SALES_SHORT.fieldNames())),
    "build_cities": lambda raw, _: raw.found_cities().items(),
    "merge_cities_into_registry": _merged_cities,
    "build_customers": lambda raw, _: raw.model()["customers"],
    "build_suppliers": lambda raw, _: raw.model()["suppliers"],
    "build_branches": lambda raw, _: raw.model()["branches"],
    "build_sellers": lambda raw, _: raw.model()["sellers"],
    "build_products": lambda raw, _: raw.model()["products"],
    "build_sales": lambda raw, _: set(raw.sales()),
    "branch_city_evidence": lambda raw, _: _evidence(raw),
    "quarantine_summary": lambda _, folder: _rule_counts(folder),
}

REPORTED = {
    "load_pos_history": lambda shop: _columns(shop, schema.SALES_WIDE.fieldNames()),
    "migrate_history": lambda shop: [(name, len(rows)) for name, rows in shop.model().items()],
    "reconcile_counts": lambda shop: [(len(shop.history), len(shop.history), True)],
    "partition_sales_by_month": lambda shop: [(month, len(rows)) for month, rows in _by(shop, _month).items()],
    "revenue_by_city": lambda shop: shop.totals(_city(shop)).items(),
    "city_revenue": lambda shop: [(shop.totals(_city(shop)).get("Río Manso") or Decimal(0),)],
    "revenue_by_supplier": _supplier_revenue,
    "supplier_revenue_in_period": lambda shop: _supplier_revenue(shop, start="2023-01-01", end="2023-07-01"),
    "top_product": _top_products,
    "top_product_in_city": lambda shop: _top_products(shop, "Cañaveral"),
    "top_product_by_city": _top_products_by_city,
    "full_catalog_customers": _full_catalogs,
    "top_city_by_supplier": _best_cities,
    "top_seller_by_branch": _best_sellers,
    "product_totals": lambda shop: [
        (key, sum(quantities) if (quantities := [r["quantity"] for r in rows if r["quantity"] is not None]) else None, len(rows))
        for key, rows in _by(shop, lambda row: row["product_id"]).items()
        if key is not None
    ],
    "sales_in_period": lambda shop: _period(shop, "2022-01-01", "2022-04-01"),
    "revenue_by_city_month": _city_months,
    "payment_method_mix": lambda shop: [
        (label, len(rows), _amount(rows), sum(row["bank"] is not None for row in rows))
        for label, rows in _by(shop, lambda row: row["payment_method"]).items()
    ],
    "frequent_products": _frequent,
    "check_round_trip": _not_restored,
    "customer_city_drift": _drift,
}


def _same(job, folder, spark, wanted):
    assert rows_of_spark(getattr(jobs, job)(spark, folder)) == Counter(tuple(map(_norm, row)) for row in wanted)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", BUILT)
def test_built_from_the_whole_history(spark, job, folder_name):
    folder = os.path.join(data_root(), folder_name)
    _same(job, folder, spark, BUILT[job](raw_rows(folder), folder))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", REPORTED)
def test_reported_from_the_model(spark, job, folder_name):
    folder = os.path.join(data_root(), folder_name)
    _same(job, folder, spark, REPORTED[job](accepted_rows(folder)))


def test_city_names_are_compared_exactly(spark, sf01):
    decomposed = "Río Manso"
    assert jobs.city_revenue(spark, sf01, decomposed).first()[0] == 0
    assert jobs.top_product_in_city(spark, sf01, decomposed).count() == 0
