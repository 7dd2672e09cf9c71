"""The demand forecast against months it has not seen."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime

import pytest

from tendero import jobs, schema
from tendero.plans.forecast import product_demand

from .conftest import data_root
from .shop_replay import accepted_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_error_on_held_back_months(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    sold, last_year, known = Counter(), Counter(), set()
    for row in accepted_rows(folder).history:
        if None not in (row["product_id"], row["quantity"], row["sold_at"]):
            month = row["sold_at"].date().replace(day=1)
            sold[row["product_id"], month] += row["quantity"]
            if month < date(2023, 10, 1):
                known.add(row["product_id"])
                last_year[row["product_id"]] += row["quantity"] * (month >= date(2022, 10, 1))
    months = [date(2023, month, 1) for month in (10, 11, 12)]
    forecast = {(row[0], row[1]): row[2] for row in jobs.forecast_product_demand(spark, folder).collect()}
    assert forecast.keys() == {(key, month) for key in known for month in months} and min(forecast.values()) >= 0
    error = sum((units - sold[key]) ** 2 for key, units in forecast.items())
    plain = sum((last_year[key[0]] / 12 - sold[key]) ** 2 for key in forecast)
    assert error <= 1.05 * plain


def test_a_season_is_found_and_later_sales_are_not_used(spark):
    """Made-up sales with twice as many units in every December."""
    rows = [
        (i * 100 + month, datetime(year, month, 5), 20 if month == 12 else 10, None, None, None, None, None, f"P{i}")
        for i in range(3)
        for year in (2020, 2021, 2022)
        for month in range(1, 13)
    ]
    sales = spark.createDataFrame(rows, schema.SALES)
    ahead = {(r[0], r[1]): r[2] for r in product_demand(sales, "2022-12-01", 1).collect()}
    assert list(ahead.values()) == pytest.approx([20.0] * 3)
    fewer = {(r[0], r[1]): r[2] for r in product_demand(sales.where("sold_at < '2022-12-01'"), "2022-12-01", 1).collect()}
    assert ahead == fewer and len(ahead) == 3
    later = {r[1]: r[2] for r in product_demand(sales, "2023-02-01", 2).where("product_id = 'P1'").collect()}
    assert later == {date(2023, 2, 1): pytest.approx(10.0), date(2023, 3, 1): pytest.approx(10.0)}
