"""Generated ids: consecutive numbering above all ids given so far."""

from __future__ import annotations

import random

from tendero.operators.relational import number_in_order
from tendero.plans.directory import new_ids


def test_ids_of_deleted_rows_are_not_given_again(spark):
    existing = spark.createDataFrame([(1,), (2,), (10,)], "branch_id long")
    inserts = spark.createDataFrame([(7, "a"), (5, "b"), (30, "c")], "change_id long, name string")
    ids = lambda given: dict(map(tuple, new_ids(existing, "branch_id", inserts, given).collect()))
    assert ids(0) == {5: 11, 7: 12, 30: 13}
    assert ids(14) == {5: 15, 7: 16, 30: 17}  # 11 to 14 were given and deleted
    assert {row[1] for row in new_ids(existing.limit(0), "branch_id", inserts).collect()} == {1, 2, 3}


def test_number_in_order_is_consecutive(spark):
    names = [f"n{i:04d}" for i in range(500)]
    random.Random(7).shuffle(names)
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    got = {r["name"]: r["id"] for r in number_in_order(df, ["name"], "id", 100).collect()}
    assert got == {n: 101 + i for i, n in enumerate(sorted(names))}
