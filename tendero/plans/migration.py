"""The start-up job: load the legacy history and build the model.

Steps, each writing into one new store version:

1. validate the history, and refuse it before anything is written if an
   accepted row names a new city without a state;
2. write it once, split into accepted rows (the ``legacy`` table) and
   rejected rows with their rules (``quarantine``);
3. read the accepted rows back (lineage cut) and build the model, merged
   into the last committed model when there is one (first load wins);
4. write the seven tables, then commit. Readers switch only at the commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero import schema
from tendero.plans import legacy
from tendero.plans.normalize import Model, build_cities, build_model, check_city_states, merge_cities
from tendero.sources.store import ModelStore


def migrate(
    spark: SparkSession,
    history: DataFrame,
    registry: DataFrame,
    store: ModelStore,
    derived: Callable[[Model], dict[str, DataFrame]] | None = None,
) -> tuple[str, Model]:
    """Migrate one batch of raw history into the store; returns the new version.

    ``derived`` computes further tables (reports) from the written model;
    they are written into the same version, so readers switch to the new
    model and its reports at one commit.
    """
    current = store.read_model()
    version = store.next_version()
    judged = legacy.judge_history(history)
    known = registry if current is None else current.cities
    check_city_states(merge_cities(known, build_cities(judged.where(F.size("rules") == 0))))
    accepted = store.write_judged(version, judged, list(schema.SALES_WIDE.fieldNames()))
    model = build_model(accepted, registry, current)
    for name, df in model.tables().items():
        store.write_table(version, name, df)
    if derived is not None:
        for name, df in derived(store.read_model(version)).items():
            store.write_table(version, name, df)
    store.commit(version)
    return version, store.read_model(version)
