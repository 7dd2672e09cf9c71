"""The migrated model of a source folder, built once and then read.

Reports read the model from the store instead of re-deriving it, also in
later applications. The store folder is keyed by a fingerprint of the input
files, so a changed history gets a fresh migration and reports never migrate
an unchanged one twice. The migration jobs commit to the same store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tendero.plans.migration import migrate
from tendero.plans.normalize import Model
from tendero.session import lasting_root
from tendero.sources import fs
from tendero.sources.store import ModelStore
from tendero.sources.tables import read_table, table_path

MODEL_INPUTS = ("pos_history", "city_registry")


def model_store(spark: SparkSession, folder: str) -> ModelStore:
    key = fs.fingerprint(spark, [table_path(folder, t) for t in MODEL_INPUTS])
    return ModelStore(spark, f"{lasting_root(spark)}/model-{key}")


def migrated_model(spark: SparkSession, folder: str) -> Model:
    """The committed model for ``folder``, migrating first if there is none."""
    store = model_store(spark, folder)
    model = store.read_model()
    if model is None:
        _, model = migrate(
            spark, read_table(spark, folder, "pos_history"), read_table(spark, folder, "city_registry"), store
        )
    return model


def migrated_store(spark: SparkSession, folder: str) -> ModelStore:
    """The store of ``folder``'s model, migrated if needed."""
    migrated_model(spark, folder)
    return model_store(spark, folder)


def derived_store(
    spark: SparkSession, folder: str, purpose: str, inputs: Sequence[str], build: Callable[[ModelStore, str], None]
) -> ModelStore:
    """A store of tables derived from ``inputs``, built once for each state of these files.

    ``build`` writes the tables of the given version, which then is committed.
    """
    key = fs.fingerprint(spark, [table_path(folder, name) for name in inputs])
    store = ModelStore(spark, f"{lasting_root(spark)}/{purpose}-{key}")
    if store.current() is None:
        version = store.next_version()
        build(store, version)
        store.commit(version)
    return store
