"""Each job against reference SQL run by DuckDB on the same tables.

Statements that refer to the migrated model get its keys from the replay.
"""

from __future__ import annotations

import pytest

from tendero import jobs
from tendero.plans import integrity_sql

from .conftest import assert_same_rows, duck
from .shop_replay import with_model_keys

CASES = {
    "check_domain": (jobs.check_domain, integrity_sql.CHECK_DOMAIN),
    "check_required": (jobs.check_required, integrity_sql.CHECK_REQUIRED),
    "check_ranges": (jobs.check_ranges, integrity_sql.CHECK_RANGES),
    "check_types": (jobs.check_types, integrity_sql.CHECK_TYPES),
    "check_unique": (jobs.check_unique, integrity_sql.CHECK_UNIQUE),
    "check_references": (jobs.check_references, integrity_sql.CHECK_REFERENCES),
    "check_dependencies": (jobs.check_dependencies, integrity_sql.CHECK_DEPENDENCIES),
    "audit_lookup": (jobs.audit_lookup, integrity_sql.AUDIT_LOOKUP),
    "audit_period_activity": (jobs.audit_period_activity, integrity_sql.AUDIT_PERIOD_ACTIVITY),
    "replay_audit_state": (jobs.replay_audit_state, integrity_sql.REPLAY_AUDIT_STATE),
    "apply_defaults": (jobs.apply_defaults, integrity_sql.APPLY_DEFAULTS),
    "load_short_sales": (jobs.load_short_sales, integrity_sql.LOAD_SHORT_SALES),
    "merge_short_sales": (jobs.merge_short_sales, integrity_sql.MERGE_SHORT_SALES),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder_name):
    import os

    from .conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), with_model_keys(duck(folder), folder), sql)
