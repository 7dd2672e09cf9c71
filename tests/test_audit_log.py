"""The lasting audit log: extended by every job that changes sales, read back by sale and by period."""

from tendero import jobs
from tendero.sources.tables import read_table


def _rows(df):
    return [tuple(row) for row in df.collect()]


def test_log_is_extended_once(spark, odd):
    earlier = _rows(read_table(spark, odd, "audit_history"))
    entries = jobs.audit_changes(spark, odd).orderBy("change_id").drop("change_id")
    highest = max(row[0] for row in earlier)
    wanted = earlier + [(highest + i, *row) for i, row in enumerate(_rows(entries), 1)]
    for _ in range(2):
        log = jobs.extend_audit_log(spark, odd)
        assert sorted(map(str, _rows(log))) == sorted(map(str, wanted))
