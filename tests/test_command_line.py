"""Jobs started from the command line."""

import pytest

from tendero import jobs
from tendero.__main__ import main

from .conftest import rows_of_spark


def test_reports_on_the_living_model(spark, odd, tmp_path):
    jobs.update_model_from_feeds(spark, odd)
    for flag, updated in (([], False), (["--updated"], True)):
        out = str(tmp_path / f"report-{updated}")
        main(["product_totals", odd, out, *flag])
        assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(jobs.product_totals(spark, odd, updated=updated))
    with pytest.raises(SystemExit):
        main(["build_cities", odd, str(tmp_path / "none"), "--updated"])
