import os
import tempfile

from tablekit import cli

from .oracle import assert_same_rows


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "revenue_by_agency" in out and "word_count" in out


def test_runs_a_job_to_parquet(spark, sf001):
    from tablekit.plans import rentals
    target = os.path.join(tempfile.mkdtemp(), "revenue")
    cli.main(["revenue_by_agency", "--data", sf001, "--output", target], spark=spark)
    assert_same_rows(spark.read.parquet(target), sf001, rentals.REVENUE_BY_AGENCY_SQL)
