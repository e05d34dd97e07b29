"""The command-line entry point runs a job and writes its result."""

import collections
import os
import tempfile

from adsight import jobs
from adsight.__main__ import job_names, main

from conftest import data

SF = data("sf0.001")


def test_job_names_cover_the_reports():
    names = job_names()
    assert {"ad_detail", "errors_by_owner_account_label", "report_refresh", "streaming_ads_upsert"} <= set(names)
    assert "warehouse_extract" not in names  # it reads from a database, not a source folder


def test_cli_writes_a_report(spark, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch), "errors")
    main(["errors_by_day", "--source", SF, "--as-of", "2024-06-30", "--output", out, "--format", "parquet"])
    written = collections.Counter(map(tuple, spark.read.parquet(out).collect()))
    assert written == collections.Counter(map(tuple, jobs.errors_by_day(spark, SF, as_of="2024-06-30").collect()))
