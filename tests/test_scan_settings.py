"""Bucket and chunk widths change how the scans are spread, never their answers."""

import pytest

from eventide import plans
from eventide.plans import catalog
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["running_dwell_sum", "classify_lateness", "periodic_progress",
                                  "count_or_idle_sums", "count_or_deadline_sums"])
def test_widths_do_not_change_results(spark, odd_root, name):
    spark.conf.set("eventide.scan.bucketSeconds", "7")
    spark.conf.set("eventide.scan.chunkSeconds", "5")
    try:
        assert_same(catalog.JOBS[name](spark, odd_root), duck(odd_root), plans.job_sql(name))
    finally:
        spark.conf.unset("eventide.scan.bucketSeconds")
        spark.conf.unset("eventide.scan.chunkSeconds")
