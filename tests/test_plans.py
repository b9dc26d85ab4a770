"""Plan shape: no Python in the tasks, no cartesian products, filters and pruning reach the scan."""

import pytest

from lendlake.plans import lending, monitoring, snapshot
from lendlake.plans.reports import acquisitions, services


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filters_and_projection_reach_the_scan(spark, data_root):
    df = services.loans_by_hour(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(aged), Not(EqualTo(aged,true)), IsNotNull(xact_start)" in plan or \
        "GreaterThanOrEqual(xact_start" in plan
    scan = [line for line in plan.splitlines() if "loans.parquet" in line or "FileScan parquet" in line]
    assert scan and all("due_date" not in line for line in scan)


@pytest.mark.parametrize("job", [snapshot.items_feed, snapshot.holds_feed, lending.weekly_lending,
                                 acquisitions.hold_copy_ratio, monitoring.service_health],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, data_root, job):
    location = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, job(spark, location).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(map(tuple, job(spark, location).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven
