"""Physical plans: no Python in reports, filters and columns pushed to the scan,
day filters prune partitions."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from proxylog.operators import activity as A
from proxylog.operators import reports as R
from proxylog.operators.parse import in_arrival_order, parsed_lines, rejected_lines
from proxylog.sources.storage import scratch_path
from proxylog.sources.tables import read_access_log, read_log_lines


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def partitioned(spark, sf0001):
    path = scratch_path(spark, "partitioned-log")
    read_access_log(spark, sf0001).write.partitionBy("date_day").parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", sorted(R.REPORTS))
def test_reports_run_without_python(partitioned, name):
    if name == "last_100_queries":
        pytest.skip("reads a threshold first; covered below")
    plan = plan_of(R.REPORTS[name](partitioned))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_status_filter_reaches_the_scan(partitioned):
    plan = plan_of(R.hit_requests_by_day(partitioned))
    assert "StringEndsWith(squid_request_status,HIT)" in plan


def test_only_used_columns_are_read(partitioned):
    plan = plan_of(R.total_traffic_by_day(partitioned))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema and all("client_src_ip_addr" not in line and "request_url" not in line for line in schema)


def test_day_filter_prunes_partitions(partitioned):
    one_day = partitioned.filter(F.col("date_day") == "2025-06-03")
    plan = plan_of(A.daily_overview(one_day))
    assert "PartitionFilters: [isnotnull(date_day" in plan and "2025-06-03" in plan


def test_latest_rows_use_a_pushed_id_filter(partitioned):
    plan = plan_of(R.last_100_queries(partitioned))
    assert "GreaterThanOrEqual(id," in plan
    assert "TakeOrderedAndProject" in plan


def test_lines_are_parsed_once_and_before_they_are_shuffled(spark, sf0001):
    # Accepted lines have no text left once they are parsed.
    parsed = parsed_lines(read_log_lines(spark, sf0001))
    assert parsed.filter("reason IS NULL AND value IS NOT NULL").count() == 0
    for frame in (in_arrival_order(parsed), rejected_lines(read_log_lines(spark, sf0001))):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert plan.count("regexp_extract_all") == 1
        assert plan.index("Exchange") < plan.index("regexp_extract_all")
