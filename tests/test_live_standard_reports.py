"""All standard reports from one stream, and days that survive their raw rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row
from pyspark.sql import functions as F

from helpers import GOLDEN_LINES, bag, line_frame, rows_of
from proxylog.operators import parse as P
from proxylog.operators import reports as R
from proxylog.operators.maintenance import expire_log
from proxylog.operators.sketches import sketch_days, weekly_users_and_latency, write_sketches
from proxylog.plans.ingest import ingest_log_lines
from proxylog.plans.publish import report_values
from proxylog.plans.search import find_requests, share_searched, write_search_copy
from proxylog.sources.sinks import append_log, work_database
from proxylog.sources.storage import scratch_path
from proxylog.sources.tables import current_table, read_access_log
from proxylog.streaming import reports as live
from proxylog.streaming.ingest import read_line_stream


@pytest.fixture
def table(spark) -> str:
    name = f"{work_database(spark)}.log"
    append_log(P.parse_log(line_frame(spark, GOLDEN_LINES)), name)
    return name


def test_every_live_report_equals_its_batch_form_after_a_stop(spark, table):
    folder, checkpoint = scratch_path(spark, "landed"), scratch_path(spark, "checkpoint")
    for n in range(4):
        line_frame(spark, GOLDEN_LINES[n : 10 + n], log_file=f"p/{n}").coalesce(1).write.mode("append").parquet(folder)

    def start(wrap=None):
        lines = read_line_stream(spark, folder, 1)
        return live.stream_reports(spark, lines, table, f"{table}_bad", checkpoint, wrap=wrap)

    def stopping(handle):
        def run(batch, batch_id):
            handle(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped after reporting on batch 1")
        return run

    with pytest.raises(StreamingQueryException, match="stopped after reporting"):
        start(stopping).awaitTermination()
    start().awaitTermination()

    def compare():
        log = current_table(spark, table)
        for name, frame in live.live_reports(spark, table).items():
            assert bag(rows_of(frame)) == bag(rows_of(R.REPORTS[name](log))), name
        return log

    log = compare()
    assert spark.table("requests_by_day").agg(F.sum("total_requests")).first()[0] == log.count() > 30
    by_user = live.rollup_table(table, "user")
    assert spark.sql(f"SHOW PARTITIONS {by_user}").count() == 5
    live.merge_increments(spark, table)
    assert spark.sql(f"SHOW PARTITIONS {by_user}").count() == 1
    compare()
    values = report_values(live.live_reports(spark, table))
    # Two reports list only domains above a threshold that these few lines don't reach.
    empty = {"most_requested_domains_by_day", "highest_traffic_domains_by_day"}
    assert {r[0] for r in values.select("report_name").distinct().collect()} == set(R.REPORTS) - empty
    assert values.filter("report_name = 'requests_by_day'").agg(F.sum("value")).first()[0] == log.count()


def test_increments_inside_a_merged_one_do_not_count():
    assert live._in_force([(1, 10), (1, 5), (6, 10), (11, 12)]) == [(1, 10), (11, 12)]


def test_weekly_estimates_stay_right_after_expiry(spark, sf001):
    cutoff, late_day = "2025-06-25", dt.date(2025, 6, 3)
    log = read_access_log(spark, sf001)
    table = f"{work_database(spark)}.log"
    sketches = f"{table}_sketches"
    append_log(log, table)
    # Made up for the test: one more line of a day that is gone by then.
    late = GOLDEN_LINES[0].replace("1704067200.000", f"{int(dt.datetime(2025, 6, 3, 12, tzinfo=dt.timezone.utc).timestamp())}.000")
    for _ in range(2):
        write_sketches(spark, table, sketches, cutoff)
        expire_log(spark, table, sketches, cutoff)
        assert current_table(spark, table).filter(f"date_day < '{cutoff}'").isEmpty()
        ingest_log_lines(spark, line_frame(spark, [late]), table, f"{table}_bad", summary_table=sketches)
    write_sketches(spark, table, sketches, cutoff)
    expire_log(spark, table, sketches, cutoff)
    found = {r.week_start: r for r in weekly_users_and_latency(current_table(spark, table), current_table(spark, sketches)).collect()}

    weeks = defaultdict(list)
    for r in [*log.filter("date_day IS NOT NULL").collect(), Row(date_day=late_day, username="alice", response_time=12)]:
        weeks[r.date_day - dt.timedelta(r.date_day.weekday())].append(r)
    assert {w: r.requests for w, r in found.items()} == {w: len(of_week) for w, of_week in weeks.items()}
    for week, of_week in weeks.items():
        users = {r.username for r in of_week} - {None, "-"}
        assert abs(found[week].est_users - len(users)) <= max(2, 0.05 * len(users))
        times = sorted(r.response_time for r in of_week if r.response_time is not None)
        for q, value in ((0.5, found[week].p50), (0.95, found[week].p95), (0.99, found[week].p99)):
            ranks = [i for i, t in enumerate(times, 1) if t == value]
            assert ranks and min(abs(r - q * len(times)) for r in ranks) <= max(1, 0.01 * len(times))


def test_weeks_without_users_or_times(spark):
    log = spark.createDataFrame(
        [(1, dt.date(2025, 6, 3), "-", None), (2, None, "ann", 5)], "id long, date_day date, username string, response_time int"
    )
    rows = weekly_users_and_latency(log, sketch_days(log.filter("false"))).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2025, 6, 2), 1, 0.0, None, None, None)]


def test_searches_find_all_rows_in_a_part_of_the_copy(spark, sf001):
    log = read_access_log(spark, sf001)
    copy = f"{work_database(spark)}.search"
    write_search_copy(log, copy)
    assert current_table(spark, copy).count() == log.count()
    busiest = log.groupBy(R.URL).count().dropna().orderBy(F.desc("count")).first()[0]
    client = log.groupBy(R.IP).count().dropna().orderBy("count", R.IP).first()[0]
    want = log.filter((F.col(R.IP) == client) | (F.col(R.URL) == busiest)).select("id")
    assert bag(rows_of(find_requests(spark, copy, client, busiest).select("id"))) == bag(rows_of(want))
    assert find_requests(spark, copy, client).count() == log.filter(F.col(R.IP) == client).count()
    assert find_requests(spark, copy).count() == 0
    assert 0 < share_searched(spark, copy, client) < 0.2 and share_searched(spark, copy) == 0
