"""Reading raw files, checking and writing tables, roll-up, expiry and views."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from helpers import GOLDEN_LINES, line_frame
from proxylog.operators import maintenance as M
from proxylog.operators import parse as P
from proxylog.operators import reports as R
from proxylog.operators.spans import delivered_spans, drop_seen_lines
from proxylog.plans import ingest
from proxylog.plans.history import reports_with_history, with_history
from proxylog.plans.ingest import ingest_log_lines
from proxylog.plans.publish import publish_reports, register_reports
from proxylog.sources import sinks
from proxylog.sources.schema import ACCESS_LOG_SCHEMA, REQUIRED_COLUMNS, check_log_table
from proxylog.sources.sinks import append_log, overwrite_partitions, work_database
from proxylog.sources.storage import scratch_path
from proxylog.sources.tables import read_log_text


def test_text_files_keep_arrival_order(spark, tmp_path):
    first = tmp_path / "a.log"
    second = tmp_path / "b.log"
    first.write_text("\n".join(GOLDEN_LINES[:5]) + "\n")
    second.write_text("\n".join(GOLDEN_LINES[5:9]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        lines = read_log_text(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 2
        log = P.parse_log(lines).orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.time_since_epoch for r in log] == [
        r.time_since_epoch for r in P.parse_log(line_frame(spark, GOLDEN_LINES)).orderBy("id").collect()
    ]


def test_column_check_names_and_case(spark):
    frame = spark.createDataFrame([], ACCESS_LOG_SCHEMA).withColumnRenamed("username", "UserName").drop("mime_type")
    rows = check_log_table(frame).collect()
    assert [r.column_name for r in rows] == REQUIRED_COLUMNS
    assert {r.column_name for r in rows if not r.present} == {"mime_type"}


def test_ingest_refuses_a_table_without_a_column(spark):
    db = work_database(spark)
    broken = f"{db}.access_log"
    spark.createDataFrame([], ACCESS_LOG_SCHEMA).drop("mime_type").write.saveAsTable(broken)
    with pytest.raises(AnalysisException):
        ingest_log_lines(spark, line_frame(spark, GOLDEN_LINES), broken, f"{db}.quarantine")
    assert not spark.catalog.tableExists(f"{db}.quarantine")
    assert spark.table(broken).count() == 0


def test_ingest_appends_after_the_highest_id(spark):
    db = work_database(spark)
    table = f"{db}.access_log"
    existing = P.parse_log(line_frame(spark, GOLDEN_LINES[:2]), start_id=41)
    append_log(existing, table)
    added = ingest_log_lines(spark, line_frame(spark, GOLDEN_LINES), table, f"{db}.quarantine")
    assert sorted(r.id for r in added.collect()) == list(range(43, 52))
    assert spark.table(f"{db}.quarantine").count() == 4
    assert spark.table(table).count() == 11


def test_rerunning_ingest_appends_nothing_new(spark):
    db = work_database(spark)
    table, bad, ledger = f"{db}.access_log", f"{db}.quarantine", f"{db}.ingested"
    append_log(P.parse_log(line_frame(spark, GOLDEN_LINES[:1]), start_id=1), table)
    first = line_frame(spark, GOLDEN_LINES[:8])
    assert ingest_log_lines(spark, first, table, bad, ledger_table=ledger).count() == 8
    everything = line_frame(spark, GOLDEN_LINES)
    again = ingest_log_lines(spark, everything, table, bad, ledger_table=ledger).collect()
    assert sorted(r.id for r in again) == [10]
    assert spark.table(table).count() == 10
    assert spark.table(bad).count() == 4
    assert ingest_log_lines(spark, everything, table, bad, ledger_table=ledger).count() == 0
    assert spark.table(bad).count() == 4


@pytest.mark.parametrize("stop_at", ["append_rejected", "append_log", "append_rows", "_record"])
def test_ingest_stopped_after_any_write_loses_and_repeats_nothing(spark, monkeypatch, stop_at):
    db = work_database(spark)
    table, bad = f"{db}.access_log", f"{db}.quarantine"
    append_log(P.parse_log(line_frame(spark, GOLDEN_LINES[:1]), start_id=1), table)

    class Stopped(Exception):
        pass

    write = getattr(ingest, stop_at)

    def write_then_stop(*args):
        write(*args)
        if args[-1] != ingest.journal_of(table):
            raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(ingest, stop_at, write_then_stop)
        with pytest.raises(Stopped):
            ingest_log_lines(spark, line_frame(spark, GOLDEN_LINES), table, bad)
    again = ingest_log_lines(spark, line_frame(spark, GOLDEN_LINES), table, bad)
    assert sorted(r.id for r in again.collect()) == list(range(2, 11))
    assert spark.table(table).count() == 10 and spark.table(bad).count() == 4
    assert ingest_log_lines(spark, line_frame(spark, GOLDEN_LINES), table, bad).count() == 0


def test_recovering_refused_lines_twice_appends_them_once(spark):
    db = work_database(spark)
    table, bad = f"{db}.access_log", f"{db}.quarantine"
    append_log(P.parse_log(line_frame(spark, GOLDEN_LINES[:1]), start_id=7), table)
    # Made up for the test: the proxy's default format, with and without text after a slash.
    stock = "L1704326403.000 1 10.0.0.1 TCP_MISS/200 10 GET http://a.example/x - {} text/html"
    lines = GOLDEN_LINES + [stock.format("DIRECT/192.0.2.1"), stock.format("DIRECT/")]
    ingest.quarantine_lines(spark, line_frame(spark, lines), bad)
    got = ingest.recover_rejected_lines(spark, table, bad).orderBy("id").collect()
    assert [(r.id, r.http_status_code, r.server_ip_addr, r.mime_type) for r in got] == [
        (8, "200", "-", "text/html; charset=utf-8"),
        (9, "200", "-", "text/html"),
        (10, "200", "192.0.2.1", "text/html"),
    ]
    assert ingest.recover_rejected_lines(spark, table, bad).count() == 0
    assert spark.table(bad).count() == 6


def test_a_segment_delivered_whole_is_one_span(spark):
    # Made up for the test: 500 lines of every kind, and a segment with a gap.
    whole = line_frame(spark, (GOLDEN_LINES * 40)[:500], "a").repartition(5)
    gap = line_frame(spark, GOLDEN_LINES, "b").filter("line_no != 7")
    spans = delivered_spans(whole.unionByName(gap).unionByName(gap))
    assert sorted(tuple(r) for r in spans.collect()) == [("a", 1, 500), ("b", 1, 6), ("b", 8, 15)]
    assert drop_seen_lines(line_frame(spark, GOLDEN_LINES, "b"), spans).first().line_no == 7


def _summary_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "date_day date, client_src_ip_addr string, username string, request_url string, "
        "squid_request_status string, num_requests long, traffic_bytes long",
    )


def test_rollup_adds_to_existing_groups_and_keeps_nulls(spark):
    # Made up for the test: summary rows, one repeated, one with a NULL domain.
    day = dt.date(2024, 1, 1)
    log = P.parse_log(line_frame(spark, GOLDEN_LINES))
    old = _summary_rows(
        spark,
        [
            (day, "10.0.0.1", "alice", "a.example", "TCP_HIT", 4, None),
            (day, "10.0.0.1", "alice", "a.example", "TCP_HIT", 4, None),
            (dt.date(2023, 12, 31), "10.0.0.9", "-", None, "TCP_MISS", 2, 7),
        ],
    )
    merged = {
        (r.date_day, r.client_src_ip_addr, r.request_url, r.squid_request_status): (r.num_requests, r.traffic_bytes)
        for r in M.rollup_expired_days(log, old, "2024-01-02").collect()
    }
    assert merged[(day, "10.0.0.1", "a.example", "TCP_HIT")] == (5, 1000)
    assert merged[(dt.date(2023, 12, 31), "10.0.0.9", None, "TCP_MISS")] == (2, 7)
    assert (dt.date(2024, 1, 2), "10.0.0.1", "a.example", "TCP_REFRESH_MISS") not in merged


def test_rollup_then_expire_in_place(spark):
    db = work_database(spark)
    log_table, summary_table = f"{db}.access_log", f"{db}.log_summary"
    append_log(P.parse_log(line_frame(spark, GOLDEN_LINES)), log_table)
    old = _summary_rows(spark, [(dt.date(2023, 12, 31), "10.0.0.9", "-", "x", "TCP_MISS", 2, 7)] * 2)
    old.write.partitionBy("date_day").saveAsTable(summary_table)
    with pytest.raises(AnalysisException):
        M.expire_log(spark, log_table, summary_table, "2024-01-03")
    assert spark.table(log_table).count() == 9
    M.write_rollup(spark, log_table, summary_table, "2024-01-03")
    summary = spark.table(summary_table)
    assert summary.count() == summary.distinct().count()
    assert summary.agg(F.sum("num_requests")).first()[0] == 2 + 7
    dropped = M.expire_log(spark, log_table, summary_table, "2024-01-03")
    assert dropped == ["2024-01-01", "2024-01-02"]
    assert sorted(r.date_day.day for r in spark.table(log_table).collect()) == [3, 4]
    raw = spark.table(log_table)
    history = R.requests_by_day(with_history(raw, spark.table(summary_table))).collect()
    assert {r.date_day.day: r.total_requests for r in history if r.date_day.year == 2024} == {1: 6, 2: 1, 3: 1, 4: 1}


def test_rollup_repeats_without_effect_and_adds_late_rows_once(spark):
    db = work_database(spark)
    log_table, summary_table = f"{db}.access_log", f"{db}.log_summary"
    log = P.parse_log(line_frame(spark, GOLDEN_LINES))
    append_log(log, log_table)
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    _summary_rows(spark, [(d, "10.0.0.9", "-", "x", "TCP_MISS", 2, 7) for d in days]).write.partitionBy("date_day").saveAsTable(summary_table)
    total = lambda: spark.table(summary_table).agg(F.sum("num_requests")).first()[0]
    # The summary has rows for both days, but none of these raw rows.
    with pytest.raises(AnalysisException, match="2024-01-01"):
        M.expire_log(spark, log_table, summary_table, "2024-01-03")
    M.write_rollup(spark, log_table, summary_table, "2024-01-03")
    assert total() == 4 + 7
    assert M.write_rollup(spark, log_table, summary_table, "2024-01-03") == [] and total() == 11
    append_log(log.filter("id = 1").withColumn("id", F.lit(900).cast("long")), log_table)
    with pytest.raises(AnalysisException, match="2024-01-01"):
        M.expire_log(spark, log_table, summary_table, "2024-01-03")
    M.write_rollup(spark, log_table, summary_table, "2024-01-03")
    assert total() == 12
    assert len(M.expire_log(spark, log_table, summary_table, "2024-01-03")) == 2
    assert total() == 12 and spark.table(log_table).count() == 2


def test_history_report_counts_repeated_summary_rows_once(spark):
    log = P.parse_log(line_frame(spark, GOLDEN_LINES[6:7]))
    old = _summary_rows(spark, [(dt.date(2024, 1, 2), "a", "b", "c", "TCP_HIT", 3, None)] * 2)
    row = reports_with_history(log, old).first()
    assert (row.total_requests, row.total_traffic, row.hit_requests, row.hit_traffic) == (4, 2048, 3, None)


def test_drop_auth_challenges_is_exact_and_null_safe(spark):
    # Made up for the test: denials with and without 407, and NULL status or code.
    rows = [
        (1, "TCP_DENIED", "407"),
        (2, "TCP_DENIED", "403"),
        (3, "TCP_DENIED_REPLY", "407"),
        (4, None, "407"),
        (5, "TCP_DENIED", None),
    ]
    frame = spark.createDataFrame(rows, "id long, squid_request_status string, http_status_code string")
    assert sorted(r.id for r in M.drop_auth_challenges(frame).collect()) == [2, 3, 4, 5]


def test_views_and_published_reports(spark):
    log = P.parse_log(line_frame(spark, GOLDEN_LINES))
    register_reports(log)
    row = spark.sql("SELECT total_requests FROM requests_by_day WHERE date_day = DATE'2024-01-01'").first()
    assert row.total_requests == 6
    out = scratch_path(spark, "reports-test")
    counts = {r.report_name: r.num_rows for r in publish_reports(spark, log, out).collect()}
    assert len(counts) == 27
    assert counts["requests_by_day"] == 4 and counts["last_100_queries"] == 9
    assert counts["traffic_savings_by_day"] == 3
    assert spark.read.parquet(os.path.join(out, "hit_ratios_by_day")).count() == 4


def test_partition_overwrite_keeps_other_partitions_in_a_static_session(spark):
    db = work_database(spark)
    table = f"{db}.parts"
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        overwrite_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string"), table, ["p"])
        overwrite_partitions(spark.createDataFrame([(3, "b")], "v int, p string"), table, ["p"])
        assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "a"), (3, "b")]
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "static"
        log_table, summary_table = f"{db}.access_log", f"{db}.log_summary"
        append_log(P.parse_log(line_frame(spark, GOLDEN_LINES)), log_table)
        _summary_rows(spark, [(dt.date(2023, 12, 31), "x", "-", "y", "TCP_MISS", 2, 7)]).write.partitionBy(
            "date_day"
        ).saveAsTable(summary_table)
        M.write_rollup(spark, log_table, summary_table, "2024-01-02")
        days = {r.date_day for r in spark.table(summary_table).select("date_day").distinct().collect()}
        assert days == {dt.date(2023, 12, 31), dt.date(2024, 1, 1)}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_writing_many_days_sorts_no_rows(spark, monkeypatch):
    table = f"{work_database(spark)}.access_log"
    log = P.parse_log(line_frame(spark, GOLDEN_LINES))
    append_log(log, table)
    plans = []

    def explain(writer, name):
        plans.append(spark.sql(f"EXPLAIN INSERT INTO {name} SELECT * FROM {name}").first()[0])

    monkeypatch.setattr(DataFrameWriter, "insertInto", explain)
    append_log(log, table)
    overwrite_partitions(log, table, ["date_day"])
    assert len(plans) == 2 and not any("Sort" in plan for plan in plans)


def test_more_days_than_open_files_are_written_whole(spark, monkeypatch):
    monkeypatch.setattr(sinks, "OPEN_FILES", 3)
    table = f"{work_database(spark)}.many_days"
    rows = spark.range(0, 400, 1, 2).select("id", (F.col("id") % 11).alias("day"))
    for _ in range(2):
        sinks.append_rows(rows, table, ["day"])
    stored = spark.table(table)
    assert sorted(map(tuple, stored.select("id", "day").collect())) == sorted([(i, i % 11) for i in range(400)] * 2)


def test_rollup_shuffles_requests_once(spark):
    log = P.parse_log(line_frame(spark, GOLDEN_LINES))
    summary = _summary_rows(spark, [(dt.date(2023, 12, 31), "x", "-", "y", "TCP_MISS", 2, 7)])
    merge = lambda rows: M.rollup_expired_days(rows, summary, "2030-01-01")._jdf.queryExecution().executedPlan().toString()
    # One shuffle finds repeated summary rows, one adds everything up.
    assert merge(spark.createDataFrame(log.collect(), log.schema)).count("Exchange hashpartitioning") == 2


def test_digests_tell_apart_which_column_is_null(spark):
    day = dt.date(2024, 1, 1)
    rows = _summary_rows(spark, [(day, None, "x", "y", "TCP_MISS", 2, 7), (day, "x", None, "y", "TCP_MISS", 2, 7)])
    assert M._row_digests(rows).distinct().count() == 2
