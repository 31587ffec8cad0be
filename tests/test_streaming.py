"""Streaming ingest and live reports against batch results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from helpers import GOLDEN_LINES, line_frame
from proxylog.operators import parse as P
from proxylog.operators import reports as R
from proxylog.sources.schema import ACCESS_LOG_COLUMNS
from proxylog.sources.sinks import append_log, work_database
from proxylog.sources.storage import scratch_path
from proxylog.sources.tables import current_table
from proxylog.streaming import live
from proxylog.streaming.ingest import compact_log, read_line_stream, stream_ingest

# Made up for the test: an old request (2024-01-01) arriving in the last file.
LATE = "L1704070000.000 5 10.0.0.7 TCP_HIT 200 70 GET http://late.example/ - NONE - -"


def _land(spark, folder):
    """Three files in arrival order; the last repeats two lines and adds a late one."""
    batches = [
        ("seg-1", GOLDEN_LINES[:6]),
        ("seg-2", GOLDEN_LINES[6:]),
    ]
    for name, lines in batches:
        line_frame(spark, lines, name).coalesce(1).write.mode("append").parquet(folder)
    repeat = line_frame(spark, GOLDEN_LINES[:2], "seg-1")
    late = line_frame(spark, [LATE], "seg-3")
    repeat.unionByName(late).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def landed(spark):
    folder = scratch_path(spark, "landing-test")
    _land(spark, folder)
    return folder


def _batch_expected(spark):
    lines = line_frame(spark, GOLDEN_LINES, "seg-1").filter("line_no <= 6").unionByName(
        line_frame(spark, GOLDEN_LINES[6:], "seg-2")
    ).unionByName(line_frame(spark, [LATE], "seg-3"))
    return P.parse_log(lines, start_id=101)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def stored(spark):
    """A database with a request table whose highest id is 100."""
    db = work_database(spark)
    append_log(P.parse_log(line_frame(spark, GOLDEN_LINES[:1]), start_id=100), f"{db}.log")
    return db


def _added(spark, db):
    return current_table(spark, f"{db}.log").filter("id > 100").select(*ACCESS_LOG_COLUMNS)


def test_stream_appends_what_batch_would(spark, landed, stored):
    lines = read_line_stream(spark, landed, 1)
    stream_ingest(spark, lines, f"{stored}.log", f"{stored}.bad", scratch_path(spark, "ckpt-test")).awaitTermination()
    got = _added(spark, stored)
    assert _rows(got) == _rows(_batch_expected(spark))
    assert spark.table(f"{stored}.bad").count() == 4
    late_day = {r.date_day: r.total_requests for r in R.requests_by_day(got).collect()}
    assert late_day[dt.date(2024, 1, 1)] == 7


def test_restart_after_a_stop_between_write_and_commit(spark, landed, stored):
    checkpoint = scratch_path(spark, "ckpt-test")

    def stop_after_second(ingest):
        def handle(batch, batch_id):
            ingest(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped after writing batch 1")

        return handle

    def start(wrap=None):
        lines = read_line_stream(spark, landed, 1)
        return stream_ingest(spark, lines, f"{stored}.log", f"{stored}.bad", checkpoint, wrap=wrap)

    with pytest.raises(StreamingQueryException, match="stopped after writing batch 1"):
        start(stop_after_second).awaitTermination()
    start().awaitTermination()
    assert _rows(_added(spark, stored)) == _rows(_batch_expected(spark))
    assert spark.table(f"{stored}.bad").count() == 4


def test_live_reports_follow_the_batch_reports(spark, landed):
    db = work_database(spark)
    live.live_daily_totals(read_line_stream(spark, landed, 1), f"{db}.daily", scratch_path(spark, "ckpt")).awaitTermination()
    live.live_domain_counts(read_line_stream(spark, landed, 1), f"{db}.domains", scratch_path(spark, "ckpt")).awaitTermination()
    live.live_client_days(read_line_stream(spark, landed, 1), f"{db}.clients", scratch_path(spark, "ckpt")).awaitTermination()
    batch = _batch_expected(spark)
    assert _rows(live.requests_by_day_snapshot(spark, f"{db}.daily")) == _rows(
        R.requests_by_day(batch).join(R.total_traffic_by_day(batch), "date_day")
    )
    assert _rows(live.hit_ratios_snapshot(spark, f"{db}.daily")) == _rows(R.hit_ratios_by_day(batch))
    assert _rows(live.top_domains_snapshot(spark, f"{db}.domains")) == _rows(R.most_requested_domains(batch))
    assert _rows(live.client_days_snapshot(spark, f"{db}.clients")) == _rows(R.cache_clients_by_day_ipaddr(batch))


def test_compaction_rewrites_changed_days_only(spark, stored):
    table = f"{stored}.log"
    # Made up for the test: the same rows again under new ids, as small appends.
    for start in (101, 110, 119):
        append_log(P.parse_log(line_frame(spark, GOLDEN_LINES), start_id=start), table)
    before = _rows(spark.table(table))

    def files(day):
        return _rows(spark.table(table).filter(f"date_day = '{day}'").select("_metadata.file_path").distinct())

    untouched = files("2024-01-01")
    assert compact_log(spark, table, after_id=126) == [dt.date(2024, 1, 4)]
    assert _rows(spark.table(table)) == before
    assert len(files("2024-01-04")) == 1 and files("2024-01-01") == untouched


def test_folded_live_reports_match_batch_and_survive_a_stop(spark, landed):
    db = work_database(spark)
    batch = _batch_expected(spark)
    checkpoint = scratch_path(spark, "ckpt")
    writer = live.FoldingWriter(spark, f"{db}.daily", f"{db}.seen", live._daily_part, live._daily_merge)

    def stop_after_second(batch_frame, batch_id):
        writer(batch_frame, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped after folding batch 1")

    stream = read_line_stream(spark, landed, 1).writeStream.foreachBatch(stop_after_second)
    with pytest.raises(Exception):
        stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    live.live_daily_totals_folded(
        read_line_stream(spark, landed, 1), f"{db}.daily", checkpoint, f"{db}.seen"
    ).awaitTermination()
    view = live.latest_snapshot(spark, f"{db}.daily")
    assert _rows(live.hit_ratios_snapshot(spark, view)) == _rows(R.hit_ratios_by_day(batch))
    assert spark.sql(f"SHOW PARTITIONS {db}.daily").count() <= 2
    for start, table, read, report in (
        (live.live_domain_counts_folded, "domains", live.top_domains_snapshot, R.most_requested_domains),
        (live.live_client_days_folded, "clients", live.client_days_snapshot, R.cache_clients_by_day_ipaddr),
    ):
        start(read_line_stream(spark, landed, 1), f"{db}.{table}", scratch_path(spark, "ckpt"), f"{db}.seen_{table}").awaitTermination()
        source = f"{db}.{table}" if table == "clients" else live.latest_snapshot(spark, f"{db}.{table}")
        assert _rows(read(spark, source)) == _rows(report(batch))
