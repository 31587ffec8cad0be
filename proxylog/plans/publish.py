"""Publishing the 27 standard reports to SQL users and to storage.

Rather than scanning the request table once per report, the publisher builds
three narrow roll-ups once and derives every report from them:

* requests and bytes by day, client address and status (daily, per-address,
  ratio and savings reports);
* the same by day, user and status (per-user reports);
* requests and bytes by day and domain (domain reports);

plus the latest-arrivals report, which reads the raw rows through a top-k.
Each roll-up is staged, so a report that fails or an executor that is lost
re-reads a small table instead of the raw log.  The reports accept roll-up rows
because they weigh rows by ``num_requests`` and ``traffic_bytes``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylog.operators import reports as R
from proxylog.sources.storage import stage

#: The roll-ups and what each is grouped by.
ROLLUP_KEYS = {
    "address": [R.DAY, R.IP, R.STATUS],
    "user": [R.DAY, R.USER, R.STATUS],
    "domain": [R.DAY, R.URL],
}

#: Which roll-up feeds each report; ``raw`` is the log itself.
REPORT_SOURCES = {
    "last_100_queries": "raw",
    "cache_clients_by_day_ipaddr": "address",
    "cache_clients_by_day_username": "user",
    "requests_by_day": "address",
    "total_traffic_by_day": "address",
    "hit_requests_by_day": "address",
    "miss_requests_by_day": "address",
    "hit_traffic_by_day": "address",
    "denied_traffic_by_day": "address",
    "denied_or_hit_traffic_by_day": "address",
    "total_traffic_by_day_by_client_ipaddr": "address",
    "total_traffic_by_day_by_client_username": "user",
    "hit_traffic_by_day_by_client_ipaddr": "address",
    "hit_requests_by_day_by_client_ipaddr": "address",
    "hit_traffic_by_day_by_client_username": "user",
    "hit_requests_by_day_by_client_username": "user",
    "_hit_ratios_by_day": "address",
    "hit_ratios_by_day": "address",
    "_hit_ratios_by_day_by_client_ipaddr": "address",
    "hit_ratios_by_day_by_client_ipaddr": "address",
    "_hit_ratios_by_day_by_client_username": "user",
    "hit_ratios_by_day_by_client_username": "user",
    "traffic_savings_by_day": "address",
    "most_requested_domains": "domain",
    "highest_traffic_domains": "domain",
    "most_requested_domains_by_day": "domain",
    "highest_traffic_domains_by_day": "domain",
}


def roll_up(log: DataFrame, keys: list[str]) -> DataFrame:
    """Requests and bytes by ``keys``."""
    w = R.request_weights(log)
    return w.groupBy(*keys).agg(F.sum(R.N).alias(R.N), F.sum(R.BYTES).alias(R.BYTES))


def report_frames(log: DataFrame) -> dict[str, DataFrame]:
    """Every standard report over ``log``, computed from three staged roll-ups."""
    rollups = {name: stage(roll_up(log, keys), f"publish-{name}") for name, keys in ROLLUP_KEYS.items()}
    return reports_from(log, rollups)


def reports_from(log: DataFrame, rollups: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every standard report over ``log``, given its roll-ups by name."""
    sources = {"raw": log, **rollups}
    return {name: R.REPORTS[name](sources[source]) for name, source in REPORT_SOURCES.items()}


def report_values(frames: dict[str, DataFrame]) -> DataFrame:
    """All reports in one table: a row for each report row and number in it.

    ``client`` is the address or user name.  Reports without numbers give one row
    per report row, without ``measure`` and ``value``; the latest requests give
    their ids as ``request_id``.
    """
    def long_form(name: str, frame: DataFrame) -> DataFrame:
        have = lambda *columns: F.coalesce(*(F.col(c).cast("string") for c in columns if c in frame.columns), F.lit(None).cast("string"))
        measures = [c for c in frame.columns if c not in (R.DAY, R.IP, R.USER, R.URL)]
        if "id" in frame.columns:
            none = F.lit(None).cast("string")
            return frame.select(
                F.lit(name), none.cast("date"), none, none, F.col("id").cast("long"), none, none.cast("decimal(38,4)")
            )
        pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(38,4)").alias("value")) for m in measures]
        empty = F.struct(F.lit(None).cast("string").alias("measure"), F.lit(None).cast("decimal(38,4)").alias("value"))
        return frame.select(
            F.lit(name), have(R.DAY).cast("date"), have(R.IP, R.USER), have(R.URL), F.lit(None).cast("long"),
            F.inline(F.array(*(pairs or [empty]))),
        )

    names = ["report_name", R.DAY, "client", R.URL, "request_id", "measure", "value"]
    return reduce(DataFrame.union, (long_form(*item).toDF(*names) for item in frames.items()))


def register_reports(log: DataFrame, frames: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Expose every report to ``spark.sql`` as a temporary view under its name."""
    frames = frames or {name: report(log) for name, report in R.REPORTS.items()}
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return frames


def publish_reports(spark: SparkSession, log: DataFrame, out_dir: str, parallel: int = 8) -> DataFrame:
    """Register all 27 reports as views and write each to ``out_dir/<name>``.

    The reports read small staged roll-ups, so each write is a short job; up
    to ``parallel`` of them are submitted at once and share the cluster.
    Returns ``report_name, num_rows``, counted from what was written.
    """
    register_reports(log, report_frames(log))

    def write(name: str) -> tuple[str, int]:
        path = f"{out_dir.rstrip('/')}/{name}"
        spark.sql(f"SELECT * FROM `{name}`").write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        counts = list(pool.map(write, R.REPORTS))
    return spark.createDataFrame(counts, "report_name string, num_rows long")
