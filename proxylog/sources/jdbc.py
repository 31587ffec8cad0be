"""Appending request rows to a relational table over JDBC.

For deployments that keep the request table in a relational database rather
than in files.  Spark's JDBC writer batches inserts per task and creates the
table, with unbounded text columns, when it is missing.  Rows are only
appended: nothing is updated, deleted or de-duplicated, so a retried job can
append a partition twice (at-least-once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from proxylog.sources.schema import ACCESS_LOG_COLUMNS, require_log_columns

# Connection defaults of a typical proxy-log database (MySQL on this host).
DEFAULT_URL = "jdbc:mysql://localhost/squid_log"
DEFAULT_USER = "squid"
DEFAULT_TABLE = "access_log"


def table_exists(log: DataFrame, url: str, table: str, properties: dict[str, str]) -> bool:
    """Whether ``table`` can be read through ``url``."""
    spark = log.sparkSession
    try:
        spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe", properties=properties).schema
    except Exception:
        return False
    return True


def append_log_jdbc(
    log: DataFrame,
    url: str = DEFAULT_URL,
    table: str = DEFAULT_TABLE,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append request rows to ``table`` at ``url``, creating the table when missing.

    When the table exists, it must have every required column (names compared
    without case) before anything is written.
    """
    props = {"user": DEFAULT_USER, **(properties or {})}
    spark = log.sparkSession
    if table_exists(log, url, table, props):
        existing = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe", properties=props)
        require_log_columns(existing, table)
    (
        log.select(*ACCESS_LOG_COLUMNS)
        .write.option("batchsize", str(batch_size))
        .mode("append")
        .jdbc(url, table, properties=props)
    )
