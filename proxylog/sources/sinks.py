"""Writing request rows, rejected lines and reports.

The request table is a catalog table partitioned by ``date_day``: a report on a
few days reads only those days' folders, and old days can be dropped whole.
Appends add files and never rewrite, update or delete existing rows.

Arriving rows of many days are mixed in every task.  A write keeps a file open
for each day it meets instead of sorting the task's rows by day first, which
would hold them all in memory or spill them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from proxylog.sources.schema import ACCESS_LOG_COLUMNS
from proxylog.sources.storage import scratch_path, session_setting


#: Files that one task writes at a time; rows of further partitions are sorted.
OPEN_FILES = 100
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def unsorted_writes(spark: SparkSession):
    """Write partitioned tables without sorting each task's rows, for the duration."""
    return session_setting(spark, _OPEN_FILES_SETTING, str(OPEN_FILES))


def _append(rows: DataFrame, table: str, partition_by: list[str]) -> None:
    spark = rows.sparkSession
    with unsorted_writes(spark):
        if spark.catalog.tableExists(table):
            rows.select(*spark.table(table).columns).write.mode("append").insertInto(table)
            return
        writer = rows.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)


def append_log(log: DataFrame, table: str) -> None:
    """Append request rows to catalog table ``table``, creating it when missing."""
    _append(log.select(*ACCESS_LOG_COLUMNS), table, ["date_day"])


def append_rejected(rejected: DataFrame, table: str) -> None:
    """Append rejected lines (``log_file, line_no, value, reason``) to ``table``."""
    _append(rejected, table, [])


def append_rows(rows: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Append any rows to catalog table ``table``, creating it when missing."""
    _append(rows, table, partition_by or [])


def dynamic_partition_overwrite(spark: SparkSession):
    """Make overwrites replace only the partitions written, for the duration.

    Inserting into a catalog table follows the session setting, not a writer
    option, and the default (static) would empty every other partition.
    """
    return session_setting(spark, _OVERWRITE_MODE, "dynamic")


def overwrite_partitions(rows: DataFrame, table: str, partitions: list[str]) -> None:
    """Write ``rows`` into ``table``, replacing exactly the partitions they fall in.

    Creates the table, partitioned by ``partitions``, when missing.
    """
    spark = rows.sparkSession
    with unsorted_writes(spark), dynamic_partition_overwrite(spark):
        if spark.catalog.tableExists(table):
            rows.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
        else:
            rows.write.partitionBy(*partitions).saveAsTable(table)


def work_database(spark: SparkSession, prefix: str = "proxylog_work") -> str:
    """Create a new database whose managed tables live under the checkpoint folder.

    Managed tables of a database placed there are shared by all executors, and
    dropping one of their partitions removes its files through the catalog.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = scratch_path(spark, name)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
