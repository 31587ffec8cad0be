"""Reading the stored tables and raw log text.

A folder of tables holds one Parquet dataset per table, ``<name>.parquet``:
``access_log`` (typed requests), ``log_lines`` (raw lines awaiting ingest,
with ``log_file``, ``line_no`` and ``value``) and ``log_summary`` (rolled-up
history).  Scans read only the columns a query uses and push its filters into
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed request table."""
    return read_table(spark, tables_dir, "access_log")


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines awaiting ingest: ``log_file``, ``line_no``, ``value``."""
    return read_table(spark, tables_dir, "log_lines")


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """Catalog table ``name`` with all files it has now.

    A session remembers the files of tables it has read and misses those that
    other sessions, such as a stream's, have added since.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Newline-delimited log files as ``log_file``, ``line_no``, ``value``.

    The text source has no line index, so ``line_no`` is an ordering key rather
    than a 1-based count: the byte offset where the line's split starts plus
    the line's position inside the split.  Each line takes at least one byte,
    so the key grows strictly through a file and ``(log_file, line_no)`` keeps
    arrival order.  Only a table of split starts (one row per split) is
    aggregated to find each split's first position.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value"),
    )
    firsts = raw.groupBy("log_file", "_split").agg(F.min("_seq").alias("_first"))
    return raw.join(F.broadcast(firsts), ["log_file", "_split"]).select(
        "log_file",
        (F.col("_split") + F.col("_seq") - F.col("_first")).alias("line_no"),
        "value",
    )
