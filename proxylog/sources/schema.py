"""The stored request table, ``access_log``, and the check made before ingest."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("time_since_epoch", T.DecimalType(15, 3)),
        T.StructField("date_day", T.DateType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("response_time", T.IntegerType()),
        T.StructField("client_src_ip_addr", T.StringType()),
        T.StructField("squid_request_status", T.StringType()),
        T.StructField("http_status_code", T.StringType()),
        T.StructField("reply_size", T.LongType()),
        T.StructField("request_method", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("squid_hier_status", T.StringType()),
        T.StructField("server_ip_addr", T.StringType()),
        T.StructField("mime_type", T.StringType()),
    ]
)
ACCESS_LOG_COLUMNS = [f.name for f in ACCESS_LOG_SCHEMA.fields]

# The columns ingest writes, in the order of the log line's fields; the two
# derived columns date_day and date_time are not required.
REQUIRED_COLUMNS = [
    "id",
    "time_since_epoch",
    "response_time",
    "client_src_ip_addr",
    "squid_request_status",
    "http_status_code",
    "reply_size",
    "request_method",
    "request_url",
    "username",
    "squid_hier_status",
    "server_ip_addr",
    "mime_type",
]

# Rolled-up history: request and byte totals by day, client, user, domain and
# cache result.  Reports accept these rows as well as raw log rows.
SUMMARY_KEYS = [
    "date_day",
    "client_src_ip_addr",
    "username",
    "request_url",
    "squid_request_status",
]
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("date_day", T.DateType()),
        T.StructField("client_src_ip_addr", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("squid_request_status", T.StringType()),
        T.StructField("num_requests", T.LongType()),
        T.StructField("traffic_bytes", T.LongType()),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def check_log_table(table: DataFrame) -> DataFrame:
    """One row per required column: ``column_name``, ``present``.

    Reads only the schema, never a row.  Names compare without regard to case,
    and extra columns are allowed.
    """
    have = {name.lower() for name in table.columns}
    rows = [(name, name.lower() in have) for name in REQUIRED_COLUMNS]
    schema = "column_name string, present boolean"
    return table.sparkSession.createDataFrame(rows, schema)


def missing_log_columns(table: DataFrame) -> list[str]:
    """Required columns the table lacks."""
    have = {name.lower() for name in table.columns}
    return [name for name in REQUIRED_COLUMNS if name.lower() not in have]


def require_log_table(spark: SparkSession, table: str) -> DataFrame:
    """Fail before any write unless catalog table ``table`` has every required column."""
    if not spark.catalog.tableExists(table):
        raise AnalysisException(f"table {table} does not exist")
    frame = spark.table(table)
    missing = missing_log_columns(frame)
    if missing:
        raise AnalysisException(f"table {table} lacks columns: {', '.join(missing)}")
    return frame


def require_log_columns(frame: DataFrame, what: str = "access_log") -> DataFrame:
    """Fail unless ``frame`` has every required column."""
    missing = missing_log_columns(frame)
    if missing:
        raise AnalysisException(f"{what} lacks columns: {', '.join(missing)}")
    return frame
