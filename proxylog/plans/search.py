"""Finding all requests of one client, or to one domain, without reading the whole log.

The search copy is a grid: every row lies in the cell of its client's and its
domain's bucket, one folder each.  A client's rows are all in one line of cells
and a domain's in one column, so either search reads about one part in
``buckets`` of the copy.  Inside a file rows are sorted and Parquet keeps value
ranges and Bloom filters, which skip most of what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylog.operators.reports import IP, URL
from proxylog.sources.schema import ACCESS_LOG_COLUMNS

CLIENT_BUCKET, DOMAIN_BUCKET = "client_bucket", "domain_bucket"
BUCKETS = 16


def _bucket(value: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(value), buckets).cast("int")


def write_search_copy(log: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Write ``log`` as the new catalog table ``table``, laid out for searches.

    Cells are balanced by size, so that a client or domain with a large share of
    all rows is written by many tasks.
    """
    cells = log.select(
        *ACCESS_LOG_COLUMNS, _bucket(F.col(IP), buckets).alias(CLIENT_BUCKET), _bucket(F.col(URL), buckets).alias(DOMAIN_BUCKET)
    )
    writer = cells.hint("rebalance", CLIENT_BUCKET, DOMAIN_BUCKET).sortWithinPartitions(CLIENT_BUCKET, DOMAIN_BUCKET, IP, URL).write
    for column in (IP, URL):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.partitionBy(CLIENT_BUCKET, DOMAIN_BUCKET).saveAsTable(table)


def _cells(copy: DataFrame, client: str | None, domain: str | None, buckets: int) -> Column:
    """Whether a row's cell can hold requests of ``client`` or to ``domain``; known before any file is read."""
    def number(value: str) -> int:
        return copy.sparkSession.range(1).select(_bucket(F.lit(value), buckets)).first()[0]

    found = F.lit(False)
    for column, value in ((CLIENT_BUCKET, client), (DOMAIN_BUCKET, domain)):
        if value is not None:
            found = found | (F.col(column) == number(value))
    return found


def find_requests(spark: SparkSession, table: str, client: str | None = None, domain: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Every request of ``client`` or to ``domain`` in the search copy ``table``, byte for byte.

    A row that matches both comes once.  Without either, nothing matches.
    """
    copy = spark.table(table)
    matches = F.coalesce(F.col(IP) == F.lit(client), F.lit(False)) | F.coalesce(F.col(URL) == F.lit(domain), F.lit(False))
    return copy.filter(_cells(copy, client, domain, buckets)).filter(matches).select(*ACCESS_LOG_COLUMNS)


def share_searched(spark: SparkSession, table: str, client: str | None = None, domain: str | None = None, buckets: int = BUCKETS) -> float:
    """The share of the copy's bytes that lie in files :func:`find_requests` opens."""
    copy = spark.table(table)
    files = copy.select("_metadata.file_path", "_metadata.file_size", CLIENT_BUCKET, DOMAIN_BUCKET).distinct()
    row = files.agg(F.sum("file_size").alias("all"), F.sum(F.when(_cells(copy, client, domain, buckets), F.col("file_size"))).alias("read")).first()
    return (row["read"] or 0) / row["all"] if row["all"] else 0.0
