"""Proxy access-log analytics on Spark.

Main entry points:

* :func:`proxylog.operators.parse.parse_log` turns raw log lines into typed
  request rows;
* :mod:`proxylog.operators.reports` holds the 27 standard reports, each a
  function from a log DataFrame to a DataFrame;
* :func:`proxylog.plans.ingest.ingest_log_lines` appends new lines to the
  request table and quarantines bad ones;
* :func:`proxylog.streaming.ingest.stream_ingest` does the same continuously;
* :mod:`proxylog.plans.jobs` runs any query from a folder of tables.
"""

from proxylog.operators.parse import parse_log
from proxylog.operators.reports import REPORTS
from proxylog.session import build_session

__all__ = ["REPORTS", "build_session", "parse_log"]
