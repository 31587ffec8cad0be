"""Tests on the cache result code (``squid_request_status``).

All tests are case-sensitive suffix or exact matches: ``TCP_MEM_HIT`` is a hit,
``TCP_HIT_ABORTED`` is not, ``TCP_DENIED_REPLY`` is not a denial, and a
lower-case ``tcp_hit`` is neither.  Hits, misses and denials need not add up to
all requests.  A null status is none of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS = "squid_request_status"
DENIED_STATUS = "TCP_DENIED"
AUTH_CHALLENGE_CODE = "407"
FORBIDDEN_CODE = "403"


def is_hit(status: Column | None = None) -> Column:
    """True for a status ending in ``HIT``; pushed to Parquet as StringEndsWith."""
    return (F.col(STATUS) if status is None else status).endswith("HIT")


def is_miss(status: Column | None = None) -> Column:
    """True for a status ending in ``MISS``."""
    return (F.col(STATUS) if status is None else status).endswith("MISS")


def is_denied(status: Column | None = None) -> Column:
    """True for a status equal to ``TCP_DENIED``."""
    return (F.col(STATUS) if status is None else status) == F.lit(DENIED_STATUS)


def is_saved(status: Column | None = None) -> Column:
    """Hit or denied: traffic that did not have to be fetched upstream."""
    return is_hit(status) | is_denied(status)


def is_auth_challenge() -> Column:
    """A denial answered ``407``: the proxy asking the client to authenticate.

    Null-safe: a row with a null status or code is never a challenge.
    """
    return F.coalesce(
        is_denied() & (F.col("http_status_code") == F.lit(AUTH_CHALLENGE_CODE)),
        F.lit(False),
    )
