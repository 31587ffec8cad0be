"""A copy of the log that names no client and no user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxylog.operators.reports import IP, URL, USER


def pseudonym(value: Column, secret: str, purpose: str) -> Column:
    """A keyed digest of ``value``: stable for one secret, not computable without it.

    ``purpose`` keeps equal texts of different columns apart.  NULL stays NULL.
    """
    key = F.lit(f"{secret}\0{purpose}\0")
    return F.sha2(F.concat(key, F.sha2(F.concat(key, value), 256)), 256)


def pseudonymize(log: DataFrame, secret: str) -> DataFrame:
    """``log`` with pseudonyms for addresses and users and no credentials in domains.

    ``-``, the mark for no user, is kept.  A domain keeps what follows its last
    ``@``.  All other columns are unchanged.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    user = F.when(F.col(USER) == "-", F.col(USER)).otherwise(pseudonym(F.col(USER), secret, "user"))
    return log.withColumns(
        {IP: pseudonym(F.col(IP), secret, "client"), USER: user, URL: F.substring_index(URL, "@", -1)}
    )
