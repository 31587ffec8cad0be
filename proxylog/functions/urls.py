"""Reduce a requested URL to the domain the log stores.

The stored "domain" is the URL's authority as written (port, user info and case
kept) when that is neither empty nor ``0``; otherwise its scheme; otherwise
NULL.  The parts follow the generic URI pattern of RFC 3986, Appendix B:

* scheme: the leading characters other than ``:/?#`` when a ``:`` follows them;
* authority: the text after ``//`` (after any scheme) up to ``/``, ``?`` or ``#``.

So a ``CONNECT`` target ``host:443`` reads as scheme ``host`` and loses its
port, ``file:///x`` gives ``file``, ``http://0/`` gives ``http`` and a relative
URL gives NULL.  The path is never validated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading part of the RFC 3986 Appendix B pattern: group 1 is the scheme,
# group 2 the authority.
URI_HEAD_PATTERN = r"^(?:([^:/?#]+):)?(?://([^/?#]*))?"


def url_scheme(url: Column) -> Column:
    """The scheme, or NULL when there is none."""
    return F.nullif(F.regexp_extract(url, URI_HEAD_PATTERN, 1), F.lit(""))


def url_authority(url: Column) -> Column:
    """The authority as written, or NULL when absent or empty."""
    return F.nullif(F.regexp_extract(url, URI_HEAD_PATTERN, 2), F.lit(""))


def url_domain(url: Column) -> Column:
    """Authority unless empty or ``0``, else scheme, else NULL."""
    authority = url_authority(url)
    usable = F.when(authority != F.lit("0"), authority)
    return F.coalesce(usable, url_scheme(url))
