"""Domains whose share of all requests suddenly rose, and when.

For every domain, each day is tried as the point where its share changed, and
the likelihood ratio tells how much better two shares explain the counts than
one.  Between two of a domain's own days its counts before and after stay the
same and the ratio only grows, so its own days are the only ones to try.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxylog.operators.reports import DAY, URL

#: The same result from a table of all domains and all days.
DOMAIN_JUMPS_SQL = """
WITH l AS (SELECT request_url, date_day FROM access_log WHERE date_day IS NOT NULL),
days AS (SELECT date_day AS t, SUM(COUNT(*)) OVER (ORDER BY date_day) - COUNT(*) AS ba, (SELECT COUNT(*) FROM l) AS n FROM l GROUP BY date_day),
grid AS (
  SELECT l.request_url, t, ba::DOUBLE AS ba, (n - ba)::DOUBLE AS bb,
    COUNT(*) FILTER (date_day < t)::DOUBLE AS a, COUNT(*) FILTER (date_day >= t)::DOUBLE AS b
  FROM l, days WHERE l.request_url IS NOT NULL GROUP BY ALL
),
scored AS (
  SELECT *, 2 * (CASE WHEN a > 0 THEN a * LN(a / ((a + b) * ba / (ba + bb))) ELSE 0 END + b * LN(b / ((a + b) * bb / (ba + bb)))) AS score
  FROM grid WHERE ba > 0 AND b > 0 AND b / bb > a / ba
),
best AS (SELECT *, MAX(score) OVER (PARTITION BY request_url) AS top FROM scored)
SELECT request_url, MIN(t) AS jump_day, ARG_MIN(a / ba, t) AS share_before, ARG_MIN(b / bb, t) AS share_after,
  ARG_MIN(score, t) AS score, ARG_MIN(score, t) >= 25 AS is_jump
FROM best WHERE score >= top * (1 - 1e-9) GROUP BY request_url
"""


def domain_jumps(log: DataFrame, min_score: float = 25.0) -> DataFrame:
    """Each domain's most likely day of a rise: ``jump_day``, its share of requests before and from then on, and ``score``.

    ``is_jump`` marks scores from ``min_score`` on; steady domains stay below.
    Domains whose share never rose, and rows without a day, are left out; rows
    without a domain only count towards the totals.  Busy domains are reduced to
    one row per day before anything is ordered.
    """
    counts = log.filter(F.col(DAY).isNotNull()).groupBy(DAY, URL).agg(F.count(F.lit(1)).alias("_n"))
    # One row per day of the log.
    earlier = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy(DAY).agg(F.sum("_n").alias("_day")).select(
        DAY, F.coalesce(F.sum("_day").over(earlier), F.lit(0)).cast("double").alias("_all_before"),
        F.sum("_day").over(Window.partitionBy()).cast("double").alias("_all"),
    )
    of_domain = Window.partitionBy(URL)
    before = of_domain.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    a, b, all_a, all_b, both = (F.col(c) for c in ("_a", "_b", "_all_before", "_all_after", "_both"))
    gain = lambda n, total: F.when(n > 0, n * F.log(n / (both * total / F.col("_all")))).otherwise(0.0)
    scored = (
        counts.filter(F.col(URL).isNotNull())
        .withColumn("_a", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("double"))
        .withColumn("_both", F.sum("_n").over(of_domain).cast("double")).withColumn("_b", both - a)
        .join(totals, DAY).withColumn("_all_after", F.col("_all") - all_a)
        .withColumn("share_before", F.when(all_a > 0, a / all_a)).withColumn("share_after", b / all_b)
        .filter(F.col("share_after") > F.col("share_before"))
        .withColumn("score", 2 * (gain(a, all_a) + gain(b, all_b)))
        .withColumn("_top", F.max("score").over(of_domain)).filter(F.col("score") >= F.col("_top") * (1 - 1e-9))
    )
    first = F.min(F.struct(F.col(DAY).alias("jump_day"), "share_before", "share_after", "score"))
    return scored.groupBy(URL).agg(first.alias("_first")).select(URL, "_first.*", (F.col("_first.score") >= min_score).alias("is_jump"))
