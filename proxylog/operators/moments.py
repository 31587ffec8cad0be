"""Reports that look at single moments: who was at an address, how many requests ran.

Both need rows in order of time.  An address or a day may hold a large share of
all rows, so rows are ordered within slices of time only, and what one slice
hands to the next comes from a table with one row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxylog.functions.status import is_auth_challenge
from proxylog.operators.reports import DAY, IP, USER
from proxylog.operators.sessions import TIME

#: Seconds in a slice when looking for the last known user, milliseconds when counting parallel requests.
SIGHTING_SLICE = 3_600
RUNNING_SLICE = 600_000
DAY_MS = 86_400_000


def likely_users(log: DataFrame) -> DataFrame:
    """For each request without a user (``-``) the last user known at its address before it.

    Returns ``id``, ``likely_user`` and ``known_at``, the time of that sighting; both
    are null when there was none.  Of sightings at the same time the one that
    arrived last counts.  Refused logins prove no identity and are no sightings.
    """
    unknown = F.col(USER) == "-"
    placed = F.col(IP).isNotNull() & F.col(TIME).isNotNull()
    rows = log.filter(unknown | (F.col(USER).isNotNull() & placed & ~is_auth_challenge())).select(
        "id", IP, TIME, unknown.alias("_asks"), F.floor(F.col(TIME) / SIGHTING_SLICE).alias("_slice"),
        F.when(~unknown, F.struct(F.col(TIME).alias("known_at"), "id", F.col(USER).alias("likely_user"))).alias("_seen"),
    )
    known = rows.filter(placed)
    in_slice = Window.partitionBy(IP, "_slice").orderBy(TIME, "_asks", "id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(IP).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = known.groupBy(IP, "_slice").agg(F.max("_seen").alias("_latest")).select(
        IP, "_slice", F.last("_latest", ignorenulls=True).over(before).alias("_earlier")
    )
    answered = (
        known.withColumn("_now", F.last("_seen", ignorenulls=True).over(in_slice)).filter("_asks")
        .join(slices, [IP, "_slice"]).select("id", F.coalesce("_now", "_earlier").alias("_by"))
        .select("id", "_by.likely_user", "_by.known_at")
    )
    nobody = rows.filter(F.col("_asks") & ~placed).select("id", F.lit(None).cast("string"), F.lit(None).cast("decimal(15,3)"))
    return answered.union(nobody)


def peak_parallel_requests_by_day(log: DataFrame) -> DataFrame:
    """The most requests that ran in one millisecond of each UTC day, and the first such moment.

    A request runs from ``response_time`` milliseconds before its logged time to that
    time, both included, and counts on every day that it touches.  Rows without a
    time or with a negative or missing response time are left out.
    """
    end = (F.col(TIME) * 1000).cast("long")
    runs = log.filter(F.col(TIME).isNotNull() & (F.col("response_time") >= 0)).select(
        (end - F.col("response_time")).alias("_from"), end.alias("_to")
    )
    day_of = lambda ms: F.floor(ms / DAY_MS)
    # A response time has 31 bits, so a request touches 26 days at most.
    by_day = runs.withColumn("_day", F.explode(F.sequence(day_of(F.col("_from")), day_of(F.col("_to")))))
    begins = F.greatest("_from", F.col("_day") * DAY_MS)
    changes = (
        by_day.select("_day", F.inline(F.array(
            F.struct(begins.alias("_at"), F.lit(1).alias("_more")), F.struct((F.col("_to") + 1).alias("_at"), F.lit(-1).alias("_more"))
        )))
        .filter(F.col("_at") < (F.col("_day") + 1) * DAY_MS)
        .groupBy("_day", "_at").agg(F.sum("_more").alias("_more"))
        .withColumn("_slice", F.floor(F.col("_at") / RUNNING_SLICE))
    )
    before = Window.partitionBy("_day").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("_day", "_slice").agg(F.sum("_more").alias("_more")).select(
        "_day", "_slice", F.coalesce(F.sum("_more").over(before), F.lit(0)).alias("_carried")
    )
    in_slice = Window.partitionBy("_day", "_slice").orderBy("_at")
    running = changes.withColumn("_own", F.sum("_more").over(in_slice)).join(carried, ["_day", "_slice"])
    peak = F.max(F.struct((F.col("_own") + F.col("_carried")).alias("n"), (-F.col("_at")).alias("at")))
    return running.groupBy("_day").agg(peak.alias("_peak")).select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias(DAY), F.col("_peak.n").alias("peak_requests"),
        (-F.col("_peak.at") / F.lit(1000)).cast("decimal(15,3)").alias("peak_at"),
    )
