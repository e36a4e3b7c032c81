"""How long users stay away: a life table that counts recent users only while they were watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.operators.cohorts import USER


def return_time_curve(events: DataFrame) -> DataFrame:
    """Per first device and day N with a return: users at risk, users returning and the share still away.

    A user returns on the second date with any event and is watched up to the log's last date.
    Whoever was not watched long enough to return on day N does not count as lost: the share
    away is the product of the shares not returning on each day, taken over the users then at
    risk (the Kaplan-Meier estimate).
    """
    device = F.col("device_category")
    first = F.min(F.struct("event_timestamp", device.isNull().alias("none"), device.alias("first_device")))
    days = events.where(F.col(USER).isNotNull()).groupBy(USER, "event_date").agg(first.alias("first"))
    last = events.agg(F.max("event_date")).first()[0]
    dates = F.array_sort(F.collect_list("event_date"))
    users = days.groupBy(USER).agg(dates.alias("dates"), F.min("first")["first_device"].alias("first_device"))
    back = F.get("dates", F.lit(1))
    ends = users.select(
        "first_device",
        F.datediff(F.coalesce(back, F.lit(last)), F.col("dates")[0]).cast("long").alias("days"),
        back.isNotNull().alias("back"),
    )
    counts = ends.groupBy("first_device", "days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("back").alias("returned"))
    later = Window.partitionBy("first_device").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("first_device").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("ended").over(later)).where("returned > 0")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(earlier)
    return at_risk.select("first_device", "days", "at_risk", "returned", away.alias("away_share")).orderBy(
        F.asc_nulls_last("first_device"), "days"
    )
