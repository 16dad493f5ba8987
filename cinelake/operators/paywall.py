"""What the paywall brings in: refused viewers and the plans they buy afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.openings import openings

PERIOD_DAYS = 30
_MOMENT = dt.timedelta(microseconds=1)  # a period includes its end


def _stretch(ts: str, days: int) -> Column:
    """The number of the stretch of so many days that a time falls into."""
    return F.floor(F.datediff(F.col(ts).cast("date"), F.lit(dt.date(1970, 1, 1))) / days)


def paywall_conversions(events: DataFrame, movies: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Per premium movie: refused requests and viewers, and the purchases that followed within ``days``.

    A view is refused outside the viewer's paid periods. A purchase that starts
    a period is credited to the viewer's latest refusal before it. Views meet
    periods, and purchases meet refusals, in the same or the next stretch of
    days, so a busy viewer's log is never sorted as one group.
    """
    paid = orders.where("status = 'PAID' and paid_at is not null").select("user_id", F.col("paid_at").alias("ts"), F.col("id").alias("event_id"), "amount")
    first = paid.withColumn("opens_from", F.lit(None).cast("timestamp_ntz"))
    opened = openings(first, ["user_id"], dt.timedelta(days=PERIOD_DAYS) + _MOMENT).where("at = opened_at")
    starts = opened.join(paid.select("event_id", "amount"), "event_id").select("user_id", F.col("ts").alias("start"), F.col("event_id").alias("order"), "amount")

    premium = movies.where("is_premium").select("movie_id").distinct()
    views = events.where("user_id is not null").select("event_id", "ts", "user_id", "movie_id").distinct().join(premium, "movie_id", "left_semi")
    # periods start more than their length apart: at most one in a stretch
    near = _stretch("start", PERIOD_DAYS)
    periods = starts.select("user_id", "start", F.explode(F.array(near, near + 1)).alias("stretch"))
    last = periods.groupBy("user_id", "stretch").agg(F.collect_list("start").alias("starts"))
    covered = F.exists("starts", lambda s: (s <= F.col("ts")) & (F.col("ts") <= s + F.lit(dt.timedelta(days=PERIOD_DAYS))))
    refused = views.withColumn("stretch", _stretch("ts", PERIOD_DAYS)).join(last, ["user_id", "stretch"], "left").where(~F.coalesce(covered, F.lit(False))).drop("starts", "stretch")

    width = max(days, 1)
    near = _stretch("start", width)
    wanted = starts.withColumn("stretch", F.explode(F.array(near - 1, near)))
    before = (F.col("ts") < F.col("start")) & (F.col("ts") >= F.col("start") - F.lit(dt.timedelta(days=days)))
    credited = (
        refused.withColumn("stretch", _stretch("ts", width)).join(wanted, ["user_id", "stretch"]).where(before)
        .groupBy("order", "user_id", "amount").agg(F.max(F.struct("ts", "event_id", "movie_id")).alias("_last"))
        .groupBy(F.col("_last.movie_id").alias("movie_id"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.countDistinct("user_id").alias("buyers"), F.sum("amount").cast("long").alias("revenue"))
    )
    per_viewer = refused.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    requests = per_viewer.groupBy("movie_id").agg(F.sum("_n").alias("requests"), F.count(F.lit(1)).alias("viewers"))
    return requests.join(credited, "movie_id", "left").fillna(0, ["purchases", "buyers", "revenue"]).select(
        "movie_id", "requests", "viewers", "purchases", "buyers", "revenue", (F.col("buyers") / F.col("viewers")).alias("conversion")
    )
