"""Events that open a period, when a period keeps the events inside it from opening another.

Which event opens the next period depends on the one that opened the last, so a
key's events look like one sequence to step through. Here a key with a large
part of all events is spread over the cluster instead. Events are numbered by
time, and each finds the first event after a period that it would open itself.
These are jumps from number to number. Jumps of twice the length come from
joining the jumps with themselves, and with them the known openings double in
every step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.ordering import positions

RUN = 10_000  # events given to their opening at once


def openings(events: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """``keys``, ``ts``, ``event_id``, their number ``at`` and that of the event that opened their period, ``opened_at``.

    Events go by (ts, event_id). The first one with ``ts >= opens_from`` (null: the
    first of all) opens a period, and after it always the first one at least
    ``gap`` later. ``opened_at`` is null before the first opening. Keys must not be null.
    """
    rows = positions(events.select(*keys, "ts", "event_id", "opens_from"), ["ts", "event_id"], keys, name="at", total_name="last").checkpoint()
    ends = rows.select(*keys, (F.col("ts") + F.lit(gap)).alias("time"), F.lit(0).alias("is_event"), "at", "last")
    both = ends.unionByName(rows.select(*keys, F.col("ts").alias("time"), F.lit(1).alias("is_event"), "at", "last"))
    # period ends come in the order of their events, so what else lies before the end of number i are events
    placed = positions(both, ["time", "is_event", "at"], keys, name="place").where("is_event = 0")
    step = placed.select(*keys, "at", (F.col("place") - F.col("at") + 1).alias("to"), "last").checkpoint()
    may_open = F.col("opens_from").isNull() | (F.col("ts") >= F.col("opens_from"))
    found = rows.where(may_open).groupBy(*keys).agg(F.min("at").alias("at")).checkpoint()
    jumps = step.where("to <= last").select(*keys, "at", "to")
    while True:
        more = found.join(jumps, [*keys, "at"]).select(*keys, F.col("to").alias("at")).checkpoint()
        if more.isEmpty():
            break
        found = found.unionByName(more).checkpoint()
        longer = jumps.select(*keys, F.col("at").alias("to"), F.col("to").alias("_far"))
        jumps = jumps.join(longer, [*keys, "to"]).select(*keys, "at", F.col("_far").alias("to")).checkpoint()
    periods = found.join(step, [*keys, "at"]).select(*keys, F.col("at").alias("opened_at"), F.least("to", F.col("last") + 1).alias("_end"))
    runs = periods.withColumn("_from", F.explode(F.sequence("opened_at", F.col("_end") - 1, F.lit(RUN)))).repartition(*keys, "_from")
    inside = runs.select(*keys, "opened_at", F.explode(F.sequence("_from", F.least(F.col("_from") + RUN, "_end") - 1)).alias("at"))
    return rows.join(inside, [*keys, "at"], "left").select(*keys, "ts", "event_id", "at", "opened_at")
