"""The view log: ingestion, view counting and approximate audience figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.engagement import distinct_requests

_VIEW_KEY = ["user_id", "movie_id", "episode_id"]


def classify_views(events: DataFrame, users: DataFrame, movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """One row per distinct request with its view date and status.

    Status, first that applies: 'null_field', 'unknown_user', 'unknown_movie',
    'unknown_episode', else 'ok'. Matching is exact. Reference keys are
    reduced to distinct values before the joins.
    """
    ev = distinct_requests(events)
    u = users.select("user_id").distinct().withColumn("_u", F.lit(True))
    m = movies.select("movie_id").distinct().withColumn("_m", F.lit(True))
    e = episodes.select("movie_id", "episode_number").distinct().withColumn("_e", F.lit(True))
    j = ev.join(u, "user_id", "left").join(m, "movie_id", "left").join(e, ["movie_id", "episode_number"], "left")
    nulls = F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("episode_number").isNull()
    status = (
        F.when(nulls, "null_field")
        .when(F.col("_u").isNull(), "unknown_user")
        .when(F.col("_m").isNull(), "unknown_movie")
        .when(F.col("_e").isNull(), "unknown_episode")
        .otherwise("ok")
    )
    return j.select(
        "event_id", "ts", F.to_date("ts").alias("view_date"), "user_id", "movie_id", "episode_number", "ip",
        status.alias("status"),
    )


def resolvable_episodes(episodes: DataFrame) -> DataFrame:
    """Episode keys (movie_id, episode_number) held by exactly one episodes row."""
    return (
        episodes.groupBy("movie_id", "episode_number")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("episode_id").alias("episode_id"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def new_views(events: DataFrame, episodes: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The first resolved view of each (user, movie, episode) not already in the history.

    A view resolves when exactly one episodes row has its movie_id and
    episode_number. The first view per key is a min over (ts, event_id),
    combined map-side, so a heavily re-watched episode is reduced before the
    shuffle. Rows: user_id, movie_id, episode_id, episode_number, ip, ts.
    """
    ev = distinct_requests(events).where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("episode_number").isNotNull()
    )
    resolved = ev.join(resolvable_episodes(episodes), ["movie_id", "episode_number"], "inner")
    first = resolved.groupBy(*_VIEW_KEY).agg(
        F.min(F.struct("ts", "event_id", "episode_number", "ip")).alias("_f")
    )
    out = first.select(
        *_VIEW_KEY,
        F.col("_f.episode_number").alias("episode_number"),
        F.col("_f.ip").alias("ip"),
        F.col("_f.ts").alias("ts"),
        F.col("_f.event_id").alias("event_id"),
    )
    if history is not None:
        out = out.join(history.select(*_VIEW_KEY).distinct(), _VIEW_KEY, "left_anti")
    return out


def count_views(fresh: DataFrame, episodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply new views to the episode counters.

    Returns (episodes that gain views with new_views, views and modified_at,
    the full updated episodes table).
    """
    gains = fresh.groupBy("movie_id", "episode_number").agg(
        F.count(F.lit(1)).alias("new_views"), F.max("ts").alias("_last")
    )
    j = episodes.join(gains, ["movie_id", "episode_number"], "left")
    hit = F.col("new_views").isNotNull()
    report = j.where(hit).select(
        "movie_id", "episode_number", "episode_id",
        F.col("new_views").cast("long").alias("new_views"),
        (F.col("views") + F.col("new_views")).cast("long").alias("views"),
        F.col("_last").alias("modified_at"),
    )
    updated = j.select(
        *[
            F.when(hit, F.col("views") + F.col("new_views")).otherwise(F.col("views")).alias(c) if c == "views"
            else F.when(hit, F.col("_last")).otherwise(F.col("modified_at")).alias(c) if c == "modified_at"
            else F.col(c)
            for c in episodes.columns
        ]
    )
    return report, updated


def history_rows(fresh: DataFrame) -> DataFrame:
    """New views in the watch-history layout."""
    return fresh.select("user_id", "movie_id", "episode_id", "ip", F.col("ts").alias("created_at"))


def approx_distinct_viewers(events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct viewers per movie, with exact request counts.

    Viewers come from an HLL sketch per movie (``hll_sketch_agg``): each task
    builds small sketches per movie and only sketches cross the shuffle. At
    lgConfigK=16 the relative standard error is about 0.4%, and sketches of
    small sets are exact coupon lists. Requests are exact distinct event ids.
    Requests without a movie or a user count for neither.
    """
    ev = events.where(F.col("movie_id").isNotNull() & F.col("user_id").isNotNull())
    sketches = ev.groupBy("movie_id").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("_s"))
    views = ev.select("movie_id", "event_id").distinct().groupBy("movie_id").agg(F.count(F.lit(1)).alias("views"))
    return views.join(sketches, "movie_id").select(
        "movie_id",
        F.hll_sketch_estimate("_s").cast("double").alias("viewers"),
        F.col("views").cast("long"),
    )


TRACKED_MOVIES = 10_000


def approx_top_movies(events: DataFrame, k: int = 10, tracked: int = TRACKED_MOVIES) -> DataFrame:
    """The k most requested movies, from one frequent-items sketch of bounded size.

    Redelivered copies are dropped by event_id first. Each task keeps counts of
    at most ``tracked`` movies, so a count is off by at most a few requests in
    ``tracked``, however many movies there are and however uneven the views.
    """
    views = events.where(F.col("movie_id").isNotNull()).select("event_id", "movie_id").distinct()
    found = views.agg(F.expr(f"approx_top_k(movie_id, {k}, {tracked})").alias("_top"))
    in_order = F.array_sort(
        F.transform("_top", lambda x: F.struct((-x["count"]).alias("n"), x["item"].alias("movie_id")))
    )
    return found.select(F.posexplode(in_order).alias("_at", "_m")).select(
        F.col("_m.movie_id").alias("movie_id"), (-F.col("_m.n")).alias("est_views"), (F.col("_at") + 1).cast("int").alias("rank")
    )


SESSION_GAP_MINUTES = 30


def viewing_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Split each user's view requests into sessions separated by a gap of inactivity.

    A request starts a session when the user's previous request (by ts, then
    event_id) is ``gap_minutes`` or more earlier, or when there is none. One
    row per session: its first and last request times, distinct requests,
    distinct movies and distinct (movie, episode) pairs.

    No per-user window touches the raw log. Time is cut into buckets as long
    as the gap, so only a bucket's first request can start a session, and
    whether it does depends only on the previous bucket's last request: both
    are per-(user, bucket) aggregates. Carrying the latest start forward is a
    window over that small bucket summary, bounded by the number of active
    buckets, not by the number of requests.

    Redelivered copies change no minimum, maximum or distinct count, so they
    are not removed first, and one aggregation counts all three kinds.
    """
    from cinelake.functions.text import wall_clock

    gap_us = gap_minutes * 60 * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", wall_clock("1970-01-01 00:00:00"), F.col("ts"))
    ev = (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", "event_id", "ts", "movie_id", "episode_number", micros.alias("_us"))
        .withColumn("_b", F.floor(F.col("_us") / F.lit(gap_us)).cast("long"))
    )
    buckets = ev.groupBy("user_id", "_b").agg(
        F.min(F.struct("_us", "event_id", "ts")).alias("_first"), F.max("_us").alias("_last_us")
    )
    prev = buckets.select("user_id", (F.col("_b") + 1).alias("_b"), F.col("_last_us").alias("_prev_us"))
    flagged = buckets.join(prev, ["user_id", "_b"], "left").withColumn(
        "_start",
        F.when(
            F.col("_prev_us").isNull() | (F.col("_first._us") - F.col("_prev_us") >= F.lit(gap_us)),
            F.col("_first.ts"),
        ),
    )
    carry = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = flagged.select("user_id", "_b", F.last("_start", ignorenulls=True).over(carry).alias("session_start"))
    episode = F.when(F.col("movie_id").isNotNull() & F.col("episode_number").isNotNull(), F.struct("movie_id", "episode_number"))
    return ev.drop("_us").join(starts, ["user_id", "_b"], "inner").groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count_distinct("event_id").alias("requests"),
        F.count_distinct("movie_id").alias("movies"),
        F.count_distinct(episode).alias("episodes"),
    )


def continue_watching(events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per viewer and movie: the episode watched last, the next one there is, and how many were seen.

    Only views of existing episodes count. The view log is reduced to one row
    per viewer, movie and episode before it meets the catalog.
    """
    there = episodes.select("movie_id", "episode_number").where("episode_number is not null").distinct()
    seen = (
        events.where("user_id is not null and movie_id is not null and episode_number is not null")
        .groupBy("user_id", "movie_id", "episode_number")
        .agg(F.max(F.struct("ts", "event_id")).alias("_at"))
        .join(there, ["movie_id", "episode_number"], "left_semi")
    )
    last = seen.groupBy("user_id", "movie_id").agg(
        F.max_by("episode_number", "_at").alias("last_episode"), F.max("_at.ts").alias("last_viewed_at"), F.count(F.lit(1)).alias("episodes_seen")
    )
    following = F.lead("episode_number").over(Window.partitionBy("movie_id").orderBy("episode_number"))
    after = there.select("movie_id", F.col("episode_number").alias("last_episode"), following.alias("next_episode"))
    return last.join(after, ["movie_id", "last_episode"]).select(
        "user_id", "movie_id", "last_episode", "last_viewed_at", "next_episode", "episodes_seen"
    )


def viewer_retention(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per signup month and month after it: how many of its users watched, and what share that is."""
    month = lambda c: F.year(c) * 12 + F.month(c)
    signed = users.select("user_id", F.date_format("created_at", "yyyy-MM").alias("cohort"), month("created_at").alias("_start"))
    active = events.where("user_id is not null").select("user_id", month("ts").alias("_month")).distinct()
    viewers = (
        active.join(signed, "user_id")
        .where("_month >= _start")
        .groupBy("cohort", (F.col("_month") - F.col("_start")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("viewers"))
    )
    sizes = signed.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"))
    return viewers.join(sizes, "cohort").select("cohort", "month_offset", "users", "viewers", (F.col("viewers") / F.col("users")).alias("retention"))


def episode_drop_off(events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per episode of every watched movie: its viewers, how many came this far, and how many went no further.

    A viewer stops at the highest episode they viewed. Whoever stops at an
    episode has reached all before it, so ``reached`` is a running sum over the
    movie's episodes; no window runs over the view log.
    """
    key = ["movie_id", "episode_number"]
    there = episodes.select(*key).where("movie_id is not null and episode_number is not null").distinct()
    seen = events.where("user_id is not null").select("user_id", *key).distinct().join(there, key, "left_semi")
    viewers = seen.groupBy(*key).agg(F.count(F.lit(1)).alias("viewers"))
    last = seen.groupBy("user_id", "movie_id").agg(F.max("episode_number").alias("episode_number"))
    stopped = last.groupBy(*key).agg(F.count(F.lit(1)).alias("stopped"))
    movie = Window.partitionBy("movie_id")
    onwards = movie.orderBy(F.desc("episode_number")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        there.join(viewers, key, "left").join(stopped, key, "left").fillna(0, ["viewers", "stopped"])
        .withColumn("reached", F.sum("stopped").over(onwards))
        .withColumn("_audience", F.sum("stopped").over(movie))
        .where("_audience > 0")
        .select(*key, "viewers", "reached", "stopped", F.when(F.col("reached") > 0, F.col("stopped") / F.col("reached")).alias("drop_off"))
    )
