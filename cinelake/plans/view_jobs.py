"""Jobs over the view log: ingestion, counters and audience estimates."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import audience, paywall, views
from cinelake.runtime import checkpoint_root
from cinelake.sources import Tables, write_table


def ingest_watch_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct view request with its view date and usability status."""
    t = Tables(spark, base_dir)
    return views.classify_views(t.watch_events, t.users, t.movies, t.episodes)


def run_ingest_watch_events(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write ok views partitioned by view_date and the rest, with status, to a quarantine."""
    classified = ingest_watch_events(spark, base_dir).persist()
    try:
        write_table(classified.where(F.col("status") == "ok").drop("status"), f"{out_dir}/views", partition_by=["view_date"])
        write_table(classified.where(F.col("status") != "ok"), f"{out_dir}/quarantine")
    finally:
        classified.unpersist()


def count_episode_views(spark: SparkSession, base_dir: str, history_path: str | None = None) -> DataFrame:
    """Episodes that gain views from users' first views, with new and total counts."""
    t = Tables(spark, base_dir)
    history = None
    if history_path:
        from cinelake.sources import schema

        history = spark.read.schema(schema("watch_history")).parquet(history_path)
    fresh = views.new_views(t.watch_events, t.episodes, history)
    report, _ = views.count_views(fresh, t.episodes)
    return report


def run_count_episode_views(spark: SparkSession, base_dir: str, history_out: str, episodes_out: str) -> None:
    """Append new views to the history and write the episodes table with raised counters.

    The history at ``history_out`` (if any) is read first, so running the job
    again over the same log adds nothing.
    """
    from cinelake.sources import schema

    t = Tables(spark, base_dir)
    try:
        history = spark.read.schema(schema("watch_history")).parquet(history_out)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        history = None  # the first run
    # cut lineage: the new views feed two writes and must not change between them
    fresh = views.new_views(t.watch_events, t.episodes, history).checkpoint()
    _, episodes = views.count_views(fresh, t.episodes)
    write_table(episodes, episodes_out)
    write_table(views.history_rows(fresh), history_out, mode="append")


def approx_distinct_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-estimated distinct viewers and exact requests per movie."""
    return views.approx_distinct_viewers(Tables(spark, base_dir).watch_events)


def approx_top_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most requested movies from one sketch of bounded size."""
    return views.approx_top_movies(Tables(spark, base_dir).watch_events)


# Reference SQL (DuckDB) for the default runs, over the tables as views under their names.

INGEST_WATCH_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, ts, user_id, movie_id, episode_number, ip FROM watch_events)
SELECT event_id, ts, CAST(ts AS DATE) AS view_date, user_id, movie_id, episode_number, ip,
       CASE WHEN user_id IS NULL OR movie_id IS NULL OR episode_number IS NULL THEN 'null_field'
            WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = ev.user_id) THEN 'unknown_user'
            WHEN NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = ev.movie_id) THEN 'unknown_movie'
            WHEN NOT EXISTS (SELECT 1 FROM episodes e
                             WHERE e.movie_id = ev.movie_id AND e.episode_number = ev.episode_number)
              THEN 'unknown_episode'
            ELSE 'ok' END AS status
FROM ev
"""

COUNT_EPISODE_VIEWS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, ts, user_id, movie_id, episode_number, ip FROM watch_events
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND episode_number IS NOT NULL
), single AS (
  SELECT movie_id, episode_number, MIN(episode_id) AS episode_id
  FROM episodes GROUP BY movie_id, episode_number HAVING COUNT(*) = 1
), resolved AS (
  SELECT ev.*, s.episode_id FROM ev JOIN single s USING (movie_id, episode_number)
), firsts AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id, episode_id ORDER BY ts, event_id) AS rn
    FROM resolved r
  ) WHERE rn = 1
), gains AS (
  SELECT movie_id, episode_number, COUNT(*) AS new_views, MAX(ts) AS last_ts
  FROM firsts GROUP BY movie_id, episode_number
)
SELECT e.movie_id, e.episode_number, e.episode_id, g.new_views, e.views + g.new_views AS views,
       g.last_ts AS modified_at
FROM episodes e JOIN gains g USING (movie_id, episode_number)
"""


def daily_watch_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of the view log: requests, distinct viewers and distinct movies."""
    from cinelake.operators import reports

    return reports.daily_watch_activity(Tables(spark, base_dir).watch_events)


DAILY_WATCH_ACTIVITY_SQL = """
SELECT CAST(ts AS DATE) AS view_date,
       COUNT(DISTINCT event_id) AS requests,
       COUNT(DISTINCT user_id) AS viewers,
       COUNT(DISTINCT movie_id) AS movies
FROM watch_events
GROUP BY 1
"""


def viewing_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's view requests split into sessions by 30 minutes of inactivity."""
    return views.viewing_sessions(Tables(spark, base_dir).watch_events)


VIEWING_SESSIONS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, ts, user_id, movie_id, episode_number FROM watch_events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), numbered AS (
  SELECT *, SUM(is_start) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM marked
)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end,
       COUNT(DISTINCT event_id) AS requests,
       COUNT(DISTINCT movie_id) AS movies,
       COUNT(DISTINCT CASE WHEN movie_id IS NOT NULL AND episode_number IS NOT NULL
                           THEN movie_id || '#' || CAST(episode_number AS VARCHAR) END) AS episodes
FROM numbered
GROUP BY user_id, session_no
"""


CONTINUE_WATCHING_SQL = """
WITH v AS (
  SELECT DISTINCT w.event_id, w.ts, w.user_id, w.movie_id, w.episode_number FROM watch_events w
  SEMI JOIN episodes e ON e.movie_id = w.movie_id AND e.episode_number = w.episode_number
  WHERE w.user_id IS NOT NULL
), l AS (
  SELECT user_id, movie_id, arg_max(episode_number, (ts, event_id)) AS last_episode, max(ts) AS last_viewed_at,
         count(DISTINCT episode_number) AS episodes_seen
  FROM v GROUP BY ALL
)
SELECT user_id, movie_id, last_episode, last_viewed_at,
       (SELECT min(episode_number) FROM episodes e WHERE e.movie_id = l.movie_id AND e.episode_number > l.last_episode) AS next_episode,
       episodes_seen
FROM l
"""


def continue_watching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every viewer left off in every movie they watched, and what comes next."""
    t = Tables(spark, base_dir)
    return views.continue_watching(t.watch_events, t.episodes)


VIEWER_RETENTION_SQL = """
WITH u AS (
  SELECT user_id, strftime(created_at, '%Y-%m') AS cohort, date_trunc('month', created_at) AS start FROM users
), a AS (
  SELECT DISTINCT user_id, date_trunc('month', ts) AS m FROM watch_events WHERE user_id IS NOT NULL
), n AS (SELECT cohort, count(*) AS users FROM u GROUP BY cohort)
SELECT cohort, date_diff('month', start, m)::INT AS month_offset, users, count(*) AS viewers, count(*) / users AS retention
FROM a JOIN u USING (user_id) JOIN n USING (cohort) WHERE m >= start GROUP BY cohort, month_offset, users
"""


def viewer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """What share of each month's new users still watches in the months after."""
    t = Tables(spark, base_dir)
    return views.viewer_retention(t.watch_events, t.users)


RELATED_MOVIES_SQL = """
WITH s AS (
  SELECT DISTINCT user_id, movie_id FROM watch_events WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)
), n AS (SELECT movie_id, count(*) AS n FROM s GROUP BY ALL), p AS (
  SELECT a.movie_id, b.movie_id AS related_id, count(*) AS shared
  FROM s a JOIN s b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
), q AS (
  SELECT p.*, shared / (x.n + y.n - shared) AS score FROM p JOIN n x ON x.movie_id = p.movie_id JOIN n y ON y.movie_id = p.related_id
)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, related_id) AS INT) AS rank, related_id, shared, score
FROM q QUALIFY rank <= 10
"""


def related_movies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every viewed movie, the ``k`` movies that share most of its viewers."""
    t = Tables(spark, base_dir)
    return audience.related_movies(t.watch_events, t.movies, k)


EPISODE_DROP_OFF_SQL = """
WITH e AS (SELECT DISTINCT movie_id, episode_number FROM episodes), s AS (
  SELECT DISTINCT w.user_id, e.movie_id, e.episode_number
  FROM watch_events w JOIN e ON w.movie_id = e.movie_id AND w.episode_number = e.episode_number WHERE w.user_id IS NOT NULL
), l AS (SELECT user_id, movie_id, max(episode_number) AS last FROM s GROUP BY ALL), c AS (
  SELECT e.movie_id, e.episode_number,
    count(DISTINCT s.user_id) FILTER (s.episode_number = e.episode_number) AS viewers,
    count(DISTINCT s.user_id) FILTER (s.episode_number >= e.episode_number) AS reached,
    count(DISTINCT s.user_id) FILTER (l.last = e.episode_number) AS stopped
  FROM e JOIN s ON s.movie_id = e.movie_id JOIN l ON l.user_id = s.user_id AND l.movie_id = s.movie_id GROUP BY ALL
)
SELECT *, CASE WHEN reached > 0 THEN stopped / reached END AS drop_off FROM c
"""


def episode_drop_off(spark: SparkSession, base_dir: str) -> DataFrame:
    """At which episode the viewers of every watched movie or series stop watching."""
    t = Tables(spark, base_dir)
    return views.episode_drop_off(t.watch_events, t.episodes)


PAYWALL_CONVERSIONS_SQL = """
WITH RECURSIVE p AS (SELECT user_id, paid_at, id, amount FROM order_history WHERE status = 'PAID' AND paid_at IS NOT NULL), o AS (
  SELECT user_id, min(paid_at) AS ts FROM p GROUP BY user_id
  UNION ALL
  SELECT o.user_id, min(p.paid_at) FROM o JOIN p ON p.user_id = o.user_id AND p.paid_at > o.ts + INTERVAL 30 DAY GROUP BY o.user_id
), b AS (
  SELECT o.user_id, o.ts, arg_min(p.amount, p.id) AS amount FROM o JOIN p ON p.user_id = o.user_id AND p.paid_at = o.ts GROUP BY ALL
), r AS (
  SELECT DISTINCT event_id, ts, user_id, movie_id FROM watch_events w
  WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies WHERE is_premium)
    AND NOT EXISTS (SELECT 1 FROM o WHERE o.user_id = w.user_id AND w.ts >= o.ts AND w.ts <= o.ts + INTERVAL 30 DAY)
), l AS (
  SELECT b.user_id, b.ts, b.amount, max({'ts': r.ts, 'event_id': r.event_id, 'movie_id': r.movie_id}) AS last
  FROM b JOIN r ON r.user_id = b.user_id AND r.ts < b.ts GROUP BY ALL
), c AS (
  SELECT last.movie_id AS movie_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(amount)::BIGINT AS revenue
  FROM l WHERE last.ts >= ts - INTERVAL 7 DAY GROUP BY ALL
), n AS (SELECT movie_id, count(*) AS requests, count(DISTINCT user_id) AS viewers FROM r GROUP BY ALL)
SELECT movie_id, requests, viewers, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers,
  coalesce(revenue, 0) AS revenue, coalesce(buyers, 0) / viewers AS conversion
FROM n LEFT JOIN c USING (movie_id)
"""


def paywall_conversions(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """How many viewers each premium movie turned away at the paywall, and how many then bought a plan."""
    checkpoint_root(spark)
    t = Tables(spark, base_dir)
    return paywall.paywall_conversions(t.watch_events, t.movies, t.order_history, days)
