"""Jobs that apply administrators' and authors' logged edits to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import catalog_changes, changes
from cinelake.sources import Tables, write_table


def _edits(t: Tables, *kinds: str) -> DataFrame:
    """Requests of some kinds, redelivered copies once."""
    return t.change_log.where(F.col("kind").isin(*kinds)).dropDuplicates(["event_id"])


def _plans(t: Tables) -> tuple[DataFrame, DataFrame]:
    edits = _edits(t, "plan_edit").drop("has_ads")
    return changes.update_plans(edits, t.plans)


def update_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every logged plan edit."""
    return _plans(Tables(spark, base_dir))[0]


def run_update_plans(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the plans table with the accepted edits."""
    write_table(_plans(Tables(spark, base_dir))[1], out_path)


APPLY_ACCOUNT_STATES_SQL = """
WITH r AS (
  SELECT DISTINCT event_id, ts, account_id, username, is_active FROM change_log
  WHERE kind = 'account_state' AND account_id IS NOT NULL AND username <> '' AND is_active IS NOT NULL
), l AS (
  SELECT account_id, username, arg_max(is_active, (ts, event_id)) AS active, count(*) AS n FROM r GROUP BY ALL
)
SELECT u.user_id, u.username, l.active AS is_active, l.active IS DISTINCT FROM u.is_active AS changed, l.n AS requests
FROM users u JOIN l ON l.account_id = u.user_id AND l.username = u.username
"""


def apply_account_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account that administrators locked or unlocked, with its new state."""
    t = Tables(spark, base_dir)
    return changes.apply_account_states(_edits(t, "account_state"), t.users)[0]


def run_apply_account_states(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the users table with the new states."""
    t = Tables(spark, base_dir)
    write_table(changes.apply_account_states(_edits(t, "account_state"), t.users)[1], out_path)


def apply_movie_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The movies table after all logged additions, edits and deletions."""
    t = Tables(spark, base_dir)
    return catalog_changes.apply_movie_changes(_edits(t, "movie_create", "movie_edit", "movie_delete"), t.movies)


def run_apply_movie_changes(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the new movies table."""
    write_table(apply_movie_changes(spark, base_dir), out_path)


def apply_episode_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The episodes table after all logged uploads, edits and deletions."""
    t = Tables(spark, base_dir)
    return catalog_changes.apply_episode_changes(_edits(t, "episode_upload", "episode_edit", "episode_delete"), t.episodes)


def run_apply_episode_changes(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the new episodes table."""
    write_table(apply_episode_changes(spark, base_dir), out_path)


APPLY_COMMENT_EDITS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, ts, comment_id, user_id, movie_id, content, rating FROM change_log
  WHERE kind = 'comment_edit' AND comment_id IS NOT NULL AND movie_id <> '' AND content <> '' AND rating IS NOT NULL
), l AS (
  SELECT comment_id, user_id, movie_id, count(*) AS n, arg_max(content, (ts, event_id)) AS content,
         arg_max(rating, (ts, event_id)) AS rating, max(ts) AS ts
  FROM e GROUP BY ALL
)
SELECT c.id, c.user_id, c.movie_id, l.content, l.rating, c.is_active, l.ts AS modified_at, l.n AS edits
FROM comments c JOIN l ON l.comment_id = c.id AND l.user_id = c.user_id AND l.movie_id = c.movie_id
"""


def apply_comment_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comment that its author edited, with the latest text and rating."""
    t = Tables(spark, base_dir)
    return catalog_changes.apply_comment_edits(_edits(t, "comment_edit"), t.comments)[0]


def run_apply_comment_edits(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the comments table with the edits."""
    t = Tables(spark, base_dir)
    write_table(catalog_changes.apply_comment_edits(_edits(t, "comment_edit"), t.comments)[1], out_path)


LIVESTREAM_DIRECTORY_SQL = """
WITH r AS (
  SELECT DISTINCT event_id, ts, kind, livestream_id, room_id, name, creator, description, is_premium, is_streaming, path
  FROM change_log WHERE livestream_id IS NOT NULL AND name <> '' AND description <> '' AND is_premium IS NOT NULL
), made AS (
  SELECT * FROM r WHERE kind = 'livestream_create' AND creator <> ''
  QUALIFY row_number() OVER (PARTITION BY livestream_id ORDER BY ts, event_id) = 1
), edited AS (
  SELECT e.* FROM r e JOIN made m ON m.livestream_id = e.livestream_id AND (e.ts, e.event_id) > (m.ts, m.event_id)
  WHERE e.kind = 'livestream_edit' AND e.is_streaming IS NOT NULL AND e.path <> ''
  QUALIFY row_number() OVER (PARTITION BY e.livestream_id ORDER BY e.ts DESC, e.event_id DESC) = 1
)
SELECT m.livestream_id, m.room_id, coalesce(e.name, m.name) AS name, m.creator, coalesce(e.description, m.description) AS description,
       coalesce(e.is_premium, m.is_premium) AS is_premium, e.is_streaming, m.ts AS created_at
FROM made m LEFT JOIN edited e ON e.livestream_id = m.livestream_id
"""


def livestream_directory(spark: SparkSession, base_dir: str, streaming: bool | None = None) -> DataFrame:
    """All livestreams of the change log, or only those on air or off air."""
    return catalog_changes.livestream_directory(_edits(Tables(spark, base_dir), "livestream_create", "livestream_edit"), streaming)
