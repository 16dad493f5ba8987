"""Jobs over the request log: validation, signups, comments, favourites, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import changes
from cinelake.operators import requests as req
from cinelake.sources import Tables, write_table


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing required fields and validity of every distinct logged request."""
    return req.validate_requests(Tables(spark, base_dir).request_log)


def run_validate_requests(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write valid requests to one typed table per kind and quarantine the rest.

    Output: ``<out_dir>/<kind>/`` per kind and ``<out_dir>/quarantine/`` with
    the missing fields of each rejected request.
    """
    from concurrent.futures import ThreadPoolExecutor

    checked = req.checked_requests(Tables(spark, base_dir).request_log).persist()
    try:
        outputs = [(req.requests_of_kind(checked, k), f"{out_dir}/{k}") for k in req.REQUIRED_FIELDS]
        outputs.append((checked.where(~F.col("valid")), f"{out_dir}/quarantine"))
        # independent writes over one persisted frame: run them as concurrent jobs
        with ThreadPoolExecutor(max_workers=8) as pool:
            for f in [pool.submit(write_table, df, path) for df, path in outputs]:
                f.result()
    finally:
        checked.unpersist()


def register_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every logged signup: missing, username or email taken, or accepted."""
    t = Tables(spark, base_dir)
    report, *_ = changes.register_accounts(req.requests(t.request_log, "signup"), t.users)
    return report


def run_register_accounts(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Append accepted signups as users, empty sessions, token rows and FREE subscriptions."""
    t = Tables(spark, base_dir)
    _, users, sessions, tokens, subs = changes.register_accounts(req.requests(t.request_log, "signup"), t.users)
    write_table(users, f"{out_dir}/users", mode="append")
    write_table(sessions, f"{out_dir}/sessions", mode="append")
    write_table(tokens, f"{out_dir}/tokens", mode="append")
    write_table(subs, f"{out_dir}/subscriptions", mode="append")


def admit_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every comment submission: missing, duplicate or accepted."""
    t = Tables(spark, base_dir)
    report, _ = changes.admit_comments(req.requests(t.request_log, "comment_create"), t.comments)
    return report


def run_admit_comments(spark: SparkSession, base_dir: str, comments_out: str) -> None:
    """Write the comments snapshot with accepted submissions appended as active rows."""
    t = Tables(spark, base_dir)
    _, comments = changes.admit_comments(req.requests(t.request_log, "comment_create"), t.comments)
    write_table(comments, comments_out)


def soft_delete_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments removed by matching removal requests, with the removal time."""
    t = Tables(spark, base_dir)
    changed, _ = changes.soft_delete_comments(req.requests(t.request_log, "comment_delete"), t.comments)
    return changed


def run_soft_delete_comments(spark: SparkSession, base_dir: str, comments_out: str) -> None:
    """Write the comments snapshot with matched removals marked inactive."""
    t = Tables(spark, base_dir)
    _, comments = changes.soft_delete_comments(req.requests(t.request_log, "comment_delete"), t.comments)
    write_table(comments, comments_out)


def apply_favourite_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The favourites snapshot after logged additions and removals."""
    t = Tables(spark, base_dir)
    return changes.apply_favourite_changes(
        req.requests(t.request_log, ["favourite_add", "favourite_remove"]), t.favourites
    )


def run_apply_favourite_changes(spark: SparkSession, base_dir: str, favourites_out: str) -> None:
    """Write the new favourites snapshot."""
    write_table(apply_favourite_changes(spark, base_dir), favourites_out)


def apply_profile_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users changed by logged profile edits, with their final values."""
    t = Tables(spark, base_dir)
    report, _, _ = changes.apply_profile_edits(req.requests(t.request_log, "profile_edit"), t.users)
    return report


def run_apply_profile_edits(spark: SparkSession, base_dir: str, users_out: str, tokens_out: str) -> None:
    """Write the updated users table and the token rows with the changed emails."""
    t = Tables(spark, base_dir)
    _, users, tokens = changes.apply_profile_edits(req.requests(t.request_log, "profile_edit"), t.users, t.user_tokens)
    write_table(users, users_out)
    write_table(tokens, tokens_out)


# Reference SQL (DuckDB) for the default runs, over the tables as views under their names.

def _missing_sql() -> str:
    """A CASE expression listing the missing required fields of a request's kind."""
    from cinelake.operators.requests import REQUIRED_FIELDS

    def blank(f: str) -> str:
        return f"({f} IS NULL OR CAST({f} AS VARCHAR) = '')"

    arms = []
    for kind, fields in REQUIRED_FIELDS.items():
        items = ", ".join(f"CASE WHEN {blank(f)} THEN '{f}' END" for f in fields)
        value = f"list_filter([{items}], lambda x: x IS NOT NULL)" if fields else "CAST([] AS VARCHAR[])"
        arms.append(f"WHEN kind = '{kind}' THEN {value}")
    return "CASE " + " ".join(arms) + " ELSE ['kind'] END"


VALIDATE_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM request_log),
m AS (SELECT event_id, kind, {_missing_sql()} AS missing FROM r)
SELECT event_id, kind, missing, len(missing) = 0 AS valid FROM m
"""

REGISTER_ACCOUNTS_SQL = """
WITH s AS (
  SELECT DISTINCT event_id, ts, username, display_name, email, phone FROM request_log WHERE kind = 'signup'
), f AS (
  SELECT *, (username IS NULL OR username = '' OR display_name IS NULL OR display_name = ''
             OR email IS NULL OR email = '' OR phone IS NULL OR phone = '') AS incomplete
  FROM s
), ranked AS (
  SELECT *,
         CASE WHEN NOT incomplete THEN row_number() OVER (PARTITION BY username, incomplete ORDER BY ts, event_id) END AS rn_name,
         CASE WHEN NOT incomplete THEN row_number() OVER (PARTITION BY email, incomplete ORDER BY ts, event_id) END AS rn_mail
  FROM f
)
SELECT event_id, username, email,
       CASE WHEN incomplete THEN 'missing'
            WHEN rn_name > 1 OR EXISTS (SELECT 1 FROM users u WHERE u.username = ranked.username) THEN 'username_taken'
            WHEN rn_mail > 1 OR EXISTS (SELECT 1 FROM users u WHERE u.email = ranked.email) THEN 'email_taken'
            ELSE 'accepted' END AS status
FROM ranked
"""

ADMIT_COMMENTS_SQL = """
WITH s AS (
  SELECT DISTINCT event_id, ts, user_id, movie_id, content, rating FROM request_log WHERE kind = 'comment_create'
), f AS (
  SELECT *, (movie_id IS NULL OR content IS NULL OR content = '' OR rating IS NULL) AS incomplete FROM s
), ranked AS (
  SELECT *,
         CASE WHEN NOT incomplete THEN row_number() OVER (PARTITION BY user_id, movie_id, incomplete ORDER BY ts, event_id) END AS rn
  FROM f
)
SELECT event_id, user_id, movie_id,
       CASE WHEN incomplete THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM comments c WHERE c.is_active AND c.user_id = ranked.user_id AND c.movie_id = ranked.movie_id)
              OR (rn > 1 AND user_id IS NOT NULL) THEN 'duplicate'
            ELSE 'accepted' END AS status
FROM ranked
"""

SOFT_DELETE_COMMENTS_SQL = """
WITH d AS (SELECT DISTINCT event_id, ts, comment_id, user_id, movie_id FROM request_log WHERE kind = 'comment_delete')
SELECT c.id, c.user_id, c.movie_id, false AS is_active, MAX(d.ts) AS modified_at
FROM comments c JOIN d ON d.comment_id = c.id AND d.user_id = c.user_id AND d.movie_id = c.movie_id
GROUP BY c.id, c.user_id, c.movie_id
"""

APPLY_PROFILE_EDITS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, ts, user_id, display_name, email, phone FROM request_log
  WHERE kind = 'profile_edit' AND display_name IS NOT NULL AND display_name <> ''
    AND email IS NOT NULL AND email <> '' AND phone IS NOT NULL AND phone <> ''
), last AS (
  SELECT * FROM (SELECT e.*, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn FROM e) WHERE rn = 1
)
SELECT u.user_id, l.display_name, l.email, l.phone, l.ts AS modified_at, l.email IS DISTINCT FROM u.email AS email_changed
FROM users u JOIN last l ON l.user_id = u.user_id
"""
