"""Account jobs: profiles, premium flags and the user directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import accounts
from cinelake.plans import defaults
from cinelake.sources import Tables, write_table


def subscriber_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with a subscription, with the period and the plan's name and priority."""
    t = Tables(spark, base_dir)
    return accounts.subscriber_profiles(t.users, t.subscriptions, t.plans)


def refresh_premium_flags(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Recomputed premium flag and post-lapse plan of every user at ``as_of``."""
    t = Tables(spark, base_dir)
    report, _, _ = accounts.refresh_premium(t.users, t.subscriptions, as_of)
    return report


def run_refresh_premium_flags(spark: SparkSession, base_dir: str, users_out: str, subscriptions_out: str, as_of=defaults.AS_OF) -> None:
    """Write the users table with fresh premium flags and the subscriptions with lapsed plans reset."""
    t = Tables(spark, base_dir)
    _, users, subs = accounts.refresh_premium(t.users, t.subscriptions, as_of)
    write_table(users, users_out)
    write_table(subs, subscriptions_out)


def user_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-secret profile columns of every non-admin user, numbered and paged."""
    return accounts.user_directory(Tables(spark, base_dir).users)


# Reference SQL (DuckDB) for the default runs, over the tables as views under their names.

SUBSCRIBER_PROFILES_SQL = """
SELECT u.user_id, u.username, u.display_name, u.email, u.role, u.is_premium, u.is_verified,
       s.plan_id, s.using_start, s.using_end, p.name AS plan_name, p.priority
FROM users u
JOIN subscriptions s ON s.user_id = u.user_id
LEFT JOIN plans p ON p.plan_id = s.plan_id
"""

REFRESH_PREMIUM_FLAGS_SQL = """
SELECT u.user_id,
       COALESCE(s.is_active AND s.using_end > TIMESTAMP '2024-07-01 00:00:00', false) AS is_premium,
       CASE WHEN NOT COALESCE(s.is_active AND s.using_end > TIMESTAMP '2024-07-01 00:00:00', false)
                 AND s.using_end IS NOT NULL THEN 'FREE'
            ELSE s.plan_id END AS plan_id,
       COALESCE(s.is_active AND s.using_end > TIMESTAMP '2024-07-01 00:00:00', false) <> u.is_premium AS changed
FROM users u
LEFT JOIN subscriptions s ON s.user_id = u.user_id
"""

USER_DIRECTORY_SQL = """
SELECT user_id, username, display_name, email, phone, is_premium, role, created_at, is_verified, is_active,
       row_number() OVER (ORDER BY user_id) AS position,
       CAST(ceil(row_number() OVER (ORDER BY user_id) / 15.0) AS BIGINT) AS page,
       CAST(ceil(COUNT(*) OVER () / 15.0) AS BIGINT) AS pages
FROM users
WHERE role IS NOT NULL AND role <> 'admin'
"""
