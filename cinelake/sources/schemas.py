"""Explicit schemas for every table and log the jobs read.

Schemas are never inferred: a job that reads a table states its types, so a
malformed file fails at the scan instead of deep inside a plan.
"""

from pyspark.sql.types import StructType

_DDL = {
    "categories": "id long, name string, name_vi string",
    "plans": (
        "id long, plan_id string, name string, price long, base_price long, "
        "duration_days int, priority int, quality string, max_connections int, "
        "has_ads boolean"
    ),
    "movies": (
        "id long, movie_id string, name string, description string, publisher string, "
        "publish_year string, thumbnail string, categories array<string>, type string, "
        "is_premium boolean, created_at timestamp_ntz, modified_at timestamp_ntz"
    ),
    "episodes": (
        "movie_id string, episode_id string, episode_number int, name string, path string, "
        "views long, created_at timestamp_ntz, modified_at timestamp_ntz"
    ),
    "users": (
        "user_id long, username string, display_name string, email string, phone string, "
        "role string, is_premium boolean, is_verified boolean, is_active boolean, "
        "thumbnail string, created_at timestamp_ntz, modified_at timestamp_ntz"
    ),
    "subscriptions": (
        "user_id long, plan_id string, is_active boolean, using_start timestamp_ntz, "
        "using_end timestamp_ntz"
    ),
    "comments": (
        "id long, movie_id string, user_id long, content string, rating double, "
        "is_active boolean, created_at timestamp_ntz, modified_at timestamp_ntz"
    ),
    "favourites": (
        "id long, user_id long, movie_id string, episode_number int, created_at timestamp_ntz"
    ),
    "order_history": (
        "id long, order_id string, user_id long, plan_id string, payment_method string, "
        "payment_id string, status string, amount long, payment_url string, "
        "created_at timestamp_ntz, paid_at timestamp_ntz"
    ),
    "vnpay_payments": (
        "payment_id string, gateway_id string, description string, trans_status string, "
        "card_type string, bank_code string, amount long, created_at timestamp_ntz"
    ),
    "paypal_payments": (
        "gateway_id string, payment_id string, email string, payer_id string, "
        "amount_usd decimal(18,8), created_at timestamp_ntz"
    ),
    "watch_events": (
        "event_id long, ts timestamp_ntz, user_id long, movie_id string, "
        "episode_number int, ip string"
    ),
    "change_log": (
        "event_id long, ts timestamp_ntz, kind string, user_id long, account_id long, username string, "
        "is_active boolean, comment_id long, content string, rating double, plan_id string, name string, "
        "price long, base_price long, duration_days int, priority int, quality string, max_connections int, "
        "movie_id string, description string, publisher string, publish_year string, thumbnail string, "
        "categories array<string>, type string, is_premium boolean, episode_id string, episode_number int, "
        "path string, livestream_id long, room_id string, creator string, is_streaming boolean"
    ),
    "request_log": (
        "event_id long, ts timestamp_ntz, kind string, user_id long, ip string, "
        "username string, display_name string, email string, phone string, token string, "
        "plan_id string, movie_id string, episode_number int, comment_id long, "
        "content string, rating double, gateway_id string, payer_id string, amount long, "
        "query string"
    ),
    "user_tokens": "id long, user_id long, kind string, email string",
    "watch_history": (
        "user_id long, movie_id string, episode_id string, ip string, created_at timestamp_ntz"
    ),
    "sessions": (
        "user_id long, ips array<string>, token string, login_at timestamp_ntz, "
        "logout_at timestamp_ntz, expires_at timestamp_ntz"
    ),
    "tokens": (
        "kind string, user_id long, email string, token string, created_at timestamp_ntz, "
        "expires_at timestamp_ntz"
    ),
}

TABLES = tuple(_DDL)


def ddl(name: str) -> str:
    """The Spark DDL string of a table."""
    return _DDL[name]


def schema(name: str) -> StructType:
    """The StructType of a table."""
    return StructType.fromDDL(_DDL[name])
