"""Validation of the raw API request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import blank

# Required request fields per kind, in the order they are reported missing.
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    "login": ("username",),
    "logout": (),
    "access": (),
    "signup": ("username", "display_name", "email", "phone"),
    "email_request": ("email",),
    "email_verify": ("email", "token"),
    "reset_request": ("email",),
    "reset_verify": ("token",),
    "profile_edit": ("display_name", "email", "phone"),
    "comment_create": ("movie_id", "content", "rating"),
    "comment_delete": ("comment_id", "movie_id"),
    "favourite_add": ("movie_id", "episode_number"),
    "favourite_remove": ("movie_id", "episode_number"),
    "checkout": ("plan_id", "amount"),
    "paypal_capture": ("gateway_id", "plan_id", "amount", "email", "payer_id"),
    "vnpay_ipn": ("query",),
}

# Columns every request carries besides its kind's fields.
REQUEST_HEADER = ("event_id", "ts", "kind", "user_id", "ip")


def missing_fields(kind_col: str = "kind") -> F.Column:
    """Array of the required fields that are null or '' for the row's kind.

    An unknown kind reports ``['kind']``. ``' '``, 0 and false are present.
    """
    kind = F.col(kind_col)
    expr = F.when(kind.isNull(), F.array(F.lit("kind")))
    for k, fields in REQUIRED_FIELDS.items():
        items = [F.when(blank(F.col(f)), F.lit(f)) for f in fields]
        value = F.array_compact(F.array(*items)) if items else F.array().cast("array<string>")
        expr = expr.when(kind == F.lit(k), value)
    return expr.otherwise(F.array(F.lit("kind")))


def validate_requests(log: DataFrame) -> DataFrame:
    """One row per distinct request (event_id) with its kind, missing fields and validity.

    Copies of a request share its event_id and are identical rows, so they
    are dropped with a map-side-combined ``distinct``.
    """
    return (
        log.distinct()
        .select("event_id", "kind", missing_fields().alias("missing"), "*")
        .select("event_id", "kind", "missing", (F.size("missing") == 0).alias("valid"))
    )


def checked_requests(log: DataFrame) -> DataFrame:
    """The distinct requests with all their fields plus ``missing`` and ``valid``."""
    return (
        log.distinct()
        .withColumn("missing", missing_fields())
        .withColumn("valid", F.size("missing") == 0)
    )


def requests_of_kind(checked: DataFrame, kind: str) -> DataFrame:
    """Valid requests of one kind with the header and that kind's fields, typed."""
    cols = [*REQUEST_HEADER, *[f for f in REQUIRED_FIELDS[kind] if f not in REQUEST_HEADER]]
    return checked.where(F.col("valid") & (F.col("kind") == F.lit(kind))).select(*cols)


def requests(log: DataFrame, kinds) -> DataFrame:
    """Distinct requests (one per event_id) of the given kinds."""
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    return log.where(F.col("kind").isin(*kinds)).distinct()
