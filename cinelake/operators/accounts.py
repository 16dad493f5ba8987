"""Account operators: profiles, premium flags and the administrators' user list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.ordering import pages, positions
from cinelake.functions.text import wall_clock
from cinelake.runtime import MAX_DIMENSION_ROWS, bounded_broadcast

PAGE_SIZE = 15


def subscriber_profiles(users: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Users that have a subscription row, with its period and the plan's name and priority."""
    plan = bounded_broadcast(
        plans.select("plan_id", F.col("name").alias("plan_name"), "priority"), MAX_DIMENSION_ROWS
    )
    return (
        users.select("user_id", "username", "display_name", "email", "role", "is_premium", "is_verified")
        .join(subscriptions.select("user_id", "plan_id", "using_start", "using_end"), "user_id", "inner")
        .join(plan, "plan_id", "left")
        .select(
            "user_id", "username", "display_name", "email", "role", "is_premium", "is_verified",
            "plan_id", "using_start", "using_end", "plan_name", "priority",
        )
    )


def refresh_premium(users: DataFrame, subscriptions: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Recompute premium flags; lapsed paid subscriptions fall back to the free plan.

    Premium means an active subscription ending strictly after ``as_of``. A
    non-premium subscription with an end date becomes 'FREE', keeping its
    dates. Returns (report, updated users, updated subscriptions).
    """
    t = wall_clock(as_of)
    subs = subscriptions.select(
        "user_id",
        "plan_id",
        "is_active",
        "using_start",
        "using_end",
        F.coalesce(F.col("is_active") & (F.col("using_end") > t), F.lit(False)).alias("_premium"),
    )
    new_plan = F.when(~F.col("_premium") & F.col("using_end").isNotNull(), F.lit("FREE")).otherwise(F.col("plan_id"))
    subs = subs.withColumn("_plan", new_plan)
    joined = users.join(subs.select("user_id", "_premium", "_plan"), "user_id", "left")
    premium = F.coalesce(F.col("_premium"), F.lit(False))
    report = joined.select(
        "user_id",
        premium.alias("is_premium"),
        F.col("_plan").alias("plan_id"),
        (premium != F.col("is_premium")).alias("changed"),
    )
    new_users = joined.withColumn("is_premium", premium).select(*users.columns)
    new_subs = subs.withColumn("plan_id", F.col("_plan")).select(*subscriptions.columns)
    return report, new_users, new_subs


def user_directory(users: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Non-secret columns of every non-admin user, numbered by user_id and paged."""
    listed = users.where(F.col("role").isNotNull() & (F.col("role") != F.lit("admin"))).select(
        "user_id", "username", "display_name", "email", "phone", "is_premium", "role",
        "created_at", "is_verified", "is_active",
    )
    ranked = positions(listed, [F.col("user_id").asc()], total_name="_count")
    return ranked.select(
        *listed.columns,
        "position",
        pages("position", size).alias("page"),
        pages("_count", size).alias("pages"),
    )
