"""Revenue, audience and catalog-health reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.catalog import movie_views, title_views
from cinelake.functions.text import wall_clock


def _day_start(d: str | dt.date) -> F.Column:
    return wall_clock(dt.date.fromisoformat(str(d)))


def paid_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'PAID'."""
    return orders.where(F.col("status") == F.lit("PAID"))


def daily_revenue(orders: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """Paid revenue per payment date, both bounds inclusive, ascending.

    The date filter is a range on ``paid_at`` itself (not on a cast), so it
    reaches the Parquet scan as a pushed filter. ``None`` leaves a side open.
    """
    cond = (F.col("status") == F.lit("PAID")) & F.col("paid_at").isNotNull()
    if start is not None:
        cond = cond & (F.col("paid_at") >= _day_start(start))
    if end is not None:
        after = dt.date.fromisoformat(str(end)) + dt.timedelta(days=1)
        cond = cond & (F.col("paid_at") < _day_start(after))
    return (
        orders.where(cond)
        .groupBy(F.to_date("paid_at").alias("_d"))
        .agg(F.sum("amount").cast("long").alias("revenue"))
        .orderBy("_d")
        .select(F.date_format("_d", "yyyy-MM-dd").alias("report_date"), "revenue")
    )


def total_revenue(orders: DataFrame) -> DataFrame:
    """One row: the sum of all paid amounts, null when nothing is paid."""
    return paid_orders(orders).agg(F.sum("amount").cast("long").alias("total_revenue"))


def user_count(users: DataFrame) -> DataFrame:
    """One row: users whose role is set and is not 'admin' (managers and locked accounts count)."""
    return users.where(F.col("role").isNotNull() & (F.col("role") != F.lit("admin"))).agg(
        F.count(F.lit(1)).alias("total_users")
    )


def revenue_dashboard(
    orders: DataFrame, users: DataFrame, movies: DataFrame, episodes: DataFrame, k: int = 5
) -> DataFrame:
    """One row: paid revenue and count, non-admin users, movies, and the top-k titles.

    Each figure is a one-row aggregate attached as a scalar subquery, and the
    top-k list is at most k rows, so nothing here grows with the data.
    """
    paid = paid_orders(orders).agg(
        F.sum("amount").cast("long").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    n_users = user_count(users)
    n_movies = movies.agg(F.count("movie_id"))
    top = (
        title_views(movies, episodes)
        .orderBy(F.col("total_views").desc(), F.col("name").asc())
        .limit(k)
        .agg(
            F.array_sort(
                F.collect_list(F.struct((-F.col("total_views")).alias("k"), "name", "total_views"))
            ).alias("_t")
        )
        .select(
            F.coalesce(
                F.transform("_t", lambda x: F.struct(x["name"].alias("name"), x["total_views"].alias("total_views"))),
                F.array().cast("array<struct<name:string,total_views:bigint>>"),
            ).alias("top_views")
        )
    )
    return paid.select(
        "total_revenue",
        n_users.scalar().cast("long").alias("total_users"),
        n_movies.scalar().cast("long").alias("total_movies"),
        F.col("total_orders").cast("long").alias("total_orders"),
        top.scalar().alias("top_views"),
    )


def plan_subscriber_counts(subscriptions: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Per subscription plan id: subscribers running, lapsed, without a period, inactive."""
    t = wall_clock(as_of)
    counts = subscriptions.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("is_active") & (F.col("using_end") > t)).alias("running"),
        F.count_if(F.col("using_end").isNotNull() & (F.col("using_end") <= t)).alias("lapsed"),
        F.count_if(F.col("using_end").isNull()).alias("no_period"),
        F.count_if(~F.col("is_active")).alias("inactive"),
    )
    known = plans.select("plan_id", F.lit(True).alias("_k")).distinct()
    return counts.join(known, "plan_id", "left").select(
        "plan_id",
        F.coalesce("_k", F.lit(False)).alias("known"),
        *[F.col(c).cast("long").alias(c) for c in ("subscribers", "running", "lapsed", "no_period", "inactive")],
    )


def movie_engagement_summary(
    movies: DataFrame,
    episodes: DataFrame,
    watch_events: DataFrame,
    favourites: DataFrame,
    comments: DataFrame,
) -> DataFrame:
    """Per movie: stored views, logged requests, distinct viewers, saves, active comments, rating.

    Each measure is aggregated per movie_id on its own fact table before any
    join. Distinct counts are two-level (group by movie and the counted key,
    then count), so a hot movie is pre-aggregated on the map side instead of
    collecting one set of all its viewers in one task.
    """
    views = movie_views(episodes).withColumnRenamed("views", "stored_views")
    ev = watch_events.where(F.col("movie_id").isNotNull())
    requests = (
        ev.select("movie_id", "event_id").distinct().groupBy("movie_id").agg(F.count(F.lit(1)).alias("requests"))
    )
    viewers = (
        ev.where(F.col("user_id").isNotNull())
        .select("movie_id", "user_id")
        .distinct()
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("viewers"))
    )
    saves = favourites.groupBy("movie_id").agg(F.count(F.lit(1)).alias("saves"))
    comm = (
        comments.where(F.col("is_active"))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("active_comments"), F.avg("rating").alias("rating"))
    )
    out = movies.select("id", "movie_id")
    for part in (views, requests, viewers, saves, comm):
        out = out.join(part, "movie_id", "left")
    return out.select(
        "id",
        "movie_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stored_views", "requests", "viewers", "saves", "active_comments")],
        "rating",
    )


def _orphans(child: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str], name: str, ref: str) -> DataFrame:
    """Counts of rows, rows with a null reference, and rows whose parent is missing."""
    keys = parent.select(*[F.col(p).alias(c) for c, p in zip(cols, parent_cols)]).distinct()
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    flagged = child.select(*cols).withColumn("_null", any_null)
    missing = flagged.where(~F.col("_null")).join(keys, cols, "left_anti")
    totals = flagged.agg(F.count(F.lit(1)).alias("rows"), F.count_if("_null").alias("nulls"))
    return totals.select(
        F.lit(name).alias("child"),
        F.lit(ref).alias("ref"),
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        missing.agg(F.count(F.lit(1))).scalar().cast("long").alias("orphans"),
    )


def orphaned_catalog_rows(t) -> DataFrame:
    """Rows whose referenced parent is missing, per child table and reference.

    ``t`` gives the tables by attribute (movies, episodes, comments, favourites,
    users, subscriptions, plans, order_history, vnpay_payments). Each check is
    an anti join against the distinct parent keys; comparison is exact.
    """
    checks = [
        (t.episodes, ["movie_id"], t.movies, ["movie_id"], "episodes", "movie_id"),
        (t.comments, ["movie_id"], t.movies, ["movie_id"], "comments", "movie_id"),
        (t.comments, ["user_id"], t.users, ["user_id"], "comments", "user_id"),
        (t.favourites, ["user_id"], t.users, ["user_id"], "favourites", "user_id"),
        (
            t.favourites,
            ["movie_id", "episode_number"],
            t.episodes,
            ["movie_id", "episode_number"],
            "favourites",
            "movie_id,episode_number",
        ),
        (t.subscriptions, ["plan_id"], t.plans, ["plan_id"], "subscriptions", "plan_id"),
        (t.order_history, ["plan_id"], t.plans, ["plan_id"], "order_history", "plan_id"),
        (t.order_history, ["user_id"], t.users, ["user_id"], "order_history", "user_id"),
        (
            t.vnpay_payments,
            ["payment_id"],
            t.order_history,
            ["payment_id"],
            "vnpay_payments",
            "payment_id",
        ),
    ]
    out = None
    for child, cols, parent, pcols, name, ref in checks:
        part = _orphans(child, cols, parent, pcols, name, ref)
        out = part if out is None else out.unionByName(part)
    return out


def monthly_plan_revenue(orders: DataFrame) -> DataFrame:
    """Paid revenue and paid orders per payment month, plan and payment method.

    Month is 'yyyy-MM' of ``paid_at``; only orders with status exactly 'PAID'
    and a payment time count. A partial sum per (month, plan, method) is
    combined map-side, so the shuffle carries one row per group per task.
    """
    paid = orders.where((F.col("status") == F.lit("PAID")) & F.col("paid_at").isNotNull())
    return (
        paid.groupBy(
            F.date_format("paid_at", "yyyy-MM").alias("month"), "plan_id", "payment_method"
        )
        .agg(F.sum("amount").cast("long").alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .select("month", "plan_id", "payment_method", "revenue", "orders")
    )


def daily_watch_activity(watch_events: DataFrame) -> DataFrame:
    """Per calendar day of the view log: requests, distinct viewers and distinct movies.

    Requests count distinct event ids (copies count once). Distinct counts
    are two-level (distinct pairs, then count) so a busy day or a hot movie is
    reduced map-side rather than gathered into one set.
    """
    ev = watch_events.select(F.to_date("ts").alias("view_date"), "event_id", "user_id", "movie_id")
    requests = ev.select("view_date", "event_id").distinct().groupBy("view_date").agg(F.count(F.lit(1)).alias("requests"))
    viewers = (
        ev.where(F.col("user_id").isNotNull()).select("view_date", "user_id").distinct()
        .groupBy("view_date").agg(F.count(F.lit(1)).alias("viewers"))
    )
    titles = (
        ev.where(F.col("movie_id").isNotNull()).select("view_date", "movie_id").distinct()
        .groupBy("view_date").agg(F.count(F.lit(1)).alias("movies"))
    )
    return (
        requests.join(viewers, "view_date", "left")
        .join(titles, "view_date", "left")
        .select(
            "view_date",
            F.col("requests").cast("long"),
            F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"),
            F.coalesce("movies", F.lit(0)).cast("long").alias("movies"),
        )
    )
