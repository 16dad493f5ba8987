"""Keyed changes to snapshot tables, driven by the request log.

Tables here are immutable snapshots: an operator takes the old snapshot and a
batch of logged requests and returns the new snapshot (plus a report). Every
rule is expressed as aggregates per key (map-side combined, so a hot key is
pre-aggregated) joined back, never as a per-key loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import blank
from cinelake.operators.fold import ordered_fold

_ORDER = ("ts", "event_id")


def _order_struct(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in _ORDER])


def admit_comments(submissions: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admit at most one active comment per (user, movie).

    Status: 'missing' (no movie, content or rating, or content ''), then
    'duplicate' (an active comment exists, or an earlier complete submission
    for the pair was accepted), else 'accepted'. Returns (report, new comments
    appended to the snapshot). New comment ids are the largest existing id
    plus the request's event_id, so they never collide and are stable on retry.
    """
    subs = submissions.select("event_id", "ts", "user_id", "movie_id", "content", "rating")
    incomplete = F.col("movie_id").isNull() | F.col("content").isNull() | (F.col("content") == "") | F.col("rating").isNull()
    subs = subs.withColumn("_missing", incomplete)
    complete = subs.where(~F.col("_missing"))
    first = complete.groupBy("user_id", "movie_id").agg(F.min(_order_struct()).alias("_first"))
    active = comments.where(F.col("is_active")).select("user_id", "movie_id").distinct().withColumn("_taken", F.lit(True))
    j = (
        subs.join(first, ["user_id", "movie_id"], "left")
        .join(active, ["user_id", "movie_id"], "left")
    )
    is_first = _order_struct() == F.col("_first")
    status = (
        F.when(F.col("_missing"), "missing")
        .when(F.coalesce(F.col("_taken"), F.lit(False)) | F.coalesce(~is_first, F.lit(False)), "duplicate")
        .otherwise("accepted")
    )
    report = j.select("event_id", "user_id", "movie_id", status.alias("status"), "ts", "content", "rating")
    max_id = comments.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    added = report.where(F.col("status") == "accepted").select(
        (max_id + F.col("event_id")).alias("id"),
        "movie_id",
        "user_id",
        "content",
        "rating",
        F.lit(True).alias("is_active"),
        F.col("ts").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
    )
    return report.select("event_id", "user_id", "movie_id", "status"), comments.unionByName(added)


def soft_delete_comments(deletions: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mark comments inactive when id, author and movie all match a removal request.

    Returns (changed rows with the latest matching request time, new snapshot).
    """
    req = (
        deletions.where(F.col("comment_id").isNotNull())
        .groupBy(F.col("comment_id").alias("id"), "user_id", "movie_id")
        .agg(F.max("ts").alias("_ts"))
    )
    j = comments.join(req, ["id", "user_id", "movie_id"], "left")
    hit = F.col("_ts").isNotNull()
    new = j.select(
        *[
            F.when(hit, F.lit(False)).otherwise(F.col("is_active")).alias(c) if c == "is_active"
            else F.when(hit, F.col("_ts")).otherwise(F.col("modified_at")).alias(c) if c == "modified_at"
            else F.col(c)
            for c in comments.columns
        ]
    )
    changed = j.where(hit).select("id", "user_id", "movie_id", F.lit(False).alias("is_active"), F.col("_ts").alias("modified_at"))
    return changed, new


def apply_favourite_changes(changes: DataFrame, favourites: DataFrame) -> DataFrame:
    """The favourites snapshot after logged additions and removals, in (ts, event_id) order.

    Per (user, movie, episode): a removal deletes every row; an addition
    inserts a row unless one exists. So the final rows of a triple are: the
    old rows if it was never removed; else one row from the first addition
    after the last removal, if any. A triple with no old row and no removal
    gets one row from its first addition. New ids are the largest old id plus
    the adding request's event_id.
    """
    keys = ["user_id", "movie_id", "episode_number"]
    ch = changes.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("episode_number").isNotNull()
    ).select(*keys, "kind", "ts", "event_id")
    last_remove = ch.where(F.col("kind") == "favourite_remove").groupBy(*keys).agg(F.max(_order_struct()).alias("_rm"))
    adds = ch.where(F.col("kind") == "favourite_add").join(last_remove, keys, "left")
    after = adds.where(F.col("_rm").isNull() | (_order_struct() > F.col("_rm")))
    first_add = after.groupBy(*keys).agg(F.min(_order_struct()).alias("_add"))
    removed = last_remove.select(*keys).withColumn("_removed", F.lit(True))
    existing = favourites.select(*keys).distinct().withColumn("_exists", F.lit(True))
    kept = favourites.join(removed, keys, "left_anti")
    max_id = favourites.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    fresh = (
        first_add.join(removed, keys, "left")
        .join(existing, keys, "left")
        .where(F.col("_removed").isNotNull() | F.col("_exists").isNull())
        .select(
            (max_id + F.col("_add.event_id")).alias("id"),
            *keys,
            F.col("_add.ts").alias("created_at"),
        )
    )
    return kept.select("id", *keys, "created_at").unionByName(fresh)


def apply_profile_edits(edits: DataFrame, users: DataFrame, tokens: DataFrame | None = None):
    """Apply the last complete profile edit per user; copy changed emails to token rows.

    An edit counts when display name, email and phone are all present
    (not null, not ''). Unknown users change nothing; the verified flag and
    thumbnail stay. Returns (report, new users, new tokens or None).
    """
    ok = edits.where(~blank(F.col("display_name")) & ~blank(F.col("email")) & ~blank(F.col("phone")))
    last = ok.groupBy("user_id").agg(
        F.max_by(F.struct("display_name", "email", "phone", "ts"), _order_struct()).alias("_e")
    )
    j = users.join(last, "user_id", "left")
    hit = F.col("_e").isNotNull()
    new_users = j.select(
        *[
            F.when(hit, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c) if c in ("display_name", "email", "phone")
            else F.when(hit, F.col("_e.ts")).otherwise(F.col("modified_at")).alias(c) if c == "modified_at"
            else F.col(c)
            for c in users.columns
        ]
    )
    report = j.where(hit).select(
        "user_id",
        F.col("_e.display_name").alias("display_name"),
        F.col("_e.email").alias("email"),
        F.col("_e.phone").alias("phone"),
        F.col("_e.ts").alias("modified_at"),
        (~F.col("_e.email").eqNullSafe(F.col("email"))).alias("email_changed"),
    )
    new_tokens = None
    if tokens is not None:
        moved = report.where("email_changed").select("user_id", F.col("email").alias("_new_email"))
        tj = tokens.join(moved, "user_id", "left")
        new_tokens = tj.select(
            *[F.coalesce(F.col("_new_email"), F.col(c)).alias(c) if c == "email" else F.col(c) for c in tokens.columns]
        )
    return report, new_users, new_tokens


def register_accounts(signups: DataFrame, users: DataFrame):
    """Register signups in (ts, event_id) order.

    Status: 'missing' (a required field null or ''), then 'username_taken'
    (an existing user or an earlier complete signup has it), then
    'email_taken' likewise, else 'accepted'. Earlier complete signups count
    even when rejected, so "earlier" is decided by one min per username and
    one per email. Returns (report, new users, new sessions, new tokens, new
    subscriptions); new user ids are the largest old id plus the event_id.
    """
    s = signups.select("event_id", "ts", "username", "display_name", "email", "phone")
    incomplete = blank(F.col("username")) | blank(F.col("display_name")) | blank(F.col("email")) | blank(F.col("phone"))
    s = s.withColumn("_missing", incomplete)
    complete = s.where(~F.col("_missing"))
    first_name = complete.groupBy("username").agg(F.min(_order_struct()).alias("_fu"))
    first_mail = complete.groupBy("email").agg(F.min(_order_struct()).alias("_fe"))
    taken_name = users.select("username").distinct().withColumn("_tu", F.lit(True))
    taken_mail = users.select("email").distinct().withColumn("_te", F.lit(True))
    j = (
        s.join(first_name, "username", "left")
        .join(first_mail, "email", "left")
        .join(taken_name, "username", "left")
        .join(taken_mail, "email", "left")
    )
    me = _order_struct()
    status = (
        F.when(F.col("_missing"), "missing")
        .when(F.col("_tu").isNotNull() | (me != F.col("_fu")), "username_taken")
        .when(F.col("_te").isNotNull() | (me != F.col("_fe")), "email_taken")
        .otherwise("accepted")
    )
    report = j.select("event_id", "ts", "username", "display_name", "email", "phone", status.alias("status"))
    max_id = users.agg(F.coalesce(F.max("user_id"), F.lit(0))).scalar()
    acc = report.where(F.col("status") == "accepted").withColumn("user_id", max_id + F.col("event_id"))
    new_users = acc.select(
        "user_id", "username", "display_name", "email", "phone",
        F.lit("customer").alias("role"), F.lit(False).alias("is_premium"), F.lit(False).alias("is_verified"),
        F.lit(True).alias("is_active"), F.lit(None).cast("string").alias("thumbnail"),
        F.col("ts").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("modified_at"),
    )
    no_ts = F.lit(None).cast("timestamp_ntz")
    sessions = acc.select(
        "user_id", F.array().cast("array<string>").alias("ips"), F.lit(None).cast("string").alias("token"),
        no_ts.alias("login_at"), no_ts.alias("logout_at"), no_ts.alias("expires_at"),
    )
    tokens = acc.select(F.explode(F.array(F.lit("email"), F.lit("reset"))).alias("kind"), "user_id", "email").select(
        "kind", "user_id", "email", F.lit(None).cast("string").alias("token"), no_ts.alias("created_at"), no_ts.alias("expires_at")
    )
    subs = acc.select(
        "user_id", F.lit("FREE").alias("plan_id"), F.lit(True).alias("is_active"), no_ts.alias("using_start"), no_ts.alias("using_end")
    )
    return report.select("event_id", "username", "email", "status"), new_users, sessions, tokens, subs


PLAN_FIELDS = ("name", "price", "base_price", "duration_days", "priority", "quality", "max_connections", "has_ads")


def _plan_machine(_key):
    """Keeps which priority each plan holds; plans come first, then edits in order."""
    held: dict[str, int | None] = {}

    def step(ev):
        plan, priority = ev["plan_id"], ev["priority"]
        if ev["event_id"] is None:
            held[plan] = priority
            return []
        if plan not in held:
            status = "unknown_plan"
        elif priority is not None and any(p == priority and other != plan for other, p in held.items()):
            status = "refused"
        else:
            held[plan], status = priority, "accepted"
        return [{"event_id": ev["event_id"], "status": status}]

    return step


def update_plans(edits: DataFrame, plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply plan edits in (ts, event_id) order unless another plan holds the new priority at that time.

    An edit (event_id, ts, plan_id and any of ``PLAN_FIELDS``) is
    'unknown_plan' when no plan has its id, 'refused' when a different plan
    holds its priority, else 'accepted'; its fields then replace the plan's. A
    priority that a plan gave up is free again. All plans share one set of
    priorities, so edits are one sequence; only their ids and priorities are
    read in order, and the state is one number per plan.
    Returns (report, new plans).
    """
    fields = [c for c in PLAN_FIELDS if c in edits.columns]
    e = edits.select("event_id", "ts", "plan_id", *fields)
    none = F.lit(None)
    seeds = plans.select(none.cast("long").alias("event_id"), none.cast("timestamp_ntz").alias("ts"), "plan_id", "priority")
    sequence = seeds.unionByName(e.select("event_id", "ts", "plan_id", "priority")).withColumn("_one", F.lit(1))
    order = [F.col("ts").asc_nulls_first(), F.col("event_id").asc_nulls_first()]
    status = ordered_fold(sequence, ["_one"], order, _plan_machine, "event_id long, status string")
    report = e.join(status, "event_id")
    last = report.where(F.col("status") == "accepted").groupBy("plan_id").agg(F.max_by(F.struct(*fields), _order_struct()).alias("_e"))
    joined = plans.join(last, "plan_id", "left")
    edited = F.col("_e").isNotNull()
    new_plans = joined.select(*[F.when(edited, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in plans.columns])
    return report.select("event_id", "plan_id", "priority", "status"), new_plans


def apply_account_states(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lock and unlock accounts; the latest request that names both the id and the exact username wins.

    Returns (report with one row per account that a request matched, new users).
    """
    asked = requests.where(F.col("account_id").isNotNull() & ~blank(F.col("username")) & F.col("is_active").isNotNull())
    last = asked.groupBy(F.col("account_id").alias("user_id"), "username").agg(
        F.max_by("is_active", _order_struct()).alias("_active"), F.count(F.lit(1)).alias("requests")
    )
    joined = users.join(last, ["user_id", "username"], "left")
    new_users = joined.select(*[F.coalesce("_active", "is_active").alias(c) if c == "is_active" else F.col(c) for c in users.columns])
    changed = ~F.col("_active").eqNullSafe(F.col("is_active"))
    report = joined.where(F.col("_active").isNotNull()).select("user_id", "username", F.col("_active").alias("is_active"), changed.alias("changed"), "requests")
    return report, new_users


# ---- generic snapshot changes ---------------------------------------------------


def append_rows(table: DataFrame, rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """The snapshot with ``rows`` appended; columns the rows lack take ``defaults`` or null."""
    defaults = defaults or {}
    fill = rows
    for f in table.schema.fields:
        if f.name not in rows.columns:
            fill = fill.withColumn(f.name, F.lit(defaults.get(f.name)).cast(f.dataType))
    return table.unionByName(fill.select(*[F.col(f.name).cast(f.dataType) for f in table.schema.fields]))


def apply_updates(
    table: DataFrame,
    changes: DataFrame,
    keys: list[str],
    order: list[str] | None = None,
    keep_if_null: tuple[str, ...] = (),
) -> DataFrame:
    """Overwrite the columns ``changes`` carries on rows with matching keys.

    Several changes of one key resolve to the last by ``order`` (a max, so
    map-side combined); without ``order`` each key must carry one change.
    Unknown keys change nothing. Columns listed in ``keep_if_null`` keep the
    old value when the change brings a null.
    """
    cols = [c for c in changes.columns if c not in keys and c not in (order or [])]
    if order:
        last = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_c"))
    else:
        last = changes.select(*keys, F.struct(*cols).alias("_c")).dropDuplicates(keys)
    j = table.join(last, keys, "left")
    hit = F.col("_c").isNotNull()

    def value(c: str) -> F.Column:
        new = F.col(f"_c.{c}")
        if c in keep_if_null:
            new = F.coalesce(new, F.col(c))
        return F.when(hit, new).otherwise(F.col(c)).alias(c)

    return j.select(*[value(c) if c in cols else F.col(c) for c in table.columns])


def delete_rows(table: DataFrame, deletions: DataFrame, keys: list[str]) -> DataFrame:
    """Hard-delete rows whose keys appear in ``deletions``; nothing cascades."""
    return table.join(deletions.select(*keys).distinct(), keys, "left_anti")


def filter_rows(table: DataFrame, **equals) -> DataFrame:
    """Rows equal to every supplied value; a ``None`` value switches its filter off."""
    cond = F.lit(True)
    for c, v in equals.items():
        if v is not None:
            cond = cond & (F.col(c) == F.lit(v))
    return table.where(cond)
