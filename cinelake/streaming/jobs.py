"""Streams: request validation, playback rights, view counters, device slots, settlements, revenue.

Every ``start_*`` function takes the log location, an output folder and a
checkpoint folder, starts the stream and returns the ``StreamingQuery``;
``trigger`` is passed to ``writeStream.trigger`` (``{"availableNow": True}``
drains what is there and stops; ``{"processingTime": "1 minute"}`` keeps
running) and ``max_files`` caps the files per micro-batch. ``*_result``
functions read what a stream wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cinelake.operators import billing, engagement, gateway, sessions, views
from cinelake.functions.text import wall_clock
from cinelake.operators import requests as req
from cinelake.operators.reports import daily_revenue
from cinelake.runtime import ship_package_code
from cinelake.sources import read_stream, schema
from cinelake.streaming.common import read_batches, write_batch, write_batches

def _run_name(job: str) -> str:
    """A query name unique to this start, so several runs can share a session."""
    return f"{job}_{uuid.uuid4().hex[:8]}"


# ---- request validation ------------------------------------------------------

VALIDATION_OUT = "event_id long, kind string, missing array<string>, valid boolean"


def start_request_validation(spark: SparkSession, log_path: str, out_dir: str, checkpoint: str, trigger: dict, max_files: int | None = None):
    """Validate requests as they arrive; route valid ones by kind, quarantine the rest.

    Copies of a request are dropped with a stateful ``dropDuplicates`` on
    event_id, so a redelivery, however late, adds no row.
    """
    stream = read_stream(spark, log_path, "request_log", max_files).dropDuplicates(["event_id"])
    checked = stream.withColumn("missing", req.missing_fields()).withColumn("valid", F.size("missing") == 0)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            outputs = [(df.select("event_id", "kind", "missing", "valid"), f"{out_dir}/result")]
            outputs += [(req.requests_of_kind(df, k), f"{out_dir}/kinds/{k}") for k in req.REQUIRED_FIELDS]
            outputs.append((df.where(~F.col("valid")), f"{out_dir}/quarantine"))
            write_batches(outputs, batch_id)
        finally:
            df.unpersist()

    return (
        checked.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .queryName(_run_name("request_validation"))
        .start()
    )


def request_validation_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/result", VALIDATION_OUT)


# ---- playback entitlement ------------------------------------------------------

PLAYBACK_OUT = "event_id long, user_id long, movie_id string, episode_number int, status string, episode_id string"


def start_playback_entitlement(
    spark: SparkSession, log_path: str, movies: DataFrame, subscriptions: DataFrame, episodes: DataFrame,
    out_dir: str, checkpoint: str, trigger: dict, max_files: int | None = None,
):
    """Decide playback rights per view request against the static catalog and subscriptions.

    Stream-static joins against per-key reductions of the catalog; the file
    sink commits each batch exactly once with the checkpoint.
    """
    stream = read_stream(spark, log_path, "watch_events", max_files).dropDuplicates(["event_id"])
    decided = engagement.playback_entitlement(stream, movies, subscriptions, episodes)
    return (
        decided.writeStream.format("parquet")
        .option("path", f"{out_dir}/result")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .queryName(_run_name("playback_entitlement"))
        .start()
    )


def playback_result(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql.types import StructType

    return spark.read.schema(StructType.fromDDL(PLAYBACK_OUT)).parquet(f"{out_dir}/result")


# ---- episode view counters -----------------------------------------------------

HISTORY = "user_id long, movie_id string, episode_id string, episode_number int, ip string, ts timestamp_ntz, event_id long"


def start_episode_views(
    spark: SparkSession, log_path: str, episodes: DataFrame, out_dir: str, checkpoint: str, trigger: dict, max_files: int | None = None
):
    """Count each user's first view of an episode once, in arrival (event_id) order.

    A streaming aggregation keeps, per (user, movie, episode), the least
    (event_id, ts, ...) ever seen, in the checkpointed state store; in update
    mode each micro-batch emits only the keys it touched. A touched key is a
    new view exactly when its first event id is above the high-water mark of
    earlier batches (the log arrives in event_id order, and copies or repeat
    views keep an older first id). New views go to the history and their
    per-episode counter increments to the counters, both under the batch id.
    """
    stream = read_stream(spark, log_path, "watch_events", max_files).where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("episode_number").isNotNull()
    )
    firsts = (
        stream.join(views.resolvable_episodes(episodes), ["movie_id", "episode_number"], "inner")
        .groupBy("user_id", "movie_id", "episode_id")
        .agg(F.min(F.struct("event_id", "ts", "episode_number", "ip")).alias("_f"))
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        mark = read_batches(spark, f"{out_dir}/marks", "high long", before=batch_id).agg(F.max("high")).scalar()
        fresh = (
            df.select("user_id", "movie_id", "episode_id", "_f.episode_number", "_f.ip", "_f.ts", "_f.event_id")
            .where(F.col("event_id") > F.coalesce(mark, F.lit(-1).cast("long")))
            .persist()
        )
        try:
            increments = fresh.groupBy("movie_id", "episode_number").agg(
                F.count(F.lit(1)).alias("new_views"), F.max("ts").alias("last_view")
            )
            high = fresh.agg(F.max("event_id").alias("high"))
            write_batches(
                [(fresh, f"{out_dir}/history"), (increments, f"{out_dir}/counters"), (high, f"{out_dir}/marks")],
                batch_id,
            )
        finally:
            fresh.unpersist()

    return (
        firsts.writeStream.outputMode("update")
        .foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .queryName(_run_name("episode_views"))
        .start()
    )


COUNTER = "movie_id string, episode_number int, new_views long, last_view timestamp_ntz"


def episode_view_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The view history the stream wrote: one row per new view."""
    return read_batches(spark, f"{out_dir}/history", HISTORY)


def episode_views_result(spark: SparkSession, out_dir: str, episodes: DataFrame) -> DataFrame:
    """Counter updates of every episode that gained views: the sum of all batches' increments."""
    inc = read_batches(spark, f"{out_dir}/counters", COUNTER).groupBy("movie_id", "episode_number").agg(
        F.sum("new_views").alias("new_views"), F.max("last_view").alias("_last")
    )
    return episodes.join(inc, ["movie_id", "episode_number"], "inner").select(
        "movie_id", "episode_number", "episode_id",
        F.col("new_views").cast("long").alias("new_views"),
        (F.col("views") + F.col("new_views")).cast("long").alias("views"),
        F.col("_last").alias("modified_at"),
    )


# ---- device slots ----------------------------------------------------------------

SLOT_STATE = (
    "ips array<string>, token string, issued long, expires long, login_at long, logout_at long, seen boolean, last_event long"
)
SLOT_EVENT_OUT = (
    "event_id long, kind string, user_id long, outcome string, ips array<string>, token string, "
    "login_at long, logout_at long, expires_at long"
)
SESSION_ROW = (
    "user_id long, ips array<string>, token string, login_at timestamp_ntz, logout_at timestamp_ntz, "
    "expires_at timestamp_ntz, batch long"
)


EPOCH = dt.datetime(1970, 1, 1)


def _micros(t):
    return None if t is None else int((t - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))


def _from_micros(v):
    return None if v is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(v))


def _records(pdf: pd.DataFrame) -> list[dict]:
    """Rows of a pandas frame as dicts with None for nulls and datetimes for timestamps."""
    cols = list(pdf.columns)
    out = []
    for values in pdf.itertuples(index=False, name=None):
        rec = {}
        for c, v in zip(cols, values):
            if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            rec[c] = v
        out.append(rec)
    return out


def _slot_update(key, pdfs, state):
    """applyInPandasWithState body: replay one user's logins and logouts in event_id order."""
    user_id = key[0]
    if state.exists:
        ips, token, issued, expires, login_at, logout_at, seen, last = state.get
        st = {"ips": list(ips or []), "token": token, "issued": _from_micros(issued), "expires": _from_micros(expires),
              "login_at": _from_micros(login_at), "logout_at": _from_micros(logout_at), "seen": bool(seen)}
    else:
        st, last = sessions.new_slots(), None
    rows = []
    events = sorted((r for pdf in pdfs for r in _records(pdf)), key=lambda r: r["event_id"])
    for ev in events:
        if last is not None and ev["event_id"] <= last:
            continue  # a redelivered copy of a request already applied
        last = ev["event_id"]
        if ev.get("limit") is not None:
            ev["limit"] = int(ev["limit"])
        if user_id is None:
            rows.append({"event_id": ev["event_id"], "kind": ev["kind"], "user_id": None,
                         "outcome": ev["outcome"], "ips": None, "token": None})
            continue
        out = sessions.slot_step(st, ev)
        out.update(login_at=_micros(st["login_at"]), logout_at=_micros(st["logout_at"]), expires_at=_micros(st["expires"]))
        rows.append(out)
    state.update((st["ips"], st["token"], _micros(st["issued"]), _micros(st["expires"]),
                  _micros(st["login_at"]), _micros(st["logout_at"]), st["seen"], last))
    if rows:
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in SLOT_EVENT_OUT.split(", ")])
        # nullable integers keep the columns typed when a group has no session times
        for c in ("event_id", "user_id", "login_at", "logout_at", "expires_at"):
            out[c] = out[c].astype("Int64")
        yield out


def start_device_slots(
    spark: SparkSession, log_path: str, users: DataFrame, subscriptions: DataFrame, plans: DataFrame,
    out_dir: str, checkpoint: str, trigger: dict, max_files: int | None = None,
):
    """Track device addresses and session tokens per user as logins and logouts arrive.

    Per-user state lives in the checkpoint (``applyInPandasWithState``), so a
    restart resumes each user exactly. Requests apply in arrival (event_id)
    order; a redelivered copy is recognised by its event_id not exceeding the
    last one applied for that user.
    """
    ship_package_code(spark)
    stream = read_stream(spark, log_path, "request_log", max_files).where(F.col("kind").isin("login", "logout"))
    resolved = sessions.resolve_logins(stream, users, subscriptions, plans)
    updated = resolved.groupBy("user_id").applyInPandasWithState(
        _slot_update, SLOT_EVENT_OUT, SLOT_STATE, "append", GroupStateTimeout.NoTimeout
    )
    # requests of unknown users carry no address list
    updated = updated.withColumn("ips", F.when(F.col("user_id").isNotNull(), F.col("ips")))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            def at(c: str) -> F.Column:
                # state keeps wall-clock times as microseconds from 1970-01-01 00:00 (no zone)
                return F.timestamp_add("MICROSECOND", F.col(f"_s.{c}"), wall_clock(EPOCH)).alias(c)

            latest = (
                df.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.max_by(F.struct("ips", "token", "login_at", "logout_at", "expires_at"), "event_id").alias("_s"))
                .select("user_id", "_s.ips", "_s.token", at("login_at"), at("logout_at"), at("expires_at"))
            )
            write_batches(
                [(df.select("event_id", "kind", "user_id", "outcome", "ips", "token"), f"{out_dir}/events"),
                 (latest, f"{out_dir}/sessions")],
                batch_id,
            )
        finally:
            df.unpersist()

    return (
        updated.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .queryName(_run_name("device_slots"))
        .start()
    )


def device_slots_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(
        spark, f"{out_dir}/events",
        "event_id long, kind string, user_id long, outcome string, ips array<string>, token string",
    )


def device_session_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The session table: each user's addresses, token and times after their latest request."""
    rows = read_batches(spark, f"{out_dir}/sessions", SESSION_ROW)
    latest = rows.groupBy("user_id").agg(
        F.max_by(F.struct("ips", "token", "login_at", "logout_at", "expires_at"), "batch").alias("_s")
    )
    return latest.select("user_id", "_s.*")


# ---- gateway settlements ----------------------------------------------------------

VERDICT = (
    "event_id long, ts timestamp_ntz, payment_id string, code string, settled boolean, user_id long, plan_id string, "
    "amount decimal(20,2), paid_at timestamp_ntz, gateway_id string, card_type string, bank_code string, trans_status string"
)
SUBS = "user_id long, plan_id string, is_active boolean, using_start timestamp_ntz, using_end timestamp_ntz, batch long"
REVENUE_DELTA = "report_date string, revenue long"


def start_vnpay_settlements(
    spark: SparkSession, log_path: str, orders: DataFrame, vnpay_payments: DataFrame, plans: DataFrame,
    subscriptions: DataFrame, key: str, out_dir: str, checkpoint: str, trigger: dict, max_files: int | None = None,
):
    """Settle gateway callbacks per micro-batch, idempotently per payment.

    Each batch sees the snapshots overlaid with the changes of earlier
    batches: orders settled before are already PAID, subscriptions carry
    earlier purchases. The batch writes its verdicts, changed orders, changed
    payment rows, changed subscriptions and revenue increments under its id;
    it reads back only the changed orders and subscriptions, which grow with
    the orders and users, not with the callbacks.
    """
    # copies of a callback share its event_id: a key-only dedupe state drops them however late
    stream = (
        read_stream(spark, log_path, "request_log", max_files)
        .where(F.col("kind") == "vnpay_ipn")
        .dropDuplicates(["event_id"])
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = gateway.extract_callbacks(df.select("event_id", "ts", "query"), key).persist()
        verdicts = None
        try:
            # orders settled by earlier batches: a table bounded by the orders, not the callbacks
            settled_before = read_batches(spark, f"{out_dir}/orders", schema("order_history"), before=batch_id)
            # only the orders and payment rows that this batch's callbacks name are grouped and joined
            named = parsed.where("valid").select("payment_id").distinct()
            settled_before = settled_before.join(named, "payment_id", "left_semi")
            current_orders = orders.join(named, "payment_id", "left_semi").join(settled_before.select("payment_id"), "payment_id", "left_anti").unionByName(
                settled_before
            )
            verdicts = billing.settle_callbacks(
                parsed.where("valid"), current_orders, vnpay_payments.join(named, "payment_id", "left_semi"), plans, order=("event_id",)
            ).persist()
            write_batch(verdicts, f"{out_dir}/verdicts", batch_id)
            settled = verdicts.where("settled")
            subs_now = current_subscriptions(spark, out_dir, subscriptions, before=batch_id)
            buys = settled.select("user_id", "plan_id", "ts", "event_id")
            touched = subs_now.join(buys.select("user_id").distinct(), "user_id", "left_semi")
            delta = (
                settled.where(F.col("paid_at").isNotNull())
                .groupBy(F.date_format(F.to_date("paid_at"), "yyyy-MM-dd").alias("report_date"))
                .agg(F.sum(F.col("amount").cast("long")).alias("revenue"))
            )
            paid_ids = settled.select("payment_id")
            write_batches(
                [
                    (parsed.where(~F.col("valid")).select("event_id", "ts", "query"), f"{out_dir}/quarantine"),
                    (billing.settled_orders(verdicts, orders.join(paid_ids, "payment_id", "left_semi")), f"{out_dir}/orders"),
                    (billing.settled_payments(verdicts, vnpay_payments.join(paid_ids, "payment_id", "left_semi")), f"{out_dir}/payments"),
                    (billing.apply_purchases(touched, buys, order=("event_id",)), f"{out_dir}/subscriptions"),
                    (delta, f"{out_dir}/revenue"),
                ],
                batch_id,
            )
        finally:
            if verdicts is not None:
                verdicts.unpersist()
            parsed.unpersist()

    return (
        stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .queryName(_run_name("vnpay_settlements"))
        .start()
    )


def current_subscriptions(spark: SparkSession, out_dir: str, subscriptions: DataFrame, before: int | None = None) -> DataFrame:
    """Subscriptions as left by the settlement batches so far: the newest written row per user."""
    changed = read_batches(spark, f"{out_dir}/subscriptions", SUBS.replace(", batch long", "") + ", batch long", before=before)
    latest = changed.groupBy("user_id").agg(
        F.max_by(F.struct("plan_id", "is_active", "using_start", "using_end"), "batch").alias("_s")
    ).select("user_id", "_s.plan_id", "_s.is_active", "_s.using_start", "_s.using_end")
    return subscriptions.join(latest.select("user_id"), "user_id", "left_anti").unionByName(latest)


def settlement_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/verdicts", VERDICT).select("event_id", "payment_id", "code", "settled")


def revenue_result(spark: SparkSession, out_dir: str, orders: DataFrame) -> DataFrame:
    """Daily paid revenue over all dates: the snapshot's plus every batch's settled increments."""
    base = daily_revenue(orders, None, None)
    deltas = read_batches(spark, f"{out_dir}/revenue", REVENUE_DELTA)
    return (
        base.unionByName(deltas)
        .groupBy("report_date")
        .agg(F.sum("revenue").cast("long").alias("revenue"))
        .orderBy("report_date")
    )
