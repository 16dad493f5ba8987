"""Stream jobs run over a table folder until its current files are drained.

Each job starts its stream with ``availableNow``, keeps checkpoint and
outputs in a fresh folder below ``spark.checkpoint.dir``, waits for the
stream to finish and returns what it wrote. The same ``start_*`` functions
run continuously with a processing-time trigger in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import defaults
from cinelake.runtime import scratch_path
from cinelake.sources import Tables
from cinelake.streaming import jobs
from cinelake.streaming.common import await_completion, source_glob

DRAIN = {"availableNow": True}


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request validation run as a stream over the request log."""
    out, ckpt = _dirs(spark, "stream_request_validation")
    await_completion(jobs.start_request_validation(spark, source_glob(base_dir, "request_log"), out, ckpt, DRAIN))
    return jobs.request_validation_result(spark, out)


def stream_playback_entitlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Playback decisions run as a stream over the view log."""
    t = Tables(spark, base_dir)
    out, ckpt = _dirs(spark, "stream_playback_entitlement")
    q = jobs.start_playback_entitlement(
        spark, source_glob(base_dir, "watch_events"), t.movies, t.subscriptions, t.episodes, out, ckpt, DRAIN
    )
    await_completion(q)
    return jobs.playback_result(spark, out)


def stream_episode_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episode view counters kept as a stream over the view log."""
    t = Tables(spark, base_dir)
    out, ckpt = _dirs(spark, "stream_episode_views")
    await_completion(jobs.start_episode_views(spark, source_glob(base_dir, "watch_events"), t.episodes, out, ckpt, DRAIN))
    return jobs.episode_views_result(spark, out, t.episodes)


def stream_device_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device slots kept as a stateful stream over logins and logouts."""
    t = Tables(spark, base_dir)
    out, ckpt = _dirs(spark, "stream_device_slots")
    q = jobs.start_device_slots(
        spark, source_glob(base_dir, "request_log"), t.users, t.subscriptions, t.plans, out, ckpt, DRAIN
    )
    await_completion(q)
    return jobs.device_slots_result(spark, out)


def _settlements(spark: SparkSession, base_dir: str, name: str) -> tuple[Tables, str]:
    t = Tables(spark, base_dir)
    out, ckpt = _dirs(spark, name)
    q = jobs.start_vnpay_settlements(
        spark, source_glob(base_dir, "request_log"), t.order_history, t.vnpay_payments, t.plans,
        t.subscriptions, defaults.GATEWAY_KEY, out, ckpt, DRAIN,
    )
    await_completion(q)
    return t, out


def stream_vnpay_settlements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gateway settlements run as a stream over callbacks."""
    _, out = _settlements(spark, base_dir, "stream_vnpay_settlements")
    return jobs.settlement_result(spark, out)


def stream_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily paid revenue after streaming settlements."""
    t, out = _settlements(spark, base_dir, "stream_daily_revenue")
    return jobs.revenue_result(spark, out, t.order_history)
