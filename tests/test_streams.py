"""Streams over several micro-batches, a stop and a restart, against the batch forms in arrival order.

The log is split by event_id into ordered files. A first run drains half of
them one file per micro-batch; then the rest arrives, including a file of
late redelivered copies of early requests, and the stream restarts from its
checkpoint.
"""

from __future__ import annotations

import os
import time
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cinelake.sources import Tables
from cinelake.streaming import jobs
from cinelake.streaming.common import await_completion
from tests import models
from tests.conftest import DATA_DIR, sf_dir
from tests.oracle import diff, duck, norm, rows_of_duck, rows_of_spark

DRAIN = {"availableNow": True}


@pytest.fixture(params=[sf_dir("0.01"), os.path.join(DATA_DIR, "odd")], ids=["sf0.01", "odd"])
def base(request):
    return request.param


def _split(base: str, name: str, parts: int = 4) -> list:
    """The table's rows by event_id in ``parts`` arrow tables, plus late copies of early rows."""
    tbl = pq.read_table(f"{base}/{name}.parquet").sort_by("event_id")
    n = tbl.num_rows
    chunks = [tbl.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    late_copies = tbl.slice(0, max(1, n // 50))  # redelivered long after the originals
    return chunks + [late_copies]


def _land(chunks, src_dir: str, start: int, stop: int) -> None:
    for i in range(start, stop):
        path = os.path.join(src_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunks[i], path)
        mtime = 1_700_000_000 + i * 10  # files are picked up in modification-time order
        os.utime(path, (mtime, mtime))


def _run_twice(base, name, start, tmp_path):
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    chunks = _split(base, name)
    _land(chunks, src, 0, 2)
    await_completion(start(src, out, ckpt))
    _land(chunks, src, 2, len(chunks))
    time.sleep(0.1)
    await_completion(start(src, out, ckpt))  # restart from the same checkpoint
    return out


def test_request_validation_stream(spark, base, tmp_path):
    out = _run_twice(
        base,
        "request_log",
        lambda s, o, c: jobs.start_request_validation(spark, s, o, c, DRAIN, max_files=1),
        tmp_path,
    )
    from cinelake.plans.request_jobs import VALIDATE_REQUESTS_SQL

    _, want = rows_of_duck(duck(base), VALIDATE_REQUESTS_SQL)
    got = rows_of_spark(jobs.request_validation_result(spark, out))
    assert not diff(got, want)


def test_episode_view_stream(spark, base, tmp_path):
    t = Tables(spark, base)
    out = _run_twice(
        base,
        "watch_events",
        lambda s, o, c: jobs.start_episode_views(spark, s, t.episodes, o, c, DRAIN, max_files=1),
        tmp_path,
    )
    from cinelake.plans.view_jobs import COUNT_EPISODE_VIEWS_SQL

    arrival = COUNT_EPISODE_VIEWS_SQL.replace("ORDER BY ts, event_id", "ORDER BY event_id")
    assert arrival != COUNT_EPISODE_VIEWS_SQL
    _, want = rows_of_duck(duck(base), arrival)
    assert not diff(rows_of_spark(jobs.episode_views_result(spark, out, t.episodes)), want)


def test_device_slot_stream(spark, base, tmp_path):
    t = Tables(spark, base)
    out = _run_twice(
        base,
        "request_log",
        lambda s, o, c: jobs.start_device_slots(spark, s, t.users, t.subscriptions, t.plans, o, c, DRAIN, max_files=1),
        tmp_path,
    )
    want = models.device_slots(base, order=models.by_arrival)
    got = {
        r.event_id: (r.kind, r.user_id, r.outcome, tuple(r.ips) if r.ips is not None else None, r.token)
        for r in jobs.device_slots_result(spark, out).collect()
    }
    want = {k: (v[0], v[1], v[2], v[3] if v[2] != "unknown" else None, v[4]) for k, v in want.items()}
    assert got == want


def test_settlement_stream_and_revenue(spark, base, tmp_path):
    t = Tables(spark, base)
    out = _run_twice(
        base,
        "request_log",
        lambda s, o, c: jobs.start_vnpay_settlements(
            spark, s, t.order_history, t.vnpay_payments, t.plans, t.subscriptions, models.KEY.decode(), o, c, DRAIN,
            max_files=1,
        ),
        tmp_path,
    )
    verdicts, purchases = models.settle(base, order=models.by_arrival)
    got = {r.event_id: (r.payment_id, r.code, r.settled) for r in jobs.settlement_result(spark, out).collect()}
    assert got == verdicts

    # revenue over the settled order table, every date
    orders = {o["payment_id"]: dict(o) for o in models.table(base, "order_history")}
    settled = {r.payment_id: r for r in spark.read.parquet(f"{out}/verdicts").where("settled").collect()}
    for pid, v in settled.items():
        o = orders[pid]
        o.update(status="PAID", paid_at=v.paid_at, amount=int(v.amount))
    revenue = defaultdict(int)
    for o in models.table(base, "order_history"):
        o = orders.get(o["payment_id"], o) if o["payment_id"] in settled else o
        if o["status"] == "PAID" and o["paid_at"] is not None:
            revenue[o["paid_at"].strftime("%Y-%m-%d")] += o["amount"]
    got_rev = {r.report_date: r.revenue for r in jobs.revenue_result(spark, out, t.order_history).collect()}
    assert got_rev == dict(revenue)

    # subscriptions after all settlements equal a replay of the purchases
    subs = {s["user_id"]: dict(s) for s in models.table(base, "subscriptions")}
    for uid, plan, ts, _ in sorted(purchases, key=lambda p: p[3]):
        if uid in subs:
            models.apply_purchase(subs[uid], plan, ts)
    got_subs = {
        r.user_id: (r.plan_id, r.is_active, r.using_start, r.using_end)
        for r in jobs.current_subscriptions(spark, out, t.subscriptions).collect()
    }
    assert got_subs == {u: (s["plan_id"], s["is_active"], s["using_start"], s["using_end"]) for u, s in subs.items()}


def test_device_session_table_follows_last_request(spark, base, tmp_path):
    t = Tables(spark, base)
    out = _run_twice(
        base,
        "request_log",
        lambda s, o, c: jobs.start_device_slots(spark, s, t.users, t.subscriptions, t.plans, o, c, DRAIN, max_files=1),
        tmp_path,
    )
    events = jobs.device_slots_result(spark, out).where("user_id IS NOT NULL")
    last = {}
    for r in events.collect():
        if r.user_id not in last or r.event_id > last[r.user_id].event_id:
            last[r.user_id] = r
    table = {r.user_id: r for r in jobs.device_session_table(spark, out).collect()}
    assert set(table) == set(last)
    for uid, r in last.items():
        assert (table[uid].ips, table[uid].token) == (r.ips, r.token)


def test_view_history_has_one_row_per_key(spark, tmp_path):
    base = sf_dir("0.01")
    t = Tables(spark, base)
    out = _run_twice(
        base,
        "watch_events",
        lambda s, o, c: jobs.start_episode_views(spark, s, t.episodes, o, c, DRAIN, max_files=1),
        tmp_path,
    )
    hist = jobs.episode_view_history(spark, out)
    assert hist.count() == hist.select("user_id", "movie_id", "episode_id").distinct().count() > 0
