"""Keys spread over many tasks give what stepping through their events gives."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cinelake.operators import openings
from tests.oracle import diff

T0 = dt.datetime(2024, 1, 1)


def test_openings_equal_a_walk_through_the_events(spark, monkeypatch):
    monkeypatch.setattr(openings, "RUN", 7)
    rnd = random.Random(1)
    events, want = [], set()
    for key in range(6):
        first = None if key % 2 else T0 + dt.timedelta(seconds=rnd.randrange(100))
        times = sorted(T0 + dt.timedelta(seconds=rnd.randrange(30 if key == 5 else 400)) for _ in range(1 if key == 4 else 150))
        free, opened = first, None
        for at, ts in enumerate(times, 1):
            if free is None or ts >= free:
                free, opened = ts + dt.timedelta(seconds=9), at
            events.append((key, ts, at, first))
            want.add((key, at, opened))
    frame = spark.createDataFrame(events, "k long, ts timestamp_ntz, event_id long, opens_from timestamp_ntz")
    got = openings.openings(frame, ["k"], dt.timedelta(seconds=9)).where("at = event_id")
    assert {(r.k, r.at, r.opened_at) for r in got.collect()} == want
