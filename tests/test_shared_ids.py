"""Jobs over ids that many rows share, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cinelake.functions.joins import dealt_join
from cinelake.operators import audience, views


def places(df):
    """How many tasks give rows, and how many rows there are."""
    sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    return len(sizes), sum(r["count"] for r in sizes)


def test_dealt_join_equals_a_plain_join(spark):
    left = spark.createDataFrame([("a", i) for i in range(60)] + [("b", 1), ("b", 1), ("c", 2), (None, 3)], "k string, x int")
    right = spark.createDataFrame([("a", i) for i in range(40)] + [("b", 7), ("b", 7), ("d", 8), (None, 9)], "k string, y int")
    found = sorted(map(tuple, dealt_join(left, right, ["k"], rows=100).collect()))
    assert found == sorted(map(tuple, left.join(right, "k").collect())) and len(found) == 2404


def test_sessions_read_the_log_three_times_at_most(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, at, 1, "m", 1), (1, at, 1, "m", 1), (2, at + dt.timedelta(minutes=29), 1, "m", None), (3, at + dt.timedelta(minutes=59), 1, None, 2)]
    found = views.viewing_sessions(spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, movie_id string, episode_number int"))
    assert sorted((r.requests, r.movies, r.episodes) for r in found.collect()) == [(1, 0, 0), (2, 1, 1)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= 3


def test_blocks_of_movies_give_the_closest_ones_only(monkeypatch):
    monkeypatch.setattr(audience, "CELLS", 30)
    monkeypatch.setattr(audience, "MEETINGS", 7)
    rng, blocks, seen = np.random.default_rng(2), [], defaultdict(set)
    for b in range(2):
        pairs = {(int(u), f"m{b}{m}") for u, m in zip(rng.integers(0, 30, 90), rng.integers(0, 9, 90))} | {(99, f"m{b}{m}") for m in range(9)}
        for u, m in pairs:
            seen[m].add(u)
        users, movies = zip(*pairs)
        blocks.append(audience._viewers(pa.table({"user_id": users, "movie_id": movies, "block": [b] * len(pairs)})).to_pylist()[0])
    for own, other in ((0, 1), (1, 0), (0, 0)):
        found = [tuple(r.values()) for batch in audience._closest(blocks[own], blocks[other], 2) for r in batch.to_pylist()]
        want = []
        for m in blocks[own]["movies"]:
            near = sorted((-len(seen[m] & seen[n]) / len(seen[m] | seen[n]), n) for n in blocks[other]["movies"] if n != m)
            want += [(m, n, len(seen[m] & seen[n]), -s) for s, n in near[:2]]
        assert found == want
