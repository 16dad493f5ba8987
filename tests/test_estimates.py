"""Approximate audience figures stay within their stated bounds of the exact counts."""

from __future__ import annotations

import os

import pytest

from cinelake.plans import view_jobs
from tests.conftest import DATA_DIR, sf_dir
from tests.oracle import duck


@pytest.mark.parametrize("base", [sf_dir("0.01"), sf_dir("0.1"), os.path.join(DATA_DIR, "odd")])
def test_distinct_viewers_within_three_percent(spark, base):
    exact = dict(
        duck(base).execute(
            "SELECT movie_id, COUNT(DISTINCT user_id) FROM watch_events WHERE movie_id IS NOT NULL AND user_id IS NOT NULL GROUP BY movie_id"
        ).fetchall()
    )
    views = dict(
        duck(base).execute(
            "SELECT movie_id, COUNT(DISTINCT event_id) FROM watch_events WHERE movie_id IS NOT NULL AND user_id IS NOT NULL GROUP BY movie_id"
        ).fetchall()
    )
    got = {r.movie_id: (r.viewers, r.views) for r in view_jobs.approx_distinct_viewers(spark, base).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        est, v = got[m]
        assert v == views[m]
        if n < 20:
            assert est == n
        else:
            assert abs(est - n) <= 0.03 * n


@pytest.mark.parametrize("base", [sf_dir("0.01"), sf_dir("0.1"), os.path.join(DATA_DIR, "odd")])
def test_top_movies_error_bound(spark, base):
    counts = dict(
        duck(base).execute(
            "SELECT movie_id, COUNT(DISTINCT event_id) FROM watch_events WHERE movie_id IS NOT NULL GROUP BY movie_id"
        ).fetchall()
    )
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    rows = view_jobs.approx_top_movies(spark, base).collect()
    assert [r.rank for r in rows] == list(range(1, min(10, len(counts)) + 1))
    picked = {r.movie_id for r in rows}
    for r in rows:
        assert abs(r.est_views - counts[r.movie_id]) <= 0.001 * total
        assert counts[r.movie_id] >= tenth - 0.002 * total
    for m, c in counts.items():
        if c > tenth + 0.002 * total:
            assert m in picked
