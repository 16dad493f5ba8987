"""Order-dependent jobs against plain-Python replays of their rules (sf0.01 and the odd tables)."""

from __future__ import annotations

import os

import pytest

from cinelake.plans import request_jobs
from tests import models
from tests.conftest import DATA_DIR, sf_dir

BASES = [sf_dir("0.01"), os.path.join(DATA_DIR, "odd")]


@pytest.fixture(params=BASES, ids=["sf0.01", "odd"])
def base(request):
    return request.param


def test_favourite_changes_match_replay(spark, base):
    want = models.favourites_after(base)
    rows = request_jobs.apply_favourite_changes(spark, base).collect()
    kept_ids = {r[4] for r in want if r[4] is not None}
    old_ids = {r["id"] for r in models.table(base, "favourites")}
    got = [
        (r.user_id, r.movie_id, r.episode_number, r.created_at, r.id if r.id in old_ids else None) for r in rows
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len({r.id for r in rows}) == len(rows)
    assert {r.id for r in rows if r.id in old_ids} == kept_ids
