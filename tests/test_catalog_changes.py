"""Catalog changes against a replay that applies one request after another, and audience overlap against all pairs."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from cinelake.operators import audience, catalog_changes
from cinelake.plans import change_jobs
from cinelake.sources import Tables, schema
from tests.conftest import sf_dir
from tests.oracle import rows_of_spark

MOVIE_FIELDS = ["name", "description", "publisher", "publish_year", "type", "is_premium"]


def missing(request, fields):
    return any(request[f] is None or request[f] == "" for f in fields)


def title_key(name):
    return re.sub("[^a-z0-9,]", "", unicodedata.normalize("NFD", name.lower()).replace("đ", "d"))


def replay_movies(rows, log):
    rows = [dict(r) for r in rows]
    for q in log:
        full = not missing(q, MOVIE_FIELDS) and q["categories"]
        fields = {f: q[f] for f in [*MOVIE_FIELDS, "categories"]}
        if q["kind"] == "movie_create" and full:
            rows.append(fields | {"thumbnail": q["thumbnail"], "movie_id": title_key(q["name"]), "created_at": q["ts"], "modified_at": None})
        elif q["kind"] == "movie_edit" and full and not missing(q, ["movie_id"]):
            for r in rows:
                if r["movie_id"] == q["movie_id"]:
                    r.update(fields, modified_at=q["ts"])
        elif q["kind"] == "movie_delete" and not missing(q, ["movie_id"]):
            rows = [r for r in rows if r["movie_id"] != q["movie_id"]]
    return rows


def replay_episodes(rows, log):
    rows = [dict(r) for r in rows]
    for q in log:
        if missing(q, ["movie_id", "episode_number"]):
            continue
        key = {f: q[f] for f in ("movie_id", "episode_number")}
        same = [r for r in rows if key.items() <= r.items()]
        if q["kind"] == "episode_upload" and not missing(q, ["name", "path"]):
            rows.append(key | {"episode_id": f"{q['movie_id']}_{q['episode_number']}", "name": q["name"], "path": q["path"], "views": 0, "created_at": q["ts"], "modified_at": None})
        elif q["kind"] == "episode_edit" and not missing(q, ["path"]):
            for r in same:
                r["path"] = q["path"]
        elif q["kind"] == "episode_delete" and not missing(q, ["episode_id"]):
            rows = [r for r in rows if not (key.items() <= r.items() and r["episode_id"] == q["episode_id"])]
    return rows


def bag(rows, columns):
    return Counter(tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in columns) for r in rows)


def distinct_log(changes):
    found = {r.event_id: r.asDict() for r in changes.collect()}
    return sorted(found.values(), key=lambda q: (q["ts"], q["event_id"]))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_jobs_match_a_replay_and_write_their_tables(spark, scratch, folder):
    base = sf_dir("0.01").replace("sf0.01", folder)
    t = Tables(spark, base)
    log = distinct_log(t.change_log)
    for table, run, replay in (("movies", change_jobs.run_apply_movie_changes, replay_movies), ("episodes", change_jobs.run_apply_episode_changes, replay_episodes)):
        stored = getattr(t, table)
        run(spark, base, f"{scratch}/{table}")
        written = spark.read.parquet(f"{scratch}/{table}")
        assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in schema(table)]
        columns = [c for c in written.columns if c != "id"]
        got = [r.asDict() for r in written.collect()]
        assert bag(got, columns) == bag(replay([r.asDict() for r in stored.collect()], log), columns)
        if table == "movies":
            assert len({r["id"] for r in got}) == len(got)


def test_any_order_of_changes_to_few_keys(spark):
    """Made-up requests on three titles, so keys repeat and are deleted, created and edited again and again."""
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    names = ["Đêm, 1", "dem 1", "夜", "", None]
    log = []
    for i in range(400):
        kind = rnd.choice(["movie_create", "movie_edit", "movie_delete", "episode_upload", "episode_edit", "episode_delete"])
        row = dict.fromkeys(schema("change_log").names) | {
            "event_id": i, "ts": t0 + dt.timedelta(seconds=rnd.randrange(60)), "kind": kind, "name": rnd.choice(names), "description": "d", "publisher": "p",
            "publish_year": str(i), "type": "single", "is_premium": False, "categories": rnd.choice([["a"], ["a"], ["a"], [], None]),
            "movie_id": rnd.choice(["dem,1", "dem1", "", None]), "episode_number": rnd.choice([1, 2, None]), "path": f"u{i}",
        }
        log.append(row | {"episode_id": f"{row['movie_id']}_{rnd.choice([1, 2])}"})
    changes = spark.createDataFrame([tuple(q[c] for c in schema("change_log").names) for q in log], schema("change_log"))
    for table, operator, replay in (("movies", catalog_changes.apply_movie_changes, replay_movies), ("episodes", catalog_changes.apply_episode_changes, replay_episodes)):
        stored = spark.createDataFrame([], schema(table))
        got = operator(changes, stored)
        columns = [c for c in got.columns if c != "id"]
        assert bag([r.asDict() for r in got.collect()], columns) == bag(replay([], distinct_log(changes)), columns)


def test_comment_edits_are_written_and_others_kept(spark, scratch):
    t = Tables(spark, sf_dir("0.01"))
    change_jobs.run_apply_comment_edits(spark, sf_dir("0.01"), f"{scratch}/comments")
    edited = {r.id: r for r in change_jobs.apply_comment_edits(spark, sf_dir("0.01")).collect()}
    want = [r.asDict() | ({"content": edited[r.id].content, "rating": edited[r.id].rating, "modified_at": edited[r.id].modified_at} if r.id in edited else {}) for r in t.comments.collect()]
    got = spark.read.parquet(f"{scratch}/comments")
    assert edited and bag([r.asDict() for r in got.collect()], got.columns) == bag(want, got.columns)


def test_livestream_edits_before_the_creation_and_unknown_states(spark):
    """Made-up requests: an edit before its stream exists, a second creation, and a stream that was never edited."""
    columns = "event_id long, ts timestamp_ntz, kind string, livestream_id long, room_id string, name string, creator string, description string, is_premium boolean, is_streaming boolean, path string"

    def request(i, kind, stream, name, streaming=None):
        return i, dt.datetime(2024, 1, 1, 0, i), f"livestream_{kind}", stream, f"r{i}", name, "c", "d", False, streaming, "p" if kind == "edit" else None

    log = [request(1, "edit", 1, "early", True), request(2, "create", 1, "first"), request(3, "create", 1, "again"), request(4, "create", 2, "other"),
           request(5, "edit", 2, "on air", True), request(6, "edit", 2, "", False), request(7, "edit", 3, "nowhere", True), request(8, "create", 4, None), request(9, "create", 5, "x"), request(10, "edit", 5, "y", False)]
    changes = spark.createDataFrame(log, columns)
    state = {None: {1: ("first", None), 2: ("on air", True), 5: ("y", False)}, True: {2: ("on air", True)}, False: {5: ("y", False)}}
    for streaming, want in state.items():
        found = catalog_changes.livestream_directory(changes, streaming).collect()
        assert {r.livestream_id: (r.name, r.is_streaming) for r in found} == want
        assert all(r.room_id == {1: "r2", 2: "r4", 5: "r9"}[r.livestream_id] for r in found)


@pytest.mark.parametrize("block", [4, audience.BLOCK_MOVIES])
def test_overlap_equals_all_pairs(spark, block):
    """One viewer saw every movie, and one movie was seen by everybody."""
    rnd = random.Random(3)
    views = [(0, f"m{i:02}") for i in range(60)] + [(u, "m00") for u in range(80)]
    views += [(u, f"m{rnd.randrange(60):02}") for u in range(80) for _ in range(rnd.randrange(12))] + [(None, "m01"), (3, None), (3, "gone"), (3, "gone")]
    events = spark.createDataFrame(views, "user_id long, movie_id string")
    movies = spark.createDataFrame([(f"m{i:02}",) for i in range(60)] * 2, "movie_id string")
    seen = defaultdict(set)
    for u, m in views:
        if u is not None and m and m != "gone":
            seen[m].add(u)
    want = set()
    for m, users in seen.items():
        scored = sorted((-len(users & other) / len(users | other), n, len(users & other)) for n, other in seen.items() if n != m and users & other)
        want |= {(m, i, n, k, round(-s, 6)) for i, (s, n, k) in enumerate(scored[:5], 1)}
    got = rows_of_spark(audience.related_movies(events, movies, 5, block))
    assert len(got) == len(want) and set(got) == want
