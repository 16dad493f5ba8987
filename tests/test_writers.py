"""The run_* forms write the tables their jobs promise, and re-running stays consistent."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.plans import (
    catalog_jobs,
    request_jobs,
    view_jobs,
)
from cinelake.sources import Tables, schema
from tests.conftest import sf_dir

BASE = sf_dir("0.01")


def read(spark, path, name=None):
    return spark.read.schema(schema(name)).parquet(path) if name else spark.read.parquet(path)


def test_request_tables_per_kind(spark, scratch):
    request_jobs.run_validate_requests(spark, BASE, f"{scratch}/req")
    result = request_jobs.validate_requests(spark, BASE)
    assert read(spark, f"{scratch}/req/quarantine").count() == result.where(~F.col("valid")).count()
    login = read(spark, f"{scratch}/req/login")
    assert login.columns == ["event_id", "ts", "kind", "user_id", "ip", "username"]
    assert login.count() == result.where("valid AND kind = 'login'").count()


def test_signups_append_rows(spark, scratch):
    request_jobs.run_register_accounts(spark, BASE, scratch)
    accepted = request_jobs.register_accounts(spark, BASE).where(F.col("status") == "accepted").count()
    for name in ("users", "sessions", "subscriptions"):
        assert read(spark, f"{scratch}/{name}", name).count() == accepted
    assert read(spark, f"{scratch}/tokens", "tokens").count() == 2 * accepted


def test_comment_writers(spark, scratch):
    t = Tables(spark, BASE)
    request_jobs.run_admit_comments(spark, BASE, f"{scratch}/admitted")
    accepted = request_jobs.admit_comments(spark, BASE).where(F.col("status") == "accepted").count()
    new = read(spark, f"{scratch}/admitted", "comments")
    assert new.count() == t.comments.count() + accepted
    assert new.select("id").distinct().count() == new.count()
    request_jobs.run_soft_delete_comments(spark, BASE, f"{scratch}/deleted")
    changed = request_jobs.soft_delete_comments(spark, BASE).select("id")
    after = read(spark, f"{scratch}/deleted", "comments")
    assert after.count() == t.comments.count()
    assert after.join(changed, "id").where("is_active").count() == 0


def test_catalog_writers(spark, scratch):
    t = Tables(spark, BASE)
    catalog_jobs.run_ingest_catalog(spark, BASE, scratch)
    checked = catalog_jobs.ingest_catalog(spark, BASE)
    assert read(spark, f"{scratch}/movies", "movies").count() == checked.where("valid").count()
    assert read(spark, f"{scratch}/movies_quarantine").count() == checked.where("NOT valid").count()
    kept = read(spark, f"{scratch}/episodes", "episodes").count()
    assert kept + read(spark, f"{scratch}/episodes_quarantine").count() == t.episodes.count()
    catalog_jobs.run_publish_movie_catalog(spark, BASE, f"{scratch}/listing")
    assert read(spark, f"{scratch}/listing").count() == t.movies.count()


def test_view_writers_and_rerun_law(spark, scratch):
    view_jobs.run_ingest_watch_events(spark, BASE, scratch)
    classified = view_jobs.ingest_watch_events(spark, BASE)
    views = read(spark, f"{scratch}/views")
    assert "view_date" in views.columns
    assert views.count() == classified.where(F.col("status") == "ok").count()
    history = f"{scratch}/history"
    view_jobs.run_count_episode_views(spark, BASE, history, f"{scratch}/episodes1")
    first = read(spark, history, "watch_history").count()
    assert first == view_jobs.count_episode_views(spark, BASE).agg(F.sum("new_views")).first()[0]
    assert view_jobs.count_episode_views(spark, BASE, history).count() == 0
    view_jobs.run_count_episode_views(spark, BASE, history, f"{scratch}/episodes2")
    assert read(spark, history, "watch_history").count() == first
