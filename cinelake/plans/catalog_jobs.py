"""Catalog jobs: labels, listing, detail, search, rankings and health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import catalog, reports
from cinelake.plans import defaults
from cinelake.sources import Tables, write_table


def localize_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vietnamese category labels of every movie's tags, ordered with repeats and distinct."""
    t = Tables(spark, base_dir)
    return catalog.localize_categories(t.movies, t.categories)


def publish_movie_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog listing: every movie with total episode views, mean active rating and distinct labels."""
    t = Tables(spark, base_dir)
    return catalog.movie_catalog(t.movies, t.episodes, t.comments, t.categories)


def run_publish_movie_catalog(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the catalog listing table."""
    write_table(publish_movie_catalog(spark, base_dir), out_path)


def movie_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every movie's listing row with all its episodes nested in episode order."""
    t = Tables(spark, base_dir)
    return catalog.movie_detail(t.movies, t.episodes, t.comments, t.categories)


def search_movies(
    spark: SparkSession,
    base_dir: str,
    name=defaults.SEARCH_NAME,
    year=defaults.SEARCH_YEAR,
    tags=defaults.SEARCH_TAGS,
    premium=defaults.SEARCH_PREMIUM,
) -> DataFrame:
    """Movies matching optional title text, exact year, required tags and premium flag, with views, rating and labels."""
    t = Tables(spark, base_dir)
    return catalog.search_movies(t.movies, t.episodes, t.comments, t.categories, name, year, tags, premium)


def most_seen_movies(spark: SparkSession, base_dir: str, name=None, descending=False) -> DataFrame:
    """Every movie ranked by total episode views (plus orphan views when no title filter is given)."""
    t = Tables(spark, base_dir)
    return catalog.most_seen_movies(t.movies, t.episodes, name, descending)


def top_movies(spark: SparkSession, base_dir: str, k: int = defaults.TOP_K) -> DataFrame:
    """The k titles with the most stored views, same-named movies merged."""
    t = Tables(spark, base_dir)
    return catalog.top_movies(t.movies, t.episodes, k)


def orphaned_catalog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per child table and reference: rows, rows with a null reference, and rows whose parent is missing."""
    return reports.orphaned_catalog_rows(Tables(spark, base_dir))


def movie_engagement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie: stored views, logged requests, distinct viewers, saves, active comments and rating."""
    t = Tables(spark, base_dir)
    return reports.movie_engagement_summary(t.movies, t.episodes, t.watch_events, t.favourites, t.comments)


def ingest_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required-field check, recomputed title key and key collisions of every movie."""
    t = Tables(spark, base_dir)
    return catalog.check_movies(t.movies).select(
        "id", "movie_id", "missing", "valid", "key", "key_matches", "collisions"
    )


def run_ingest_catalog(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write typed valid movies, quarantined movies with missing fields, episodes and orphan episodes."""
    from pyspark.sql import functions as F

    t = Tables(spark, base_dir)
    checked = catalog.check_movies(t.movies)
    write_table(checked.where("valid").select(*t.movies.columns), f"{out_dir}/movies")
    write_table(checked.where(~F.col("valid")).select(*t.movies.columns, "missing"), f"{out_dir}/movies_quarantine")
    kept, orphans = catalog.orphan_episodes(t.episodes, t.movies)
    write_table(kept, f"{out_dir}/episodes")
    write_table(orphans, f"{out_dir}/episodes_quarantine")


# Reference SQL (DuckDB) for the default runs, over the tables as views under their names.

_LABELS_CTE = """
tags AS (
  SELECT id, movie_id,
         unnest(CASE WHEN categories IS NULL OR len(categories) = 0 THEN [NULL::VARCHAR] ELSE categories END) AS tag
  FROM movies
), contributions AS (
  SELECT t.id, t.movie_id, t.tag, c.id AS category_id, c.name_vi
  FROM tags t LEFT JOIN categories c ON t.tag ILIKE c.name
), labels AS (
  SELECT id, movie_id, list(name_vi ORDER BY tag, category_id) AS labels_ordered
  FROM contributions GROUP BY id, movie_id
), labelled AS (
  SELECT id, movie_id, labels_ordered,
         list_concat(list_sort(list_distinct(labels_ordered)),
                     CASE WHEN list_count(labels_ordered) < len(labels_ordered) THEN [NULL::VARCHAR] ELSE [] END)
           AS labels_distinct
  FROM labels
)"""

LOCALIZE_CATEGORIES_SQL = "WITH " + _LABELS_CTE + """
SELECT id, movie_id, labels_ordered, labels_distinct FROM labelled
"""

PUBLISH_MOVIE_CATALOG_SQL = "WITH " + _LABELS_CTE + """,
views AS (SELECT movie_id, CAST(SUM(views) AS BIGINT) AS views FROM episodes GROUP BY movie_id),
ratings AS (SELECT movie_id, AVG(rating) AS rating FROM comments WHERE is_active GROUP BY movie_id)
SELECT m.id, m.movie_id, m.name, m.is_premium, v.views, r.rating, l.labels_distinct AS labels
FROM movies m
LEFT JOIN views v ON v.movie_id = m.movie_id
LEFT JOIN ratings r ON r.movie_id = m.movie_id
LEFT JOIN labelled l ON l.id = m.id
"""

MOVIE_DETAIL_SQL = "WITH " + _LABELS_CTE + """,
views AS (SELECT movie_id, CAST(SUM(views) AS BIGINT) AS views FROM episodes GROUP BY movie_id),
ratings AS (SELECT movie_id, AVG(rating) AS rating FROM comments WHERE is_active GROUP BY movie_id),
eps AS (
  SELECT movie_id,
         list({'episode_number': episode_number, 'episode_id': episode_id, 'name': name, 'path': path, 'views': views}
              ORDER BY episode_number, episode_id, path) AS episodes
  FROM episodes GROUP BY movie_id
)
SELECT m.id, m.movie_id, v.views, r.rating, l.labels_distinct AS labels, COALESCE(e.episodes, []) AS episodes
FROM movies m
LEFT JOIN views v ON v.movie_id = m.movie_id
LEFT JOIN ratings r ON r.movie_id = m.movie_id
LEFT JOIN labelled l ON l.id = m.id
LEFT JOIN eps e ON e.movie_id = m.movie_id
"""

SEARCH_MOVIES_SQL = "WITH " + _LABELS_CTE + """,
views AS (SELECT movie_id, CAST(SUM(views) AS BIGINT) AS views FROM episodes GROUP BY movie_id),
ratings AS (SELECT movie_id, AVG(rating) AS rating FROM comments WHERE is_active GROUP BY movie_id)
SELECT m.id, m.movie_id, m.name, COALESCE(v.views, 0) AS views, COALESCE(r.rating, 0.0) AS rating,
       l.labels_ordered AS labels
FROM movies m
LEFT JOIN views v ON v.movie_id = m.movie_id
LEFT JOIN ratings r ON r.movie_id = m.movie_id
LEFT JOIN labelled l ON l.id = m.id
WHERE lower(m.name) LIKE lower('%tình%')
  AND COALESCE(list_has_all(m.categories, ['Drama']), false)
"""

MOST_SEEN_MOVIES_SQL = """
WITH v AS (SELECT movie_id, SUM(views) AS views FROM episodes GROUP BY movie_id),
ranked AS (
  SELECT m.id, m.name, COALESCE(v.views, 0) AS views
  FROM movies m LEFT JOIN v ON v.movie_id = m.movie_id
  UNION ALL
  SELECT NULL, NULL, SUM(v.views)
  FROM v WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = v.movie_id)
  HAVING COUNT(*) > 0
)
SELECT id, name, CAST(views AS BIGINT) AS views, row_number() OVER (ORDER BY views ASC, id ASC NULLS LAST) AS rank
FROM ranked
"""

TOP_MOVIES_SQL = """
WITH titles AS (
  SELECT m.name, CAST(SUM(e.views) AS BIGINT) AS total_views
  FROM movies m JOIN episodes e ON m.movie_id = e.movie_id
  GROUP BY m.name
)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, name) AS INTEGER) AS rank, name, total_views
FROM titles
ORDER BY total_views DESC, name
LIMIT 5
"""

_ORPHAN_CHECK = """
SELECT '{child}' AS child, '{ref}' AS ref, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {nulls}) AS nulls,
       COUNT(*) FILTER (WHERE NOT ({nulls}) AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})) AS orphans
FROM {child} c"""

ORPHANED_CATALOG_ROWS_SQL = "\nUNION ALL\n".join(
    _ORPHAN_CHECK.format(child=child, ref=ref, parent=parent, nulls=nulls, match=match)
    for child, ref, parent, nulls, match in [
        ("episodes", "movie_id", "movies", "c.movie_id IS NULL", "p.movie_id = c.movie_id"),
        ("comments", "movie_id", "movies", "c.movie_id IS NULL", "p.movie_id = c.movie_id"),
        ("comments", "user_id", "users", "c.user_id IS NULL", "p.user_id = c.user_id"),
        ("favourites", "user_id", "users", "c.user_id IS NULL", "p.user_id = c.user_id"),
        (
            "favourites", "movie_id,episode_number", "episodes",
            "c.movie_id IS NULL OR c.episode_number IS NULL",
            "p.movie_id = c.movie_id AND p.episode_number = c.episode_number",
        ),
        ("subscriptions", "plan_id", "plans", "c.plan_id IS NULL", "p.plan_id = c.plan_id"),
        ("order_history", "plan_id", "plans", "c.plan_id IS NULL", "p.plan_id = c.plan_id"),
        ("order_history", "user_id", "users", "c.user_id IS NULL", "p.user_id = c.user_id"),
        ("vnpay_payments", "payment_id", "order_history", "c.payment_id IS NULL", "p.payment_id = c.payment_id"),
    ]
)

MOVIE_ENGAGEMENT_SUMMARY_SQL = """
WITH sv AS (SELECT movie_id, SUM(views) AS stored_views FROM episodes GROUP BY movie_id),
rq AS (SELECT movie_id, COUNT(DISTINCT event_id) AS requests, COUNT(DISTINCT user_id) AS viewers
       FROM watch_events WHERE movie_id IS NOT NULL GROUP BY movie_id),
fv AS (SELECT movie_id, COUNT(*) AS saves FROM favourites GROUP BY movie_id),
cm AS (SELECT movie_id, COUNT(*) AS active_comments, AVG(rating) AS rating FROM comments WHERE is_active GROUP BY movie_id)
SELECT m.id, m.movie_id,
       CAST(COALESCE(sv.stored_views, 0) AS BIGINT) AS stored_views,
       COALESCE(rq.requests, 0) AS requests, COALESCE(rq.viewers, 0) AS viewers,
       COALESCE(fv.saves, 0) AS saves, COALESCE(cm.active_comments, 0) AS active_comments, cm.rating
FROM movies m
LEFT JOIN sv ON sv.movie_id = m.movie_id
LEFT JOIN rq ON rq.movie_id = m.movie_id
LEFT JOIN fv ON fv.movie_id = m.movie_id
LEFT JOIN cm ON cm.movie_id = m.movie_id
"""

INGEST_CATALOG_SQL = """
WITH checked AS (
  SELECT id, movie_id,
         list_filter([
           CASE WHEN name IS NULL OR name = '' THEN 'name' END,
           CASE WHEN description IS NULL OR description = '' THEN 'description' END,
           CASE WHEN publisher IS NULL OR publisher = '' THEN 'publisher' END,
           CASE WHEN publish_year IS NULL OR publish_year = '' THEN 'publish_year' END,
           CASE WHEN categories IS NULL OR len(categories) = 0 THEN 'categories' END,
           CASE WHEN type IS NULL OR type = '' THEN 'type' END,
           CASE WHEN is_premium IS NULL THEN 'is_premium' END
         ], lambda x: x IS NOT NULL) AS missing,
         regexp_replace(replace(strip_accents(lower(name)), 'đ', 'd'), '[^a-z0-9,]', '', 'g') AS key
  FROM movies
)
SELECT c.id, c.movie_id, c.missing, len(c.missing) = 0 AS valid, c.key,
       COALESCE(c.key = c.movie_id, false) AS key_matches,
       (SELECT COUNT(*) FROM movies m WHERE m.movie_id IS NOT DISTINCT FROM c.movie_id) AS collisions
FROM checked c
"""
