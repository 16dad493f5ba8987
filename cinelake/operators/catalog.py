"""Catalog operators: category labels, listings, detail pages, search and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.ordering import positions
from cinelake.functions.text import contains_pattern, like_literal_backslashes
from cinelake.runtime import MAX_DIMENSION_ROWS, bounded_broadcast


def movie_views(episodes: DataFrame) -> DataFrame:
    """Sum of stored episode views per movie_id (map-side combined)."""
    return episodes.groupBy("movie_id").agg(F.sum("views").cast("long").alias("views"))


def movie_ratings(comments: DataFrame) -> DataFrame:
    """Unrounded mean of non-null ratings of active comments per movie_id."""
    return (
        comments.where(F.col("is_active"))
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("rating"))
    )


def tag_matches(tags: DataFrame, categories: DataFrame) -> DataFrame:
    """Match distinct tag texts to categories.

    A tag matches a category when it matches the category name as a
    case-insensitive LIKE pattern ('%' and '_' are wildcards, backslashes are
    literal). Only distinct tags enter the pattern join, and the category
    dimension is broadcast after a row-count check, so the nested-loop join
    costs distinct tags x categories, not movies x categories.
    """
    distinct_tags = tags.select("tag").where(F.col("tag").isNotNull()).distinct()
    cats = bounded_broadcast(
        categories.select(
            F.col("id").alias("category_id"),
            like_literal_backslashes(F.col("name")).alias("pattern"),
            "name_vi",
        ),
        MAX_DIMENSION_ROWS,
    )
    return distinct_tags.join(cats, F.ilike(F.col("tag"), F.col("pattern")), "inner").select(
        "tag", "category_id", "name_vi"
    )


def localize_categories(movies: DataFrame, categories: DataFrame) -> DataFrame:
    """Vietnamese labels of every movie's tags, ordered with repeats and distinct.

    Each tag contributes the label of every category it matches, or one null
    when it matches none; a null or empty tag list contributes one null.
    ``labels_ordered`` sorts contributions by tag text (code point) then
    category id; ``labels_distinct`` is its distinct values, nulls last.
    """
    tags = movies.select("id", "movie_id", F.explode_outer("categories").alias("tag"))
    matched = tags.join(tag_matches(tags, categories), on="tag", how="left")
    grouped = matched.groupBy("id", "movie_id").agg(
        F.array_sort(F.collect_list(F.struct("tag", "category_id", "name_vi"))).alias("_c"),
    )
    ordered = F.transform("_c", lambda x: x["name_vi"])
    return grouped.select(
        "id",
        "movie_id",
        ordered.alias("labels_ordered"),
        F.array_sort(F.array_distinct(ordered)).alias("labels_distinct"),
    )


def movie_catalog(
    movies: DataFrame, episodes: DataFrame, comments: DataFrame, categories: DataFrame
) -> DataFrame:
    """The catalog listing: every movie with summed views, mean rating and distinct labels.

    Views and ratings are aggregated per movie_id before the join (never the
    raw facts), so a movie with many episodes or comments costs one row.
    Missing measures stay null.
    """
    labels = localize_categories(movies, categories).select(
        "id", F.col("labels_distinct").alias("labels")
    )
    return (
        movies.select("id", "movie_id", "name", "is_premium")
        .join(movie_views(episodes), "movie_id", "left")
        .join(movie_ratings(comments), "movie_id", "left")
        .join(labels, "id", "left")
        .select("id", "movie_id", "name", "is_premium", "views", "rating", "labels")
    )


_EPISODE_ITEM = "struct<episode_number:int,episode_id:string,name:string,path:string,views:bigint>"


def movie_detail(
    movies: DataFrame, episodes: DataFrame, comments: DataFrame, categories: DataFrame
) -> DataFrame:
    """Every movie's listing row with its episodes nested by number, id, then path."""
    eps = episodes.groupBy("movie_id").agg(
        F.array_sort(
            F.collect_list(F.struct("episode_number", "episode_id", "path", "name", "views"))
        ).alias("_e")
    )
    nested = F.transform(
        "_e",
        lambda e: F.struct(
            e["episode_number"].alias("episode_number"),
            e["episode_id"].alias("episode_id"),
            e["name"].alias("name"),
            e["path"].alias("path"),
            e["views"].alias("views"),
        ),
    )
    return (
        movie_catalog(movies, episodes, comments, categories)
        .join(eps, "movie_id", "left")
        .select(
            "id",
            "movie_id",
            "views",
            "rating",
            "labels",
            F.coalesce(nested, F.array().cast(f"array<{_EPISODE_ITEM}>")).alias("episodes"),
        )
    )


def search_movies(
    movies: DataFrame,
    episodes: DataFrame,
    comments: DataFrame,
    categories: DataFrame,
    name: str | None = None,
    year: str | None = None,
    tags: Sequence[str] | None = None,
    premium: bool | None = None,
) -> DataFrame:
    """Search by optional title text, exact year, required tags and premium flag.

    Only ``None`` switches a filter off. The title matches case-insensitively
    as a 'contains' LIKE pattern ('%' and '_' stay wildcards). Required tags
    must each equal (case-sensitively) some tag of the movie. Views and rating
    default to 0; labels are the ordered labels with repeats.
    """
    cond = F.lit(True)
    if name is not None:
        cond = cond & F.col("name").ilike(contains_pattern(name))
    if year is not None:
        cond = cond & (F.col("publish_year") == F.lit(year))
    if tags is not None:
        wanted = F.array(*[F.lit(t) for t in tags]).cast("array<string>")
        cond = cond & (F.size(F.array_except(wanted, F.col("categories"))) == 0)
    if premium is not None:
        cond = cond & (F.col("is_premium") == F.lit(premium))
    found = movies.where(F.coalesce(cond, F.lit(False)))
    labels = localize_categories(found, categories).select("id", F.col("labels_ordered").alias("labels"))
    return (
        found.select("id", "movie_id", "name")
        .join(movie_views(episodes), "movie_id", "left")
        .join(movie_ratings(comments), "movie_id", "left")
        .join(labels, "id", "left")
        .select(
            "id",
            "movie_id",
            "name",
            F.coalesce("views", F.lit(0)).cast("long").alias("views"),
            F.coalesce("rating", F.lit(0.0)).alias("rating"),
            "labels",
        )
    )


def most_seen_movies(
    movies: DataFrame, episodes: DataFrame, name: str | None = None, descending: bool = False
) -> DataFrame:
    """Rank every movie by summed episode views, grouped by movie id.

    Movies without episodes have 0 views. With no name filter, views of
    episodes whose movie_id matches no movie form one extra row with null id
    and name. Rank runs in the chosen direction, ties by id with null last.
    """
    views = movie_views(episodes)
    rows = movies.select("id", "movie_id", "name")
    if name is not None:
        rows = rows.where(F.col("name").ilike(contains_pattern(name)))
    ranked = rows.join(views, "movie_id", "left").select(
        "id", "name", F.coalesce("views", F.lit(0)).cast("long").alias("views")
    )
    if name is None:
        orphans = (
            views.join(movies.select("movie_id"), "movie_id", "left_anti")
            .groupBy()
            .agg(F.sum("views").cast("long").alias("views"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 0)
            .select(F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("name"), "views")
        )
        ranked = ranked.unionByName(orphans)
    direction = F.col("views").desc() if descending else F.col("views").asc()
    return positions(ranked, [direction, F.col("id").asc_nulls_last()], name="rank").select(
        "id", "name", "views", "rank"
    )


def title_views(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Summed episode views per movie title: movies sharing a name merge.

    Each (movies row, episodes row) pair with equal movie_id counts, so a
    movie_id held by two movies counts its episodes twice. Episode views are
    summed per movie_id first, so the join carries one row per movie.
    """
    return (
        movies.select("movie_id", "name")
        .join(movie_views(episodes), "movie_id", "inner")
        .groupBy("name")
        .agg(F.sum("views").cast("long").alias("total_views"))
    )


def top_movies(movies: DataFrame, episodes: DataFrame, k: int = 5) -> DataFrame:
    """The k titles with the most stored views, ranked 1..k, ties by name."""
    top = title_views(movies, episodes).orderBy(F.col("total_views").desc(), F.col("name").asc()).limit(k)
    # at most k rows remain, so numbering them in one task is bounded
    from pyspark.sql import Window

    w = Window.orderBy(F.col("total_views").desc(), F.col("name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "total_views")


# Movie fields a catalog row must carry, in the order they are reported missing.
REQUIRED_MOVIE_FIELDS = ("name", "description", "publisher", "publish_year", "categories", "type", "is_premium")


def check_movies(movies: DataFrame) -> DataFrame:
    """Validate required movie fields and recompute title keys.

    Adds ``missing`` (required fields that are null or '', categories also when
    it has no element), ``valid``, ``key`` (title key of the name),
    ``key_matches`` (key equals the stored movie_id) and ``collisions`` (movies
    rows sharing the stored movie_id). The stored movie_id is never rewritten.
    """
    from cinelake.functions.text import blank, title_key

    def gone(f: str) -> F.Column:
        if f == "categories":
            return F.col(f).isNull() | (F.size(F.col(f)) == 0)
        if f == "is_premium":
            return F.col(f).isNull()
        return blank(F.col(f))

    missing = F.array_compact(F.array(*[F.when(gone(f), F.lit(f)) for f in REQUIRED_MOVIE_FIELDS]))
    shared = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("collisions"))
    key = title_key(F.col("name"))
    return (
        movies.join(shared, movies["movie_id"].eqNullSafe(shared["movie_id"]), "left")
        .select(movies["*"], shared["collisions"])
        .withColumn("missing", missing)
        .withColumn("valid", F.size("missing") == 0)
        .withColumn("key", key)
        .withColumn("key_matches", F.coalesce(F.col("key") == F.col("movie_id"), F.lit(False)))
        .withColumn("collisions", F.col("collisions").cast("long"))
    )


def orphan_episodes(episodes: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split episodes into (kept, orphans): orphans match no movies.movie_id exactly."""
    ids = movies.select("movie_id").distinct()
    return (
        episodes.join(ids, "movie_id", "left_semi"),
        episodes.join(ids, "movie_id", "left_anti"),
    )
