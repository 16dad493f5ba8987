"""Stored content after logged additions, edits and deletions, on keys that need not be unique.

Changes apply in (ts, event_id) order, and one change may touch many rows, or
rows added earlier in the same log. Still no log has to be replayed change by
change: of all deletions of a key only the last one matters, since rows older
than it are gone and younger ones were never deleted; and of all edits only the
last one, which every older row carries. Both are one maximum per key, combined
before the shuffle, so a key with most of the log is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import blank, title_key

MOVIE_FIELDS = ("name", "description", "publisher", "publish_year", "categories", "type", "is_premium")


def _at() -> F.Column:
    """A change's place in the order of the log."""
    return F.struct("ts", "event_id")


def complete(*fields: str) -> F.Column:
    """True when no field is missing; a list is missing when it is null or empty."""
    found = F.lit(True)
    for f in fields:
        found &= F.coalesce(F.size(f), F.lit(-1)) > 0 if f == "categories" else ~blank(F.col(f))
    return found


def replay(stored: DataFrame, added: DataFrame, edits: DataFrame, deletions: DataFrame, edit_key: list[str], delete_key: list[str], fields: list[str]) -> DataFrame:
    """The rows of ``stored`` and ``added`` that no later deletion hit, with ``fields`` of the last later edit.

    ``added``, ``edits`` and ``deletions`` carry ``ts`` and ``event_id``;
    stored rows are older than all of them. Keys compare exactly, and a change
    reaches every row with its key.
    """
    rows = stored.withColumn("_at", F.lit(None).cast("struct<ts:timestamp_ntz,event_id:long>")).unionByName(added.withColumn("_at", _at()).select(*stored.columns, "_at"))
    gone = deletions.groupBy(*delete_key).agg(F.max(_at()).alias("_gone"))
    last = edits.groupBy(*edit_key).agg(F.max_by(F.struct(_at().alias("at"), *fields), _at()).alias("_edit"))
    rows = rows.join(gone, delete_key, "left").where(F.col("_gone").isNull() | (F.col("_at") > F.col("_gone")))
    rows = rows.join(last, edit_key, "left")
    edited = F.col("_edit").isNotNull() & (F.col("_at").isNull() | (F.col("_edit.at") > F.col("_at")))
    return rows.select(*[F.when(edited, F.col(f"_edit.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in stored.columns])


def apply_movie_changes(changes: DataFrame, movies: DataFrame) -> DataFrame:
    """The movies table after logged creations, edits and deletions (kinds ``movie_*``).

    Creations and edits without all of ``MOVIE_FIELDS``, and edits and
    deletions without a movie id, change nothing. A new movie's id is the
    largest stored one plus the request's ``event_id``, its ``movie_id`` the key
    of its title, which other movies may have too. Edits keep the thumbnail.
    """
    first_id = movies.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    no_time = F.lit(None).cast("timestamp_ntz")
    full = changes.where(complete(*MOVIE_FIELDS))
    added = full.where(F.col("kind") == "movie_create").withColumns(
        {"id": first_id + F.col("event_id"), "movie_id": title_key(F.col("name")), "created_at": F.col("ts"), "modified_at": no_time}
    )
    edits = full.where((F.col("kind") == "movie_edit") & complete("movie_id")).withColumn("modified_at", F.col("ts"))
    deletions = changes.where((F.col("kind") == "movie_delete") & complete("movie_id"))
    return replay(movies, added, edits, deletions, ["movie_id"], ["movie_id"], [*MOVIE_FIELDS, "modified_at"])


def apply_episode_changes(changes: DataFrame, episodes: DataFrame) -> DataFrame:
    """The episodes table after logged uploads, edits and deletions (kinds ``episode_*``).

    An upload needs a movie id, number, name and path and always adds a row; an
    edit sets the path of all rows with its movie id and number; a deletion
    must also name the episode id. Incomplete changes change nothing.
    """
    keyed = changes.where(complete("movie_id", "episode_number"))
    added = keyed.where((F.col("kind") == "episode_upload") & complete("name", "path")).withColumns(
        {
            "episode_id": F.concat_ws("_", "movie_id", "episode_number"), "views": F.lit(0).cast("long"),
            "created_at": F.col("ts"), "modified_at": F.lit(None).cast("timestamp_ntz"),
        }
    )
    edits = keyed.where((F.col("kind") == "episode_edit") & complete("path"))
    deletions = keyed.where((F.col("kind") == "episode_delete") & complete("episode_id"))
    return replay(episodes, added, edits, deletions, ["movie_id", "episode_number"], ["movie_id", "episode_id", "episode_number"], ["path"])


def apply_comment_edits(edits: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Comments with the text and rating of their author's last edit; id, author and movie must all match.

    Returns (edited comments with their number of ``edits``, new comments
    table). Edits without id, movie, content or rating change nothing, and
    removed comments stay removed.
    """
    keys = ["id", "user_id", "movie_id"]
    full = edits.where(complete("comment_id", "movie_id", "content", "rating")).withColumn("id", F.col("comment_id"))
    last = full.groupBy(*keys).agg(F.max_by(F.struct("content", "rating", F.col("ts").alias("modified_at")), _at()).alias("_e"), F.count(F.lit(1)).alias("edits"))
    joined = comments.join(last, keys, "left")
    new = joined.select(*[F.when(F.col("edits") > 0, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c) if c in ("content", "rating", "modified_at") else F.col(c) for c in comments.columns])
    report = joined.where("edits > 0").select(*keys, "_e.content", "_e.rating", "is_active", "_e.modified_at", "edits")
    return report, new


def livestream_directory(changes: DataFrame, streaming: bool | None = None) -> DataFrame:
    """The livestreams that logged creations and edits (kinds ``livestream_*``) leave, all built from the log.

    The first complete creation of an id makes the stream, later ones change
    nothing. The last complete edit counts if it came after that creation; edits
    before it found no stream. With ``streaming`` set, only streams in that
    state are returned; a stream never edited is in neither.
    """
    full = changes.where(complete("livestream_id", "name", "description", "is_premium"))
    made = F.when((F.col("kind") == "livestream_create") & complete("creator"), _at())
    edited = F.when((F.col("kind") == "livestream_edit") & complete("is_streaming", "path"), _at())
    shown = ["name", "description", "is_premium"]
    streams = full.groupBy("livestream_id").agg(
        F.min_by(F.struct("room_id", "creator", F.col("ts").alias("created_at"), *shown), made).alias("_made"), F.min(made).alias("_at"),
        F.max_by(F.struct("is_streaming", *shown), edited).alias("_edit"), F.max(edited).alias("_edited"),
    )
    changed = F.coalesce(F.col("_edited") > F.col("_at"), F.lit(False))
    out = streams.where(F.col("_at").isNotNull()).select(
        "livestream_id", "_made.room_id", F.when(changed, F.col("_edit.name")).otherwise(F.col("_made.name")).alias("name"), "_made.creator",
        F.when(changed, F.col("_edit.description")).otherwise(F.col("_made.description")).alias("description"),
        F.when(changed, F.col("_edit.is_premium")).otherwise(F.col("_made.is_premium")).alias("is_premium"),
        F.when(changed, F.col("_edit.is_streaming")).alias("is_streaming"), "_made.created_at",
    )
    return out if streaming is None else out.where(F.col("is_streaming") == streaming)
