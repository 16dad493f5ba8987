"""Movies with much the same viewers, from the view log."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MOVIES = 4096  # movies that are compared with as many others in one place
CELLS = 1 << 20  # pairs of movies counted at once
MEETINGS = 1 << 22  # views of one user side by side, at once
_CODEC = "zstd"


def _pack(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), _CODEC, asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size * 8, _CODEC, asbytes=True), np.int64)


def _viewers(rows: pa.Table) -> pa.Table:
    """One row for a block: its movies in order, how many viewers each has, and all viewers, movie by movie."""
    names, movie = np.unique(np.array(rows["movie_id"].to_pylist(), object), return_inverse=True)
    users = rows["user_id"].to_numpy()
    order = np.lexsort((users, movie))
    steps = np.diff(users[order], prepend=0)  # small numbers take less room
    return pa.table({"block": rows["block"][:1], "movies": [names.tolist()], "sizes": [np.bincount(movie).tolist()], "users": pa.array([_pack(steps)], pa.binary())})


def _closest(own: dict, other: dict, k: int) -> Iterator[pa.RecordBatch]:
    """For every movie of a block, the ``k`` of another block that share most viewers with it."""
    size, many = (np.array(b["sizes"]) for b in (own, other))
    mine, theirs = (np.cumsum(_unpack(b["users"], n.sum())) for b, n in ((own, size), (other, many)))
    movie = np.repeat(np.arange(len(many)), many)
    order = np.argsort(theirs, kind="stable")
    theirs, movie = theirs[order], movie[order]
    first, step = np.concatenate([[0], np.cumsum(size)]), max(CELLS // len(many), 1)
    for a in range(0, len(size), step):
        to = min(a + step, len(size))
        users, row = mine[first[a] : first[to]], np.repeat(np.arange(to - a), size[a:to])
        low = np.searchsorted(theirs, users)
        met = np.searchsorted(theirs, users, "right") - low
        ends, shared, at = np.cumsum(met), np.zeros((to - a) * len(many), np.int64), 0
        while at < len(met):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + MEETINGS, "right")))
            n = met[at:stop]
            place = np.arange(n.sum()) + np.repeat(low[at:stop] - (np.cumsum(n) - n), n)
            shared += np.bincount(np.repeat(row[at:stop] * len(many), n) + movie[place], minlength=len(shared))
            at = stop
        x, y = np.divmod(np.flatnonzero(shared), len(many))
        both = shared[shared > 0]
        if own["block"] == other["block"]:
            real = x + a != y
            x, y, both = x[real], y[real], both[real]
        score = both / (size[a + x] + many[y] - both)
        best = np.lexsort((y, -score, x))
        best = best[np.arange(len(best)) - np.searchsorted(x[best], x[best]) < k]
        names = [pa.array(b["movies"], pa.string()).take(pa.array(i)) for b, i in ((own, a + x[best]), (other, y[best]))]
        yield pa.RecordBatch.from_arrays([*names, pa.array(both[best]), pa.array(score[best])], names=["movie_id", "related_id", "shared", "score"])


def related_movies(watch_events: DataFrame, movies: DataFrame, k: int = 10, block: int = BLOCK_MOVIES) -> DataFrame:
    """For every viewed movie, the ``k`` others whose viewers overlap most with its own.

    ``score`` is the share of users who saw both among those who saw either.
    Equal scores go by id. Views without a user or of unknown movies do not count,
    and neither do repeated ones.

    Movies are dealt into blocks of about ``block``, and every two blocks are
    compared in a place of their own. Pairs of movies are counted there and only
    the best of each movie leave it, so a viewer of everything adds no rows.
    """
    known = movies.select("movie_id").where("movie_id is not null").distinct()
    blocks = max(1, -(-known.count() // block))
    seen = watch_events.where(F.col("user_id").isNotNull()).select("user_id", "movie_id").join(known, "movie_id", "left_semi").distinct()
    dealt = seen.withColumn("block", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)))
    viewers = dealt.groupBy("block").applyInArrow(_viewers, "block long, movies array<string>, sizes array<long>, users binary")
    row = F.struct("block", "movies", "sizes", "users")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = viewers.select(F.col("block").alias("a"), every.alias("b"), row.alias("own"))
    right = viewers.select(every.alias("a"), F.col("block").alias("b"), row.alias("other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from _closest(batch.column("own")[i].as_py(), batch.column("other")[i].as_py(), k)

    tasks = min(blocks * blocks, 4 * int(watch_events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = left.repartition(tasks, "a", "b").join(right.repartition(tasks, "a", "b").hint("shuffle_hash"), ["a", "b"])
    near = pairs.select("own", "other").mapInArrow(run, "movie_id string, related_id string, shared long, score double")
    order = Window.partitionBy("movie_id").orderBy(F.col("score").desc(), "related_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("movie_id", "rank", "related_id", "shared", "score")
