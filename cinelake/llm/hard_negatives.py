"""Hard negatives: rows of another label that score just below an anchor's best rows of its own label.

The score of two vectors is the inner product of their whole-number
components. Rows are dealt into blocks of bounded size, and each task packs one
block into an R-tree: rows are sorted and tiled along one coordinate after
another, and every node keeps the least and greatest value of each coordinate
below it. Those intervals bound the inner product of an anchor with anything in
the node. A search takes nodes from a queue, the highest bound first, and leaves
out those whose scores cannot fall into a wanted range or are strictly below the
results it has.

Anchors pass through a task as a stream, so memory depends on the block alone.
The best rows of all blocks are merged by Spark. There are two such passes:
one for an anchor's positives, one for the ranges that their scores set.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.tables import settle

SCALE = 256
BLOCK_VALUES = 8_000_000  # vector components in a block, 64 MB in memory
BLOCK_ROWS = 8_000  # smaller tables are not cut further
LEAF_ROWS, FAN_OUT = 512, 16
LONG = np.iinfo(np.int64)
EXACT = 2.0**53  # whole numbers up to here are exact as floating-point sums


class Range(NamedTuple):
    """Wanted scores, both ends included."""

    low: float
    high: float


def whole(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of floor(256 x); shorter ones are filled up with zeros, longer ones cut to ``width`` if given."""
    size = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(size.max(initial=0)) if width is None else width
    if len(size) and (size == width).all():
        return np.floor(SCALE * flat.reshape(len(size), width))
    out, at = np.zeros((len(size), width)), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(np.arange(len(size)), size)[at < width], at[at < width]] = np.floor(SCALE * flat[at < width])
    return out


def long_products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products of large numbers; those beyond a 64-bit number become the nearest one."""
    exact = [sum(int(x) * int(y) for x, y in zip(row, vector)) for row in rows]
    return np.array([min(max(s, LONG.min), LONG.max) for s in exact], np.int64)


def tiles(rows: np.ndarray, at: np.ndarray, axis: int = 0) -> Iterator[np.ndarray]:
    """Sort-tile-recursive packing: slabs along one coordinate, each cut along the next, down to leaves."""
    leaves = -(-len(at) // LEAF_ROWS)
    if leaves <= 1:
        yield at
        return
    left = rows.shape[1] - axis
    slabs = int(np.ceil(leaves ** (1 / left) - 1e-9)) if left > 1 else leaves
    at = at[np.argsort(rows[at, axis], kind="stable")] if left else at
    for part in np.array_split(at, max(slabs, 2)):
        yield from tiles(rows, part, axis + 1) if left > 1 else [part]


class Tree:
    """Boxes over the rows of one block, level by level; the rows lie in the order of the leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        by_label = np.argsort(labels, kind="stable")
        slabs = min(len(np.unique(labels)), -(-len(ids) // LEAF_ROWS))
        leaves = [leaf for slab in np.array_split(by_label, slabs) for leaf in tiles(rows, slab)]
        order = np.concatenate(leaves)
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.reach = np.abs(self.rows).max(initial=0)
        cuts = np.cumsum([0, *map(len, leaves)])
        low, high, first, last = self.rows, self.rows, self.labels, self.labels
        self.levels = []  # of every level: where a node's children begin, its box, its least and greatest label
        while not self.levels or len(low) > 1:
            low, high = np.minimum.reduceat(low, cuts[:-1]), np.maximum.reduceat(high, cuts[:-1])
            first, last = np.minimum.reduceat(first, cuts[:-1]), np.maximum.reduceat(last, cuts[:-1])
            self.levels.append((cuts, np.hstack([low, high]), first, last))
            cuts = np.append(np.arange(0, len(low), FAN_OUT), len(low))

    def best(self, own: int, label: int, vector: np.ndarray, same: bool, ranges: list[Range], k: int) -> list[list[tuple[int, int]]]:
        """For every range, the first ``k`` of (-score, id) among rows of the same label, or of all others; never the row itself."""
        found: list[list[tuple[int, int]]] = [[] for _ in ranges]
        least, most = np.array(ranges, float).reshape(-1, 2).T  # below its least, a score cannot enter a range's results
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        ends = np.stack([np.concatenate([up, down]), np.concatenate([down, up])], 1)
        size = np.abs(vector).sum() * self.reach
        room = size * 1e-12  # for rounding
        queue = [(-np.inf, len(self.levels) - 1, 0)]
        while queue:
            bound, level, node = heapq.heappop(queue)
            if -bound < least.min():
                break
            a, b = self.levels[level][0][node : node + 2].tolist()
            if level:
                _, boxes, first, last = self.levels[level - 1]
                lower, upper = (boxes[a:b] @ ends).T
                hit = (first[a:b] <= label) & (last[a:b] >= label) if same else (first[a:b] != label) | (last[a:b] != label)
                hit &= ((upper[:, None] + room >= least) & (lower[:, None] - room <= most)).any(1)
                for i in np.flatnonzero(hit).tolist():
                    heapq.heappush(queue, (-float(upper[i] + room), level - 1, a + i))
                continue
            score = self.rows[a:b] @ vector if size < EXACT else long_products(self.rows[a:b], vector)
            at = np.flatnonzero((score >= least.min()) & (score <= most.max()))
            at = at[((self.labels[a:b][at] == label) == same) & (self.ids[a:b][at] != own)]
            if not len(at):
                continue
            pairs = sorted({(-int(s), i) for s, i in zip(score[at].tolist(), self.ids[a:b][at].tolist())})
            for j, results in enumerate(found):
                inside = [p for p in pairs if least[j] <= -p[0] <= most[j]][:k]
                if inside:
                    results[:] = sorted({*results, *inside})[:k]
                    if len(results) == k:
                        least[j] = -results[-1][0]
        return found


def in_blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors with a ``block`` of bounded size for each, near ones together as far as their first components tell."""
    total = vectors.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("vector")).alias("values")).first()
    spread = min(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), total.n // BLOCK_ROWS)
    blocks = max(1, spread, -(-(total["values"] or 0) // BLOCK_VALUES))
    dealt = vectors.repartitionByRange(blocks, F.get("vector", F.lit(0)), F.get("vector", F.lit(1)), "id")
    return settle(dealt.withColumn("block", F.spark_partition_id()), "vector-blocks"), blocks


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches, cut wherever the value of a column changes."""
    for batch in batches:
        values = batch.column(column).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _search(data: DataFrame, blocks: int, anchors: DataFrame, search: Callable[[Tree, dict, np.ndarray], Iterator[tuple]], schema: str) -> DataFrame:
    """Run a search for every anchor in every block: the rows of a block come first, then all anchors as a stream."""
    columns = ["block", "id", "label", "vector", "positives"]
    kind = anchors.schema["positives"].dataType.simpleString()
    rows = data.withColumn("positives", F.lit(None).cast(kind)).select(*columns, F.lit(False).alias("asks"))
    asked = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(*columns, F.lit(True).alias("asks"))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tree = None, [], None
        for part in _runs(batches, "block"):
            if part.column("block")[0] != block:
                block, held, tree = part.column("block")[0], [], None
            stored = part.num_rows - part.column("asks").true_count
            if stored:
                held.append(part.slice(0, stored))
            if stored == part.num_rows or not (held or tree):
                continue
            if tree is None:
                stack = pa.Table.from_batches(held).combine_chunks()
                tree = Tree(stack["id"].to_numpy(), stack["label"].to_numpy(), whole(stack["vector"].combine_chunks()))
                held = []
            asked = part.slice(stored)
            vectors = whole(asked.column("vector"), tree.rows.shape[1])
            found = [row for q, v in zip(asked.select(["id", "label", "positives"]).to_pylist(), vectors) for row in search(tree, q, v)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)

    dealt = rows.unionByName(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")
    return dealt.mapInArrow(run, schema)


def _first(rows: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The ``k`` rows of every key with the highest scores, equal ones by id, numbered from 1; repeated rows count once."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(other))
    return rows.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).distinct()


def hard_negatives(
    table: DataFrame,
    is_anchor: F.Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """The first ``negatives`` rows per anchor and positive whose score is ``low`` to ``high`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. Equal scores
    go by id. Rows with a null key, label, vector or component or a component that is not
    finite take no part. A shorter vector counts as filled up with zeros. Scores
    beyond a 64-bit number become the nearest one. Rows that repeat an id are not
    compared with each other; with other rows, each different score counts once.
    Of anchors that repeat an id, the least label and vector count.
    """
    known = F.col(label).isNotNull() & F.col(key).isNotNull() & F.col(vector).isNotNull()
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(known & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), is_anchor.alias("_anchor")
    )
    data, blocks = in_blocks(rows)
    anchors = data.where("_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_a")).select("id", "_a.label", "_a.vector")
    none = F.lit(None).cast("array<struct<score:long,id:long>>")

    def nearest(tree: Tree, q: dict, v: np.ndarray) -> Iterator[tuple]:
        for score, other in tree.best(q["id"], q["label"], v, True, [Range(-np.inf, np.inf)], positives)[0]:
            yield q["id"], -score, other

    def between(tree: Tree, q: dict, v: np.ndarray) -> Iterator[tuple]:
        ranges = [Range(-(-low * p["score"] // 100), high * p["score"] // 100) for p in q["positives"]]
        for p, results in zip(q["positives"], tree.best(q["id"], q["label"], v, False, ranges, negatives)):
            for score, other in results:
                yield q["id"], p["id"], p["score"], -score, other

    near = _search(data, blocks, anchors.withColumn("positives", none), nearest, "anchor_id long, score long, id long")
    chosen = _first(near, ["anchor_id"], "score", "id", positives).groupBy("anchor_id").agg(F.collect_list(F.struct("score", "id")).alias("positives"))
    asked = settle(anchors.join(chosen, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "positives"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_score long, negative_id long"
    found = _search(data, blocks, asked, between, schema)
    return _first(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
