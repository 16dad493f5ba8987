"""Groups of documents whose word n-gram sets are similar: a size-aware join.

Two documents link if the Jaccard similarity of their shingle sets reaches a
threshold; linked documents form groups. Small and large sets are joined in
different ways, each exact:

* Light sets are so small that a linked partner lacks only one or two of their
  shingles. All subsets that remain after leaving out so many are enumerated,
  and sets that share a subset meet under its hash.
* Heavy sets are entered in inverted lists, but only under their rarest
  shingles: linked sets share at least ``shared(size)`` of those. Sets that meet
  in a long list mostly have one passage in common and little else, so such lists
  are not read pair by pair. Sets in few of them still meet their partners in
  other lists. The rest are entered again, under parts of their sets that a
  linked partner must have whole.
  Sets that meet often enough are gathered into clusters. Clusters are packed
  together or cut up into blocks of bounded size, and the whole sets in a block,
  or in two blocks of one cluster, are joined by scanning inverted lists.

The boundary is the largest size for which enumerating subsets costs less than
reading lists. How rare a shingle is only decides under which shingles a set is
entered, so the counts for it may be rough; the links do not depend on them.

Equal sets are one node, so copies are never compared. Links are emitted as
far as they connect something new, never as all pairs of a group.

Between steps a set is kept and moved as one text that has it. Compressed text
takes a fraction of the room of its hashes, and finding those again is quick.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.components import components
from cinelake.llm.tables import discard, release_memory, settle
from cinelake.llm.words import chunks, mix, shingles, split_words, text_bytes

LIST_COST = 8  # reading and checking an inverted list, in subsets enumerated
LONG_LIST = 64  # pairs are not listed for a longer list
SIZE_STEP = 1.2  # sets are cut into the same parts if their sizes are within this factor
COMMON_SHARE = 5000  # a shingle in more than one of so many sets counts as common
BLOCK_SHINGLES = 1_000_000  # shingles in a block of a cluster
BROADCAST_ROWS = 2_000_000


def lacking(size: int, percent: int) -> int:
    """How many of its elements a set of ``size`` may lack in a linked partner."""
    return size - -(-percent * size // 100)


def shared(size):
    """How many rare shingles a pair of heavy sets, the smaller of this size, must share to be compared."""
    return 3 + size // 50


def light_limit(percent: int) -> int:
    """The largest set size for which all subsets cost less than the inverted lists."""
    size = 1
    while sum(comb(size + 1, d) for d in range(lacking(size + 1, percent) + 1)) <= LIST_COST * (lacking(size + 1, percent) + 1):
        size += 1
    return size


def _sets(texts: pa.RecordBatch | pa.Table, words: int, column: str = "text") -> list[np.ndarray]:
    """The distinct shingles of every text, sorted."""
    out = []
    for batch in texts.to_batches() if isinstance(texts, pa.Table) else [texts]:
        for part in chunks(batch, column):
            runs, first = shingles(split_words(part.column(column), lower=True), words)
            out += [np.unique(runs[a:b]).view(np.int64) for a, b in zip(first, first[1:])]
    return out


def shingle_sets(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Each document's set: its size ``n``, its signature, and the text once per task and distinct set; ``bulk`` is the room it takes, in shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        seen: set[int] = set()
        for batch in batches:
            for part in chunks(batch, "_text"):
                sets = [s.view(np.uint64) for s in _sets(part, words, "_text")]
                sizes = np.array([len(s) for s in sets], np.int64)
                names = [int(mix(np.array([np.add.reduce(mix(s)) + np.uint64(len(s))], np.uint64)).view(np.int64)[0]) if len(s) else None for s in sets]
                new = np.array([n is not None and n not in seen and not seen.add(n) for n in names], bool)
                bulk = np.maximum(sizes, np.diff(text_bytes(part.column("_text"))[1]) // 8)
                once = part.column("_text").take(pa.array(np.arange(len(new)), mask=~new))
                yield pa.RecordBatch.from_arrays([part.column("_key"), pa.array(sizes), pa.array(names, pa.int64()), pa.array(bulk), once], names=["_key", "n", "sig", "bulk", "text"])
                if len(seen) > 1_000_000:
                    seen.clear()  # only costs some sets written again

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, f"_key {kind}, n long, sig long, bulk long, text string")


def _parts(batches: Iterator[pa.RecordBatch], size: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Batches of sets in slices of about ``size`` shingles, which bounds the arrays made from them."""
    release_memory()
    for batch in batches:
        ends, at = np.cumsum(batch.column("n").to_numpy()), 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def _flat(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of a batch of sets, their sizes and signatures."""
    return np.concatenate([np.zeros(0, np.int64), *_sets(batch, words)]), batch.column("n").to_numpy(), batch.column("sig").to_numpy()


def _common(sets: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Common shingles, sorted, with rough counts over all sets.

    A batch reports the shingles that it holds more than once. At most
    ``COMMON_SHARE`` times the mean set size can be common, whatever the input.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, 2_000_000):
            found, count = np.unique(_flat(batch, words)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[count > 1]), pa.array(count[count > 1])], names=["w", "c"])

    least = max(4, sets.count() // COMMON_SHARE)
    found = sets.select("n", "sig", "text").mapInArrow(run, "w long, c long").groupBy("w").agg(F.sum("c").alias("c")).where(F.col("c") >= least).toArrow()
    w, c = found["w"].to_numpy(), found["c"].to_numpy()
    order = np.argsort(w)
    return w[order], c[order]


POSTING = "w long, n long, sig long, least long"  # least: lists in which a linked set must be met


def _postings(sets: DataFrame, common: tuple[np.ndarray, np.ndarray], words: int, percent: int) -> DataFrame:
    """The rarest shingles of every set, as many as linked sets need to share ``shared(n)`` of them."""
    frequent = sets.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in _parts(batches):
            w, n, sig = _flat(batch, words)
            own = np.repeat(np.arange(len(n)), n)
            at = np.minimum(np.searchsorted(known, w), max(len(known) - 1, 0))
            often = known[at] == w if len(known) else np.zeros(len(w), bool)
            ends = np.concatenate([[0], np.cumsum(~often)])
            first = np.concatenate([[0], np.cumsum(n)])
            rare = ends[first[1:]] - ends[first[:-1]]
            place = ends[:-1] - np.repeat(ends[first[:-1]], n)  # rare shingles in hash order
            late = np.flatnonzero(often)
            late = late[np.lexsort((w[late], counts[at[late]], own[late]))]  # then common ones, the rarer first
            within = np.arange(len(late)) - np.searchsorted(own[late], own[late])
            place[late] = rare[own[late]] + within
            take = place < np.repeat(n - -(-percent * n // 100) + shared(n), n)
            yield pa.RecordBatch.from_arrays([pa.array(w[take]), pa.array(n[own[take]]), pa.array(sig[own[take]]), pa.array(shared(n)[own[take]])], names=["w", "n", "sig", "least"])

    return sets.select("n", "sig", "text").mapInArrow(run, POSTING)


def _part_postings(sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Every set under the parts that its shingles fall into, some of which a linked set has unchanged.

    Linked sets differ in at most ``d`` shingles. Of more than ``d`` parts, the
    others are equal in both. Parts with few shingles tell little and are left
    out as long as enough equal ones remain. A set is cut up for its own size
    and for those of smaller partners.
    """
    bounds = np.unique((SIZE_STEP ** np.arange(200)).astype(np.int64))

    def cut(w: np.ndarray, n: np.ndarray, sig: np.ndarray, step: np.ndarray) -> pa.RecordBatch:
        d = (bounds[step + 1] - 1) * (100 - percent) // percent
        equal = 3 * d // 10 + 2
        parts = d + equal
        first = np.cumsum(parts) - parts
        high, low = w.view(np.uint64) >> np.uint64(32), w.view(np.uint64) & np.uint64(0xFFFFFFFF)
        at = np.repeat(first, n) + (high * np.repeat(parts, n).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        count, total, more = (np.bincount(at, v, parts.sum()) for v in (None, low, high))
        own = np.repeat(np.arange(len(n)), parts)
        place = (np.arange(len(own)) - first[own] + (step[own] << 40)).astype(np.uint64)
        names = mix(total.astype(np.uint64) + (more.astype(np.uint64) << np.uint64(32)) + mix(place))
        least, fewest = equal.copy(), np.zeros(len(n), np.int64)
        for size in (1, 2):
            left = equal - np.bincount(own[count < size], minlength=len(n))
            fewest, least = np.where(left > 0, size, fewest), np.where(left > 0, left, np.where(fewest == 0, 1, least))
        take = count >= fewest[own]
        return pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)[take]), *(pa.array(c[own[take]]) for c in (n, sig, least))], names=["w", "n", "sig", "least"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            w, n, sig = _flat(batch, words)
            last = np.searchsorted(bounds, n, "right") - 1
            step = np.searchsorted(bounds, -(-percent * n // 100), "right") - 1
            while len(n):
                yield cut(w, n, sig, step)
                more = step < last
                w, n, sig, last, step = w[np.repeat(more, n)], n[more], sig[more], last[more], step[more] + 1

    return sets.select("n", "sig", "text").mapInArrow(run, POSTING)


def _meetings(postings: DataFrame, percent: int, join_long: bool) -> DataFrame:
    """Pairs of sets and the number ``k`` of lists in which they meet, of ``least`` in which linked sets must.

    Members of a long list are not paired. With ``join_long`` each is linked to
    the first one, with ``least`` 0. Otherwise each is paired with itself: ``k``
    is then the number of its long lists that hold sets of like size, and
    ``least`` the fewest lists that it shares with any linked set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 4
        running = False  # the rows held belong to a long list that began before
        for batch in _and_last(batches):
            w, n, sig, need = held if batch is None else [np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held, ("w", "n", "sig", "least"))]
            if not len(w):
                continue
            keep = np.concatenate([[True], (w[1:] != w[:-1]) | (sig[1:] != sig[:-1])])
            w, n, sig, need = w[keep], n[keep], sig[keep], need[keep]
            last = int(np.searchsorted(w, w[-1]))
            stop = len(w)
            if batch is not None and stop - last <= LONG_LIST and not (running and last == 0):
                stop = last  # the last list may go on
            start = np.flatnonzero(np.concatenate([[True], w[1:stop] != w[: stop - 1]])) if stop else np.zeros(0, np.int64)
            size = np.diff(np.append(start, stop))
            long = size > LONG_LIST
            if running and len(long):
                long[0] = True
            a, b, least = [], [], []  # least: lists in which the pair must meet; 0 in long lists
            spread, bounds = np.repeat(long, size), np.repeat(start + size, size)
            for d in range(1, int(size[~long].max(initial=1))):
                i = np.flatnonzero(~spread & (np.arange(stop) + d < bounds))
                i = i[100 * n[i] >= percent * n[i + d]]
                a.append(sig[i])
                b.append(sig[i + d])
                least.append(np.minimum(need[i], need[i + d]))
            # the members of a long list fall into runs where sizes leave a gap
            i = np.flatnonzero(spread)
            opens = np.ones(len(i), bool)
            opens[1:] = (w[i[1:]] != w[i[:-1]]) | (100 * n[i[:-1]] < percent * n[i[1:]])
            if join_long:
                a.append(sig[i[np.maximum.accumulate(np.where(opens, np.arange(len(i)), 0))]] if len(i) else sig[i])
                least.append(np.zeros(len(i), np.int64))
            else:
                i = i[~(opens & np.append(opens[1:], True)[: len(i)])]
                a.append(sig[i])
                least.append(shared(-(-percent * n[i] // 100)))
            b.append(sig[i])
            running = batch is not None and stop == len(w)
            from_row = len(w) - 1 if running else stop
            held = [w[from_row:], n[from_row:], sig[from_row:], need[from_row:]]
            low, high = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(low, high)), pa.array(np.maximum(low, high)), pa.array(np.concatenate(least))], names=["a", "b", "least"])

    lists = postings.repartition(F.xxhash64("w")).sortWithinPartitions("w", "n", "sig")
    pairs = lists.mapInArrow(run, "a long, b long, least long")
    return pairs.groupBy("a", "b", "least").agg(F.count(F.lit(1)).alias("k"))


def _candidates(met: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs that may be linked, and the sets whose links may have been missed because they are in many long lists.

    A linked pair meets in ``least`` lists, but is not seen in those that are
    long. As long as one of the two has at most half of ``least`` long lists, the
    other half still shows the pair.
    """
    met = settle(met.where("a = b or 2 * k >= least"), "meetings")
    long = met.where("a = b").select(F.col("a").alias("sig"), F.col("k").alias("unseen"), F.expr("2 * k > least").alias("crowded"))
    long = _small(settle(long, "long"))
    weak = met.where("a != b and k < least")
    for end in ("a", "b"):
        weak = weak.join(long.withColumnsRenamed({"sig": end, "unseen": f"unseen_{end}", "crowded": f"crowded_{end}"}), end)
    weak = weak.where("k + least(unseen_a, unseen_b) >= least and not (crowded_a and crowded_b)")
    return met.where("a != b and k >= least").select("a", "b").unionByName(weak.select("a", "b")), long.where("crowded").select("sig")


def _and_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None for what is held back after the last of them."""
    yield from batches
    yield None


def _light_links(sets: DataFrame, limit: int, words: int, percent: int) -> DataFrame:
    """Links between light sets: those that share a subset and are small enough for its size."""
    from itertools import combinations

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w, n, sig = _flat(batch, words)
            rows, at = [], 0
            for size, name in zip(n.tolist(), sig.tolist()):
                parts = mix(w[at : at + size].view(np.uint64))
                at += size
                total = np.add.reduce(parts)
                for d in range(lacking(size, percent) + 1):
                    for out in combinations(range(size), d):
                        rest = np.subtract([total], np.add.reduce(parts[list(out)]))[0] if d else total
                        rows.append((int(rest.view(np.int64)), size - d, size, name))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["subset", "c", "n", "sig"])

    subsets = sets.where(F.col("n") <= limit).select("n", "sig", "text").mapInArrow(run, "subset long, c long, n long, sig long")
    subsets = settle(subsets.distinct(), "subsets")
    # linked or not, no set of a bucket is closer to another one than to the smallest
    least = subsets.groupBy("subset", "c").agg(F.min(F.struct("n", "sig")).alias("m"), F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    close = 100 * F.col("c") >= percent * (F.col("n") + F.col("m.n") - F.col("c"))
    return subsets.join(least, ["subset", "c"]).where(close & (F.col("sig") != F.col("m.sig"))).select(F.col("m.sig").alias("a"), F.col("sig").alias("b"))


def _block_links(unit: pa.Table, words: int, percent: int) -> pa.Table:
    """Links inside one pair of blocks, by scanning its inverted lists; those within a group already joined are left out."""
    sets = _sets(unit.select(["text"]), words)
    block, sig = unit["block"].to_numpy(), unit["sig"].to_numpy()
    size = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    owner = np.repeat(np.arange(len(sets)), size)[order]
    found = flat[order]
    group, a, b = np.arange(len(sets)), [], []
    two = block.min() != block.max()
    for r in np.flatnonzero(block == block.max()) if two else range(len(sets)):
        low, high = np.searchsorted(found, sets[r], "left"), np.searchsorted(found, sets[r], "right")
        many = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        both = np.bincount(owner[at], minlength=len(sets))
        linked = np.flatnonzero((100 * both >= percent * (size + size[r] - both)) & (group != group[r]))
        if len(linked):
            joined, one = np.unique(group[linked], return_index=True)
            a.append(np.full(len(one), sig[r]))
            b.append(sig[linked[one]])
            group[np.isin(group, joined)] = group[r]
    none = [np.zeros(0, np.int64)]
    return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})


def _cluster_links(members: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links inside clusters: small ones packed together, large ones cut into blocks of bounded size.

    One of the rows that hold a set is picked, and its place is found, from
    narrow rows alone; the texts are moved once, to the blocks that need them.
    """
    clusters = members.withColumnsRenamed({"node": "sig", "root": "cluster"})
    rows = _only(sets.select("sig", "bulk", "row"), clusters.select("sig")).groupBy("sig").agg(F.min_by("bulk", "row").alias("bulk"), F.min("row").alias("row"))
    rows = settle(rows.join(clusters, "sig").select("row", "bulk", "cluster"), "picked")
    packs = (rows.agg(F.sum("bulk")).first()[0] or 0) // BLOCK_SHINGLES + 1
    blocks = rows.groupBy("cluster").agg(F.ceil(F.sum("bulk") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    large = F.col("blocks") > 1
    places = rows.join(blocks, "cluster").select("row", "blocks", large.alias("large"), F.when(large, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(packs))).alias("pack"))
    units = (
        sets.select("row", "sig", "text")
        .join(_small(settle(places, "places")), "row")
        .withColumn("block", F.pmod(F.xxhash64("sig"), F.col("blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("large", "pack", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"), "block", "sig", "text")
    )
    return units.groupBy("large", "pack", "low", "high").applyInArrow(lambda t: _block_links(t, words, percent), "a long, b long")


def _small(rows: DataFrame) -> DataFrame:
    """Narrow rows, to be broadcast if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _only(sets: DataFrame, names: DataFrame) -> DataFrame:
    """The sets whose signatures are in a table, which is broadcast if it is small."""
    return sets.join(_small(names), "sig", "left_semi")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (the smallest key of the group) for every document.

    Shingles are runs of ``words`` words with A-Z in lower case; a shorter text
    is one shingle. Two documents link if 100 times the shingles they share is
    at least ``percent`` times the shingles in either. Null and empty texts
    have no shingles and link with nothing. Repeated rows stay, in one group.
    """
    every = settle(shingle_sets(docs, key, text, words).withColumn("row", F.monotonically_increasing_id()), "sets")
    sets = every.where(F.col("text").isNotNull())
    limit = light_limit(percent)
    # a light set may still link with a heavy one
    heavy = sets.where(100 * F.col("n") >= percent * (limit + 1))
    pairs, crowded = _candidates(_meetings(_postings(heavy, _common(heavy, words), words, percent), percent, join_long=False))
    again = _meetings(_part_postings(_only(heavy, crowded), words, percent), percent, join_long=True).where("k >= least and a != b")
    clusters = settle(components(pairs.unionByName(again.select("a", "b"))), "clusters")
    links = _light_links(sets, limit, words, percent).unionByName(_cluster_links(clusters, heavy, words, percent))
    groups = settle(components(links), "groups")
    rows = every.select("_key", "n", "sig").join(groups, F.col("sig") == F.col("node"), "left").withColumn("_group", F.coalesce("root", "sig")).drop("node", "root")
    rows = settle(rows, "members")
    discard(every)
    least = rows.where("n > 0").groupBy(F.col("_group").alias("_g")).agg(F.min("_key").alias("_least"))
    return rows.join(least, F.col("_group") == F.col("_g"), "left").select(
        F.col("_key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("_least", "_key").alias("component_id")
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest key of their group, with all their columns.

    Rows that repeat that key all stay.
    """
    groups = similar_groups(docs, key, text, words, percent)
    gone = settle(groups.where(F.col(key) != F.col("component_id")).select(key).distinct(), "copies")
    return docs.join(_small(gone), key, "left_anti").select(docs.columns)
