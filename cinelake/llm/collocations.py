"""Word phrases that occur together far more often than their parts, per language.

Every word of a text starts a suffix of up to four words. Tasks first merge
equal suffixes of the texts they read. The suffixes are then routed by language and
leading word, so all suffixes that begin with the same phrase lie in
one task, and each task sorts pointers to them by multikey three-way quicksort:
the word at one depth splits the pointers into smaller, equal and greater ones,
and the equal ones go on to the next word. The suffixes in an equal part all
begin with one phrase, so its size is the phrase's count. Parts below the
least wanted count are given up, since no phrase in them can reach it.

Suffixes whose leading word starts a large share of all are routed by two words, and if
those still start many, by three. Phrases shorter than what is routed by are then
counted in parts, which Spark adds up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.tables import release_memory, settle
from cinelake.llm.words import LOWER, chunks, mix, span_hashes, text_bytes

LONGEST = 4  # words in a phrase
ROUTED = 3  # leading words that decide where a suffix goes, at most
_PLAIN = LOWER.copy()  # bytes with A-Z in lower case, every break between pieces as a line end and tabs as spaces
_PLAIN[[*b".,;:!?\n\v\f\r"]], _PLAIN[9] = 10, 32
CHUNK_BYTES = 2 << 20  # text whose suffixes are merged at once
TASK_SUFFIXES = 500_000  # sorted by one task; tasks with more memory can take more
BLOCK_SUFFIXES = 1 << 15  # packed into one value, a few hundred kB
ROUTE_BLOCKS = 32  # dealt out at once; every task gets a value from each deal, so larger deals make fewer and larger values
HOT_SHARE = 2000  # words that lead more than one in so many suffixes are hot
UNKNOWN = "und"


def join_words(names: pa.Array, ids: np.ndarray) -> pa.Array:
    """Words joined by spaces, one row of ``ids`` per place; negative numbers stand for no word."""
    words = [names.take(pa.array(row, mask=row < 0)) for row in ids]
    return pc.binary_join_element_wise(*words, pa.scalar(" ", names.type), null_handling="skip").cast(pa.string())


class Suffixes(NamedTuple):
    """Suffixes as numbers of words, so that a word's text is handled once, however many suffixes it is in."""

    names: pa.Array  # the words
    ids: np.ndarray  # a row for each place in a suffix; -1 where it has ended
    langs: pa.Array
    lang: np.ndarray  # number of the language
    k: np.ndarray  # how often the suffix occurs
    partial: np.ndarray  # length of its phrases of which other tasks hold a part

    def take(self, at) -> Suffixes:
        """Some of the suffixes, with the same words."""
        return Suffixes(self.names, self.ids[:, at], self.langs, self.lang[at], self.k[at], self.partial[at])


def suffixes(texts: pa.Array, langs: pa.Array) -> Suffixes:
    """The distinct suffixes within pieces, and how often each occurs."""
    data, at = text_bytes(texts)
    texts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(_PLAIN[data]))
    pieces = pc.split_pattern(texts, "\n")
    langs = langs.take(pc.list_parent_indices(pieces))
    found = pc.split_pattern(pieces.flatten(), " ")
    piece, words = pc.list_parent_indices(found), found.flatten()
    real = pc.not_equal(words, "")
    piece, words = piece.filter(real).to_numpy(), words.filter(real).dictionary_encode()
    lang = langs.dictionary_encode()
    tongue = lang.indices.to_numpy()[piece].astype(np.int64)
    word, n = words.indices.to_numpy(), len(words)
    ids = np.full((LONGEST, n), -1, np.int32)
    for d in range(LONGEST):
        inside = piece[d:] == piece[: max(n - d, 0)]
        ids[d, : n - d][inside] = word[d:][inside]
    wide = len(words.dictionary) + 1
    keys = np.stack([(tongue * wide + ids[0]) * wide + ids[1] + 1, (ids[2] + np.int64(1)) * wide + ids[3] + 1])
    order = np.lexsort(keys[::-1])  # equal suffixes become neighbours, and files of sorted ones are smaller
    keys = keys[:, order]
    start = np.flatnonzero(np.concatenate([np.ones(min(n, 1), bool), (keys[:, 1:] != keys[:, :-1]).any(0)]))
    one = order[start]
    return Suffixes(words.dictionary, ids[:, one], lang.dictionary, tongue[one].astype(np.int32), np.diff(np.append(start, n)), np.zeros(len(one), np.int8))


def pack(rows: Suffixes) -> bytes:
    """Suffixes as one compressed value, with the words they need: they are many and short."""
    used, ids = np.unique(rows.ids, return_inverse=True)
    ended = int(len(used) > 0 and used[0] < 0)
    ids = (ids.reshape(-1) - ended).astype(np.int32)
    # the lowest bytes of all numbers stand together, then the next; most of the higher ones are zero
    columns = [rows.names.take(pa.array(used[ended:])), ids.view(np.uint8).reshape(-1, 4).T.ravel(), rows.langs, rows.lang, rows.k, rows.partial]
    columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
    batch = pa.RecordBatch.from_arrays([pa.LargeListArray.from_arrays(pa.array([0, len(c)], pa.int64()), c) for c in columns], names=list(Suffixes._fields))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write(batch)
    return sink.getvalue().to_pybytes()


def unpack(blocks: list[pa.Scalar]) -> Suffixes:
    """All suffixes of some packed values, with each word once."""
    found = [[c.flatten() for c in pa.ipc.open_stream(b.as_buffer()).read_next_batch().columns] for b in blocks]
    names, ids, langs, lang, k, partial = zip(*found)
    ids = [np.ascontiguousarray(i.to_numpy().reshape(4, -1).T).view(np.int32).reshape(LONGEST, -1) for i in ids]
    words, tongues = (pa.concat_arrays(c).dictionary_encode() for c in (names, langs))

    def renumber(own: list[np.ndarray], parts: tuple[pa.Array, ...], every: pa.DictionaryArray) -> np.ndarray:
        number, first = np.append(every.indices.to_numpy(), np.int32(-1)), np.cumsum([0, *map(len, parts)])
        return np.concatenate([number[np.where(o < 0, -1, o + f)] for o, f in zip(own, first)], axis=-1)

    return Suffixes(
        words.dictionary, renumber(ids, names, words), tongues.dictionary, renumber([i.to_numpy() for i in lang], langs, tongues),
        *(np.concatenate([c.to_numpy() for c in column]) for column in (k, partial)),
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word."""
    data, at = text_bytes(words)
    return span_hashes(data, at[:-1], at[1:])


def leading_hashes(rows: Suffixes) -> list[np.ndarray]:
    """Hashes of the language and the first word of every suffix, of its first two words, and so on."""
    words, out = np.append(word_hashes(rows.names), np.uint64(0)), [mix(word_hashes(rows.langs))[rows.lang]]
    for ids in rows.ids[:ROUTED]:
        out.append(mix(out[-1] * np.uint64(3) + words[ids]))
    return out[1:]


def _suffix_blocks(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Packed suffixes, their number ``n``, and the leading words (as hashes) of many of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        held, size = [], 0
        for batch in batches:
            for part in chunks(batch, "_text", CHUNK_BYTES):
                held.append(part)
                size += part.column("_text").nbytes
                if size >= CHUNK_BYTES:
                    yield merged(held)
                    release_memory()
                    held, size = [], 0
        if held:
            yield merged(held)

    def merged(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        rows = suffixes(*(table[c].cast(pa.large_string()).combine_chunks() for c in ("_text", "_lang")))
        some = leading_hashes(rows.take(slice(None, None, 8)))  # where suffixes go does not change their counts, so a rough share will do
        hot = []
        for leading in some[: ROUTED - 1]:
            heads, count = np.unique(leading.view(np.int64), return_counts=True)
            many = count > max(len(leading) // HOT_SHARE, 1)
            hot += [{"head": h, "rows": 8 * n} for h, n in zip(heads[many].tolist(), count[many].tolist())]
        parts = [rows.take(slice(i, i + BLOCK_SUFFIXES)) for i in range(0, len(rows.k), BLOCK_SUFFIXES)]
        return pa.RecordBatch.from_pylist([{"block": pack(p), "n": len(p.k), "hot": [] if i else hot} for i, p in enumerate(parts)], schema)

    schema = pa.schema({"block": pa.binary(), "n": pa.int64(), "hot": pa.list_(pa.struct({"head": pa.int64(), "rows": pa.int64()}))})
    rows = docs.select(F.coalesce(text, F.lit("")).alias("_text"), F.coalesce(lang, F.lit(UNKNOWN)).alias("_lang"))
    return rows.mapInArrow(run, "block binary, n long, hot array<struct<head:long,rows:long>>")


def _route(blocks: DataFrame, tasks: int, hot: np.ndarray) -> DataFrame:
    """Deal the suffixes out to tasks by their leading words, one more as long as those are ``hot``.

    ``partial`` is the length of a suffix's phrases of which other tasks hold a part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, ROUTE_BLOCKS) for b in batches for i in range(0, b.num_rows, ROUTE_BLOCKS)):
            rows = unpack(list(part.column("block")))
            leading = leading_hashes(rows)
            heads, partial = leading[0].copy(), rows.partial.copy()
            for depth in range(1, ROUTED):
                deeper = np.flatnonzero((partial == depth - 1) & np.isin(heads, hot))
                heads[deeper], partial[deeper] = leading[depth][deeper], depth
            route = (heads % np.uint64(tasks)).astype(np.int32)
            order = np.argsort(route, kind="stable")
            rows, route = rows._replace(partial=partial).take(order), route[order]
            cuts = np.flatnonzero(np.diff(route, prepend=-1, append=tasks))
            packed = [pack(rows.take(slice(a, b))) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(route[cuts[:-1]]), pa.array(packed, pa.binary())], names=["route", "block"])

    return blocks.select("block").mapInArrow(run, "route int, block binary").repartitionById(tasks, F.col("route"))


def frequent_phrases(keys: np.ndarray, weight: np.ndarray, least: int, partial: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of suffix pointers, abandoning parts below ``least``.

    ``keys`` holds one row per depth, with -1 where a suffix has ended. Returns,
    for every phrase that occurs ``least`` times, a suffix that begins with it,
    its length and its count. Only a part of the suffixes is at hand for phrases of
    up to ``partial`` words, so any count of those is returned.
    """
    out: list[tuple[int, int, int]] = []
    common = np.bincount(keys[0], weight)[keys[0]] >= (0 if partial else least)  # most words are rare, give those up at once
    stack = [(np.flatnonzero(common), 0)] if common.any() else []
    while stack:
        at, depth = stack.pop()
        if depth >= partial and weight[at].sum() < least:
            continue
        word = keys[depth][at]
        pivot = word[len(word) // 2]
        equal, less = word == pivot, word < pivot
        same = at[equal]
        if len(same) < len(at):
            stack += [(rest, depth) for rest in (at[less], at[~(equal | less)]) if len(rest)]
        if pivot < 0:
            continue
        count = int(weight[same].sum())
        if count < least and depth >= partial:
            continue
        out.append((int(same[0]), depth + 1, count))
        if depth + 1 < len(keys):
            stack.append((same, depth + 1))
    return tuple(np.array(c, np.int64) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Counts ``f`` of all phrases of one to four words that occur ``least`` times in a language, and all words ``n`` per language."""
    blocks = settle(_suffix_blocks(docs, text, lang), "suffixes")
    total = blocks.agg(F.sum("n")).first()[0] or 0
    heads = blocks.select(F.explode("hot").alias("h")).groupBy("h.head").agg(F.sum("h.rows").alias("rows"))
    # at most HOT_SHARE for each number of words
    hot = heads.where(F.col("rows") > total // HOT_SHARE).toArrow()["head"].to_numpy().astype(np.int64).view(np.uint64)
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TASK_SUFFIXES + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [block for b in batches for block in b.column("block")]
        if not held:
            return
        rows = unpack(held)
        del held
        for (t, name), depth in product(enumerate(rows.langs.to_pylist()), range(ROUTED)):
            own = np.flatnonzero((rows.lang == t) & (rows.partial == depth))
            if len(own):
                keys, weight = rows.ids[:, own], rows.k[own]
                at, size, f = frequent_phrases(keys, weight, least, depth)
                phrases = join_words(rows.names, np.where(np.arange(LONGEST)[:, None] < size, keys[:, at], -1))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), phrases, pa.array(size.astype(np.int32)), pa.array(f)], names=names)
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([""]), pa.array([0], pa.int32()), pa.array([weight.sum()])], names=names)
        del rows
        release_memory()

    names = ["lang", "phrase", "size", "f"]
    parts = _route(blocks, tasks, hot).mapInArrow(run, "lang string, phrase string, size int, f long")
    counts = settle(parts.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0)), "phrases")
    return counts.where("size > 0"), counts.where("size = 0").select("lang", F.col("f").alias("n"))


def inner_phrases(size: int) -> F.Column:
    """All phrases of ``size`` words inside a longer phrase."""
    starts = F.sequence(F.lit(1), F.col("size") - size + 1)
    found = F.transform(starts, lambda i: F.array_join(F.slice(F.split("phrase", " "), i, size), " "))
    return F.when(F.col("size") > size, found).otherwise(F.array())


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, covered: int = 80, top: int = 2000, scale: int = 2_000_000
) -> DataFrame:
    """The ``top`` phrases of two to four words per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times is cut after each of its words; the parts
    occur ``l`` and ``r`` times, and the cut with the lowest floor(scale a / (l + r))
    counts, the first among equals. Phrases inside a longer one that occurs at
    least ``covered`` percent as often are left out. Equal scores go by ``a``,
    then by phrase. A-Z count as lower case, phrases end at punctuation and line
    ends, and a null language is ``und``. Null and empty texts hold no phrases; repeated rows count as often as they occur.
    """
    counts, totals = phrase_counts(docs, text, lang, least)
    phrases = counts.where("size > 1")
    longer = phrases.where("size > 2").select("lang", "f", F.explode(F.concat(*[inner_phrases(size) for size in range(2, LONGEST)])).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("f").alias("_around"))
    kept = phrases.join(around, ["lang", "phrase"], "left").where(F.col("_around").isNull() | (100 * F.col("_around") < covered * F.col("f")))
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("_left"), F.expr("substring_index(phrase, ' ', cut - size)").alias("_right"),
    )
    parts = cuts.join(counts.select("lang", F.col("phrase").alias("_left"), F.col("f").alias("l")), ["lang", "_left"])
    parts = parts.join(counts.select("lang", F.col("phrase").alias("_right"), F.col("f").alias("r")), ["lang", "_right"])
    share = F.expr(f"cast(a as decimal(19,0)) * {scale} div (cast(l as decimal(19,0)) + r)")
    lowest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(share.alias("score"), "cut", "l", "r")).alias("_c"))
    order = Window.partitionBy("lang").orderBy(F.col("_c.score").desc(), F.col("a").desc(), "phrase")
    first = lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return first.join(totals, "lang").select("lang", "rank", "phrase", "a", "_c.l", "_c.r", "n", "_c.score")
