"""Main text of web pages: markup for what is sure, a suffix array per host for the rest.

A page is cut into blocks of text. Menus, footers, adverts and the like come
back on many pages of a host, so the blocks around the article are written as
one stream of tokens per host, and the suffixes of the stream are sorted:
suffixes that begin with the same long run stand next to each other. A run
found on two or more pages is boilerplate and is removed; runs that occur on
one page stay. Hosts also publish an article twice: text inside an article
element is never removed for being repeated, and pages that differ in side
matter alone count as one page.

A host's pages are dealt into groups of bounded size, so a host with a third of
all pages is spread over many tasks. What only pages of different groups share
is found by counting the hashes of all runs of such a host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import settle
from cinelake.llm.url_rules import url_host
from cinelake.llm.words import shingles, split_words

GROUP_PAGES = 2000
BROADCAST_HOSTS = 100_000
RUN = 8  # tokens from which a repeated run is boilerplate; a shorter block must repeat as a whole

MAIN, OPEN, SIDE = 0, 1, 2  # inside an article; undecided; named as something else

_REST = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"  # of a tag after its name; quotes count only where a value begins
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|svg|title|textarea|select|iframe|object)(?=[\s/>]){_REST}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_REST})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",  # a tag cut off by the page's end is no text
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s=/>]+)\s*+(?:=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NAMING = frozenset("class id role".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr main menu nav ol p pre section table ul".split()
)
# elements that end where one of the same kind begins, and what such a pair may not reach across
_ENDED_BY_NEXT = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "datalist"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tr": ("tr", "table"),
}
_MAIN = frozenset("article main".split())
_WHOLE = frozenset("html body".split())
_SIDE = frozenset("nav header footer aside form button dialog menu".split())
_SIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer"
    " header masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split()
)


def _kind(tag: str, rest: str, around: int) -> int:
    if around == SIDE or tag in _SIDE:
        return SIDE
    if tag in _MAIN or tag in _WHOLE:  # their names tell of the page's layout
        return MAIN if tag in _MAIN else around
    names = {w for m in _ATTRIBUTE.finditer(rest) if m[1].lower() in _NAMING for w in (m[2] or m[3] or m[4] or "").lower().split()} if rest else ()
    if not _SIDE_NAMES.isdisjoint(names):
        return SIDE
    return MAIN if "main" in names or "article" in names else around


def _ended(tag: str, around: list[tuple[str, int]]) -> int:
    """How many of the open elements stay open when ``tag`` begins: pages may leave out the end tags of some."""
    if tag in _CLOSES_P:
        ended, across = ("p",), ("button", "table", "td", "th")
    elif tag in _ENDED_BY_NEXT:
        ended, across = (names.split() for names in _ENDED_BY_NEXT[tag])
    else:
        return len(around)
    for i in range(len(around) - 1, 0, -1):
        if around[i][0] in ended:
            return i
        if around[i][0] in across:
            break
    return len(around)


def blocks(page: str | None) -> list[tuple[str, int]]:
    """The page's blocks of text in order, each with its kind; white space in a block is one space."""
    out: list[tuple[str, int]] = []
    held: list[str] = []
    around = [("", OPEN)]

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            out.append((text, around[-1][1]))
        held.clear()

    at = 0
    page = page or ""
    for m in _TOKEN.finditer(page):
        held.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if not m[2] and (left := _ended(tag, around)) < len(around):
            close()
            del around[left:]
        kind = around[-1][1] if m[2] or tag in _VOID else _kind(tag, m[4], around[-1][1])
        if tag not in _INLINE or kind != around[-1][1]:
            close()
        if m[2]:
            for i in range(len(around) - 1, 0, -1):
                if around[i][0] == tag:
                    if any(k != around[-1][1] for _, k in around[i - 1 : i]):
                        close()
                    del around[i:]
                    break
        elif tag not in _VOID and not m[4].endswith("/"):
            around.append((tag, kind))
    held.append(page[at:])
    close()
    return out


def repeated(tokens: np.ndarray, page: np.ndarray, block: np.ndarray, run: int = RUN) -> np.ndarray:
    """Which tokens lie in a run of at least ``run`` tokens of one block that two or more pages hold.

    Suffixes are ranked by their first 1, 2, 4, ... tokens until ``run`` are
    compared; equal ranks are neighbours in the suffix array.
    """
    n = len(tokens)
    covered = np.zeros(n, bool)
    if n < run:
        return covered
    rank, length = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while length < run:
        step = min(length, run - length)
        after = np.concatenate([rank[step:] + 1, np.zeros(step, np.int64)])
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1].astype(np.int64)
        length += step
    whole = np.zeros(n, bool)
    whole[: n - run + 1] = block[: n - run + 1] == block[run - 1 :]
    order = np.flatnonzero(whole)  # runs that end with their block or before
    order = order[np.lexsort((page[order], rank[order]))]
    same = (rank[order][1:] == rank[order][:-1]) & (page[order][1:] != page[order][:-1])
    many = np.isin(rank, rank[order][1:][same]) & whole
    for k in range(run):
        covered[k:] |= many[: n - k]
    return covered


def _identity(page: list[tuple[str, int]]) -> int:
    """A number that pages share if their blocks are equal but for side matter."""
    text = "\n".join(text for text, kind in page if kind != SIDE)  # blocks have no line breaks
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``RUN`` tokens in each block, of a shorter block as a whole, and where each block's runs begin."""
    found, first = shingles(split_words(pa.array(texts, pa.string())), RUN)
    return found.view(np.int64), first


def _host_texts(pages: list[list[tuple[str, int]]], common: np.ndarray | None = None) -> list[str]:
    """The text of every page of one group; ``common`` has the runs that are boilerplate on the whole host."""
    around = [(p, b, text.split(" ")) for p, page in enumerate(pages) for b, (text, kind) in enumerate(page) if kind != MAIN]
    words = np.array([hash(w) for *_, ws in around for w in ws], np.int64)
    same = [_identity(page) for page in pages]
    owner = np.repeat(np.array([same[p] for p, *_ in around], np.int64), [len(ws) for *_, ws in around])
    gone = repeated(words, owner, np.repeat(np.arange(len(around)), [len(ws) for *_, ws in around]))
    if common is not None and len(common):
        runs, first = _runs([pages[p][b][0] for p, b, _ in around])
        size = np.array([len(ws) for *_, ws in around])
        block = np.repeat(np.arange(len(around)), np.diff(first))
        ends = np.cumsum(size)
        many = np.isin(runs, common)
        at, stop = (np.arange(len(runs)) - first[block] + (ends - size)[block])[many], ends[block][many]
        for k in range(RUN):
            gone[at[at + k < stop] + k] = True
    seen: dict[str, set[int]] = {}
    for p, b, _ in around:
        seen.setdefault(pages[p][b][0], set()).add(same[p])
    kept: dict[tuple[int, int], str] = {}
    at = 0
    for p, b, ws in around:
        if len(seen[pages[p][b][0]]) < 2:
            kept[p, b] = " ".join(w for w, g in zip(ws, gone[at : at + len(ws)]) if not g)
        at += len(ws)
    out = []
    for p, page in enumerate(pages):
        main = any(kind == MAIN for _, kind in page)
        parts = [text if kind == MAIN else kept.get((p, b), "") if kind == OPEN and not main else "" for b, (text, kind) in enumerate(page)]
        out.append(" ".join(x for x in parts if x))
    return out


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` for every page.

    Where a page marks its article, the text is the article's blocks without
    those named as something else. Elsewhere it is all blocks that are neither
    so named nor repeated on the host. Null and empty pages have an empty text.
    Pages without a host, null urls among them, are not compared with each other.
    """
    kind = pages.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [blocks(h) for h in part.column("_html").to_pylist()]
                texts = pa.array([[t for t, _ in b] for b in found], pa.list_(pa.string()))
                kinds = pa.array([[k for _, k in b] for b in found], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in ("_key", "_url", "_host", "_part")], texts, kinds], names=["_key", "_url", "_host", "_part", "texts", "kinds"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [blocks(h) for h in part.column("_html").to_pylist()]
                around = [(p, text) for p, page in enumerate(found) for text, kind in page if kind != MAIN]
                run, first = _runs([text for _, text in around])
                owner = np.repeat(np.array([p for p, _ in around], np.int64), np.diff(first))
                same = np.array([_identity(page) for page in found], np.int64)[owner]
                yield pa.RecordBatch.from_arrays([part.column("_host").take(pa.array(owner)), part.column("_part").take(pa.array(owner)), pa.array(run), pa.array(same)], names=["_host", "_part", "run", "same"])

    def extract(group: pa.Table, common: pa.Table | None = None) -> pa.Table:
        found = [list(zip(t, k)) for t, k in zip(group["texts"].to_pylist(), group["kinds"].to_pylist())]
        if group.num_rows and not group["_host"][0].as_py():
            found = [text for page in found for text in _host_texts([page])]
        else:
            found = _host_texts(found, None if common is None else common["run"].to_numpy())
        return pa.table({"_key": group["_key"], "_url": group["_url"], "text": pa.array(found, pa.string()), "n_chars": pa.array([len(t) for t in found], pa.int64())})

    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), url_host(F.col(url)).alias("_host"), F.col(page).alias("_html"))
    hosts = rows.groupBy("_host").agg(F.ceil(F.count(F.lit(1)) / GROUP_PAGES).alias("_parts")).where("_parts > 1").select(F.col("_host").alias("_busy"), "_parts")
    hosts = settle(hosts, "busy-hosts")  # at most one for every GROUP_PAGES pages
    busy = hosts.count()
    hosts = F.broadcast(hosts) if busy <= BROADCAST_HOSTS else hosts
    rows = rows.join(hosts, F.col("_host") == F.col("_busy"), "left").withColumn("_part", F.pmod(F.xxhash64("_key", "_url"), F.coalesce("_parts", F.lit(1))).cast("int"))
    cuts = rows.select("_key", "_url", "_host", "_part", "_html").mapInArrow(cut, f"_key {kind}, _url string, _host string, _part int, texts array<string>, kinds array<int>")
    groups, result = cuts.groupBy("_host", "_part"), f"_key {kind}, _url string, text string, n_chars long"
    if busy:
        spread = rows.where("_parts > 1 and _host <> ''").select("_host", "_part", "_html").mapInArrow(runs, "_host string, _part int, run long, same long")
        common = spread.groupBy("_host", "run").agg(F.min("same").alias("a"), F.max("same").alias("b"), F.collect_set("_part").alias("parts")).where("a <> b")
        common = common.select("_host", F.explode("parts").alias("_part"), "run")
        done = groups.cogroup(common.groupBy("_host", "_part")).applyInArrow(lambda group, common: extract(group, common), result)
    else:
        done = groups.applyInArrow(lambda group: extract(group), result)
    return done.select(F.col("_key").alias(key), F.col("_url").alias(url), "text", "n_chars")
