"""Documents that contain benchmark passages, up to a few edits.

If a passage of m characters occurs in a text with at most k edits, the two
share at least m + 1 - q * (k + 1) q-grams, and all of these lie on diagonals
(text position minus passage position) no more than k apart. So shared q-grams
are counted in overlapping bands of diagonals; only bands with enough of them
are kept, and each is verified by an edit distance computed inside the band.

Letters are compared in lower case, with runs of blanks as one space. The
passages are read in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import BLANK, LOWER, chunks, mix, powers, text_bytes

Q = 12  # bytes in a q-gram
EDITS = 0.05  # edits allowed per byte of a passage
BLOCK_BYTES = 8 << 20  # passages held by a task at once
FILTER_BITS = 22


def edit_budget(size: int) -> int:
    """Edits allowed in a passage of ``size`` bytes; fewer where the filter could not see more."""
    return max(0, min(int(size * EDITS), (size + 1) // Q - 2))


def _normal(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes in lower case with single spaces, and each text's offsets."""
    data, offsets = text_bytes(texts)
    blank = BLANK[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.where(blank, np.uint8(32), LOWER[data])[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``Q`` bytes."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    up, _ = powers(Q)
    one = _CODE[data]
    two = one[:-1] + one[1:] * up[1]
    four = two[:-2] + two[2:] * up[2]
    eight = four[:-4] + four[4:] * up[4]
    out = eight[:-4] + four[8:] * up[8]  # Q is 8 + 4
    return out ^ (out >> np.uint64(32))


class Passages:
    """A block of benchmark passages with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        found = [(i, t) for i, t in items if i is not None and t and t.strip()]
        data, offsets = _normal(pa.array([t.strip() for _, t in found], pa.string()))
        self.ids = [i for i, _ in found]
        self.texts = [data[a:b] for a, b in zip(offsets, offsets[1:])]
        grams = [_grams(t) for t in self.texts]
        flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, np.int64)])[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.grams & np.uint64((1 << FILTER_BITS) - 1)] = True
        self.size = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.array([edit_budget(n) for n in self.size], np.int64)
        # passages shorter than a q-gram have no filter and are left out
        self.least = np.maximum(self.size + 1 - Q * (self.edits + 1), 1)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, begin, end, edits) of every passage found, one place for each text and item; places in normalised bytes."""
        data, offsets = _normal(texts)
        grams = _grams(data)
        at = np.flatnonzero(self.seen[grams & np.uint64((1 << FILTER_BITS) - 1)])
        low, high = np.searchsorted(self.grams, grams[at], "left"), np.searchsorted(self.grams, grams[at], "right")
        row = np.searchsorted(offsets, at, "right") - 1
        hit = (high > low) & (at + Q <= offsets[row + 1])
        at, low, high, row = at[hit], low[hit], high[hit], row[hit]
        if not len(at):
            return
        many = high - low
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        at, row = np.repeat(at, many), np.repeat(row, many)
        item = self.item[entry]
        diagonal = at - offsets[row] - self.place[entry]
        step = self.edits[item] + 1
        band = diagonal // step
        # every pair of diagonals at most k apart lies in one band of two steps
        rows = np.concatenate([row, row])
        items = np.concatenate([item, item])
        bands = np.concatenate([band, band - 1])
        order = np.lexsort((bands, items, rows))
        rows, items, bands = rows[order], items[order], bands[order]
        new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (items[1:] != items[:-1]) | (bands[1:] != bands[:-1])]))
        count = np.diff(np.append(new, len(rows)))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for r, i, b, n in zip(rows[new], items[new], bands[new], count):
            if n < self.least[i] or best.get((r, i), (0, 0, 1))[2] == 0:
                continue
            k = int(self.edits[i])
            text = data[offsets[r] : offsets[r + 1]]
            begin = max(0, int(b) * (k + 1) - k)
            end = min(len(text), (int(b) + 2) * (k + 1) + int(self.size[i]) + k)
            found = align(self.texts[i], text[begin:end], int(b) * (k + 1) - begin, k)
            if found and ((r, i) not in best or found[1] < best[r, i][2]):
                stop, edits = found
                best[r, i] = (max(0, begin + stop - int(self.size[i])), begin + stop, edits)
        for (r, i), place in best.items():
            yield int(r), self.ids[i], *place


def align(passage: np.ndarray, text: np.ndarray, first: int, edits: int) -> tuple[int, int] | None:
    """Where the passage ends in the text and with how many edits, if at most ``edits``.

    Only cells on diagonals from ``first - edits`` to ``first + 3 * edits + 2``
    are computed: the band's own diagonals and the edits on either side.
    """
    same_text = text.tobytes().find(passage.tobytes())
    if same_text >= 0:
        return same_text + len(passage), 0
    width = 4 * edits + 3
    lead = first - edits
    far = len(passage) + len(text) + 1
    place = np.arange(width)
    row = np.where((place + lead >= 0) & (place + lead <= len(text)), 0, far)
    padded = np.concatenate([np.zeros(max(0, -lead) + 1, np.int16) - 1, text.astype(np.int16), np.full(width + len(passage) + 1, -1, np.int16)])
    shift = max(0, -lead) + 1
    for i in range(1, len(passage) + 1):
        j = place + lead + i  # text characters before the cell
        same = padded[np.clip(j - 1 + shift, 0, len(padded) - 1)] == passage[i - 1]
        step = np.minimum(row + ~same, np.append(row[1:], far) + 1)
        step = np.where((j >= 0) & (j <= len(text)), step, far)
        row = np.minimum.accumulate(step - place) + place  # characters that only the text has
        if row.min() > edits:
            return None
    best = int(row.argmin())
    return best + lead + len(passage), int(row[best])


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[Passages]:
    """The benchmark in blocks of at most ``BLOCK_BYTES``, each read on its own."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    for b in range(n):
        part = benchmark.where(F.pmod(F.xxhash64(item), F.lit(n)) == b)
        yield Passages([tuple(r) for r in part.select(item, text).distinct().collect()])


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", passage: str = "text") -> DataFrame:
    """One row for every document and passage it contains: ``key``, ``item``, begin, end, edits.

    Places count bytes of the normalised text. Null and empty texts contain
    nothing, null and empty passages are found nowhere.
    """
    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))

    def search(block: Passages) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, "_text"):
                    found = list(shared.value.search(part.column("_text")))
                    if found:
                        cols = list(zip(*found))
                        keys = part.column("_key").take(pa.array(cols[0]))
                        yield pa.RecordBatch.from_arrays([keys, *[pa.array(c) for c in cols[1:]]], names=["_key", "_item", "begin", "end", "edits"])

        return rows.mapInArrow(run, f"_key {kind}, _item {item_kind}, begin long, end long, edits long")

    found = reduce(DataFrame.unionByName, map(search, _blocks(benchmark, item, passage)))
    return found.withColumnsRenamed({"_key": key, "_item": item})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", passage: str = "text") -> DataFrame:
    """The documents that contain no benchmark passage, with all their columns."""
    for block in _blocks(benchmark, item, passage):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, text):
                    clean = np.ones(part.num_rows, bool)
                    clean[[r for r, *_ in shared.value.search(part.column(text))]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
