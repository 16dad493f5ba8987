"""Tokens per section, from one encoding of each whole document.

Encoding sections one by one would cut tokens at their borders and miscount
them. Here a document is encoded once; the lengths of its tokens give their
character spans, which are joined with the spans of the sections. A token that
crosses a border belongs to the section with most of its characters, on a tie
to the earlier one. Section counts so add up to the document's count.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import chunks

# the split pattern that belongs to the rank files
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANK = re.compile(r"\s{20000}")  # the encoder's own splitter cannot take much longer runs


@lru_cache(2)
def encoding(rank_file: str):
    """The encoder of a rank file and the byte length of each of its tokens."""
    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def token_ends(text: str, rank_file: str) -> np.ndarray:
    """Where each token of a text ends, in characters; a token inside a character ends with it."""
    coder, lengths = encoding(rank_file)
    if _LONG_BLANK.search(text):
        split = regex.finditer(PATTERN, text)
        ids = [i for m in split for i in coder._core_bpe.encode_single_piece(m[0].encode())]
    else:
        ids = coder.encode_ordinary(text)
    data = np.frombuffer(text.encode(), np.uint8)
    chars = np.cumsum((data & 0xC0) != 0x80)
    return chars[np.cumsum(lengths[ids]) - 1] if len(ids) else np.zeros(0, np.int64)


def share_out(ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens per section, for sections that begin at ``borders`` (the first at 0)."""
    begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    low = np.searchsorted(borders, begins, "right") - 1
    high = np.maximum(np.searchsorted(borders, ends, "left") - 1, low)
    for i in np.flatnonzero(high > low):
        cuts = np.concatenate([[begins[i]], borders[low[i] + 1 : high[i] + 1], [ends[i]]])
        low[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(low, minlength=len(borders))


def section_tokens(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", separator: str = "\n") -> DataFrame:
    """``key``, ``section``, ``begin``, ``n_chars`` and ``n_tokens`` for every section of every document.

    Sections are the stretches up to and with each ``separator``. A null or
    empty text is one section without tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "_text"):
                rows, cols = [], [[], [], [], []]
                for i, t in enumerate(part.column("_text").to_pylist()):
                    t = t or ""
                    sizes = [len(s) + len(separator) for s in t.split(separator)]
                    borders = np.concatenate([[0], np.cumsum(sizes)])
                    borders[-1] = len(t)
                    if len(borders) > 2 and borders[-2] == len(t):
                        borders = borders[:-1]  # nothing after the last separator
                    counts = share_out(token_ends(t, rank_file), borders[:-1])
                    rows.append(np.full(len(counts), i))
                    for c, v in zip(cols, (np.arange(len(counts)), borders[:-1], np.diff(borders), counts)):
                        c.append(v)
                keys = part.column("_key").take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([keys, *[pa.array(np.concatenate(c), pa.int64()) for c in cols]], names=["_key", "section", "begin", "n_chars", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return rows.mapInArrow(run, f"_key {kind}, section long, begin long, n_chars long, n_tokens long").withColumnRenamed("_key", key)
