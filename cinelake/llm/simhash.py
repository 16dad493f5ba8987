"""Near copies by SimHash fingerprints, found by hashing small balls around them.

A fingerprint has 64 bits, each the majority among the hashes of a text's word
shingles, so texts with mostly equal shingles differ in few bits. Two
fingerprints within a radius have a value between them that is within half the
radius of both. So every distinct fingerprint is sent to all values in that
half ball, and fingerprints that meet at a value are within the radius of each
other. A value has only so many neighbours, so no meeting place grows with the
data, and copies of a text are one fingerprint from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.components import components
from cinelake.llm.tables import settle
from cinelake.llm.words import chunks

BITS = 64
HASH_SEED = 42
BLOCK = 1 << 16  # hashes whose bits are counted at once


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included; a shorter text is one run, one without words none."""
    found = (text or "").encode().lower().split()  # on bytes, both know only ASCII letters and white space
    if not found:
        return np.zeros(0, np.uint64)
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)


def majority(hashes: np.ndarray) -> int:
    """The number whose bits are set in more than half of the hashes."""
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), BLOCK):
        part = hashes[at : at + BLOCK].astype("<u8").view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``_key`` and ``fp``, the fingerprint as a signed number, of every row; 0 for texts that are null or have no word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "_text"):
                found = [majority(shingle_hashes(t, words)) for t in part.column("_text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("_key"), pa.array(found, pa.int64())], names=["_key", "fp"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, f"_key {kind}, fp long")


def close_pairs(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Pairs ``a < b`` of fingerprints (column ``fp``) that connect all those within an even ``radius`` of each other.

    Fingerprints that meet are linked as a chain, not as all pairs.
    """
    if radius < 2 or radius % 2:
        raise ValueError("the radius must be even and positive")
    flips = [sum(1 << i for i in bits) for n in range(radius // 2 + 1) for bits in combinations(range(BITS), n)]
    masks = F.array(*[F.lit(int(np.uint64(m).astype(np.int64))) for m in flips])
    met = prints.select("fp").distinct().withColumn("_mask", F.explode(masks)).select("fp", F.col("fp").bitwiseXOR(F.col("_mask")).alias("_value"))
    pairs = met.select(F.lag("fp").over(Window.partitionBy("_value").orderBy("fp")).alias("a"), F.col("fp").alias("b"))
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).distinct()


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest key reachable by links, of every row.

    Rows link if their fingerprints differ in at most ``radius`` bits. Null
    and empty texts have fingerprint zero and link like any other. Repeated
    rows stay, in one group; rows with a null key get the group's smallest key.
    """
    rows = settle(fingerprints(docs, key, text, words), "fingerprints")
    groups = components(close_pairs(rows, radius))
    least = rows.groupBy("fp").agg(F.min("_key").alias("_least"))
    joined = least.join(groups, F.col("fp") == F.col("node"), "left").select("fp", F.coalesce("root", "fp").alias("_root"), "_least")
    named = joined.groupBy("_root").agg(F.min("_least").alias("component_id"))
    members = joined.join(named, "_root").select(F.col("fp").alias("_fp"), "component_id")
    return rows.join(members, F.col("fp") == F.col("_fp")).select(
        F.col("_key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
