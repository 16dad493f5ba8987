"""Quality rules judged per document and per host.

Some rules reject a document on its own. Others are weak signs on one
document but strong ones on a whole host: a host most of whose documents break
a rule is rejected with everything on it. Failure rates of hosts with few
documents are noise, so each rate is shrunk towards the rate of all hosts by a
beta prior whose strength is estimated from how much the hosts differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import settle
from cinelake.llm.words import chunks, shingles, split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # of the words that may stand in a repeated three-word window
HOST_LIMIT = 0.8  # shrunk failure rate from which a host is rejected
BROADCAST_HOSTS = 100_000

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BLANKS = " \t\n\x0b\x0c\r"


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def _repeated_words(runs: np.ndarray, count: int) -> int:
    """Words of a text that stand in a three-word run found twice or more in it."""
    if count < 4:
        return 0
    order = np.argsort(runs)
    ranked = runs[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(runs) + 2, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return int((twice | np.roll(twice, 1) | np.roll(twice, 2)).sum())  # a run covers its own and two more words


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text; null and empty texts measure 0 throughout."""
    w = split_words(texts)
    count = np.diff(w.first)
    letters = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
    chars = np.concatenate([[0], np.cumsum(letters[w.end] - letters[w.start])])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[w.data])])
    runs, first = shingles(w, 3)
    return {
        "n_words": count,
        "word_chars": np.diff(chars[w.first]),
        "n_symbols": np.diff(symbols[w.offsets]),
        "n_dup_lines": np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": np.array([_repeated_words(runs[first[i] : first[i + 1]], n) for i, n in enumerate(count)], np.int64),
    }


def measured(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every document with its measures."""
    names = [x.split()[0] for x in MEASURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "_text"):
                found = measure(part.column("_text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(found[c], pa.int64()) for c in names], names=[*keep, *names]
                )

    rows = docs.select(*keep, F.col(text).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return rows.mapInArrow(run, f"{fields}, {MEASURES}")


def failures() -> dict[str, F.Column]:
    """The rules: each is true for a document that breaks it."""
    return {
        "short": F.col("n_words") < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"),
        "symbols": 5 * F.col("n_symbols") > F.col("n_words") * 4,
        "odd_words": ~F.col("word_chars").between(2 * F.col("n_words"), 16 * F.col("n_words")),
        "dup_lines": F.col("n_dup_lines") > 10,
    }


def base_failed() -> F.Column:
    """Whether a document is rejected on its own measures."""
    rules = failures()
    return rules["short"] | rules["repetitive"]


def rejected_hosts(measures: DataFrame, host: str = "host", limit: float = HOST_LIMIT) -> DataFrame:
    """Hosts on which some rule's shrunk failure rate reaches ``limit``: columns host and worst_rate.

    The prior of each rule is a beta distribution with the mean of all hosts'
    rates and a strength taken from their variance beyond chance. Rows without
    a host take no part.
    """
    rules = failures()
    hosts = (
        measures.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(rule).alias(name) for name, rule in rules.items()])
    )
    hosts = settle(hosts, "host-rules")
    spread = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.avg(1 / F.col("n")).alias("noise"),
        *[f(F.col(r) / F.col("n")).alias(f"{r}_{k}") for r in rules for k, f in (("mean", F.avg), ("var", F.var_pop))],
    ).first()
    worst = F.lit(0.0)
    for r in rules:
        mean = min(max(spread[f"{r}_mean"] or 0.0, 1e-6), 1 - 1e-6)
        chance = mean * (1 - mean)
        between = max((spread[f"{r}_var"] or 0.0) - chance * (spread["noise"] or 0.0), chance * 1e-3)
        strength = max(chance / between - 1, 1.0)
        worst = F.greatest(worst, (F.col(r) + F.lit(mean * strength)) / (F.col("n") + F.lit(strength)))
    return hosts.select("host", worst.alias("worst_rate")).where(F.col("worst_rate") >= limit)


def _small(hosts: DataFrame) -> DataFrame:
    """Broadcast the rejected hosts if they are few; else they are shuffled like any table."""
    return F.broadcast(hosts) if hosts.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS else hosts


def judge(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """Every document's measures with ``base_failed`` and ``kept``.

    A document is kept if it passes on its own and its host is not rejected; a
    document without a host is judged on its own. Equal rows get equal verdicts.
    """
    rows = settle(measured(docs.select(F.col(key), F.col(host).alias("_host"), F.col(text)), [key, "_host"], text), "measures")
    bad = _small(rejected_hosts(rows, "_host"))
    return (
        rows.join(bad, F.col("_host") == F.col("host"), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.col("host").isNull())
        .drop("_host", "host")
    )


def keep_good(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The documents that pass, with all their columns."""
    bad = _small(rejected_hosts(settle(measured(docs.select(host, text), [host], text), "measures"), host))
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                m = measure(part.column(text))
                good = (m["n_words"] >= MIN_WORDS) & (100 * m["n_repeat_words"] <= MAX_REPEATED_PERCENT * m["n_words"])
                yield part.filter(pa.array(good))

    return docs.mapInArrow(run, schema).join(bad.select(F.col("host").alias(host)), host, "left_anti").select(docs.columns)
