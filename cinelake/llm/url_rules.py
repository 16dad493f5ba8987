"""URL allow and block rules for very many URLs and rules: a sorted sweep over key ranges.

A rule names a host and the start of a path; it fits the host, all its
subdomains, and every path that begins so. Written with the host reversed
("org.example /en/1"), everything that a rule fits on one host level is one
range of keys. A URL is written once for each level of its host, so a sweep
over sorted keys with a stack of the ranges that are open finds the longest
fitting rule without comparing URLs and rules one by one.

Keys are dealt to tasks by ranges between split points. A rule goes to every
range that it reaches into, and URLs that share one very common key are spread
over several tasks, so neither a busy host nor a wide rule lands in one task.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = "host string, path string, verdict string"
SAMPLE_PER_RANGE = 40  # keys read for each range when split points are placed; they only even out the tasks


def url_host(url: Column) -> Column:
    """The host: from the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    """Host labels in reverse order: "org.example.www"."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _levels(host: Column) -> Column:
    """The reversed host and each of its parents: "org.example.www", "org.example", "org"."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range and key; a rule comes before the keys it fits. Emits the deepest open rule of each key."""
    at, open_rules = None, []
    for batch in batches:
        pages, urls, rules = [], [], []
        for part, key, rule, page, url in zip(*(batch.column(c).to_pylist() for c in ("part", "key", "rule", "_id", "_url"))):
            if part != at:
                at, open_rules = part, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if rule is not None:
                open_rules.append((key, rule))
            elif open_rules:
                pages.append(page)
                urls.append(url)
                rules.append(open_rules[-1][1])
        if rules:
            yield pa.RecordBatch.from_arrays([pa.array(pages, batch.schema.field("_id").type), pa.array(urls, pa.string()), pa.array(rules, pa.string())], names=["_id", "_url", "_rule"])


def _part_of(splits: Sequence[str]):
    """Ranges that hold a key: several if the key itself is a repeated split point."""

    @F.pandas_udf("struct<low:int,high:int>")
    def find(keys):
        import pandas as pd

        return pd.DataFrame({"low": [bisect_left(splits, k) for k in keys], "high": [bisect_right(splits, k) for k in keys]})

    return find


def _reach_of(splits: Sequence[str]):
    """Ranges that a rule reaches into: from its own key to the last key that starts with it."""

    @F.pandas_udf("struct<low:int,high:int>")
    def find(keys):
        import pandas as pd

        return pd.DataFrame({"low": [bisect_left(splits, k) for k in keys], "high": [bisect_right(splits, k + "\U0010ffff") for k in keys]})

    return find


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """Every page's ``host``, ``path``, longest fitting ``rule`` and ``verdict``.

    The longest rule is the one with the longest host, then the longest path.
    Where no rule fits, ``rule`` is null and the verdict is ``default``. A
    null URL or one without ``://`` has an empty host and path. Rules of equal
    host and path: the one that blocks holds. Repeated pages each get a row.
    """
    spark = pages.sparkSession
    rules = (
        rules.select(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .where(F.col("host") != "")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            F.concat(_reversed(F.col("host")), F.lit(" "), "path").alias("key"),
            # sorts by length of host, then of path; the rule and its verdict follow
            F.format_string("%06d%06d%s %s%s", F.length("host"), F.length("path"), "verdict", "host", "path").alias("rule"),
        )
    )
    probes = pages.select(F.col(key).alias("_id"), F.col(url).alias("_url"))
    host, path = url_host(F.col("_url")), url_path(F.col("_url"))
    probes = (
        probes.where(host != "")
        .distinct()
        .withColumn("_level", F.explode(_levels(host)))
        .withColumn("key", F.concat("_level", F.lit(" "), path))
        .drop("_level")
    )
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    some = probes.select("key", F.rand(7).alias("_r")).orderBy("_r").limit(ranges * SAMPLE_PER_RANGE)
    found = sorted(r[0] for r in some.collect())
    splits = [found[i * len(found) // ranges] for i in range(1, ranges)] if found else []
    held, reach = _part_of(splits), _reach_of(splits)
    probes = probes.withColumn("_at", held("key")).select(
        (F.col("_at.low") + F.pmod(F.xxhash64("_id", "_url"), F.col("_at.high") - F.col("_at.low") + 1)).cast("int").alias("part"),
        "key", F.lit(None).cast("string").alias("rule"), "_id", "_url",
    )
    ranged = rules.withColumn("_at", reach("key")).select(
        F.explode(F.sequence("_at.low", "_at.high")).alias("part"),
        "key", "rule", F.lit(None).cast(pages.schema[key].dataType).alias("_id"), F.lit(None).cast("string").alias("_url"),
    )
    matched = (
        probes.unionByName(ranged)
        .repartition(ranges, F.xxhash64("part"))
        .sortWithinPartitions("part", "key", F.col("rule").asc_nulls_last())
        .mapInArrow(_sweep, f"_id {pages.schema[key].dataType.simpleString()}, _url string, _rule string")
        .groupBy("_id", "_url")
        .agg(F.max("_rule").alias("_rule"))
    )
    rows = pages.select(F.col(key), F.col(url).alias("_page_url"))
    return (
        rows.join(matched, F.col(key).eqNullSafe(F.col("_id")) & (F.col("_page_url") == F.col("_url")), "left")
        .select(
            key, url_host(F.col("_page_url")).alias("host"), url_path(F.col("_page_url")).alias("path"),
            F.regexp_extract("_rule", "(?s)^[0-9]{12}[^ ]* (.*)", 1).alias("rule"),
            F.coalesce(F.regexp_extract("_rule", "^[0-9]{12}([^ ]*)", 1), F.lit(default)).alias("verdict"),
        )
    )
