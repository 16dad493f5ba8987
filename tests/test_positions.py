"""Distributed numbering equals a plain sort, whatever the partitioning and however skewed the groups."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.functions.ordering import positions


@settings(max_examples=8, deadline=None)
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=0, max_size=200),
    parts=st.integers(1, 7),
)
def test_positions_match_sorted_order(spark, rows, parts):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, v int, id long").repartition(parts)
    got = positions(df, [F.col("v").desc(), F.col("id")], ["g"], total_name="n", num_partitions=parts).collect()
    want = {}
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))
        for pos, r in enumerate(members, 1):
            want[r[2]] = (pos, len(members))
    assert {r.id: (r.position, r.n) for r in got} == want


def test_hot_group_spreads_over_tasks(spark):
    # one group holds a third of the rows; its numbering still runs in several range partitions
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 100).alias("g"), F.col("id")
    )
    numbered = positions(df, [F.col("id")], ["g"], num_partitions=8)
    parts = numbered.where("g = 0").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
    hot = numbered.where("g = 0").agg(F.min("position"), F.max("position"), F.count("*"), F.countDistinct("position"))
    lo, hi, n, distinct = hot.collect()[0]
    assert (lo, hi, distinct) == (1, n, n) and n > 10000


def test_columns_that_only_the_rows_need_do_not_shift_positions(spark):
    # more rows than a range sample holds, and a column that the counts never read
    df = spark.range(0, 200_000).select(F.xxhash64("id").alias("v"), "id", F.sha2(F.col("id").cast("string"), 256).alias("spare"))
    got = positions(df, [F.col("v"), F.col("id")], num_partitions=8).agg(F.count("*"), F.min("position"), F.max("position"), F.countDistinct("position"))
    assert tuple(got.first()) == (200_000, 1, 200_000, 200_000)
