"""Positions and pages that stay distributed under skew.

A window ``row_number().over(partitionBy(g).orderBy(o))`` sends each group to
one task, and a window with no partition sends the whole table to one task.
``positions`` instead range-partitions on (group, order), so a hot group is
spread over many tasks, numbers rows inside each partition with
``monotonically_increasing_id`` and adds per-(group, partition) offsets from a
small count table (one row per group and range partition). The ranges come from
a sample, and two runs of one plan may sample differently. So the numbered rows
are written once to the checkpoint folder, and both the rows and the counts are
read from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.runtime import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def positions(
    df: DataFrame,
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "position",
    total_name: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based place of every row within its group under a total order.

    ``order`` holds sort expressions (``F.col(x).desc_nulls_first()`` etc.);
    ``partition_by`` names the group columns (none: one global order). With
    ``total_name`` the group's row count is added too.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(k).asc_nulls_first() for k in partition_by]
    sort_cols = [*keys, *[F.col(o) if isinstance(o, str) else o for o in order]]
    numbered = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .checkpoint()
    )
    grp = [*partition_by, "_part"]
    counts = numbered.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    base = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy(F.lit(0))
    counts = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(base.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    if total_name:
        counts = counts.withColumn("_total", F.sum("_n").over(base))
    counts = counts.select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(grp)],
        "_first",
        "_before",
        *(["_total"] if total_name else []),
    )
    if not partition_by:
        # one row per range partition: bounded by the partition count
        counts = F.broadcast(counts)
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(grp)]
    joined = numbered.join(counts, on=cond, how="inner")
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias(name),
        *([F.col("_total").alias(total_name)] if total_name else []),
    )


def pages(position: Column | str, size: int) -> Column:
    """1-based page of a 1-based position (or page count of a row count) for pages of ``size``."""
    col = F.col(position) if isinstance(position, str) else position
    return F.ceil(col / F.lit(size)).cast("long")


def paginate(
    rows: DataFrame,
    order: Sequence[Column | str],
    page: int = 1,
    size: int = 15,
    per: Sequence[str] = (),
) -> DataFrame:
    """One 1-based page of ``rows`` under a total ``order`` (per group with ``per``).

    Adds ``position``, ``total`` (rows in the group) and ``pages``. Page 0
    reads as page 1; a negative page is rejected; a page past the end is
    empty while the counts stay available on the other pages.
    """
    if page < 0:
        raise ValueError("page must be 0 or positive")
    page = max(page, 1)
    numbered = positions(rows, order, per, total_name="total")
    lo, hi = (page - 1) * size, page * size
    return numbered.where((F.col("position") > lo) & (F.col("position") <= hi)).withColumn(
        "pages", pages("total", size)
    )
