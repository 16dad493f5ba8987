"""A join for keys that have many rows on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 250_000  # results of one key made in one place


def dealt_join(left: DataFrame, right: DataFrame, keys: list[str], rows: int = TASK_ROWS) -> DataFrame:
    """Inner join on ``keys`` whose busiest keys are dealt out over many tasks.

    A key that gives more than ``rows`` results has its left rows spread over
    parts, and its right rows repeated in each. Both sides may be small while
    their product is not, so the number of results decides, not their size.
    """
    lefts, rights = (side.groupBy(*keys).agg(F.count(F.lit(1)).alias(n)) for side, n in ((left, "_l"), (right, "_r")))
    parts = F.least("_l", F.ceil(F.col("_l") * F.col("_r") / rows))
    busy = lefts.join(rights, keys).select(*keys, parts.alias("_parts")).where("_parts > 1")
    if busy.isEmpty():
        return left.join(right, keys)
    tasks, parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.coalesce("_parts", F.lit(1))
    dealt = left.join(F.broadcast(busy), keys, "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), parts))
    repeated = right.join(F.broadcast(busy), keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    dealt, repeated = (side.drop("_parts").repartition(tasks, *keys, "_part") for side in (dealt, repeated))
    return dealt.join(repeated, [*keys, "_part"]).drop("_part")
