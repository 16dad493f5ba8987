"""Session-level helpers shared by jobs: checkpoint folder and size-checked broadcast."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it. It must be
    a folder every executor can reach (HDFS, object store, shared mount).
    Where the setting is missing, a session that runs in one process
    (``local[...]``) gets a temporary folder; on a cluster it is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="cinelake-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Row bound under which a dimension (plans, categories) is broadcast; above it
# the planner shuffles the dimension like any other side.
MAX_DIMENSION_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_DIMENSION_ROWS) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned as is and the planner shuffles it like any other side.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def ship_package_code(spark: SparkSession) -> None:
    """Send this package to the executors once per session, as ``--py-files`` would.

    Python tasks then import it as a module even where it is not installed,
    and what a module caches lasts as long as the worker process.
    """
    context = spark.sparkContext
    if getattr(context, "_cinelake_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="cinelake-code-"), "cinelake"),
        "zip",
        os.path.dirname(package),
        os.path.basename(package),
    )
    context.addPyFile(archive)
    context._cinelake_shipped = True


# Session settings the jobs rely on. With adaptive execution, Spark 4 may let a
# union report its inputs' hash partitioning while coalescing those inputs
# differently, so a later join or aggregation on the key could skip a needed
# shuffle. Turning that report off keeps every key in one partition.
REQUIRED_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def apply_required_conf(spark: SparkSession) -> None:
    """Set the session options the jobs need for correct partitioning."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
