"""What every operator's job needs of a session: readable tables, scratch tables, shipped code."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cinelake.runtime import apply_required_conf, checkpoint_root, scratch_path, ship_package_code

ARROW_BATCH = "8m"  # texts and sets handed to a Python worker at once

# Tasks already fill the cores, so matrix products in a Python worker take one
# thread; more would only wait for each other. Arrays of up to 32 MB come from
# memory that the worker keeps, instead of new pages of the system each time.
WORKER_ENVIRONMENT = {"OPENBLAS_NUM_THREADS": "1", "MALLOC_MMAP_THRESHOLD_": str(32 << 20), "MALLOC_TRIM_THRESHOLD_": str(64 << 20)}


def prepare(spark: SparkSession) -> None:
    """Set the session options the jobs rely on and ship the package to the executors."""
    apply_required_conf(spark)
    checkpoint_root(spark)
    ship_package_code(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH)
    spark.sparkContext.environment.update(WORKER_ENVIRONMENT)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a folder, as it is."""
    prepare(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a fresh table in the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    _settled.add(path.rsplit("/", 1)[1])
    return df.sparkSession.read.schema(df.schema).parquet(path)


_settled: set[str] = set()  # folders written by this process; their names are unique


def discard(df: DataFrame) -> None:
    """Delete the table behind a frame from ``settle``, once nothing reads it any more; other frames are left alone."""
    context = df.sparkSession.sparkContext
    for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
        name = folder.rsplit("/", 1)[1]
        if name in _settled:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            _settled.discard(name)


def release_memory() -> None:
    """Give back to the system what earlier tasks of this Python worker have freed.

    Workers outlive their tasks and keep freed memory for later ones, which adds
    up with what the next step of an executor needs.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)
