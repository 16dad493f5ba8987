"""Helpers shared by the streams: per-batch tables, folder checks, run-to-completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows of a table; a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """Rows written by earlier micro-batches (all of them, or those before ``before``)."""
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], st)
    # an explicit schema (with the batch column) also reads folders whose batches wrote no rows
    full = StructType([f for f in st.fields if f.name != "batch"]).add("batch", "long")
    df = spark.read.schema(full).option("basePath", table_dir).parquet(table_dir)
    if before is not None:
        df = df.where(F.col("batch") < F.lit(before))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in st.fields])


def await_completion(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` stream has drained its input; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")


def source_glob(base_dir: str, name: str) -> str:
    """A glob that matches exactly ``<base_dir>/<name>.parquet``, file or folder.

    A file stream needs a folder or a glob; the bracket makes the path a glob
    without widening what it matches.
    """
    return f"{base_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def write_batches(outputs: list[tuple[DataFrame, str]], batch_id: int, parallelism: int = 8) -> None:
    """Write several tables of one micro-batch as concurrent Spark jobs.

    The writes are independent small jobs over an already persisted batch, so
    submitting them from a thread pool overlaps their scheduling and commit
    latency instead of paying it once per table.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(outputs)))) as pool:
        futures = [pool.submit(write_batch, df, path, batch_id) for df, path in outputs]
        for f in futures:
            f.result()
