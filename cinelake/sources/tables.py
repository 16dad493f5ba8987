"""Readers and writers for the service's Parquet tables.

Every read states its schema (see ``schemas``), so Parquet only decodes the
declared columns and Catalyst can prune and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources.schemas import schema


def table_path(base_dir: str, name: str) -> str:
    """Location of a table under a base folder: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch-read one table with its explicit schema."""
    return spark.read.schema(schema(name)).parquet(table_path(base_dir, name))


def read_stream(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder (or glob) of Parquet files of one table as a stream.

    New files that land in ``path`` become new micro-batches. The schema is
    explicit, as a file stream requires.
    """
    reader = spark.readStream.schema(schema(name)).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write a DataFrame as Parquet, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class Tables:
    """Lazy, typed access to the tables under one base folder.

    ``Tables(spark, base_dir).movies`` reads ``movies`` with its schema; each
    attribute read builds a fresh scan, so Catalyst prunes it per query.
    Opening the tables also applies the session options the jobs rely on
    (``cinelake.runtime.REQUIRED_CONF``).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        from cinelake.runtime import apply_required_conf, checkpoint_root

        apply_required_conf(spark)
        checkpoint_root(spark)  # jobs that cut lineage need it set
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
