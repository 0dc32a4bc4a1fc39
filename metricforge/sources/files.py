"""File sources and sinks: headed CSV, full replacement, partitioned marts,
per-partition replacement and published views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricforge.sources.versions import current_version, next_version


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV with a declared schema.

    The text ``NULL`` reads as null, and a row missing trailing fields is kept
    and padded with nulls (``PERMISSIVE``) rather than dropped. Declared types
    are applied while parsing, so text ids keep their leading zeros.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "NULL")
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame as a temporary view, recomputed on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a stored Parquet table in full, in one step: a stopped write leaves
    the old rows readable (see :mod:`metricforge.sources.versions`)."""
    df.write.parquet(next_version(df.sparkSession, path))


def write_partitioned(df: DataFrame, path: str, partition_by: str,
                      cluster_by: list[str] | None = None, spread_by: list[str] | None = None) -> None:
    """Replace, in one step, a table stored in one folder per value of ``partition_by``,
    rows clustered by ``cluster_by`` inside each file.

    Rows are range-partitioned on (partition, cluster, spread) keys, so each
    task writes few partition folders, files stay sorted by the cluster keys
    (min/max statistics then prune well on them), and a large folder is
    split across tasks by the high-cardinality ``spread_by`` keys.
    """
    cluster_by = list(cluster_by or [])
    keys = [partition_by, *cluster_by, *(spread_by or [])]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, *[F.col(k) for k in keys])
        .sortWithinPartitions(*keys)
        .write.partitionBy(partition_by)
        .parquet(next_version(df.sparkSession, path))
    )


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as stored.

    ``df`` must not read from ``path`` itself (checkpoint it first if it
    does).
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as last written in full (or any other Parquet folder)."""
    return spark.read.parquet(current_version(spark, path) or path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """:func:`read_table` with the table's schema and in its column order
    (partition columns come back from folder names)."""
    return spark.read.schema(schema).parquet(current_version(spark, path) or path).select(*schema.fieldNames())
