"""Resolve logical source names to DataFrames.

A *location* is a folder holding one Parquet dataset per table,
``<location>/<name>.parquet``. Names match case-insensitively and may be
qualified (``db.schema.table``); only the last part names the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from metricforge.sources.schemas import SOURCE_SCHEMAS


def table_name(name: str) -> str:
    """Normalise ``DB.SCHEMA.Table`` to ``table``."""
    return name.strip().split(".")[-1].strip().lower()


UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00"}


def use_utc(spark: SparkSession) -> None:
    """Dates of instants (days, weeks, months) are UTC dates in every job,
    so the session time zone is pinned to UTC when a source is read."""
    if spark.conf.get("spark.sql.session.timeZone") not in UTC_ZONES:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Scan a source table with its declared schema (inferred for tables
    without one)."""
    use_utc(spark)
    key = table_name(name)
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(key)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{location.rstrip('/')}/{key}.parquet")


class Catalog:
    """Lazily opened tables of one location, plus named derived tables.

    Derived tables (for example a built mart) are registered as functions of
    the catalog so they are only built when a job refers to them.
    """

    def __init__(self, spark: SparkSession, location: str,
                 derived: Mapping[str, object] | None = None,
                 schemas: Mapping[str, object] | None = None) -> None:
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = {}
        self._derived = {table_name(k): v for k, v in (derived or {}).items()}
        self._schemas = {table_name(k): v for k, v in (schemas or {}).items()}

    def probe(self, name: str) -> DataFrame:
        """A frame to analyse expressions against without computing anything:
        an empty frame of the declared schema for a derived table not built
        yet, else the (lazy) table itself."""
        key = table_name(name)
        if key in self._schemas and key not in self._frames:
            return self.spark.createDataFrame([], self._schemas[key])
        return self[key]

    def register(self, name: str, builder) -> None:
        """Add a derived table, built from the catalog on first use."""
        self._derived[table_name(name)] = builder

    def __contains__(self, name: str) -> bool:
        return table_name(name) in self._derived or table_name(name) in SOURCE_SCHEMAS

    def is_derived(self, name: str) -> bool:
        """Whether the table is built from a plan here (not given stored)."""
        return callable(self._derived.get(table_name(name)))

    def freeze(self, name: str) -> DataFrame:
        """Compute a derived table once (reliable checkpoint) so later scans
        read it instead of recomputing it."""
        from metricforge.session import ensure_checkpoint_dir

        key = table_name(name)
        ensure_checkpoint_dir(self.spark)
        self._frames[key] = self[key].checkpoint(eager=True)
        return self._frames[key]

    def __getitem__(self, name: str) -> DataFrame:
        key = table_name(name)
        if key not in self._frames:
            if key in self._derived:
                builder = self._derived[key]
                self._frames[key] = builder(self) if callable(builder) else builder
            else:
                self._frames[key] = read_source(self.spark, key, self.location)
        return self._frames[key]
