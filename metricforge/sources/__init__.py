"""Declared schemas, the table catalog, file sources and sinks."""

from metricforge.sources.catalog import Catalog, read_source, table_name
from metricforge.sources.files import (
    load_csv,
    publish_view,
    read_stored,
    read_table,
    replace_partitions,
    write_partitioned,
    write_table,
)
from metricforge.sources.schemas import SOURCE_SCHEMAS

__all__ = [
    "Catalog", "read_source", "table_name", "load_csv", "publish_view", "read_stored", "read_table",
    "replace_partitions", "write_partitioned", "write_table", "SOURCE_SCHEMAS",
]
