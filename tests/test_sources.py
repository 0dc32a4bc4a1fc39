"""Sources and sinks round trips: CSV with NULL text and short rows,
partitioned tables with a NULL partition, partition replacement, views."""

import pytest
import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from metricforge.functions import audit_stamp
from metricforge.sources import load_csv, publish_view, read_stored, replace_partitions, write_partitioned

SCHEMA = StructType([StructField("order_id", StringType()), StructField("order_date", DateType()),
                     StructField("amount", DecimalType(18, 2)), StructField("country", StringType())])


def test_load_csv_keeps_nulls_short_rows_and_zeros(spark):
    folder = tempfile.mkdtemp(prefix="mf-csv-")
    with open(f"{folder}/orders.csv", "w") as fh:
        fh.write("order_id,order_date,amount,country\n")
        fh.write("007,2024-03-31,12.50,UK\n")
        fh.write("008,NULL,NULL,NULL\n")
        fh.write('"0,9",2024-04-01,1.00\n')
    rows = load_csv(spark, folder, SCHEMA).collect()
    assert [tuple(r) for r in rows] == [
        ("007", dt.date(2024, 3, 31), Decimal("12.50"), "UK"),
        ("008", None, None, None),
        ("0,9", dt.date(2024, 4, 1), Decimal("1.00"), None),
    ]


def test_partitioned_round_trip(spark):
    path = tempfile.mkdtemp(prefix="mf-part-") + "/t"
    schema = "id string, q string, tier string, v decimal(18,2)"
    df = spark.createDataFrame([("a", "Q1-2024", "Gold", Decimal("1.00")), ("b", None, None, None),
                                ("c", "Q2-2024", "Silver", Decimal("2.00"))], schema)
    write_partitioned(df, path, "q", ["tier"], ["id"])
    back = read_stored(spark, path, df.schema)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_replace_partitions_keeps_others(spark):
    path = tempfile.mkdtemp(prefix="mf-repl-") + "/t"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "p int, v string")
    replace_partitions(df, path, ["p"])
    replace_partitions(spark.createDataFrame([(2, "B")], "p int, v string"), path, ["p"])
    got = sorted((r.p, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "B")]


def test_publish_view_and_stamp(spark):
    now = dt.datetime(2024, 7, 1, 6, tzinfo=dt.timezone.utc)
    df = audit_stamp(spark.range(3), "loaded_at", now)
    view = publish_view(df, "stamped_rows")
    assert spark.table("stamped_rows").select(F.countDistinct("loaded_at")).first()[0] == 1
    assert view.count() == 3


def test_a_stopped_write_leaves_the_old_table_readable(spark, tmp_path):
    from metricforge.sources.files import read_table, write_table
    from metricforge.sources.versions import old_versions

    path = str(tmp_path / "t")
    write_table(spark.range(3), path)
    fails = spark.range(5).selectExpr("assert_true(id < 4)", "id")
    with pytest.raises(Exception):
        write_table(fails, path)
    assert read_table(spark, path).count() == 3
    write_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7 and f"{path}/version-1" in old_versions(spark, path)
