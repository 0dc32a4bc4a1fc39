"""Table maintenance: incremental upserts with a recorded load cutoff, the
incremental refresh of the customer value mart, type-2 histories and
retention.

Incremental jobs keep a small state table (one row per run) with the
newest ``_loaded_at`` they merged. A run takes only rows loaded after it;
merges are idempotent, so a run that stops after merging but before
recording its cutoff is safely repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from metricforge.operators.history import snapshot_history
from metricforge.operators.upsert import BUCKET, current_rows, table_exists, upsert_table
from metricforge.plans import runs
from metricforge.session import ensure_checkpoint_dir
from metricforge.sources.files import replace_partitions

CUTOFF_SCHEMA = StructType([StructField("loaded_until", TimestampType()),
                            StructField("run_at", TimestampType())])


def read_cutoff(spark: SparkSession, state_path: str) -> dt.datetime | None:
    """Newest load time merged by earlier runs (None before the first)."""
    try:
        row = spark.read.schema(CUTOFF_SCHEMA).parquet(state_path).agg(F.max("loaded_until")).first()
    except AnalysisException:
        return None
    value = row[0]
    return None if value is None else value.astimezone(runs.UTC)


def record_cutoff(spark: SparkSession, state_path: str, loaded_until: dt.datetime,
                  run_at: dt.datetime | None = None) -> None:
    """Append the newest merged load time to the state table at ``state_path``."""
    rows = [(loaded_until, runs.now_or_clock(run_at))]
    spark.createDataFrame(rows, CUTOFF_SCHEMA).write.mode("append").parquet(state_path)


def new_loads(source: DataFrame, cutoff: dt.datetime | None, until: dt.datetime | None = None,
              loaded_at: str = "_loaded_at", again: bool = False) -> DataFrame:
    """Rows loaded after ``cutoff`` (with ``again``, also at it) and, if
    given, before ``until``."""
    out = source
    if cutoff is not None:
        after = F.col(loaded_at) >= F.lit(cutoff) if again else F.col(loaded_at) > F.lit(cutoff)
        out = out.where(after)
    if until is not None:
        out = out.where(F.col(loaded_at) < F.lit(until))
    return out


def upsert_increment(spark: SparkSession, source: DataFrame, path: str, key: str,
                     state_path: str, *, until: dt.datetime | None = None,
                     loaded_at: str = "_loaded_at") -> DataFrame:
    """Merge rows loaded since the last run into the current-state table at
    ``path`` (newest ``loaded_at`` per ``key``; the update wins a tie) and
    record the new cutoff. Returns the stored table.

    The last merged load time is read again, as more of its rows may have
    landed since; merging a row twice changes nothing."""
    cutoff = read_cutoff(spark, state_path)
    updates = new_loads(source, cutoff, until, loaded_at, again=True)
    newest = updates.agg(F.max(loaded_at)).first()[0]
    newest = None if newest is None else newest.astimezone(runs.UTC)
    if newest is None:
        if table_exists(spark, path):
            return current_rows(spark, path, key, loaded_at).select(*source.columns)
        return spark.createDataFrame([], source.schema)
    stored = upsert_table(spark, path, updates, key, loaded_at, batch=f"loaded after {cutoff}")
    record_cutoff(spark, state_path, newest)
    return stored


def apply_updates(spark: SparkSession, path: str, updates: DataFrame, key: str,
                  loaded_at: str = "_loaded_at", batch: str | None = None) -> DataFrame:
    """Upsert a batch of updates (any order, repeats allowed) into the
    current-state table at ``path``; re-applying them under their name ``batch``
    changes nothing."""
    return upsert_table(spark, path, updates, key, loaded_at, batch)


# ---------------------------------------------------------------------------
# Incremental refresh of the customer value mart
# ---------------------------------------------------------------------------

def merge_state(spark: SparkSession, path: str, delta: DataFrame, key: str, merge_fn,
                applied: dt.datetime, buckets: int = 16) -> None:
    """Add ``delta`` into the mergeable state table at ``path`` (folders per
    hash bucket of ``key``), combining rows with ``merge_fn``.

    Every bucket records the newest load it absorbed (``__applied``); a
    bucket that already absorbed ``applied`` is skipped, so a run that stopped
    half-way can be replayed with the same ``delta`` and ``applied``.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    delta = delta.withColumn(BUCKET, bucket)
    stamp = F.lit(applied).cast("timestamp").alias("__applied")
    if not table_exists(spark, path):
        (delta.select(*delta.columns, stamp).write.mode("overwrite")
         .partitionBy(BUCKET).parquet(path))
        return
    touched = [r[0] for r in delta.select(BUCKET).distinct().collect()]  # at most `buckets`
    stored = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
    marks = stored.groupBy(BUCKET).agg(F.max("__applied").alias("a")).collect()
    done = {r[BUCKET] for r in marks if r["a"] is not None and r["a"].astimezone(runs.UTC) >= applied}
    todo = [b for b in touched if b not in done]
    if not todo:
        return
    cols = [c for c in delta.columns if c != BUCKET]
    parts = (stored.where(F.col(BUCKET).isin(todo)).select(*cols)
             .unionByName(delta.where(F.col(BUCKET).isin(todo)).select(*cols)))
    merged = merge_fn(parts)
    merged = merged.select(*merged.columns, bucket.alias(BUCKET), stamp)
    ensure_checkpoint_dir(spark)
    replace_partitions(merged.checkpoint(eager=True), path, [BUCKET])


def refresh_customer_value(spark: SparkSession, raw_customers: DataFrame, raw_orders: DataFrame,
                           root: str, *, until: dt.datetime | None = None,
                           as_of=runs.AS_OF, now=runs.NOW, buckets: int = 16) -> DataFrame:
    """Bring the mart stored under ``root`` up to date with rows loaded
    since the last run, without rescanning earlier loads.

    State kept under ``root``: per-id order aggregates and per-group customer
    row counts (both mergeable), and the load cutoff. A run aggregates only
    the new rows, adds them into the touched state buckets, rebuilds the
    rollup from the customer-sized state, recomputes segments and ranks
    (ranks depend on every customer) and replaces the partitioned mart.

    The newest load of a run is recorded before anything is merged. If the run
    stops, the next one first finishes exactly these loads, then takes newer
    ones. A load must be complete before a run reads it.
    """
    from metricforge.plans.customers import (
        MART_SCHEMA, customer_copies, customer_lifetime_value, merge_customer_copies,
        merge_order_aggregates, order_aggregates, rollup_from_aggregates, stage_orders, store_mart,
    )
    from metricforge.sources.files import read_stored

    orders_state, copies_state = f"{root}/order_state", f"{root}/customer_state"
    mart_path, cutoff_path, begun_path = f"{root}/mart", f"{root}/cutoff", f"{root}/begun"
    cutoff, begun = read_cutoff(spark, cutoff_path), read_cutoff(spark, begun_path)
    new_c = new_loads(raw_customers, cutoff, until)
    new_o = new_loads(raw_orders, cutoff, until)
    stopped = begun is not None and (cutoff is None or begun > cutoff)
    if stopped:
        new_c, new_o = (new_loads(raw, cutoff).where(F.col("_loaded_at") <= F.lit(begun)) for raw in (raw_customers, raw_orders))
    newest = new_c.select("_loaded_at").union(new_o.select("_loaded_at")).agg(F.max("_loaded_at")).first()[0]
    newest = None if newest is None else newest.astimezone(runs.UTC)
    if newest is None:
        if table_exists(spark, mart_path):
            return read_stored(spark, mart_path, MART_SCHEMA)
        newest = cutoff or dt.datetime(1970, 1, 1, tzinfo=runs.UTC)
    if stopped:
        newest = begun
    else:
        record_cutoff(spark, begun_path, newest)
        new_c, new_o = (new.where(F.col("_loaded_at") <= F.lit(newest)) for new in (new_c, new_o))
    merge_state(spark, orders_state, order_aggregates(stage_orders(new_o, now=now)), "customer_id",
                merge_order_aggregates, newest, buckets)
    merge_state(spark, copies_state, customer_copies(new_c), "customer_id",
                merge_customer_copies, newest, buckets)
    per_id = spark.read.parquet(orders_state).drop(BUCKET, "__applied")
    copies = spark.read.parquet(copies_state).drop(BUCKET, "__applied")
    ensure_checkpoint_dir(spark)
    rollup = rollup_from_aggregates(copies, per_id, as_of=as_of).checkpoint(eager=True)
    stored = store_mart(customer_lifetime_value(rollup, now=now).checkpoint(eager=True), mart_path)
    record_cutoff(spark, cutoff_path, newest)
    if stopped:
        return refresh_customer_value(spark, raw_customers, raw_orders, root, until=until, as_of=as_of, now=now, buckets=buckets)
    return stored


# ---------------------------------------------------------------------------
# Type-2 histories
# ---------------------------------------------------------------------------

def _fingerprints(src: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per bucket: distinct rows and the sum of their hashes."""
    rows = src.select(BUCKET, *columns).distinct()
    return rows.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("rows"),
                                    F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string").alias("content"))


def refresh_history(spark: SparkSession, source: DataFrame, path: str, key: str,
                    tracked: Sequence[str], valid_from: str, *, order_by: Sequence[str] = (),
                    buckets: int = 16) -> DataFrame:
    """Maintain a stored type-2 history at ``path`` (folders per key hash
    bucket).

    A bucket is rebuilt from all of its source rows when its fingerprint
    (over every column of the history, kept in ``<path>_state``) changed since
    the last run: that closes changed versions, opens new ones and absorbs
    late, re-delivered and corrected rows. Buckets that have no source rows
    any more are left out of the result. Other buckets are not rewritten,
    and a rerun over unchanged loads writes nothing.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    src = source.withColumn(BUCKET, bucket)
    state_path = path.rstrip("/") + "_state"
    columns = list(dict.fromkeys([key, *tracked, valid_from, *order_by]))
    prints = _fingerprints(src, columns).collect()  # one row per bucket
    current = F.col(BUCKET).isin([r[BUCKET] for r in prints])
    if table_exists(spark, path) and table_exists(spark, state_path):
        old = {(r[BUCKET], r["rows"], r["content"]) for r in spark.read.parquet(state_path).collect()}
        touched = [r[BUCKET] for r in prints if (r[BUCKET], r["rows"], r["content"]) not in old]
        if not touched:
            return spark.read.parquet(path).where(current).drop(BUCKET)
        src = src.where(F.col(BUCKET).isin(touched))
    hist = snapshot_history(src, key, tracked, valid_from, order_by).withColumn(BUCKET, bucket)
    ensure_checkpoint_dir(spark)
    replace_partitions(hist.checkpoint(eager=True), path, [BUCKET])
    state = spark.createDataFrame(prints, f"{BUCKET} int, rows long, content string")
    state.write.mode("overwrite").parquet(state_path)
    return spark.read.parquet(path).where(current).drop(BUCKET)


CUSTOMER_TRACKED = ("first_name", "last_name", "email", "date_of_birth", "first_order_date",
                    "customer_tier")
ROSTER_TRACKED = ("team_id", "team_name", "developer_name", "developer_email", "is_active")


def customer_snapshot_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the stored customer history from all loads and return it."""
    from metricforge.session import table_path
    from metricforge.sources.catalog import read_source

    hist = refresh_history(spark, read_source(spark, "raw_customers", source_dir),
                           table_path(spark, "customer_history", source_dir), "customer_id",
                           CUSTOMER_TRACKED, "_loaded_at")
    return hist.select("customer_id", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current")


def roster_snapshot_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the stored team membership history and return it."""
    from metricforge.session import table_path
    from metricforge.sources.catalog import read_source

    hist = refresh_history(spark, read_source(spark, "team_members", source_dir),
                           table_path(spark, "roster_history", source_dir), "developer_id",
                           ROSTER_TRACKED, "start_date", order_by=["team_id"])
    return hist.select("developer_id", *ROSTER_TRACKED, "valid_from", "valid_to", "is_current")


# ---------------------------------------------------------------------------
# Retention
# ---------------------------------------------------------------------------

def retention_cutoff(as_of, days: int) -> dt.datetime:
    """The first instant inside a retention period of ``days`` ending at ``as_of``."""
    ts = as_of if isinstance(as_of, dt.datetime) else dt.datetime.combine(
        as_of, dt.time(), tzinfo=runs.UTC)
    return ts - dt.timedelta(days=days)


def apply_retention(df: DataFrame, loaded_at: str = "_loaded_at", days: int = 365, *,
                    as_of=None) -> DataFrame:
    """Rows loaded at or after ``as_of - days``."""
    as_of = as_of if as_of is not None else dt.datetime.now(tz=runs.UTC)
    return df.where(F.col(loaded_at) >= F.lit(retention_cutoff(as_of, days)))


LOAD_DAY = "load_day"


def store_by_load_day(df: DataFrame, path: str, loaded_at: str = "_loaded_at") -> None:
    """Append rows to a raw table kept in one folder for each day of loading."""
    df.withColumn(LOAD_DAY, F.to_date(loaded_at)).write.mode("append").partitionBy(LOAD_DAY).parquet(path)


def purge_expired(spark: SparkSession, path: str, loaded_at: str = "_loaded_at",
                  days: int = 365, *, as_of=None) -> DataFrame:
    """Delete rows loaded before the retention period from the table that
    :func:`store_by_load_day` keeps at ``path``, and return the rest.

    Days that have expired as a whole are replaced by an empty file each; only the
    day in which the period begins is rewritten, if it holds expired rows. Kept days
    aren't touched, so a purge costs what it deletes, and one that stops is finished
    by the next. Readers of the rest don't open the emptied days.
    """
    as_of = as_of if as_of is not None else dt.datetime.now(tz=runs.UTC)
    cutoff = retention_cutoff(as_of, days)
    table = spark.read.parquet(path)
    rows = table.drop(LOAD_DAY)
    expired = table.where((F.col(LOAD_DAY) <= F.lit(cutoff.date())) & (F.col(loaded_at) < F.lit(cutoff)))
    empty = rows.limit(0)  # planned as no rows at all, so that a day takes one task and no Python
    for (day,) in expired.select(LOAD_DAY).distinct().collect():  # one row for each day to purge
        folder = f"{path.rstrip('/')}/{LOAD_DAY}={day}"
        kept = empty
        if day == cutoff.date():
            ensure_checkpoint_dir(spark)
            kept = table.where((F.col(LOAD_DAY) == F.lit(day)) & (F.col(loaded_at) >= F.lit(cutoff))).drop(LOAD_DAY).checkpoint()
        kept.write.mode("overwrite").parquet(folder)
    # Stored from another time zone, a kept row can lie in the day before.
    since = F.lit(cutoff.date() - dt.timedelta(days=1))
    return spark.read.parquet(path).where(F.col(LOAD_DAY).isNull() | (F.col(LOAD_DAY) >= since)).drop(LOAD_DAY)
