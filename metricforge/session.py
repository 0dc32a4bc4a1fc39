"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_SHARED_DIR_KEY = "metricforge.shared_dir"


def build_session(master: str | None = None, app_name: str = "metricforge",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    UTC session time zone (all dates are UTC dates of instants), adaptive
    execution with partition coalescing and skew-join splitting. Spark removes
    a checkpoint's files once nothing refers to it any more.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, checkpoints and stream state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder of its own.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get(_SHARED_DIR_KEY, None)
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="metricforge-")
    spark.conf.set(_SHARED_DIR_KEY, path)
    spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def warehouse_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Folder of the tables built from one source location:
    ``<shared dir>/warehouse/<tag>``, the tag being a short hash of the
    location, so builds from different locations never share state."""
    base = shared_dir(spark) + "/warehouse"
    if source_dir is None:
        return base + "/default"
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/{tag}"


def table_path(spark: SparkSession, name: str, source_dir: str | None = None,
               root: str | None = None) -> str:
    """Location of a stored table: ``<root>/<name>``, root defaulting to the
    warehouse of ``source_dir``."""
    base = root.rstrip("/") if root else warehouse_root(spark, source_dir)
    return f"{base}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
