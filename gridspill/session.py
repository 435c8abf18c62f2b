"""Session settings the jobs rely on, and where stored tables live."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Every instant is handled in UTC; local calendars are derived explicitly.
SESSION_TIME_ZONE = "UTC"
# Local calendar of the grid operator, used by every local-day or local-hour field.
GRID_TIME_ZONE = "America/Los_Angeles"

# Folder of the table store under the shared checkpoint folder. The version
# changes whenever the stored layout does, so older state is never resumed.
STORE_SUBDIR = "gridspill/store-v1"


def build_session(app_name: str = "gridspill", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so shuffle partitions coalesce and skewed
    joins split at run time; the UI is off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": SESSION_TIME_ZONE,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Stream state (one entry per region-hour) lives in RocksDB, off the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Remove checkpoint files of DataFrames that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Make offset-free parsing, hour truncation and UTC dates follow UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder when one was set with
    ``SparkContext.setCheckpointDir``, and in local mode to a new temporary
    folder. On a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine: a fresh local folder is shared by every executor thread.
        root = tempfile.mkdtemp(prefix="gridspill-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all "
            "executors, or pass an explicit store root")
    return root.rstrip("/")


def store_root(spark: SparkSession, root: str | None = None,
               source_dir: str | None = None) -> str:
    """Folder holding the stored tables, models and job state.

    An explicit ``root`` wins. Otherwise tables live in a subfolder of the
    shared checkpoint folder, which survives the loss of any executor, with
    one namespace per source folder so progress logs, stream checkpoints and
    models of different landing folders never mix.
    """
    if root:
        return root.rstrip("/")
    base = f"{checkpoint_root(spark)}/{STORE_SUBDIR}"
    if source_dir is None:
        return base
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{digest}"
