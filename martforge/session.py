"""Spark session set-up and the shared folder used for job state."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: UTC wall clock for timestamps, adaptive
# query execution (runtime broadcast choice, partition coalescing and
# skewed-join splitting), streaming state kept in RocksDB so that large
# deduplication state spills to disk, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "martforge",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's default settings.

    On a cluster leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def state_root(spark: SparkSession) -> str:
    """Shared folder for tables, stream checkpoints and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir`` when that is set, else the
    catalog's warehouse folder; both are shared storage on a real cluster.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        root = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the RDD checkpoint folder, setting one under the state root only
    when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{state_root(spark)}/martforge_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


# Whether Spark deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _cleared_shuffles(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for one query whose shuffle files go when it ends.  Otherwise they stay
    until the driver happens to collect its garbage, and fill the disks of a job that
    saves many steps."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_CONF, None)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame keeps the setting that it was made under.
        yield df.select("*")
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            conf.set(SHUFFLE_CLEANUP_CONF, before)


def materialize(df: DataFrame) -> DataFrame:
    """Save ``df`` with a reliable checkpoint in the shared checkpoint folder
    and return the copy with its lineage cut, so later steps read the saved
    rows and a lost executor never forces a replay of earlier rounds."""
    ensure_checkpoint_dir(df.sparkSession)
    with _cleared_shuffles(df) as rows:
        return rows.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and return it read back.

    Like ``materialize``, but the copy's plan is a plain scan.  A checkpoint still
    knows the plan it came from, which grows with every step of a job that joins its
    own earlier results again and again.  Rows may come back in another order.
    """
    folder = f"{state_root(df.sparkSession)}/martforge/stored/{uuid.uuid4().hex}"
    with _cleared_shuffles(df) as rows:
        rows.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
