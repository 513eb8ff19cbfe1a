"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects; a cluster launcher may override the partition count.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tallyspark", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the reports are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Layout of the written tables and job state; a change of layout gets a new
# folder, so state written by another layout is never read back.
STATE_LAYOUT = "layout-2"


def work_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder for written tables, job state and stream progress.

    An explicit ``root`` wins; otherwise the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), else the session's warehouse folder, so that
    every executor and a restarted job see the same files.  A machine-local
    default is never invented.
    """
    if root:
        return root.rstrip("/")
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return f"{conf_dir.rstrip('/')}/tallyspark/{STATE_LAYOUT}"
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return f"{ctx_dir.rstrip('/')}/tallyspark/{STATE_LAYOUT}"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return f"{warehouse.rstrip('/')}/tallyspark/{STATE_LAYOUT}"
    raise ValueError("no shared folder to write to: pass root= or set spark.checkpoint.dir")


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Point DataFrame.checkpoint() at the shared folder if nothing else has."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/_lineage")
