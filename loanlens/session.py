"""Session helpers: building a session and locating shared storage.

Jobs that write tables or cut lineage read their locations from the session
itself (``spark.sql.warehouse.dir`` and ``spark.checkpoint.dir``), so on a
cluster they land in the shared folders the cluster names. Only a session that
leaves them unset (a test or a laptop run) gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "loanlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ANSI mode stays on so that unparseable months and numbers raise instead of
    turning into NULL; the session time zone is UTC because every timestamp the
    jobs produce is zone-less. Master and shuffle partitions are left to the cluster unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names, the same in every application.

    Spark itself writes checkpoints to a new random folder below it each time, so whatever a
    restart has to find again goes by this path. Only a local session that leaves the setting unset
    (a test or a laptop run) gets a private folder; on a cluster that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="loanlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    return _local_path(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Let ``DataFrame.checkpoint`` write below :func:`checkpoint_root`; return that folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder under which jobs store their tables (the session warehouse)."""
    return _local_path(spark.conf.get("spark.sql.warehouse.dir"))


def _local_path(path: str) -> str:
    return path.rstrip("/")


def new_run_id() -> str:
    """A unique, sortable name for one run's output folder."""
    import datetime as _dt
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
