"""Session construction and the shared work folder.

Jobs that must write (models, archives, checkpoints, snapshots) write below
the folder named by ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage.  Only a local-mode session without the setting gets
a fresh temporary folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "roadpulse", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    Arrow transfer for the few pandas steps, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for everything the jobs write.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on its context).  When neither is set and the session runs in
    local mode, a new temporary folder becomes the context's checkpoint
    folder, so later jobs of the same session find the same place.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage; "
            "the jobs write models, archives and checkpoints below it")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return "/".join([work_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work folder that no earlier run has used."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


# ------------------------------------------------------------ versioned outputs
#
# Jobs that "replace" an output (the gold table, saved models, exported graph,
# per-batch snapshots) never delete what is there: each write goes to a new
# version folder below the output's base path, and readers take the newest one
# that was finished.

VERSION_PREFIX = "v="


def new_version(base: str) -> str:
    """A new, sortable version folder below ``base``."""
    import time

    return f"{base.rstrip('/')}/{VERSION_PREFIX}{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"


def _storage(spark: SparkSession, path: str):
    """The path and its file system, whichever store it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; an error if there is nothing."""
    p, fs = _storage(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(path)
    return fs.getFileStatus(p).isDirectory()


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether the write of the output folder ``path`` came to its end."""
    p, fs = _storage(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def finish(spark: SparkSession, path: str) -> None:
    """Mark an output that consists of several folders as complete."""
    p, fs = _storage(spark, f"{path}/_SUCCESS")
    fs.create(p, True).close()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    p, fs = _storage(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest finished version folder below ``base``, or None when there is none."""
    for name in reversed(child_names(spark, base)):
        path = f"{base.rstrip('/')}/{name}"
        if name.startswith(VERSION_PREFIX) and is_finished(spark, path):
            return path
    return None


def finished_versions(spark: SparkSession, base: str) -> list[str]:
    """All finished version folders below ``base``, oldest first."""
    paths = [f"{base.rstrip('/')}/{name}" for name in child_names(spark, base) if name.startswith(VERSION_PREFIX)]
    return [path for path in paths if is_finished(spark, path)]


# ------------------------------------------------------------- micro-batch outputs
#
# Each attempt at a batch writes a version folder of its own below ``batch_id=<b>``.
# Files of an attempt that broke off are never read, so a retry can't double rows.

def _batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch's output; nothing happens if an earlier attempt finished it.

    A retried batch has the same input, so its finished output is still right.
    """
    base = _batch_folder(folder, batch_id)
    if latest_version(df.sparkSession, base) is None:
        df.write.parquet(new_version(base))


def read_batch(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The finished output of one micro-batch; an error if there is none."""
    path = latest_version(spark, _batch_folder(folder, batch_id))
    if path is None:
        raise FileNotFoundError(f"PATH_NOT_FOUND: {_batch_folder(folder, batch_id)} has no finished output")
    return spark.read.parquet(path)


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the micro-batches with a finished output below ``folder``, in order."""
    ids = sorted(int(name.removeprefix("batch_id=")) for name in child_names(spark, folder) if name.startswith("batch_id="))
    return [b for b in ids if latest_version(spark, _batch_folder(folder, b))]


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The finished outputs of all micro-batches below ``folder``, with their ``batch_id``."""
    paths = [latest_version(spark, _batch_folder(folder, b)) for b in finished_batches(spark, folder)]
    return spark.read.option("basePath", folder).parquet(*paths).drop(VERSION_PREFIX.rstrip("="))
