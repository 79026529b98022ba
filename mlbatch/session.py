"""Session helpers: checkpoint location and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE coalesces small shuffles and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own, so that single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="mlbatch-checkpoint-")
    sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/mlbatch/{name}-{uuid.uuid4().hex[:12]}"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the checkpoint root, for results a rerun may reuse."""
    return "/".join([checkpoint_root(spark), "mlbatch", *parts])


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` or plain path, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system so remote stores work."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of a table's files (names, sizes, modification times).

    Cached intermediate results are keyed by it, so a changed input never reuses stale work.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        parts.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def job_session(app_name: str) -> SparkSession:
    """The session of a submitted job: the active one, else one with the submitted master.

    spark-submit starts Python with a gateway to its own JVM, which holds the master and settings;
    only a program started by itself gets a local session.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        builder = SparkSession.builder.appName(app_name)
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        return builder.getOrCreate()
    return build_local_session(app_name)


def build_local_session(app_name: str = "mlbatch", cores: str = "*") -> SparkSession:
    """A local session with the recommended settings, for command-line runs on one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", os.environ.get("MLBATCH_SHUFFLE_PARTITIONS", "8"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark
