"""Session helpers: a tuned SparkSession and the shared folders jobs write to.

Jobs never invent machine-local scratch space on a cluster. Durable intermediate state
(closure frontiers, refreshed tables, run records) goes below the checkpoint folder the
cluster names in ``spark.checkpoint.dir``; an explicit ``spark.viewdelta.output.dir`` setting
overrides where finished outputs land.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.viewdelta.output.dir"
# Folders that ``new_run_dir`` has named in this process.
_own_run_dirs: set[str] = set()


def build_session(master: str | None = None, app_name: str = "viewdelta",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off.

    Adaptive execution matters here: closure frontiers range from a handful of keys to whole
    tables, so the join strategy (broadcast versus shuffle) and skew splitting are decided at
    run time from the real sizes rather than guessed up front.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (seen seed keys, hourly counts) lives in RocksDB, off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, configuring it only when unset.

    The setting is read from the session (``SparkContext.getCheckpointDir`` or
    ``spark.checkpoint.dir``). Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, because a node-local folder would not
    survive the loss of that node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for viewdelta jobs")
        configured = tempfile.mkdtemp(prefix="viewdelta-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run used, below the checkpoint root, for intermediate state."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{checkpoint_root(spark)}/viewdelta/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"
    _own_run_dirs.add(path)
    return path


def discard_run_dir(spark: SparkSession, path: str) -> None:
    """Delete intermediate state that nothing reads any more.

    Only a folder that :func:`new_run_dir` named in this process is deleted; any other is left alone.
    """
    if path in _own_run_dirs:
        _own_run_dirs.discard(path)
        _file_system(spark, path).delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path), True)


def output_root(spark: SparkSession) -> str:
    """Where finished tables and run records go: ``spark.viewdelta.output.dir``, else below the folder
    that ``spark.checkpoint.dir`` names. Later sessions find them there, so a refresh carries on from
    the last successful run. Only a session without either setting keeps them to itself.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{shared.rstrip('/')}/viewdelta-output"


def state_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """The folder in which a job keeps its progress on these inputs from one call to the next."""
    tag = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{name}/{tag}"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder for one written result of ``name``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, through the Hadoop file system the path names."""
    return _file_system(spark, path).exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))
