"""Session helpers: local sessions for development and shared work folders.

Jobs that must write (cleaned tables, stream checkpoints, saved models) put
their output under the cluster's shared checkpoint folder, which the session
names in ``spark.checkpoint.dir``.  A job never invents a machine-local path;
only :func:`local_session` (for development and tests) sets one when the
setting is missing.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library should run with: adaptive execution
# re-plans joins and partition counts at runtime and splits skewed join keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A local session for development and tests, with a scratch checkpoint folder."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder; a local session without one gets a scratch folder.

    Executors of a cluster cannot share such a folder, so there the setting must be given.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; a cluster needs a folder that its executors share")
        configured = tempfile.mkdtemp(prefix="strata-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/strata/{job}/{uuid.uuid4().hex}"
    files, folder = _hadoop_path(spark, path)
    files.mkdirs(folder)
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used before iterative work (model fitting, searches): each later job plans
    against a short lineage, and a lost executor re-reads the stored partitions
    instead of recomputing the whole plan.
    """
    return df.checkpoint(eager=True)


def compact(df, rows: int = 20_000):
    """The same rows in no more partitions than they need: one for each core, or for every ``rows`` rows.

    Used on stored tables before fits of many short passes, where each partition costs a
    task, and a message to the driver, in every pass.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows)))


def model_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of a job's saved model for one source folder, under the shared folder.

    Training jobs overwrite it; scoring jobs load from it, so a model is trained
    once and scored many times.
    """
    import hashlib

    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/strata/models/{job}/{digest}"


def _hadoop_path(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as its own object."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = _hadoop_path(spark, path)
    return files.exists(found)
