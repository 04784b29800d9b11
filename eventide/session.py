"""Session settings and the shared work folder.

Every job that writes a table, a checkpoint or a stream's state puts it under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
shared by all executors (HDFS, S3, a network mount), so it is read from the
session and never invented here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  UTC keeps rendered times stable; AQE
# coalesces small shuffles, splits skewed join partitions and turns joins with
# a small measured side into broadcasts at run time; when planning, Spark also
# broadcasts a side whose estimated size is under its threshold.  Scan splits and
# post-shuffle partitions aim at 256 MB, which fits executor memory while
# sorting; a cluster run sets spark.sql.shuffle.partitions to a few times its
# cores and lets AQE coalesce.  Stateful streams fix their number of state
# partitions at the first run, from spark.sql.shuffle.partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "eventide",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``conf`` overrides the defaults; on a cluster pass the shared
    ``spark.checkpoint.dir`` there or in ``spark-defaults.conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local folder would lose
    tables and state when an executor goes away.  In local mode, where every
    executor thread shares one machine, an unset value gets a fresh scratch
    folder for the session.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running jobs that write tables or state"
            )
        value = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set("spark.checkpoint.dir", value)
    return value.rstrip("/")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create folder ``path`` and its parents, on any file system Spark can
    reach."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is
    missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete folder ``path``.  Callers pass only folders that they wrote
    themselves in the same process."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/eventide/{job}/{uuid.uuid4().hex}"
