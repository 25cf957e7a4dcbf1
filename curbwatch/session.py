"""Session settings shared by every job.

Jobs never pick a master; they only pin the behaviour the results depend on
(UTC wall clock) and find the shared folder for checkpoints and job outputs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "curbwatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    `master` is left to spark-submit unless given; adaptive execution stays on
    so shuffle partitions coalesce and skewed joins split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Dates in the data are wall-clock text and receipt times are UTC instants;
    every calendar part is defined in UTC, so the session clock is pinned."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from `spark.checkpoint.dir`.  When it is unset and the session runs
    in local mode, a fresh local folder is made once per Spark context and
    used as its checkpoint folder; on a cluster an unset value is an error,
    because a machine-local folder would not survive the loss of an executor."""
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = _LOCAL_DIRS.get(id(sc))
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running curbwatch jobs")
        path = tempfile.mkdtemp(prefix="curbwatch-")
        _LOCAL_DIRS[id(sc)] = path
        try:
            spark.conf.set(CHECKPOINT_KEY, path)
        except Exception:
            pass
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of `job`."""
    return f"{shared_dir(spark)}/curbwatch/{job}/{uuid.uuid4().hex}"


def ship_module(module) -> None:
    """Serialise the functions of `module` by value when they are sent to
    Python workers, so pandas UDFs defined in curbwatch run on executors
    where the package is not installed."""
    from pyspark import cloudpickle
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
