"""Session construction and the shared working folder.

Jobs that write tables, models or stream checkpoints need a folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; ridewise reads it from the session and never invents
a machine-local one there.  Only a local-mode session without the setting gets
a fresh folder under the system temp directory, which is what tests do.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# Settings for large inputs and long-running streams: scan splits, the size
# adaptive execution aims at when it coalesces or splits shuffle partitions,
# and the state store.  Applied only where the launch configuration leaves
# them unset.
SIZING_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    # Monitors that count every late record keep state for every window they
    # have seen; RocksDB keeps it off the executor heap and checkpoints it
    # incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "ridewise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on.

    ``spark.sql.shuffle.partitions`` is left to the caller: set it to about
    the largest shuffle of a job divided by 256 MB, and adaptive execution
    coalesces the stages that shuffle less.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    launched = spark.sparkContext.getConf()
    for key, value in SIZING_CONF.items():
        if not launched.contains(key) and key not in (conf or {}):
            spark.conf.set(key, value)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    value = spark.sparkContext.getCheckpointDir()
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by the cluster for tables, models and checkpoints."""
    found = _configured_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="ridewise-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, below the shared folder."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python functions on the executors import ridewise, once per application.

    Needed where the package is only on the machine that starts the job.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="ridewise-"), "ridewise")
        context.addPyFile(shutil.make_archive(
            archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(context.applicationId)
