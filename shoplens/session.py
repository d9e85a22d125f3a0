"""Session construction and the shared work folder.

Jobs that write tables (bronze/silver refreshes, CSV landing, streaming sinks and
checkpoints) place them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared storage on a cluster; this module only reads the setting.
"""

from __future__ import annotations

import hashlib
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size rather than to the core count, so
    # a high spark.sql.shuffle.partitions suits both small and very large inputs.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution, UTC session time and the RocksDB state store."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local session (``local[...]`` master) that
    leaves it unset gets a new temporary folder for the life of the application, which
    also becomes its RDD checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder (for example an "
            "object-store prefix) before running jobs that write tables")
    app = sc.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="shoplens-")
        sc.setCheckpointDir(f"{_LOCAL_FALLBACK[app]}/rdd-checkpoints")
    return _LOCAL_FALLBACK[app]


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of ``job`` for one landing folder, the same in every run.

    A rerun replaces the tables there, and a restarted stream finds its checkpoint.
    """
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/shoplens/{job}/{source}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shoplens/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application.

    Call it before handing Spark a Python function that imports the package, so that it need
    not be installed on the executors.
    """
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        package = Path(__file__).resolve().parent
        archive = f"{tempfile.mkdtemp(prefix='shoplens-')}/shoplens"
        spark.sparkContext.addPyFile(
            shutil.make_archive(archive, "zip", package.parent, package.name))
        _SHIPPED.add(app)
