"""Session construction and shared work folders.

Jobs that cut lineage (iterative graph work) or stage data before a replace need a
folder every executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``); the jobs read
it from the session.  Only when the session names none, as in a local run, is a
private folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "bidlens", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on.

    Adaptive query execution re-plans joins at runtime: a join side that turns out
    small becomes a broadcast, skewed shuffle partitions (one app id or one device can
    hold a large share of the log) are split, and small partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data.

    Uses the session's checkpoint folder when one is set.  A local session without one gets
    a private folder; on a cluster, where executors could not see it, this is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidlens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (needed by pandas-based steps).

    Clusters normally install the package or pass it with ``--py-files``; set
    ``spark.bidlens.shipPackage=false`` there.  Otherwise a zip of the package, built on
    the driver, is added to the session once and Spark distributes it.
    """
    import os
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED or spark.conf.get("spark.bidlens.shipPackage", "true") == "false":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="bidlens-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "bidlens"), "zip",
                                  os.path.dirname(package_dir), os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
