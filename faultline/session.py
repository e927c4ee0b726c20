"""Session helpers: the shared work folder and a session builder for local use."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write models, quarantine tables and training state below it, so every
    executor can read them back after a failure. It must be set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        # A local session runs on one machine, so a fresh local folder is shared by all tasks.
        import tempfile

        root = use_checkpoint_dir(spark, tempfile.mkdtemp(prefix="faultline-ck-"))
    return root.rstrip("/")


def use_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``folder`` unless the session already names one."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, job: str, workspace: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``<workspace or checkpoint root>/<job>/<run id>``."""
    base = (workspace or checkpoint_root(spark)).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "faultline") -> SparkSession:
    """A local session with the settings the library is tuned for (AQE on, UTC, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def at_once(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """The results of ``jobs``, run at the same time, so that one that keeps few tasks busy holds up no other."""
    with ThreadPool(len(jobs)) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda job: job()), jobs, chunksize=1)


def spread(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` partitioned by ``keys`` into at least ``tasks`` parts, if that is more than the session's usual number."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows.repartition(*keys)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python inside tasks (Arrow-batched training steps, the
    vector-text renderer) need the package on the executors. It is zipped on
    the driver and distributed with ``SparkContext.addPyFile``; clusters that
    install the package on every node may skip this.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="faultline-pkg-")
    archive = os.path.join(folder, "faultline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
