"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "tillroll") -> SparkSession:
    """A local session with adaptive execution, a checkpoint folder and no web UI."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in _SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    session = builder.getOrCreate()
    checkpoint_dir(session)
    return session


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    The folder is taken from the SparkContext or from ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a fresh temporary folder; on
    a cluster the setting must name shared storage, so its absence is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that lineage can be cut reliably")
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for written intermediate tables, under the checkpoint folder."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tillroll-work/{name}-{uuid.uuid4().hex[:12]}"


def fit_tasks(spark: SparkSession, rows: int, rows_per_task: int = 500_000, split_mb: int = 16) -> None:
    """Have the session cut reads and shuffles of a table with ``rows`` rows finely enough.

    A task's memory then stays the same however long the table is. Well-packed files hold
    millions of rows in a split of Spark's default size, so splits get ``split_mb`` at most.
    Adaptive execution puts small shuffle partitions together again, up to the same size, as
    joins and sorts need many times that in memory. A finer number of these partitions and
    sizes other than Spark's defaults stay as they are.
    """
    shuffles = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    parts = -(-rows // rows_per_task)
    if parts > int(spark.conf.get(shuffles, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(shuffles, str(parts))
    for size, default_mb in (("spark.sql.files.maxPartitionBytes", 128),
                             ("spark.sql.adaptive.advisoryPartitionSizeInBytes", 64)):
        if spark.conf.get(size) in (f"{default_mb << 20}b", str(default_mb << 20), f"{default_mb}MB"):
            spark.conf.set(size, str(split_mb << 20))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Steps that run Python on executors (workbook decoding) pickle functions of
    this package by reference. A cluster job ships the package with
    ``--py-files`` or installs it on the executors; a local session started
    from elsewhere gets a zip of the package added once per SparkContext.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tillroll-pyfiles-"), "tillroll.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def in_parallel(fn: Callable, items: Iterable, workers: int = 8) -> list:
    """Run ``fn`` over ``items`` from several driver threads; Spark runs their jobs at once.

    Small independent writes then share the cluster instead of queueing.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))
