"""Spark session settings and the shared working folder.

Jobs that land data, keep streaming state or cut lineage write below the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Small open cost so that scans of a few large files are split by row
    # group across all cores instead of one task per file.
    "spark.sql.files.openCostInBytes": "262144",
}


#: Folders made for local sessions without the setting, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "tickline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``spark.sql.session.timeZone`` must be UTC: instants in the fetch log are
    stored as UTC and fetch-health windows are aligned to the UTC clock.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for landed data, state and checkpoints.

    Read from the session; set only when unset on a local master, as in tests.
    A cluster session without ``spark.checkpoint.dir`` is a configuration
    error, because a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_ROOTS.get(spark.sparkContext.applicationId)
    root = root or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tickline-")
    _LOCAL_ROOTS[spark.sparkContext.applicationId] = root
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder below the shared root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` does).

    Needed only by steps that run Python inside tasks (the CSV file writer,
    pandas UDFs). Done once per Spark context; skipped when workers can
    already import the installed package.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tickline_shipped", False):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tickline-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "tickline"), "zip", os.path.dirname(package_dir), "tickline")
    sc.addPyFile(archive)
    sc._tickline_shipped = True
