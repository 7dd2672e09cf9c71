"""Session helpers and the shared work folder.

Jobs that persist tables, cut lineage or keep streaming state write under
one shared folder: the folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh folder of its own,
so tests and single-machine runs work out of the box; on a cluster the
setting is required, because a machine-local folder is not visible to the
executors and does not survive the loss of the machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tendero") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for "
            "checkpoints and persisted tables"
        )
    folder = tempfile.mkdtemp(prefix="tendero-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_root(spark: SparkSession) -> str:
    """Root of the persisted tables, beside the session's checkpoints."""
    return checkpoint_dir(spark).rstrip("/") + "/tendero"


def lasting_root(spark: SparkSession) -> str:
    """Root of the tables that later applications read again.

    It lies in the folder that ``spark.checkpoint.dir`` names, not in the
    subfolder that Spark makes there for each application. Without the setting
    it lasts as long as the session.
    """
    named = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return f"{named.rstrip('/')}/tendero" if named else work_root(spark)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder under the work root."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` does).

    Jobs that run pandas functions on executors call this first. The
    package is zipped once per application and added with ``addPyFile``;
    Spark distributes the archive to every executor.
    """
    import os
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tendero-code-")
    archive = shutil.make_archive(
        os.path.join(staging, "tendero"), "zip", root_dir=os.path.dirname(package_dir), base_dir="tendero"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)
