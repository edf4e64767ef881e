"""Where jobs keep the tables they write, and a session builder for local runs.

Jobs write their stages, quarantines and reports below the folder that the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so written tables survive the loss of any one of them.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (one machine, so a local
    folder is shared by every task), a fresh folder is made and registered as
    the checkpoint folder (the setting itself is fixed at start-up). On a cluster an unset setting
    is an error, since a machine-local folder would not survive executor loss.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="textlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


_RUN_DIRS: set[str] = set()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder below ``work_dir`` for one run of one job."""
    path = f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
    _RUN_DIRS.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate tables that ``run_dir`` named in this process."""
    if path not in _RUN_DIRS:
        raise ValueError(f"not a folder of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _RUN_DIRS.remove(path)


def local_session(cores: int | None = None, app: str = "textlens") -> SparkSession:
    """A local session configured as the library expects (UTC, AQE, no UI)."""
    cores = cores or int(os.environ.get("TEXTLENS_CORES", "8"))
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors' Python workers (once per session).

    Operators that run Python on executors (Pandas UDFs, ``mapInPandas``)
    call this before building their plan. The package is zipped into the
    shared work folder when it is a local path, else into a driver-side
    staging folder, and distributed by Spark's ``addPyFile``.
    """
    import hashlib
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    files = []
    for folder, _, names in os.walk(package_dir):
        for name in sorted(names):
            if name.endswith(".py"):
                files.append(os.path.join(folder, name))
    digest = hashlib.sha1()
    for path in sorted(files):
        with open(path, "rb") as fh:
            digest.update(path.encode() + fh.read())
    shared = work_dir(spark)
    staging = shared if "://" not in shared or shared.startswith("file:") else tempfile.mkdtemp(prefix="textlens-code-")
    staging = staging.replace("file://", "").replace("file:", "")
    os.makedirs(f"{staging}/code", exist_ok=True)
    target = f"{staging}/code/textlens-{digest.hexdigest()[:12]}.zip"
    if not os.path.exists(target):
        parent = os.path.dirname(package_dir)
        with zipfile.ZipFile(target, "w") as zf:
            for path in files:
                zf.write(path, os.path.relpath(path, parent))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
