"""Session settings the library relies on, and where its tables live.

All times are UTC: hour buckets, calendar days and parsed log times are taken
in the session time zone, so every entry point pins it to UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def local_session(cores: str = "*", shuffle_partitions: int = 8,
                  app_name: str = "meterpulse") -> SparkSession:
    """A local session configured like a small cluster, for tests and benchmarks."""
    spark = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.execution.arrow.pyspark.enabled", "true")
             .config("spark.driver.memory", "8g")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder below which jobs keep their tables.

    The deployment names it in ``spark.checkpoint.dir``. A session that runs in
    one local process may leave it out and gets a private folder; a cluster
    session without it is refused, as its executors share no other folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterpulse-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/meterpulse/{job}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Operators that run Python inside tasks (pandas UDFs, ``mapInPandas``)
    refer to functions of this package; the package is zipped once per
    application and handed to Spark, which copies it to each executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="meterpulse-pkg-")
    archive = os.path.join(out_dir, "meterpulse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def spread_for_python(df, *keys):
    """Spread rows bound for per-row Python work over every executor core.

    These stages are CPU-bound on few bytes, so adaptive execution would
    coalesce them into a single task; a fixed partition count keeps them
    parallel, hashed on ``keys`` when given.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *keys) if keys else df.repartition(n)
