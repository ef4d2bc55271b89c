"""Session helpers: the shared folder for materialised tables and a local session for tests."""

from __future__ import annotations

import os
import tempfile
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("foldwise")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")  # a call to the JVM per expression
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables this library materialises.

    It is the cluster's ``spark.checkpoint.dir``. A local session without that setting gets a fresh
    folder, installed as its checkpoint directory; on a cluster its absence is an error, since
    executors don't share local folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        try:
            current = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            current = None
    if not current:
        if not sc.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="foldwise-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """A folder under the shared work folder, unique to this process run."""
    return f"{work_dir(spark)}/foldwise-{_RUN_ID}/{name}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written table, not from the
    raw inputs) and lets several consumers share one Python stage instead of re-running it.
    """
    spark = df.sparkSession
    path = table_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_steps(spark: SparkSession, analysis: object, *steps: tuple[str, ...]) -> None:
    """Build the named tables of an analysis, those of one step at the same time.

    A chain of small jobs leaves most of a cluster idle; independent chains fill it together. Tables
    that several chains need belong in an earlier step, or each chain builds its own. The first error of
    a step is raised once all its jobs have ended.
    """
    for names in steps:
        with ThreadPoolExecutor(len(names)) as pool:
            started = [pool.submit(inheritable_thread_target(spark)(getattr), analysis, name) for name in names]
        for one in started:
            one.result()


def set_aside(df: DataFrame, name: str) -> str:
    """Write rows that a query left out, with their reason, and return the folder.

    It is ``<shared folder>/foldwise-set-aside/<name>/<time of the call>-<suffix>``, so the newest
    one sorts last.
    """
    path = f"{work_dir(df.sparkSession)}/foldwise-set-aside/{name}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def output_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """Folder for a writer: ``base/name`` when given, else a fresh folder in the work folder."""
    if base:
        return os.path.join(base, name)
    return table_path(spark, name)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Model kernels run in Python workers. With a local work folder (a local or test session)
    a zip of the package is written there and added with ``addPyFile``. When the work folder
    is remote storage (``hdfs://``, ``s3a://`` ...), the package is expected on the executors
    already, shipped at submit time with ``--py-files`` or installed in their environment.
    """
    with _SHIPPING:
        if spark.sparkContext.applicationId not in _SHIPPED:
            _ship(spark)


def _ship(spark: SparkSession) -> None:
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    root = os.path.dirname(os.path.abspath(__file__))
    target_dir = table_path(spark, "package")
    if target_dir.startswith("file:"):
        target_dir = target_dir[len("file:"):]
    elif "://" in target_dir:
        _SHIPPED.add(app)
        return
    os.makedirs(target_dir, exist_ok=True)
    archive = os.path.join(target_dir, "foldwise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
