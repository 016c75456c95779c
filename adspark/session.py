"""Session helpers: building a session and locating shared folders.

Jobs never invent machine-local paths on a cluster. Checkpoints go to the
folder named by ``spark.checkpoint.dir``; outputs go to ``adspark.output.dir``
or, when that is unset, to the session's warehouse folder. Only a local-mode
session without a checkpoint folder gets a fresh temporary one.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "adspark.output.dir"
JDBC_URL_CONF = "adspark.jdbc.url"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "adspark", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and UTC time; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def session_with(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """A session on the same context with the settings of ``spark`` and ``conf``; ``spark`` itself stays as it is."""
    other = spark.newSession()
    for key, value in {**spark.conf.getAll, **conf}.items():
        if other.conf.get(key, None) != value and (other.conf.isModifiable(key) or not key.startswith("spark.")):
            other.conf.set(key, value)
    return other


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up on the context for ``DataFrame.checkpoint``.

    Reads ``spark.checkpoint.dir`` (or the context's folder). A local session
    without one gets a new temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="adspark-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for stored tables and exports."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark) and not spark.sparkContext.getConf().get("spark.sql.warehouse.dir"):
        raise RuntimeError("set adspark.output.dir or spark.sql.warehouse.dir to a folder shared by all executors")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/adspark"


def store_dir(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of a stored table that is kept for one source folder."""
    return f"{output_root(spark)}/stores/{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Gives executors a copy of this package, for jobs with Python functions; once per Spark context."""
    sc = spark.sparkContext
    package = Path(__file__).resolve().parent
    if getattr(sc, "_shipped_package", None) != package.name and package.is_dir():
        target = Path(tempfile.mkdtemp(prefix=f"{package.name}-code-")) / package.name
        sc.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
        sc._shipped_package = package.name


def run_id() -> str:
    """A sortable, unique name for one write: UTC time then a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder that does not exist yet, for one write of ``name``."""
    return f"{output_root(spark)}/{name}/run-{run_id()}"
