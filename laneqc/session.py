"""Spark session settings and the shared output folder.

Jobs that write tables or checkpoints put them below the folder the cluster
names in ``spark.checkpoint.dir``.  The library reads that setting and only
makes its own folder for a local-mode session that names none.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrameReader, SparkSession

# Settings every laneqc job expects; they are safe defaults on a cluster too.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "laneqc", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the laneqc defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session beside ``spark`` with its settings and the given ones; those of ``spark`` stay as they are."""
    own = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def folder_reader(spark: SparkSession) -> DataFrameReader:
    """``spark.read`` for folders with very many folders below them.

    Spark lists up to 10,000 folders in a task each, and starting these tasks takes longer than the listing.
    """
    return session_with(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "100"}).read


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from the session: the SparkContext checkpoint folder, else the
    ``spark.checkpoint.dir`` setting.  A local-mode session without either
    gets a fresh temporary folder (one machine is the whole cluster there);
    on a cluster the job fails instead, because a folder only one machine
    sees would lose data when executors move.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="laneqc-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and job output"
        )
    return folder.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/laneqc/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which ``job`` keeps its tables and progress for the facility below ``root``.

    It is the same for every run, so a later run continues where an earlier one stopped.
    """
    return f"{shared_dir(spark)}/laneqc/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
