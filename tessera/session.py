"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  Adaptive execution re-plans joins from
# measured shuffle sizes (broadcasting only sides that really are small) and
# splits skewed join partitions; the session time zone keeps timestamp
# handling independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Path under the cluster's shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``; every executor must
    be able to read it, so a machine-local fallback is never invented here.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that keep state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, *parts) if parts else base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (never reused, never removed)."""
    return work_dir(spark, "tessera-runs", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder.

    Used where a plan would otherwise grow with every iteration of a loop;
    a reliable checkpoint survives the loss of the executors that computed it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Operators that run Python on executors (HTML extraction, literal
    parsing, fuzzy scoring) call this.  The package is zipped in memory,
    written through Hadoop's file system API into the shared checkpoint
    folder and added with ``addPyFile``, so no machine-local folder is
    involved.  Clusters that install the package on every executor can skip
    it by setting ``tessera.ship=false``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or spark.conf.get("tessera.ship", "true") == "false":
        return
    import io
    import zipfile
    here = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(here)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(here):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, root))
    target = os.path.join(work_dir(spark, "tessera-package", uuid.uuid4().hex), "tessera.zip")
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
