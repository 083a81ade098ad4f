"""Session helpers: configuration defaults and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text rules are CPU-bound: keep small shuffle outputs spread over the cores
    # instead of letting AQE merge them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cuvee",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and job outputs.

    Uses ``spark.checkpoint.dir`` as the cluster names it. Only a session with a
    ``local`` master may do without: a fresh folder is then created once per process.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not conf:
        conf = _LOCAL_WORK.get("dir")
        if conf is None:
            conf = tempfile.mkdtemp(prefix="cuvee-")
            _LOCAL_WORK["dir"] = conf
    if "rdd" not in _LOCAL_WORK:
        sc.setCheckpointDir(os.path.join(conf, "rdd"))
        _LOCAL_WORK["rdd"] = conf
    return conf


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused subfolder of the work folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Python tasks (the HTML repair pass and the similarity scorer) import the
    package on the executors; a zip of it is added with ``addPyFile`` unless
    the executors already have it on their path.
    """
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="cuvee-pkg-")
    target = os.path.join(folder, "cuvee.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def spread(df):
    """Spread rows over all cores before CPU-heavy row-local work.

    A small table stored as one Parquet row group scans as one partition; when
    the input has fewer partitions than the cluster has cores it is
    repartitioned round-robin. Nothing is cached. Inputs with more partitions
    and streams pass through untouched; results never depend on it.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
