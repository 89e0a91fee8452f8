"""Session settings the register jobs rely on, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every register job expects.  Adaptive execution re-plans joins
# from measured sizes and splits skewed shuffle partitions; a session time
# zone of UTC keeps the landing timestamps as delivered.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on a session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or publish intermediate tables write below it.
    Raises if the session names none: on a cluster the folder must be a
    shared one chosen by whoever runs the job.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return d


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's published tables, below the checkpoint folder.

    When the session names no checkpoint folder and runs in local mode, a
    local temporary folder is created and set as the checkpoint folder;
    on a cluster the shared folder must be configured.
    """
    import tempfile
    import uuid

    try:
        base = checkpoint_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        base = tempfile.mkdtemp(prefix="regledger-")
        spark.sparkContext.setCheckpointDir(base)
        base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
