"""Session settings and the shared work folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a warehouse build wants on any cluster: adaptive execution re-plans
# joins from runtime sizes, coalesces small shuffle partitions and splits
# skewed ones; timestamps are read and written without a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "martforge",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``shuffle_partitions`` should be sized so one partition is roughly
    100-200 MB of shuffle data at the target volume; adaptive execution then
    merges partitions that turn out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or set
    with ``SparkContext.setCheckpointDir``).

    Tables that cut lineage or carry state between runs live below it, never in
    a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/martforge/{job_name}-{uuid.uuid4().hex[:12]}"
