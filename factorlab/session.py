"""Spark session helpers and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "factorlab", checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured the way the library expects (AQE on, UTC, no UI).

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` (a shared folder on a cluster).
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every job that cuts lineage or keeps reusable stage output writes below it.
    It must be a shared file system path on a cluster; the library never picks
    a machine-local folder on its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(tests set their own scratch folder)")
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into ``spark.checkpoint.dir``.

    Survives executor loss (unlike a local checkpoint) and truncates the plan
    so later stages do not recompute long chains of windows and joins.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd-{uuid.uuid4().hex}")
    return df.checkpoint(eager=True)
