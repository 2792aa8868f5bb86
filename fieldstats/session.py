"""Spark session defaults and the shared working folder.

Jobs that persist something (the processed table, a model, a stream sink and
its checkpoint) write under one shared folder. It is the cluster's checkpoint
folder, read from the session (``spark.checkpoint.dir`` or the folder set with
``SparkContext.setCheckpointDir``), so every executor sees it.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "fieldstats",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI.

    The master and the number of shuffle partitions stay as the launcher set
    them unless they are given here.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # De-duplication state grows with the stream: keep it in RocksDB,
        # off the JVM heap, with changelog checkpoints.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for persisted job output.

    Raises when the session names none: a machine-local fallback would break
    on a cluster, so the caller has to configure one.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that persist data"
        )
    return folder.rstrip("/")


def dataset_folder(spark: SparkSession, data_dir: str, kind: str) -> str:
    """A stable sub-folder of the shared folder for one input data folder.

    Jobs that hand results to each other (train -> evaluate, clean ->
    dashboard) find them here without passing paths around. A URI names the
    same folder from any working directory; a plain local path is completed.
    """
    is_uri = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", data_dir)
    place = data_dir.rstrip("/") if is_uri else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/fieldstats/{tag}/{kind}"


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, never-used sub-folder of the shared folder."""
    return f"{shared_folder(spark)}/fieldstats/runs/{kind}-{uuid.uuid4().hex[:12]}"
