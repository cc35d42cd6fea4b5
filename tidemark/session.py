"""Session helpers: a tuned SparkSession and the shared work folder.

Every job that writes (warehouse tables, extracts, quarantine tables,
streaming checkpoints) writes below ``work_root(spark)``, which is the folder
the cluster names in ``spark.checkpoint.dir``. Only when that setting is
absent (a laptop, a unit test) is a private temporary folder created and
registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ALL_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def build_session(
    master: str | None = None,
    app_name: str = "tidemark",
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the tidemark jobs.

    Adaptive execution re-plans joins at runtime: a side whose measured size
    is under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, skewed
    sort-merge partitions are split, and small shuffle partitions are
    coalesced. ``requireAllClusterKeysForCoPartition=false`` lets a join on
    (symbol, date) reuse a partitioning on symbol alone, which saves one
    exchange in the exception report. The master, the shuffle partitions and
    the driver's memory are left to the cluster unless they are given.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    given = {"spark.master": master, "spark.sql.shuffle.partitions": shuffle_partitions,
             "spark.driver.memory": driver_memory}
    given = {key: str(value) for key, value in given.items() if value is not None}
    for key, value in (given | (extra_conf or {})).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def symbols_together(spark: SparkSession) -> Iterator[None]:
    """Let what runs inside join on symbol and date without moving rows that a window has put together by symbol.

    Sessions of ``build_session`` always do; others get their own setting back.
    """
    before = spark.conf.get(ALL_KEYS_CONF)
    spark.conf.set(ALL_KEYS_CONF, "false")
    try:
        yield
    finally:
        spark.conf.set(ALL_KEYS_CONF, before)


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session; if it is unset, makes a
    private temporary folder, sets it as the checkpoint directory and returns
    it. Only a local master may do without the setting: executors elsewhere
    could not see such a folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the work root for one job run."""
    return os.path.join(work_root(spark), purpose, uuid.uuid4().hex)
