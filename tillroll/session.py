"""Session defaults and shared storage locations."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall clock (all timestamps are zone-less),
# adaptive execution for partition coalescing and skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of datasets that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

BROADCAST_KEYS = 1_000_000  # keys that each worker can hold


def build_session(master: str | None = None, app_name: str = "tillroll",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The cluster's shared table location (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  When the cluster names none, a
    folder under the shared warehouse location is used, so checkpoints never
    land on a machine-local disk.  Sessions without a local ``SparkContext``
    (Spark Connect) keep the server's own setting.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect: no SparkContext on the client
        return configured
    current = context.getCheckpointDir()
    if configured:
        if current is None:
            context.setCheckpointDir(configured)
        return configured
    if current is not None:
        return current
    fallback = _join(warehouse_dir(spark), "_checkpoints")
    context.setCheckpointDir(fallback)
    return fallback


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for customer-level tables that several later passes read: the line
    scan behind them runs once, and a lost executor re-reads the checkpoint
    instead of rescanning the lines.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def listed(keys: DataFrame) -> DataFrame:
    """The distinct rows of ``keys``, to look up rows of a much larger table in a join.

    They are found first, and sent to all workers if there are few enough.  So the larger table
    stays where it is: left to itself, Spark shuffles it before it knows how many keys there are.
    """
    found = durable(keys.distinct())
    return F.broadcast(found) if found.count() <= BROADCAST_KEYS else found


def run_dir(base: str, name: str) -> str:
    """A fresh folder for one run's output, never reused across runs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return _join(base, name, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def _join(base: str, *parts: str) -> str:
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
