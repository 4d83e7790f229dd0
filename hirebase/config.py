"""Session settings and working folders.

Jobs that write (migration, backup, reset, streaming) put their output under
a folder the caller names.  When a caller names none, the job takes a fresh
folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach and which survives the loss of any executor.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings a session should carry for these jobs.  Adaptive execution coalesces
# small shuffle partitions and splits skewed join partitions at run time; the
# session time zone is pinned so that no printed instant depends on the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hirebase", **conf: str) -> SparkSession:
    """Create (or return) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as the cluster names it."""
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or pass an explicit output location)"
        )
    return folder.rstrip("/")


def workspace(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/hirebase/{purpose}-{stamp}-{uuid.uuid4().hex[:12]}"
