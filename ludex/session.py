"""Session helpers: the shared work folder and versioned table locations.

Jobs that write (new table versions, CSV exports, quarantines, stream sinks)
write below one shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir``, which every executor can reach. Only a local
session with no checkpoint folder configured gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_WORK_SUBDIR = "ludex"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors")
    local = tempfile.mkdtemp(prefix="ludex-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_root(spark: SparkSession) -> str:
    """Shared folder below which jobs write their outputs."""
    base = checkpoint_dir(spark)
    # getCheckpointDir appends a per-application folder; write beside it.
    return _join(_parent(base), _WORK_SUBDIR)


def new_version_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location for the next version of ``name``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return _join(work_root(spark), name, f"v={stamp}-{uuid.uuid4().hex[:8]}")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job that writes several outputs."""
    return new_version_path(spark, name)


def _parent(path: str) -> str:
    stripped = path.rstrip("/")
    idx = stripped.rfind("/")
    return stripped[:idx] if idx > 0 else stripped


def _join(*parts: str) -> str:
    head = parts[0].rstrip("/")
    return "/".join([head] + [p.strip("/") for p in parts[1:]])
