"""Session settings the jobs read from the caller's SparkSession."""

from __future__ import annotations

import hashlib
import inspect
import tempfile
from types import ModuleType

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_session_checkpoint_dir(spark: SparkSession) -> str | None:
    """Make the cluster's shared checkpoint folder the context's checkpoint dir.

    Iterative fits (boosting, ALS) cut their lineage every few iterations
    when a checkpoint directory is set.  The folder is read from the session
    setting ``spark.checkpoint.dir``; nothing is set when it is absent.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
    return configured


def require_checkpoint_dir(spark: SparkSession) -> None:
    """Like :func:`use_session_checkpoint_dir`, for jobs that can't do without: a local session gets a temporary folder."""
    if use_session_checkpoint_dir(spark):
        return
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all machines share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-"))


def code_digest(*modules: ModuleType) -> str:
    """Short digest of the source of the modules that decide a table's content.

    Stored tables and models are only reused when it matches, so a change to
    parsing or feature code rebuilds them instead of mixing old and new
    semantics.
    """
    h = hashlib.sha1()
    for module in modules:
        h.update(inspect.getsource(module).encode("utf-8"))
    return h.hexdigest()[:12]
