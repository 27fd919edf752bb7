"""Session helpers: where jobs keep their outputs and lineage cuts."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.retail_ops.output.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def work_root(spark: SparkSession) -> str:
    """Shared folder for reports, stored tables and stream checkpoints.

    Taken from ``spark.retail_ops.output.dir`` when set, otherwise from the
    cluster's ``spark.checkpoint.dir``, otherwise from the SparkContext's
    checkpoint directory.  Without any of them, a session on one machine gets a
    new temporary folder, and a cluster gets an error.  The checkpoint directory
    of the SparkContext is set to the chosen folder when it is not set yet,
    so ``DataFrame.checkpoint()`` works in every job.
    """
    root = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} or {OUTPUT_CONF} to a folder that all machines share")
        root = "file://" + tempfile.mkdtemp(prefix="retail-ops-")
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/_lineage")
    return root


def new_run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under :func:`work_root`.

    A caller that passes ``run_id`` again gets the same folder, so a rerun
    replaces that run's output instead of adding to it.
    """
    rid = run_id or uuid.uuid4().hex
    return f"{work_root(spark)}/{job}/{rid}"


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python in batches of about 1 MB, unless the session sets a size of its own.

    Spark's default is 64 MB, and whole texts fill it.  Each running task holds a
    batch several times, in the JVM and in its Python worker, so batches of that
    size take more of an executor's memory than the work on them.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, "1m")


def state_dir_for(spark: SparkSession, job: str, source_dir: str) -> str:
    """The folder holding ``job``'s lasting state for the tables under ``source_dir``.

    The same source folder always maps to the same state folder, so a rerun
    resumes where the previous run stopped, while another source folder
    never shares (and never mixes into) that state.
    """
    key = hashlib.sha256(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return new_run_dir(spark, job, f"source-{key}")
