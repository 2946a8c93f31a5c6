"""Session helpers: where durable outputs and checkpoints live.

Streaming checkpoints and result tables go under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The library never invents a
machine-local folder: callers that run without that setting (a laptop, a
test) set it themselves, see :func:`use_checkpoint_dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SETTING = "spark.checkpoint.dir"
# Names a run whose streaming jobs are to be continued.
RUN_SETTING = "spark.streamlens.run"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get(SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{SETTING} is not set: configure a shared folder for checkpoints "
            "and durable result tables"
        )
    return root.rstrip("/")


def use_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``path`` only when it is still unset."""
    current = spark.conf.get(SETTING, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.conf.set(SETTING, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """Folder of one run of ``job`` under the checkpoint root.

    A new folder for each call, unless the session names a run in
    ``spark.streamlens.run``: then every job uses its folder of that name, and
    calling a streaming job again carries on from its checkpoint.
    """
    run = spark.conf.get(RUN_SETTING, None) or uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/streamlens/{job}/{run}"
