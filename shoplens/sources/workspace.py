"""Where jobs keep the files they make: reports, parsed tables and stream state.

Everything goes under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
so that it survives the loss of any executor and is visible from every node. Only a
local-mode session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing, a local-mode session gets a fresh folder of its own
    (and the setting is filled in, so that ``DataFrame.checkpoint`` works too); on a
    cluster the setting is required, since no machine-local folder is shared.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="shoplens-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path ``<shared>/shoplens/<name>-<random>`` for one run."""
    return f"{shared_dir(spark)}/shoplens/{name}-{uuid.uuid4().hex[:12]}"


def save(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the session's shared folder and return it as read from there.

    Later steps then start from files, so a lost executor never costs more than one step.
    The folder stays after the run, since the returned frame reads it lazily.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
