"""Where jobs that are run as queries keep the tables they write.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``
(every executor can reach it, and it survives the loss of any machine).  When
the setting is absent -- a laptop, a test -- a folder under the SQL warehouse
is registered as the checkpoint directory instead.  Each run writes into a new,
uniquely named sub-folder, so concurrent or repeated runs never collide.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, registering one if none is set."""
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    fallback = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    For an intermediate that several branches of one plan read: without it
    each branch recomputes the scan and shuffles below.  Worth it only where
    the copy is much smaller than what it comes from.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of ``label`` inside the shared folder."""
    return f"{shared_dir(spark)}/taxitrace/{label}-{uuid.uuid4().hex[:12]}"


def sub(path: str, *names: str) -> str:
    """Join a table name onto a folder that may be a URI."""
    return "/".join([path.rstrip("/"), *names]) if "://" in path else os.path.join(path, *names)
