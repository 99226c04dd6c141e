"""Where a job may write: the shared folder the cluster names for checkpoints.

Jobs never invent machine-local scratch space. Lake tables, checkpoints and
stream state live under ``spark.checkpoint.dir`` (or an explicit root given
by the caller), so a lost executor or a restarted application finds them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.serieslake.lake.root"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; also arms ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _base(spark: SparkSession) -> str:
    return (spark.conf.get(LAKE_ROOT_CONF, None) or f"{checkpoint_root(spark)}/serieslake").rstrip("/")


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job, under the shared lake root."""
    return f"{_base(spark)}/{kind}/{uuid.uuid4().hex[:12]}"


def lasting_root(spark: SparkSession) -> str:
    """The folder of the lake that all applications share."""
    return f"{_base(spark)}/main"
