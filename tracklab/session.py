"""Where jobs keep their outputs and checkpoints.

Jobs never invent a machine-local folder: outputs go under the session
setting ``tracklab.output.dir`` when present, otherwise under the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``.  When no
checkpoint folder is named, a subfolder of the session's warehouse folder
(``spark.sql.warehouse.dir``, shared storage on a cluster) is used.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tracklab.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    sc = spark.sparkContext
    found = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getConf().get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    )
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set")
        found = warehouse.rstrip("/") + "/tracklab-checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Base folder for job outputs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/tracklab-output"
