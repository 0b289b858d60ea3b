"""Intermediate tables in the cluster's shared checkpoint directory.

They survive executor loss, so a failure reruns one task instead of the whole lineage. Like Spark's
own checkpoints they are not deleted; cleanup is left to the directory's retention policy.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from bidlens.sources.parquet import write_parquet


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, among the others of this application."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_folder(spark).rstrip('/')}/bidlens/{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, lets several consumers reuse one computation, and gives the optimizer the
    table's actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)
