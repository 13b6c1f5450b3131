"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder.

Jobs that cut a long lineage, or that must store a table as one of their
steps, write under the folder named by ``spark.checkpoint.dir``.  It must be on
storage every executor sees (HDFS, an object store, a shared mount).  A session
without that setting keeps them under its warehouse folder, which is shared too.
Every run writes into a new subfolder, so nothing written earlier is touched.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set under the warehouse folder if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured
    folder = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run has used, under the shared folder."""
    return os.path.join(shared_work_dir(spark), "basketlens", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str = "stored") -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and return a DataFrame
    reading it back, with the lineage cut.  Used where one expensive
    intermediate feeds many branches of a job: each branch reads only its own
    columns of the stored rows, and a lost executor never forces a
    recomputation from the source tables."""
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
