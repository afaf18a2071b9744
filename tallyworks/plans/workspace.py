"""Where jobs put their outputs when the caller names no folder.

Outputs go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  The library never
invents a machine-local folder; a session without that setting must be
given explicit output paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; pass output folders explicitly")
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tallyworks/{job}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling code has written itself in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def has_shared_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    For small derived tables that a plan reads several times (value tallies,
    medians): without the cut, every use re-scans and re-aggregates the raw
    input.  A lost executor re-reads the checkpoint, not the raw scan.  When
    the session names no shared folder the plan stays lazy and correct.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            return df
        spark.sparkContext.setCheckpointDir(configured)
    return df.checkpoint(eager=True)


def with_known_size(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read from there.

    For a derived table that a much larger one is joined to.  The planner takes
    a Parquet table's size from its files, so it broadcasts the table where
    ``spark.sql.autoBroadcastJoinThreshold`` allows.  Otherwise, also after a
    checkpoint, it guesses the size from the plan behind the table, mostly far
    too high, and shuffles the larger side.  When the session names no shared
    folder the plan stays lazy and correct.
    """
    spark = df.sparkSession
    if not has_shared_dir(spark):
        return df
    path = run_dir(spark, "derived")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
