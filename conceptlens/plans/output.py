"""Where jobs that persist results write them.

The output root is ``spark.conceptlens.output.dir`` when set, otherwise a
``conceptlens-output`` folder in the shared folder that ``spark.checkpoint.dir``
names, or else in the one given to ``setCheckpointDir``. Jobs raise an error if
there is none. The first two stay the same from one application to the next, so
line files replace earlier ones and streams find their progress again.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from conceptlens.session import checkpoint_dir

OUTPUT_CONF = "spark.conceptlens.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    # Spark adds a folder of its own per application to the checkpoint folder it is given.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not shared:
        raise ValueError(f"no folder for results: set {OUTPUT_CONF} or spark.checkpoint.dir")
    return shared.rstrip("/") + "/conceptlens-output"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder for one job's lasting outputs, distinct per input folder.

    Runs share it: line files replace those of an earlier run, and streams go on
    from their stored progress.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


def call_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new folder for the rows of one call, which later calls leave alone."""
    return f"{job_dir(spark, job, data_dir)}/{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored rows.

    Reading back means the caller's later actions use the stored copy instead
    of recomputing the plan.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
