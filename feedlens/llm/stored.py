"""Intermediate results as tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and read it from there.

    As with ``checkpoint()`` later jobs don't compute it again, also if executors are lost;
    the columns stay compressed and can be read one by one.
    """
    spark = frame.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
